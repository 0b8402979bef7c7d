"""Read Latin-1 CSV exports whose headers differ from file to file.

Files are read as splittable text, so a large export is spread over many tasks. Loading takes two
passes: ``summarize_exports`` finds each file's header and record count, and ``read_records`` then
extracts fields by name from the selected files. Records are not shuffled as long as the file
summary is small enough to broadcast.

An *export* is one file, or a folder ``file_id=<id>`` of shards that each begin with the header.
A *record* is a line after the header with valid quoting and as many fields as the header.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    decode,
    endswith,
    expr,
    length,
    lit,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions import csv_fields, numbers
from tillbook.functions.csv_batches import CsvFieldBatch
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import explode_range, evaluate_once, union_all
from tillbook.schemas import BRONZE, NUMBER_COLUMNS, to_ddl
from tillbook.sources.scratch import materialize, spool
from tillbook.sources.tables import create_small_dataframe

ENCODING = "ISO-8859-1"
# An explicit line separator makes the text reader keep carriage returns, so they can be counted.
LINE_FEED = "\n"
MAX_COLUMNS = 1000

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_EMPTY, _BADLY_QUOTED = 0, -1
_SHAPE_COLUMNS = {"width": "int", "header": "string", "quoted": "boolean"}
_SHARD_PATH_PATTERN = r"^(.*/file_id=([^/]+))/[^/]+$"
_NUMBER_READERS = {"bigint": numbers.read_integer, "double": numbers.read_double}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as lines: ``file_id`` (the path), ``block`` and ``line``.

    ``block`` is the offset of the file split that holds the line. ``position`` orders the lines of
    a split, but its values are valid only within one action. A line's ``ending`` is LF or CRLF.
    """
    text_df = spark.read.text(folder, lineSep=LINE_FEED, recursiveFileLookup=True)
    return with_positions(decode_lines(text_df))


def decode_lines(text_source: DataFrame) -> DataFrame:
    """Decode a batch or streaming text source, which passes raw bytes through, as Latin-1."""
    raw_bytes = col("value").cast("binary")
    ends_with_cr = endswith(raw_bytes, lit(b"\r"))
    content = when(
        ends_with_cr, substring(raw_bytes, 1, length(raw_bytes) - 1)
    ).otherwise(raw_bytes)
    return text_source.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_size").alias("file_bytes"),
        col("_metadata.file_block_start").alias("block"),
        decode(content, ENCODING).alias("line"),
        when(ends_with_cr, "\r\n").otherwise("\n").alias("ending"),
        (octet_length("value") + 1).cast("bigint").alias("bytes"),
    )


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id`` (the path) of empty and BOM-only files, which Spark's readers skip."""
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    all_files = create_small_dataframe(
        spark, zip(files.inputFiles()), {"path": "string"}
    )
    path = col("_metadata.file_path").alias("path")
    bom_only_files = files.filter("length = 3").filter(
        col("content") == lit(_BYTE_ORDER_MARK)
    )
    all_files, non_empty_files, bom_only_files = (
        paths.select(regexp_replace("path", "^file:/+", "file:/").alias("file_id"))
        for paths in (
            all_files,
            files.filter("length > 0").select(path),
            bom_only_files.select(path),
        )
    )
    return all_files.subtract(non_empty_files).union(bom_only_files)


def collect_columns_with_limit(columns: DataFrame) -> list[Row]:
    """Collect one row per output column, raising if there are more than ``MAX_COLUMNS``."""
    column_rows = columns.take(MAX_COLUMNS + 1)
    if len(column_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_COLUMNS} columns; do some files lack one?"
        )
    return column_rows


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines from ``read_lines`` that end inside quotes with their continuation lines.

    A line ends inside quotes if the running quote count of its file is odd. One pass counts quotes
    per split. Each task then merges the lines of its splits as it reads them, and only records that
    cross a split or batch boundary are shuffled. An unclosed quote consumes the rest of its file,
    so exports are read line by line unless their quoting is known to be valid.
    """
    split_keys = ["file_id", "block"]
    sort_keys = ["block", "position"]
    quote_parity = expr(
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2"""
    )
    running_total = F.sum("odd").over(Window.partitionBy("file_id").orderBy("block"))
    split_counts = lines.groupBy(split_keys).agg(F.sum(quote_parity).alias("odd"))
    # Safe to broadcast: at most one row per split after a file's first, so about one per scan task.
    prior_counts = split_counts.select(
        *split_keys, (running_total - col("odd")).alias("earlier")
    ).filter("earlier > 0")
    annotated_lines = lines.withColumn("odd", quote_parity).join(
        broadcast(prior_counts), split_keys, "left"
    )
    schema = lines.drop("ending").withColumn("record", lit(None).cast("bigint")).schema
    fragments = spool(
        _build_record_fragments(annotated_lines.fillna(0, "earlier"), schema), "zstd"
    )
    merged_records = (
        fragments.filter("record IS NOT NULL")
        .groupBy("file_id", "file_bytes", "record")
        .agg(
            sort_array(collect_list(struct(*sort_keys, "line"))).alias("parts"),
            F.sum("bytes"),
        )
        .withColumn("line", array_join("parts.line", ""))
        .withColumns({name: col("parts")[0][name] for name in sort_keys})
        .withColumnRenamed("sum(bytes)", "bytes")
    )
    complete_records = fragments.filter("record IS NULL").drop("record")
    return complete_records.union(
        spool(merged_records.select(complete_records.columns))
    )


def _build_record_fragments(lines: DataFrame, schema: StructType) -> DataFrame:
    """Concatenate each record's lines within a batch. Partial records get a ``record`` number.

    ``odd`` flags lines with an odd quote count; ``earlier`` counts such lines in preceding splits.
    """

    def merge_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split, carryover = None, 0
        for batch in filter(len, batches):
            file_ids = batch["file_id"]
            blocks = np.array(batch["block"])
            quote_parity = np.array(batch["odd"])
            is_new_file = np.array(pc.not_equal(file_ids[1:], file_ids[:-1]), bool)
            is_new_split = np.append(True, is_new_file | (blocks[1:] != blocks[:-1]))
            split_start = np.maximum.accumulate(np.arange(len(batch)) * is_new_split)
            prior_counts = np.cumsum(quote_parity, dtype=np.int64) - quote_parity
            prior_counts -= prior_counts[split_start]
            if (file_ids[0].as_py(), blocks[0]) == last_split:
                prior_counts[split_start == 0] += carryover
            last_split = (file_ids[-1].as_py(), blocks[-1])
            carryover = prior_counts[-1] + quote_parity[-1]
            prior_counts += np.array(batch["earlier"])

            starts_record = prior_counts % 2 == 0
            ends_in_quotes = (prior_counts + quote_parity) % 2 == 1
            fragment_starts = np.flatnonzero(starts_record | is_new_split)
            offsets = np.append(fragment_starts, len(batch))
            is_complete = (
                starts_record[fragment_starts] & ~ends_in_quotes[offsets[1:] - 1]
            )
            empty_string = pa.scalar("", batch["line"].type)
            line_breaks = pc.if_else(ends_in_quotes, batch["ending"], empty_string)
            line_texts = pc.binary_join_element_wise(
                batch["line"], line_breaks, empty_string
            )
            merged_columns = {
                "line": pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, line_texts), empty_string
                ),
                "bytes": np.add.reduceat(np.array(batch["bytes"]), fragment_starts),
                "record": pa.array(
                    prior_counts[fragment_starts] // 2, mask=is_complete
                ),
            }
            passthrough_columns = {
                name: batch[name].take(fragment_starts)
                for name in schema.names
                if name not in merged_columns
            }
            yield pa.record_batch(passthrough_columns | merged_columns).select(
                schema.names
            )

    return lines.mapInArrow(merge_lines, schema)


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column. ``lines`` must still be in read order."""
    return lines.withColumn("position", monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``line``, numbered from 1 across all splits of a file."""
    lines = materialize(lines)
    file_window = Window.partitionBy("file_id").orderBy("block")
    block_stats = lines.groupBy("file_id", "block").agg(
        F.max("position").alias("last"), count("*").alias("size")
    )
    offsets = block_stats.select(
        "file_id",
        "block",
        (F.sum("size").over(file_window) - col("last")).alias("shift"),
    )
    return lines.join(spool(offsets), ["file_id", "block"]).select(
        "file_id", (col("position") + col("shift")).alias("line_no"), "line"
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, that header's ``width`` and ``names``, and line counts.

    Of the ``data_lines`` after the header, ``record_count`` are records, ``empty_lines`` are empty
    and ``header_repeats`` equal the header.

    A task cannot know a file's header, so it counts lines by field count and keeps the text of
    those that mention an order id as header candidates. ``header`` is therefore null if the first
    line mentions none, and such a file is never loaded.

    The text reader strips a UTF-8 byte order mark (BOM), which in Latin-1 is part of the first
    column name. It is detected by the lines totaling three bytes less than the file, and restored.
    """
    size_aggs = (F.sum("bytes").alias("bytes"), F.max("file_bytes").alias("file_bytes"))
    shape_counts = (
        _count_line_shapes(lines)
        .groupBy("file_id", "width", "header", "quoted")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("position").alias("position"),
            *size_aggs,
        )
    )
    width_counts = shape_counts.groupBy("file_id", "width").agg(
        F.sum("copies").alias("line_count"),
        min_by(struct("header", "copies", "width", "quoted"), "position").alias(
            "first"
        ),
        F.min("position").alias("position"),
        *size_aggs,
    )
    file_stats = width_counts.groupBy("file_id").agg(
        min_by("first", "position").alias("first"),
        map_from_entries(collect_list(struct("width", "line_count"))).alias("by_width"),
        (F.sum("line_count") - 1).alias("data_lines"),
        # A BOM leaves a difference of 3 bytes, or 2 if the last line has no line feed.
        expr("(max(file_bytes) - sum(bytes) IN (2, 3)) IS TRUE AS marked"),
    )
    header_width = f"""CASE
        WHEN marked AND first.quoted THEN NULL
        WHEN marked AND first.width = {_EMPTY} THEN 1
        WHEN first.width > 0 THEN first.width
    END"""
    header = f"if(marked, '{_BYTE_ORDER_MARK.decode(ENCODING)}', '') || first.header"
    return file_stats.withColumn("width", expr(header_width)).selectExpr(
        "file_id",
        "first.header",
        "width",
        f"{csv_fields.normalize_header_names(csv_fields.parse_header_names(f'({header})'))} AS names",
        "data_lines",
        "zeroifnull(by_width[width] - int(first.width = width)) AS record_count",
        f"zeroifnull(by_width[{_EMPTY}] - int(first.width = {_EMPTY})) AS empty_lines",
        "first.copies - 1 AS header_repeats",
    )


def _count_line_shapes(lines: DataFrame) -> DataFrame:
    """Count the lines of each batch by file, ``width``, ``header`` text and opening quote."""
    group_keys = {"file_id": dict(lines.dtypes)["file_id"], **_SHAPE_COLUMNS}
    aggregations = {
        "copies": ([], "count_all"),
        "position": ("position", "min"),
        "bytes": ("bytes", "sum"),
        "file_bytes": ("file_bytes", "max"),
    }

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            line = batch["line"]
            field_counts = CsvFieldBatch(line).counts
            is_empty = np.array(pc.equal(line, "").fill_null(False), bool)
            width = np.select(
                [field_counts > 0, is_empty], [field_counts, _EMPTY], _BADLY_QUOTED
            )
            header = pc.if_else(
                pc.match_substring_regex(line, "(?i)order[ _-]id"), line, None
            )
            annotated_lines = (
                pa.table(batch)
                .append_column("width", pa.array(width, pa.int32()))
                .append_column("header", header)
                .append_column("quoted", pc.starts_with(line, '"'))
            )
            groups = annotated_lines.group_by(
                list(group_keys), use_threads=False
            ).aggregate([*aggregations.values()])
            yield from groups.rename_columns([*group_keys, *aggregations]).to_batches()

    first_split_position = (
        when(col("block") == 0, col("position")).cast("bigint").alias("position")
    )
    input_df = lines.select(
        "file_id", "line", first_split_position, "bytes", "file_bytes"
    )
    return input_df.mapInArrow(
        aggregate_batches,
        to_ddl({**group_keys, **dict.fromkeys(aggregations, "bigint")}),
    )


def summarize_exports(lines: DataFrame, empty_files: DataFrame) -> DataFrame:
    """Return one row per ``path``, with the ``file_id`` and ``record_count`` of its export.

    ``file_id`` is the id in the shard folder's name, or the path for a single-file export.
    ``own_records`` counts only that path's records. ``empty_files`` is from ``find_empty_files``.
    """
    file_stats = union_all(
        [summarize_files(lines), empty_files.withColumn("names", array())]
    ).fillna(0)
    file_stats = file_stats.withColumnsRenamed(
        {"file_id": "path", "record_count": "own_records"}
    )
    export_path, file_id = (
        regexp_replace("path", _SHARD_PATH_PATTERN, group) for group in ("$1", "$2")
    )
    record_count = F.sum("own_records").over(Window.partitionBy(export_path))
    return file_stats.withColumns({"file_id": file_id, "record_count": record_count})


def read_records(
    lines: DataFrame, files: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read ``file_id`` and the bronze columns for ``files``, a subset of ``summarize_exports``.

    Columns are matched by normalized name, using the first of any duplicates. Absent columns,
    missing values and unparseable numbers are null; all other text is unchanged. The values of
    any ``extra_columns`` are returned in the array column ``extras``.
    """
    field_positions = (
        array_position("names", name) for name in (*BRONZE, *extra_columns)
    )
    layout = concat_ws(",", "width", *field_positions).alias("layout")
    layouts = files.filter("width IS NOT NULL").select(
        "path", "file_id", "header", "header_repeats", layout
    )
    # The header is filtered out by its text, so identical later lines are added back as records.
    lines_with_path = lines.selectExpr("file_id AS path", "line")
    non_header_lines = join_lookups(
        lines_with_path, Lookup(layouts, ["path"], "inner")
    ).filter("line != header")
    repeated_headers = explode_range(layouts, col("header_repeats"), "repeat").drop(
        "repeat"
    )
    data_lines = non_header_lines.unionByName(
        repeated_headers.withColumn("line", col("header"))
    )

    extra_aliases = [f"extra_{index}" for index in range(len(extra_columns))]
    records = _extract_record_values(
        data_lines.select("file_id", "layout", "line"), [*BRONZE, *extra_aliases]
    )
    if extra_aliases:
        records = records.withColumn("extras", array(*extra_aliases)).drop(
            *extra_aliases
        )
    return records.withColumns(
        {name: expr(_NUMBER_READERS[BRONZE[name]](name)) for name in NUMBER_COLUMNS}
    )


def _extract_record_values(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Extract ``file_id`` and the string values of ``column_names`` from each valid record.

    A line's ``layout`` lists its header's width, then each column's 1-based position (0 if absent).
    """

    def extract_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fields, encoded_layouts = (
                CsvFieldBatch(batch["line"]),
                batch["layout"].dictionary_encode(),
            )
            layouts = np.array(
                [
                    layout.split(",")
                    for layout in encoded_layouts.dictionary.to_pylist()
                ],
                int,
            )
            layout_indices = np.array(encoded_layouts.indices)
            record_indices = np.flatnonzero(fields.counts == layouts[layout_indices, 0])
            values = {
                name: fields.values(
                    record_indices, field_positions[layout_indices[record_indices]]
                ).cast(batch["line"].type)
                for name, field_positions in zip(column_names, layouts.T[1:])
            }
            yield pa.record_batch(
                {"file_id": batch["file_id"].take(record_indices), **values}
            )

    schema = {
        "file_id": dict(lines.dtypes)["file_id"],
        **dict.fromkeys(column_names, "string"),
    }
    return lines.mapInArrow(extract_fields, to_ddl(schema))
