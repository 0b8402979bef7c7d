"""Schema inference for CSV exports: detect each file's columns and their types.

These functions take numbered lines (``file_id``, ``line_no``, ``line``), from ``number_lines`` for
a folder or ``decode_archived_lines`` for an archive. Files that fail validation are included.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    size,
    zeroifnull,
)

from tillbook.functions import csv_fields, numbers
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import explode_range, evaluate_once
from tillbook.sources.csv_exports import collect_columns_with_limit, read_lines
from tillbook.sources.scratch import spool

# Ordered from narrowest to widest.
TYPES = ("bigint", "double", "string")


def headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line_no``, header ``raw_names`` and normalized ``names``.

    An empty or badly quoted header has no names.
    """
    header_keys = lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    raw_headers = join_lookups(
        lines, Lookup(header_keys, ["file_id", "line_no"], "left_semi")
    ).selectExpr(
        "file_id",
        "line_no AS header_line_no",
        f"{csv_fields.parse_header_names('line')} AS raw_names",
    )
    return raw_headers.withColumn(
        "names", expr(csv_fields.normalize_header_names("raw_names"))
    )


def get_data_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Return the lines after each header, with its ``width`` and extra ``file_headers`` columns."""
    layouts = file_headers.withColumn("width", size("names")).drop("raw_names", "names")
    joined = join_lookups(lines, Lookup(layouts, ["file_id"], "inner"))
    return joined.filter("line_no > header_line_no")


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all its values.

    ``loses_zeros`` flags columns, such as postal codes, that would lose leading zeros as that type.
    """
    return _infer_column_types(lines, spool(headers(lines)))


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records under ``folder``, inferring each file's schema and merging them.

    Intended for exploring unfamiliar exports. The bronze load declares its schema instead, which
    saves a pass and keeps leading zeros. Raises if there are over ``MAX_COLUMNS`` distinct names.
    """
    lines, file_headers = _split_data_and_headers(read_lines(spark, folder))
    columns = _merge_column_types(_infer_column_types(lines, file_headers))

    field_indices = array(
        *(array_position("names", name).cast("int") - 1 for name in columns)
    )
    typed_columns = (
        expr(csv_fields.parse_field_value(f"get(fields, places[{index}])"))
        .cast(sql_type)
        .alias(name)
        for index, (name, sql_type) in enumerate(columns.items())
    )
    return _parse_records(
        lines, file_headers.withColumn("places", field_indices)
    ).select(*typed_columns)


def _split_data_and_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the data lines (all numbered 2) and the ``headers``, without materializing the data.

    A header is the first line of its file's first split. It is filtered out by its text, so
    identical later lines are added back.
    """
    row_number = F.row_number().over(Window.partitionBy("file_id").orderBy("position"))
    header_lines = (
        lines.filter("block = 0").withColumn("place", row_number).filter("place = 1")
    )
    header_lines = spool(header_lines.select("file_id", "line"))
    lines = lines.select("file_id", "line")
    join_keys = header_lines.columns
    header_counts = spool(
        join_lookups(lines, Lookup(header_lines, join_keys, "left_semi"))
        .groupBy(join_keys)
        .count()
    )
    repeated_headers = explode_range(header_counts, col("count") - 1, "repeat").select(
        join_keys
    )
    data_lines = join_lookups(
        lines, Lookup(header_lines, join_keys, "left_anti")
    ).union(repeated_headers)
    numbered_headers = header_lines.withColumn("line_no", lit(1))
    return data_lines.withColumn("line_no", lit(2)), spool(headers(numbered_headers))


def _merge_column_types(column_types: DataFrame) -> dict[str, str]:
    """Map each column name to its widest inferred type across all files, in header order."""
    widest_type = max_by(
        "inferred_type", array_position(lit(list(TYPES)), col("inferred_type"))
    )
    column_rows = collect_columns_with_limit(
        column_types.groupBy("column_name").agg(F.min("field_no"), widest_type)
    )
    column_rows.sort(key=lambda column: (column[1], column[0]))
    return {name: sql_type or "string" for name, _, sql_type in column_rows}


def _infer_column_types(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    cells = _parse_records(lines, file_headers).select("file_id", posexplode("fields"))
    values = cells.withColumn("value", expr(csv_fields.parse_field_value("col")))
    value = col("value")
    column_stats = values.groupBy("file_id", "pos").agg(
        F.max(_infer_type_index("value")).alias("type_number"),
        count(value).alias("value_count"),
        count_if(value.isNull()).alias("null_count"),
        bool_or(value.startswith("0") & (value != "0")).alias("leading_zero"),
    )
    fields = file_headers.select(
        "file_id", posexplode("names").alias("pos", "column_name")
    )
    inferred_type = get(lit(list(TYPES)), "type_number")
    return fields.join(column_stats, ["file_id", "pos"], "left").select(
        "file_id",
        (col("pos") + 1).cast("bigint").alias("field_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        zeroifnull("value_count").alias("value_count"),
        zeroifnull("null_count").alias("null_count"),
        (inferred_type.eqNullSafe("bigint") & col("leading_zero")).alias("loses_zeros"),
    )


def _parse_records(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    data_lines = get_data_lines(lines, file_headers)
    parsed_lines = evaluate_once(
        data_lines, "fields", expr(csv_fields.split_fields("line"))
    )
    return parsed_lines.filter("size(fields) = width")


def _infer_type_index(value: str) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that fits the untrimmed ``value``.

    Numbers sort before a colon and contain no slash, so most strings skip the regex checks.
    """
    as_double = numbers.finite_or_null(f"try_cast({value} AS double)")
    return expr(f"""CASE
            WHEN {value} >= ':' OR contains({value}, '/') THEN 2
            WHEN {value} RLIKE r'{numbers.INTEGER_PATTERN}'
                AND try_cast({value} AS bigint) IS NOT NULL THEN 0
            WHEN {value} RLIKE r'{numbers.NUMBER_PATTERN}' AND {as_double} IS NOT NULL THEN 1
            WHEN {value} IS NOT NULL THEN 2
        END""")
