"""Utilities for passing Spark rows to vectorized code in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import changes, lengths_to_offsets
from tillbook.sources.scratch import spool

MAX_CHUNK_BYTES = 1 << 20


def quoted(name: str) -> Column:
    """Return the column ``name``, backtick-quoted so that dots are treated literally."""
    return col(f"`{name.replace('`', '``')}`")


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return batch[name].to_numpy(zero_copy_only=False)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``max_bytes`` of ``text_col``; oversized rows are yielded alone."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    derived_ddl: str,
    keep_cols: Sequence[str],
    max_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of ``text`` and return ``keep_cols`` plus the derived columns.

    ``derived_ddl`` declares the derived columns, which replace any ``keep_cols`` of the same name.
    """
    derived_schema = StructType.fromDDL(derived_ddl)
    keep_cols = [name for name in keep_cols if name.lower() not in derived_schema.names]
    aliases = [f"_{i}" for i in range(len(keep_cols))]
    projected_df = df.select(*map(quoted, keep_cols), "text").toDF(*aliases, "text")
    schema = StructType(projected_df.schema.fields[:-1] + derived_schema.fields)
    arrow_types = to_arrow_schema(derived_schema).types

    def process_batches(batches):
        for chunk in iter_chunks(batches, "text", max_bytes):
            derived = map(_to_arrow, func(chunk["text"]), arrow_types)
            yield pa.record_batch([*chunk.columns[:-1], *derived], names=schema.names)

    return projected_df.mapInArrow(process_batches, schema).toDF(
        *keep_cols, *derived_schema.names
    )


def _to_arrow(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so no group spans batches. Group size must be bounded."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(changes(column_to_numpy(batch, key)))[-1]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first row per ``key``, ranked by ``order_by``. Rows with a null key are dropped."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    row_number_col = "_" * max(map(len, df.columns)) + "place"
    ranked_df = df.where(col(key).isNotNull()).withColumn(row_number_col, row_number)
    return ranked_df.where(col(row_number_col) == 1).drop(row_number_col)


def sample_texts(
    documents_df: DataFrame, candidates_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample whole training texts deterministically, up to ``max_rows`` and ``max_bytes`` in total.

    ``candidates_df`` contains ``doc_id``, ``priority`` (lowest first) and any passthrough columns.
    The corpus text is scanned only once.
    """
    sort_cols = ["priority", "doc_id"]
    top_candidates_df = broadcast(candidates_df.orderBy(*sort_cols).limit(max_rows))
    texts_df = documents_df.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample_df = texts_df.join(top_candidates_df, "doc_id").where(
        octet_length("text") <= max_bytes
    )
    sample_df = spool(deduplicate_by_key(sample_df, "doc_id", "text", "priority"))

    sort_keys = [(name, "ascending") for name in sort_cols]
    doc_sizes = (
        sample_df.selectExpr(*sort_cols, "octet_length(text) AS bytes")
        .toArrow()
        .sort_by(sort_keys)
    )
    selected_ids = doc_sizes.filter(
        np.cumsum(column_to_numpy(doc_sizes, "bytes")) <= max_bytes
    ).select(["doc_id"])
    selected_ids = broadcast(documents_df.sparkSession.createDataFrame(selected_ids))
    return (
        sample_df.join(selected_ids, "doc_id", "left_semi").toArrow().sort_by(sort_keys)
    )
