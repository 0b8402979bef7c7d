"""Row-level DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

_MAX_SEQUENCE_LENGTH = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ordered, equal-width ranges of a non-null integer or timestamp column."""
    value = col(column)
    value_type = df.schema[column].dataType
    min_value, max_value = df.agg(
        F.min(value).cast("bigint"), F.max(value).cast("bigint")
    ).first()
    if min_value is None or num_splits == 1:
        return [df]
    starts = (
        min_value + (max_value + 1 - min_value) * i // num_splits
        for i in range(1, num_splits)
    )
    bounds = [lit(start).cast(value_type) for start in starts]
    inner_ranges = ((value >= start) & (value < end) for start, end in pairwise(bounds))
    return [
        df.filter(in_range)
        for in_range in (value < bounds[0], *inner_ranges, value >= bounds[-1])
    ]


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values of ``column``, including null, with their ``count``."""
    return df.groupBy(column).count().filter(col("count") > 1)


def explode_range(df: DataFrame, end: Column, name: str) -> DataFrame:
    """Repeat each row with column ``name`` from 1 to ``end``, dropping rows where ``end`` < 1.

    Exploding in chunks keeps the arrays small when ``end`` is in the billions.
    """
    chunk_starts = sequence(lit(1).cast("bigint"), end, lit(_MAX_SEQUENCE_LENGTH))
    chunks_df = df.filter(end >= 1).withColumn(name, explode(chunk_starts))
    chunk_end = least(col(name) + (_MAX_SEQUENCE_LENGTH - 1), end)
    return chunks_df.withColumn(name, explode(sequence(col(name), chunk_end)))


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that a subsequent filter does not re-evaluate it.

    Spark pushes a filter below a projection by duplicating the projected expression, which doubles
    its cost. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter ``df`` without predicate pushdown, for dates or labels that are cleaned on the fly.

    A plain filter would be pushed down and re-parse those values for each reference.
    """
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return evaluate_once(df, "_holds", predicate).filter("_holds").drop("_holds")


def drop_null_order_dates(lines_df: DataFrame) -> DataFrame:
    """Drop silver order lines with a null order date."""
    return filter_without_pushdown(lines_df, "order_date IS NOT NULL")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Values are columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
