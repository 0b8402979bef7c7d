"""Aggregations with exact distinct counts, and hash fingerprints for wide grouping keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, isnull, xxhash64

from tillbook.operators.rows import find_duplicate_values
from tillbook.operators.sizes import broadcast_threshold, estimated_bytes
from tillbook.sources.scratch import spool

_GROUP = "_group"


@dataclass(frozen=True)
class CountDistinct:
    """A measure that counts the distinct non-null values of ``column``."""

    column: str


Measures = Mapping[str, Column | CountDistinct]
Aggregation = Callable[[DataFrame, Sequence[str], Measures], DataFrame]


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``keys``, including null flags because Spark's hash skips nulls."""
    return xxhash64(*keys, *map(isnull, keys))


def aggregate_at_once(
    rows: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate ``measures`` by ``keys`` lazily, without triggering a Spark job."""
    agg_exprs = (
        (
            count_distinct(measure.column)
            if isinstance(measure, CountDistinct)
            else measure
        ).alias(name)
        for name, measure in measures.items()
    )
    return rows.groupBy(*keys).agg(*agg_exprs)


def aggregate_in_steps(
    rows: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute the same result as ``aggregate_at_once`` in two passes to reduce shuffle size.

    With a distinct count, Spark shuffles all keys and partial sums once per distinct value. This
    materializes the other measures first, then shuffles the counted values with only their group's
    fingerprint. Small inputs use a single pass, as do inputs with a fingerprint collision, so the
    result is always exact.
    """
    if estimated_bytes(rows) > 2 * broadcast_threshold(rows):
        distinct_measures = {
            name: m for name, m in measures.items() if isinstance(m, CountDistinct)
        }
        other_measures = {
            name: m for name, m in measures.items() if name not in distinct_measures
        }
        groups_df = spool(aggregate_at_once(rows, keys, other_measures)).withColumn(
            _GROUP, fingerprint(keys)
        )
        if find_duplicate_values(groups_df, _GROUP).count() == 0:
            fingerprinted_df = rows.withColumn(_GROUP, fingerprint(keys))
            counts_df = aggregate_at_once(fingerprinted_df, [_GROUP], distinct_measures)
            return groups_df.join(counts_df, _GROUP).select(*keys, *measures)
    return aggregate_at_once(rows, keys, measures)
