"""Skew-resistant joins between order lines and lookup tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillbook.operators.sizes import (
    combines_rows,
    estimated_bytes,
    fits_broadcast,
    is_file_scan,
)
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import spool

# Only the most frequent keys are salted. Adaptive query execution handles any remaining skew.
MAX_HOT_KEYS = 1000

_SALT = "_salt"
# A hash table cannot spill, and needs about ten times the size of its Parquet input.
_MOST_HASHED_BYTES_PER_TASK = 6 << 20


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key, and its join options.

    Set ``hashed`` when the table is much smaller than the other side. If its size per task is small
    enough, a shuffle hash join is used to avoid sorting.
    """

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"
    match_nulls: bool = False
    hashed: bool = False


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join ``rows`` to each lookup in order, using a left, inner, semi or anti join.

    Lookups grow with the data, so a broadcast is never forced. Lookups within Spark's broadcast
    threshold are joined directly. For larger ones, the hot keys of ``rows`` are salted across all
    tasks, and only the lookup rows for those keys are replicated.

    Hot keys for all lookups are detected in one pass over the join key columns. Input that comes
    from a join or an aggregation is materialized first to avoid recomputing it.
    """
    lookups = [
        replace(lookup, table=with_reliable_size_estimate(lookup.table))
        for lookup in lookups
    ]
    large_lookup_keys = {
        i: lookup.keys
        for i, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.table)
    }
    hot_keys_by_lookup = {}
    if large_lookup_keys:
        rows = spool(rows) if combines_rows(rows) else rows
        hot_keys_by_lookup = dict(
            zip(
                large_lookup_keys,
                find_hot_keys_per_key_list(rows, large_lookup_keys.values()),
            )
        )
    for index, lookup in enumerate(lookups):
        rows = salted_join(rows, lookup, hot_keys_by_lookup.get(index, []))
    return rows


def with_reliable_size_estimate(table: DataFrame) -> DataFrame:
    """Return ``table`` with a size estimate reliable enough to choose a join strategy.

    Spark estimates an aggregate at about the size of its input. It would shuffle all order lines
    before detecting that the other side is tiny, so a derived table with a large estimate is
    materialized first.
    """
    return table if fits_broadcast(table) or is_file_scan(table) else spool(table)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys exceeding half an average shuffle partition, using a bounded sketch."""
    return find_hot_keys_per_key_list(rows, [keys])[0]


def find_hot_keys_per_key_list(
    rows: DataFrame, key_lists: Iterable[Sequence[str]]
) -> list[list[int]]:
    """Return the hot key hashes for each list of key columns, computed in a single pass."""
    hashes_df = rows.select(
        *(xxhash64(*keys).alias(f"key_{i}") for i, keys in enumerate(key_lists))
    )
    sketches = (
        expr(f"approx_top_k({key}, {MAX_HOT_KEYS})") for key in hashes_df.columns
    )
    row_count, *top_key_counts = hashes_df.agg(F.count("*"), *sketches).first()
    skew_threshold = row_count / get_shuffle_partitions(rows.sparkSession) / 2
    return [
        [key for key, count in counts if count > skew_threshold]
        for counts in top_key_counts
    ]


def salted_join(
    rows: DataFrame, lookup: Lookup, hot_key_hashes: Sequence[int]
) -> DataFrame:
    """Join one lookup, salting the rows whose key hash is in ``hot_key_hashes``.

    The salt is derived from the input partition ID, so identical rows are also distributed and a
    retried task sends its rows to the same partitions.
    """
    table, keys = lookup.table, list(lookup.keys)
    if hot_key_hashes:
        num_salts = get_shuffle_partitions(rows.sparkSession)
        salts_per_key = when(
            xxhash64(*keys).isin(list(hot_key_hashes)), num_salts
        ).otherwise(1)
        rows = rows.withColumn(_SALT, spark_partition_id() % salts_per_key)
        table = table.withColumn(_SALT, explode(sequence(lit(0), salts_per_key - 1)))
        keys.append(_SALT)
    if lookup.hashed and not fits_broadcast(lookup.table):
        bytes_per_task = estimated_bytes(lookup.table) / get_shuffle_partitions(
            rows.sparkSession
        )
        table = (
            table.hint("shuffle_hash")
            if bytes_per_task <= _MOST_HASHED_BYTES_PER_TASK
            else table
        )
    if lookup.match_nulls:
        return join_null_safe(rows, table, keys, lookup.how).drop(_SALT)
    return rows.join(table, keys, lookup.how).drop(_SALT)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
