"""Gold star schema: dimensions with surrogate keys and a narrow fact table at order line grain.

Lines are matched to each dimension on all of its natural keys using null-safe equality. Every line
therefore matches exactly one row, avoiding the join fan-out that is possible in ``fact_sales``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, monotonically_increasing_id

from tillbook.operators.dimensions import DIMENSION_KEYS, DIMENSIONS
from tillbook.operators.grouping import aggregate_in_steps, fingerprint
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import find_duplicate_values, union_all
from tillbook.session import run_concurrently
from tillbook.sources.scratch import short_lived
from tillbook.sources.warehouse import Warehouse

FACT_TABLE = "star.fact_order_lines"

SURROGATE_KEYS = {
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_geography": "geography_key",
}


class BrokenKeysError(RuntimeError):
    """Raised when a foreign key in the fact table does not match exactly one dimension row."""


def build_star(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Rebuild the star schema from silver ``lines``, validate its keys and return the fact table.

    Surrogate keys are unique but not consecutive, which avoids a global sort, and are valid for
    one build only. The fact table looks them up in the persisted dimensions, so task retries
    cannot cause a key mismatch.
    """
    jobs = (
        partial(_store_dimension, warehouse, name, lines) for name in SURROGATE_KEYS
    )
    hashed_df = lines.select("*", *map(_natural_key_hash, SURROGATE_KEYS))
    joined_df = join_lookups(hashed_df, *run_concurrently(warehouse.spark, jobs))
    fact_df = joined_df.select(
        "row_id",
        "order_id",
        "order_date",
        *SURROGATE_KEYS.values(),
        "quantity",
        "sales",
        "profit",
    )
    stored_df = warehouse.store(FACT_TABLE, fact_df)
    if broken_key_count := find_broken_keys(warehouse).count():
        raise BrokenKeysError(
            f"{broken_key_count} keys of {FACT_TABLE} lack a single dimension row"
        )
    return stored_df


def find_broken_keys(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's foreign keys that match zero or multiple dimension rows."""
    fact_df = warehouse.read(FACT_TABLE)
    all_keys_df = union_all(
        df.select(
            lit(name).alias("dimension"),
            col(key).alias("key"),
            lit(is_fact).alias("used"),
        )
        for name, key in SURROGATE_KEYS.items()
        for df, is_fact in ((fact_df, True), (warehouse.read(f"star.{name}"), False))
    )
    key_counts_df = all_keys_df.groupBy("dimension", "key").agg(
        count_if("used").alias("fact_rows"),
        count_if(~col("used")).alias("dimension_rows"),
    )
    return key_counts_df.filter("fact_rows > 0 AND dimension_rows != 1")


def _natural_key_hash(name: str) -> Column:
    return fingerprint(DIMENSION_KEYS[name]).alias(name)


def _store_dimension(warehouse: Warehouse, name: str, lines: DataFrame) -> Lookup:
    """Write a dimension with surrogate keys and return the lookup that resolves them.

    If the natural key hashes have no collisions, the hash is the join key, so the string columns
    need not be carried through the join. Otherwise the lookup falls back to the natural keys.
    """
    surrogate_key = SURROGATE_KEYS[name]
    natural_keys = DIMENSION_KEYS[name]
    with short_lived():
        dimension_df = DIMENSIONS[name](lines, aggregate_in_steps)
        keyed_df = dimension_df.select(
            monotonically_increasing_id().alias(surrogate_key), "*"
        )
        stored_df = warehouse.store(f"star.{name}", keyed_df)
    hashed_df = stored_df.select(surrogate_key, _natural_key_hash(name))
    if find_duplicate_values(hashed_df, name).count() == 0:
        return Lookup(hashed_df, [name], hashed=True)
    return Lookup(
        stored_df.select(surrogate_key, *natural_keys), natural_keys, match_nulls=True
    )
