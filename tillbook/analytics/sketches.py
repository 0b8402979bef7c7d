"""Estimates from mergeable sketches: one pass, bounded memory, and only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    substring,
    when,
    xxhash64,
)

from tillbook.operators.rows import drop_null_order_dates

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of customers and orders per region and month."""
    return (
        drop_null_order_dates(lines)
        .groupBy("region", "order_year_month")
        .agg(
            count("*").alias("line_count"),
            _distinct_sketch("customer_id").alias("customers"),
            _distinct_sketch("order_id").alias("orders"),
        )
    )


def roll_up_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per region for each month, year and ``all``.

    ``sketches`` is the output of ``build_monthly_sketches``.
    """
    periods = array("order_year_month", substring("order_year_month", 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def margin_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate line margin percentiles per year and sub-category, within ``rank_error`` in rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    margins = percentile_approx(
        "profit_margin_pct", probabilities, math.ceil(1 / rank_error)
    )
    return (
        lines.filter("profit_margin_pct IS NOT NULL")
        .groupBy("order_year", "sub_category")
        .agg(count("*").alias("line_count"), margins.alias("margins"))
        .select("*", posexplode("margins").alias("place", "margin_pct"))
        .withColumn("percentile", lit(list(percentiles))[col("place")].cast("bigint"))
        .select("order_year", "sub_category", "percentile", "line_count", "margin_pct")
    )


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the heavy-hitter products in each region.

    Returns every product with at least ``share`` of its region's lines, and none with less than
    half that share. A frequent-items sketch with m counters has an error below 3.5/m of the line
    count. With 20/``share`` counters that is under a quarter of ``share``, so a threshold of three
    quarters of ``share`` satisfies both guarantees.
    """
    top_k_expr = (
        f"approx_top_k(product_id, {math.ceil(2 / share)}, {math.ceil(20 / share)})"
    )
    return (
        lines.filter("product_id IS NOT NULL")
        .groupBy("region")
        .agg(count("*").alias("region_lines"), expr(top_k_expr).alias("heaviest"))
        .select("*", inline("heaviest").alias("product_id", "approx_lines"))
        .filter(col("approx_lines") >= col("region_lines") * (0.75 * share))
        .select("region", "product_id", "region_lines", "approx_lines")
    )


def _distinct_sketch(id_column: str) -> Column:
    """Build an HLL sketch of non-null IDs, hashed first because the sketch skips empty strings."""
    hashed_id = when(isnotnull(id_column), xxhash64(id_column))
    return hll_sketch_agg(hashed_id, HLL_REGISTER_BITS)
