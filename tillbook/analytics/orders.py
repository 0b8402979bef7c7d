"""Order analytics: summaries, audit sampling, shipping performance and backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    least,
    lit,
    row_number,
    when,
    xxhash64,
    year,
)

from tillbook.functions.money import Limbs, exact_total, total, total_cents
from tillbook.operators.cleaning import STANDARD_SHIPPING_DAYS
from tillbook.operators.joins import join_null_safe
from tillbook.operators.rows import explode_records, filter_without_pushdown
from tillbook.operators.running import fill_gaps
from tillbook.sources.scratch import materialize


def order_summary(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order, taking the minimum customer id and order date on conflict."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("last_ship_date"),
        F.count("*").alias("line_count"),
        count_distinct("product_id").alias("product_count"),
        count_if("is_loss_making").alias("loss_lines"),
        total("quantity").alias("units"),
        exact_total("sales").alias("revenue"),
        exact_total("discounted_sales").alias("discounted_revenue"),
        exact_total("profit").alias("profit"),
        (total_cents("profit") < 0).alias("is_loss_order"),
    )


def audit_sample(orders: DataFrame, per_stratum: int = 100, seed: int = 0) -> DataFrame:
    """Draw a random sample of ``order_summary`` rows, stratified by year and ``is_loss_order``.

    Rows are ranked by a hash of the seed and order id, so the sample does not depend on input order
    or partitioning. ``weight`` is the number of orders that each sampled order represents.
    """
    strata = ("order_year", "is_loss_order")
    orders = orders.withColumn("order_year", year("order_date").cast("bigint"))
    orders = materialize(
        orders.select("order_id", *strata, "line_count", "revenue", "profit")
    )
    window = Window.partitionBy(*strata).orderBy(
        xxhash64(lit(seed), "order_id"), "order_id"
    )
    ranked = orders.withColumn("place", row_number().over(window))
    sampled = ranked.filter(col("place") <= per_stratum)
    stratum_sizes = orders.groupBy(*strata).agg(F.count("*").alias("stratum_orders"))
    weight = col("stratum_orders") / least("stratum_orders", lit(per_stratum))
    return join_null_safe(sampled.drop("place"), stratum_sizes, strata).withColumn(
        "weight", weight
    )


def shipping_performance(lines: DataFrame) -> DataFrame:
    """Summarize days to ship per year, region and ship mode.

    Percentiles are exact and computed from a histogram of days to ship.
    """
    keys = ("order_year", "region", "ship_mode")
    days, count = col("days"), col("count")
    valid_count = when(days.isNotNull(), count)
    group_window = Window.partitionBy(*keys)
    histogram = (
        lines.groupBy(*keys, expr("if(days_to_ship >= 0, days_to_ship, NULL) AS days"))
        .count()
        .withColumn("as_fast", F.sum(valid_count).over(group_window.orderBy(days)))
        .withColumn("all_timed", F.sum(valid_count).over(group_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("as_fast") * 100 >= col("all_timed") * percent, days))

    return histogram.groupBy(*keys).agg(
        total(valid_count).alias("timed_lines"),
        total(when(days.isNull(), count)).alias("invalid_lines"),
        (F.sum(days * count) / F.sum(valid_count)).alias("avg_days"),
        percentile(50).alias("p50_days"),
        percentile(95).alias("p95_days"),
        F.max(days).alias("max_days"),
        (total(when(days > STANDARD_SHIPPING_DAYS, count)) / F.sum(valid_count)).alias(
            "slow_share"
        ),
    )


def open_order_backlog(lines: DataFrame) -> DataFrame:
    """Compute the backlog of unshipped lines, orders and sales per region and day.

    Each line produces an open and a close event instead of one row for every day it is open.
    The backlog is the running sum of the daily deltas.
    """
    measures = ("lines", "high", "low", "orders")
    daily_deltas = (
        _build_backlog_events(lines)
        .groupBy("region", "day")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.max("ships").alias("ships"),
        )
    )
    running_window = Window.partitionBy("region").orderBy("day")

    # A day's orders become the oldest open orders once all earlier orders have shipped.
    prior_ship_date = F.max("ships").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_date = when(col("ships") > col("leads_from"), col("day"))
    delta_event = {
        "day": col("day"),
        **{name: col(name) for name in measures},
        "oldest": None,
    }
    oldest_date_event = {
        "day": col("leads_from"),
        **dict.fromkeys(measures, 0),
        "oldest": oldest_date,
    }
    backlog = (
        daily_deltas.withColumn("leads_from", greatest("day", prior_ship_date))
        .select("region", explode_records([delta_event, oldest_date_event]))
        .groupBy("region", "day")
        .agg(
            *(F.sum(F.sum(name)).over(running_window).alias(name) for name in measures),
            F.max(F.max("oldest")).over(running_window).alias("oldest"),
        )
    )
    return (
        fill_gaps(backlog, ["region"], "day")
        .filter("lines > 0")
        .select(
            "region",
            col("day").alias("report_date"),
            col("lines").alias("open_lines"),
            col("orders").alias("open_orders"),
            Limbs(col("high"), col("low")).amount().alias("open_sales"),
            datediff("day", "oldest").cast("bigint").alias("oldest_days"),
        )
    )


def _build_backlog_events(lines: DataFrame) -> DataFrame:
    """Build backlog deltas by region and ``day``, with the ship date of new lines in ``ships``.

    Lines of one order may have overlapping date intervals. To avoid double counting, each interval
    counts the order as open only on days not covered by the order's earlier intervals.
    """
    date_cols = ("order_date", "ship_date")
    order_window = Window.partitionBy("region", "order_id").orderBy(*date_cols)
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = (
        filter_without_pushdown(lines, "ship_date > order_date")
        .groupBy("region", "order_id", *date_cols)
        .agg(
            F.count("*").alias("lines"),
            Limbs.of("sales").summed().packed().alias("sales"),
        )
        .withColumn("covered_until", F.max("ship_date").over(preceding_window))
    )
    return intervals.selectExpr(
        "region",
        """stack(4,
            order_date,                          lines,  sales.high,  sales.low,  0, ship_date,
            ship_date,                           -lines, -sales.high, -sales.low, 0, NULL,
            greatest(order_date, covered_until), 0L,     0D,          0D,         1, NULL,
            greatest(ship_date, covered_until),  0L,     0D,          0D,        -1, NULL
        ) AS (day, lines, high, low, orders, ships)""",
    )
