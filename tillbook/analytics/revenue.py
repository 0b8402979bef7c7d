"""Revenue and profit breakdowns and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    rank,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.functions.money import (
    to_cents,
    exact_total,
    from_cents,
    percent,
    sum_of_cents,
    total_cents,
)
from tillbook.functions.periods import month_label, month_number, utc_date
from tillbook.operators.changes import change_version, get_latest_changes
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import (
    explode_records,
    drop_null_order_dates,
    filter_without_pushdown,
)
from tillbook.operators.running import fill_gaps
from tillbook.sources.scratch import materialize

# Cube dimensions and the bit each sets in the rolled_up grouping ID when it is aggregated over.
CUBE_BITS = {"order_year": 8, "region": 4, "category": 2, "segment": 1}

# Discount bands and their inclusive upper bounds.
DISCOUNT_BANDS = {"none": 0.0, "low": 0.2, "medium": 0.5, "high": 1.0}


def profitability_cube(lines: DataFrame) -> DataFrame:
    """Compute revenue, profit and exact distinct orders and customers for all 16 grouping sets.

    ``cube`` with two distinct counts would shuffle every line 48 times. Instead, amounts are rolled
    up from the finest grain and distinct IDs are counted separately.
    """
    base_cells = lines.groupBy(*CUBE_BITS).agg(
        total_cents("sales").alias("revenue"),
        total_cents("profit").alias("profit"),
        count_if("is_loss_making").alias("loss_lines"),
    )
    level = col("rolled_up")
    dimensions = {
        c: when(level.bitwiseAND(bit) == 0, col(c)) for c, bit in CUBE_BITS.items()
    }
    revenue = sum_of_cents("revenue")
    profit = sum_of_cents("profit")
    measures = {
        "revenue": revenue,
        "profit": profit,
        "margin_pct": percent(profit, revenue),
        "loss_lines": F.sum("loss_lines"),
    }
    subtotals = (
        base_cells.select(
            "*",
            posexplode(_get_subtotal_keys(_encode_cube_cell())).alias(
                "rolled_up", "subtotal"
            ),
        )
        .withColumns(dimensions)
        .groupBy("subtotal", "rolled_up", *CUBE_BITS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    counts = (
        zeroifnull(name).alias(name) for name in ("total_orders", "unique_customers")
    )
    with_counts = subtotals.join(
        _count_distinct_ids_per_subtotal(lines), "subtotal", "left"
    )
    return with_counts.select(level.cast("bigint"), *CUBE_BITS, *counts, *measures)


def _count_distinct_ids_per_subtotal(lines: DataFrame) -> DataFrame:
    """Count distinct orders and customers per ``subtotal``.

    Each ID is shuffled once with its set of cells, which is bounded by the cube size. Its subtotal
    keys are deduplicated within that row, so no aggregation holds an entry per ID and grouping set.
    """
    id_records = (
        {"is_order": c == "order_id", "id": col(c)} for c in ("order_id", "customer_id")
    )
    subtotal_keys = array_distinct(flatten(transform("cells", _get_subtotal_keys)))
    return (
        lines.withColumn("cell", _encode_cube_cell())
        .select("cell", explode_records(id_records))
        .filter("id IS NOT NULL")
        .groupBy("id", "is_order")
        .agg(collect_set("cell").alias("cells"))
        .select("is_order", explode(subtotal_keys).alias("subtotal"))
        .groupBy("subtotal")
        .agg(
            count_if("is_order").alias("total_orders"),
            count_if(~col("is_order")).alias("unique_customers"),
        )
    )


def _encode_cube_cell() -> Column:
    """Encode the cube dimensions as length-prefixed strings so concatenated keys cannot collide."""
    encoded = (
        f"coalesce(length(string({c})) || ':' || {c}, '-') AS {c}" for c in CUBE_BITS
    )
    return struct(*map(expr, encoded))


def _get_subtotal_keys(cell: Column) -> Column:
    """Return the subtotal keys for a cell from ``_encode_cube_cell``, in ``rolled_up`` order."""
    keys = (
        concat(*(lit("*") if level & bit else cell[c] for c, bit in CUBE_BITS.items()))
        for level in range(sum(CUBE_BITS.values()) + 1)
    )
    return array(*keys)


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute ``revenue`` per region, category and ``month`` (a ``month_number``)."""
    return (
        drop_null_order_dates(lines)
        .groupBy("region", "category", month_number("order_date").alias("month"))
        .agg(exact_total("sales").alias("revenue"))
    )


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per region and category."""
    month, revenue = col("month"), col("revenue")
    series_window = Window.partitionBy("region", "category").orderBy(month)
    ytd_window = Window.partitionBy("region", "category", floor(month / 12)).orderBy(
        month
    )
    prior_month, prior_year = (
        F.max(revenue).over(series_window.rangeBetween(-n, -n)) for n in (1, 12)
    )
    return monthly_revenue(lines).select(
        "region",
        "category",
        month_label(month).alias("order_year_month"),
        "revenue",
        prior_month.alias("prior_month_revenue"),
        prior_year.alias("prior_year_revenue"),
        percent(revenue - prior_month, prior_month).alias("mom_pct"),
        percent(revenue - prior_year, prior_year).alias("yoy_pct"),
        sum_of_cents(to_cents(revenue), ytd_window).alias("ytd_revenue"),
    )


def daily_revenue_trend(lines: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue and 7- and 28-day moving averages by region and category."""
    keys = ("region", "category")
    daily_totals = (
        drop_null_order_dates(lines)
        .groupBy(*keys, col("order_date").alias("report_date"))
        .agg(total_cents("sales").alias("cents"))
    )
    daily_cents = when(col("is_gap"), 0).otherwise(col("cents"))
    series_window = Window.partitionBy(*keys).orderBy("report_date")
    moving_averages = (
        from_cents(avg(daily_cents).over(series_window.rowsBetween(1 - n, 0))).alias(
            f"avg_{n}d"
        )
        for n in (7, 28)
    )
    return fill_gaps(daily_totals, keys, "report_date").select(
        *keys, "report_date", from_cents(daily_cents).alias("revenue"), *moving_averages
    )


def discount_band_profit(lines: DataFrame) -> DataFrame:
    """Compute revenue, discount amount and profit per sub-category and discount band."""
    discount = col("discount")
    band = when(discount < 0, "invalid")
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(discount <= upper_bound, name)
    revenue = exact_total("sales")
    profit = exact_total("profit")
    return lines.groupBy(
        "category", "sub_category", band.otherwise("invalid").alias("band")
    ).agg(
        count("*").alias("line_count"),
        count_if("is_loss_making").alias("loss_lines"),
        revenue.alias("revenue"),
        sum_of_cents(to_cents("sales") - to_cents("discounted_sales")).alias(
            "discount_amount"
        ),
        profit.alias("profit"),
        percent(profit, revenue).alias("margin_pct"),
    )


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Attribute yearly revenue change per sub-category to volume, price, new and lost products."""
    valid_lines = drop_null_order_dates(
        lines.filter("product_id IS NOT NULL AND sales IS NOT NULL AND quantity > 0")
    )
    # Each line feeds two bridges: as the current period of its year and the prior one of the next.
    periods = ({"year": col("order_year") + n, "is_later": n == 0} for n in (0, 1))
    is_current = col("is_later")
    is_prior = ~col("is_later")
    product_totals = (
        valid_lines.select(
            "sub_category", "product_id", "sales", "quantity", explode_records(periods)
        )
        .groupBy("sub_category", col("year").alias("order_year"), "product_id")
        .agg(
            when(bool_or(is_prior), total_cents(when(is_prior, col("sales")))).alias(
                "r0"
            ),
            when(
                bool_or(is_current), total_cents(when(is_current, col("sales")))
            ).alias("r1"),
            F.sum(when(is_prior, col("quantity"))).alias("q0"),
            F.sum(when(is_current, col("quantity"))).alias("q1"),
        )
    )
    r0, r1, q0, q1 = map(col, ("r0", "r1", "q0", "q1"))
    measures = {
        "prior_revenue": r0,
        "revenue": r1,
        "volume_effect": (q1 - q0) * r0 / q0,
        "price_effect": r1 - q1 * r0 / q0,
        "new_effect": when(r0.isNull(), r1),
        "lost_effect": when(r1.isNull(), -r0),
    }
    bridges = product_totals.groupBy("sub_category", "order_year").agg(
        *(sum_of_cents(measure).alias(name) for name, measure in measures.items()),
        count(r0).alias("sold_earlier"),
        count(r1).alias("sold_later"),
    )
    year_window = Window.partitionBy("order_year")
    has_both_years = (
        least(
            F.sum("sold_earlier").over(year_window),
            F.sum("sold_later").over(year_window),
        )
        > 0
    )
    complete_bridges = bridges.withColumn("both_years", has_both_years).filter(
        "both_years"
    )
    return complete_bridges.select("sub_category", "order_year", *measures)


def state_profit_ranking(lines: DataFrame) -> DataFrame:
    """Rank states by profit within year and region, and find each state's least profitable city."""
    keys = ("order_year", "region", "state")
    measures = [
        exact_total("sales").alias("revenue"),
        exact_total("profit").alias("profit"),
    ]
    valid_lines = filter_without_pushdown(
        lines, "state IS NOT NULL AND order_date IS NOT NULL"
    )
    city_totals = valid_lines.groupBy(*keys, "city").agg(*measures)
    least_profitable_city = F.min(when(isnotnull("city"), struct("profit", "city")))[
        "city"
    ]
    state_totals = city_totals.groupBy(*keys).agg(
        exact_total("revenue").alias("revenue"),
        exact_total("profit").alias("profit"),
        least_profitable_city.alias("weakest_city"),
    )
    region_window = Window.partitionBy("order_year", "region")
    return state_totals.select(
        *keys,
        "revenue",
        "profit",
        rank()
        .over(region_window.orderBy(desc("profit")))
        .cast("bigint")
        .alias("profit_rank"),
        try_divide(
            to_cents("revenue"), F.sum(to_cents("revenue")).over(region_window)
        ).alias("revenue_share"),
        "weakest_city",
    )


def revenue_restatements(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute line count and revenue restatements per order month and UTC received date.

    To avoid daily snapshots, each version of a line is added on the day it arrives and reversed
    on the day it is superseded. The balance is the running sum of these deltas.
    """
    daily_changes = get_latest_changes(
        changes.withColumn("since", utc_date("received_at")), per=["since"]
    )
    history_window = Window.partitionBy("row_id").orderBy("since")
    versions = materialize(
        daily_changes.withColumn(
            "is_newest",
            change_version() == F.max(change_version()).over(history_window),
        )
        .filter("is_newest")
        .withColumn("until", lead("since").over(history_window))
        .select("row_id", "is_live", "order_year_month", "sales", "since", "until")
    )
    first_change_dates = versions.groupBy("row_id").agg(F.min("since").alias("until"))
    initial_versions = join_lookups(lines, Lookup(first_change_dates, ["row_id"]))
    line_history = versions.filter("is_live").unionByName(
        initial_versions.select("order_year_month", "sales", "until"),
        allowMissingColumns=True,
    )

    sign = col("sign")
    postings = (
        {"received_date": col("since"), "sign": 1},
        {"received_date": col("until"), "sign": -1},
    )
    daily_deltas = (
        line_history.select("order_year_month", "sales", explode_records(postings))
        .filter("sign = 1 OR received_date IS NOT NULL")
        .groupBy("order_year_month", "received_date")
        .agg(
            F.sum(sign).alias("line_delta"),
            total_cents(sign * col("sales")).alias("cents_delta"),
        )
    )
    # The opening balance has a null date, so it sorts first.
    running_window = Window.partitionBy("order_year_month").orderBy("received_date")
    return daily_deltas.select(
        "received_date",
        "order_year_month",
        F.sum("line_delta").over(running_window).alias("line_count"),
        sum_of_cents("cents_delta", running_window).alias("revenue"),
        "line_delta",
        from_cents("cents_delta").alias("revenue_delta"),
    ).filter("received_date IS NOT NULL AND (line_delta != 0 OR revenue_delta != 0)")
