"""Customer analytics: RFM scores, retention, lifecycle, history and identity resolution.

Per-customer window partitions hold at most one row per day or month, so the high-volume guest
account causes no more skew than a customer who orders daily.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    first,
    lag,
    lead,
    least,
    map_from_entries,
    median,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillbook.functions import text
from tillbook.functions.money import exact_total, from_cents, sum_of_cents, total_cents
from tillbook.functions.periods import month_label, month_number
from tillbook.operators.components import connected_components
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import explode_records, drop_null_order_dates
from tillbook.operators.running import cumulative_counts, fill_gaps
from tillbook.sources.scratch import materialize

SCORE_LEVELS = 5
ACTIVITY_WINDOWS_DAYS = (30, 365)


def filter_dated_customer_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null customer id and order date."""
    return drop_null_order_dates(lines.filter("customer_id IS NOT NULL"))


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute days since the last order, order count and total sales per customer."""
    customers = (
        filter_dated_customer_lines(lines)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("order_date"),
            count_distinct("order_id").alias("frequency"),
            exact_total("sales").alias("monetary"),
        )
    )
    recency = datediff("last_day", "order_date").cast("bigint")
    return _with_global_max(customers, "order_date", "last_day").select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value; ties score equally.

    A score is 1 plus the number of whole fifths of all customers that rank strictly lower. This
    equals the number of quintile boundaries exceeded, so only twelve exact boundaries are needed.
    """
    customers = compute_rfm_metrics(lines)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = customers.select(
        explode_records(
            {"score": score, "merit": metric.cast("double")}
            for score, metric in metrics.items()
        )
    )
    conditions = (
        f"running_rows * {SCORE_LEVELS} >= total_rows * {n}"
        for n in range(1, SCORE_LEVELS)
    )
    quintiles = array(*(F.min(when(expr(cond), col("merit"))) for cond in conditions))
    counts = cumulative_counts(unpivoted, ["score"], "merit")
    cutoffs = dict(counts.groupBy("score").agg(quintiles).collect())
    return customers.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(score, ())),
                expr("1L"),
            )
            for score, metric in metrics.items()
        }
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    activity = (
        filter_dated_customer_lines(lines)
        .groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(total_cents("sales").alias("cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("customers"),
            total_cents(from_cents("cents")).alias("cents"),
        )
    )
    activity = _with_global_max(activity, "month", "last_month")
    customers, revenue_cents = (
        expr(f"if(is_gap, 0, {name})") for name in ("customers", "cents")
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = first("customers").over(cohort_window)
    return fill_gaps(activity, ["cohort"], "month", through="last_month").select(
        month_label(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).cast("bigint").alias("months_since"),
        cohort_size.alias("cohort_size"),
        customers.alias("active_customers"),
        (customers / cohort_size).alias("retention"),
        from_cents(revenue_cents).alias("revenue"),
        sum_of_cents(revenue_cents, cohort_window).alias("cumulative_revenue"),
    )


def customer_lifecycle(lines: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed customers for every calendar month."""
    month = col("month")
    lines = filter_dated_customer_lines(lines)
    activity = lines.select("customer_id", month_number("order_date").alias("month"))
    gap = month - lag(month).over(Window.partitionBy("customer_id").orderBy(month))
    counts = expr("""struct(
            count(*) AS active,
            count_if(away IS NULL) AS new,
            count_if(away = 1) AS retained,
            count_if(away > 1) AS returned
        )""")
    monthly = (
        activity.distinct()
        .withColumn("away", gap)
        .groupBy(month)
        .agg(counts.alias("counts"))
    )
    calendar = monthly.agg(
        map_from_entries(collect_list(struct(month, "counts"))).alias("by_month"),
        sequence(F.min(month), F.max(month)).alias("months"),
    ).select("by_month", explode("months").alias("month"))

    def get_count(status: str, target_month: Column = month) -> Column:
        return zeroifnull(try_element_at("by_month", target_month)[status])

    statuses = ("active", "new", "retained", "returned")
    return calendar.select(
        month_label(month).alias("order_year_month"),
        *(get_count(status).alias(f"{status}_customers") for status in statuses),
        (get_count("active", month - 1) - get_count("retained")).alias(
            "lapsed_customers"
        ),
    )


def active_customers_rolling(lines: DataFrame) -> DataFrame:
    """Compute exact rolling 30-day and 365-day distinct customer counts per region and day.

    Each order day emits a +1 event, then a -1 event when the window expires or the customer orders
    again, whichever comes first. The running sum of these events is the distinct count.
    """
    count_cols = {days: f"active_{days}d" for days in ACTIVITY_WINDOWS_DAYS}
    customer_window = Window.partitionBy("region", "customer_id").orderBy("order_date")
    activity = (
        filter_dated_customer_lines(lines)
        .select("region", "customer_id", "order_date")
        .distinct()
    )
    start_event = {
        "report_date": col("order_date"),
        **dict.fromkeys(count_cols.values(), 1),
    }
    end_events = (
        {
            "report_date": least(date_add("order_date", days), "next_order"),
            **{
                name: -int(window_days == days)
                for window_days, name in count_cols.items()
            },
        }
        for days in count_cols
    )
    running_window = Window.partitionBy("region").orderBy("report_date")
    counts = (
        activity.withColumn("next_order", lead("order_date").over(customer_window))
        .select("region", "order_date", explode_records([start_event, *end_events]))
        .groupBy("region", "report_date")
        .agg(
            F.max("order_date").alias("order_date"),
            *(
                F.sum(F.sum(name)).over(running_window).alias(name)
                for name in count_cols.values()
            ),
        )
    )
    counts = _with_global_max(counts, "order_date", "last_day").filter(
        "report_date <= last_day"
    )
    daily_counts = fill_gaps(counts, ["region"], "report_date", through="last_day")
    return daily_counts.select("region", "report_date", *count_cols.values())


def repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize the gaps between each customer's order dates.

    A customer is overdue when more than twice their median gap has passed since their last order.
    """
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    customers = (
        filter_dated_customer_lines(lines)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff("order_date", previous_date).cast("bigint"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            avg("gap").alias("avg_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("order_date").alias("last_order"),
        )
    )
    return (
        _with_global_max(customers, "last_order", "last_day")
        .withColumn(
            "days_since_last", datediff("last_day", "last_order").cast("bigint")
        )
        .withColumn(
            "is_overdue", expr("(days_since_last > 2 * median_gap_days) IS TRUE")
        )
        .drop("last_order", "last_day")
    )


def customer_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and segment, without gaps or overlaps.

    Each day's state comes from the line with the highest ``row_id``. ``valid_to`` is exclusive.
    """
    last_line = F.max(
        struct("row_id", struct("customer_name", "segment").alias("state"))
    )
    daily_states = (
        filter_dated_customer_lines(lines)
        .groupBy("customer_id", col("order_date").alias("valid_from"))
        .agg(last_line["state"].alias("state"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    has_changed = ~col("state").eqNullSafe(lag("state").over(customer_window))
    valid_to = lead("valid_from").over(customer_window)
    return (
        daily_states.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            "customer_id",
            row_number().over(customer_window).cast("bigint").alias("version_no"),
            "state.*",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def customer_identity_groups(lines: DataFrame) -> DataFrame:
    """Transitively group customer ids that match after trimming or share a name and postal code.

    Ids that share a match key are linked to the minimum id for that key rather than pairwise.
    """
    has_name_and_postal_code = "customer_name != '' AND postal_code != ''"
    match_keys = array(
        expr(f"array({text.strip('customer_id')})"),
        expr(
            f"if({has_name_and_postal_code}, array(customer_name, postal_code), NULL)"
        ),
    )
    exploded_keys = lines.select(
        "customer_id", explode(match_keys).alias("trait")
    ).dropna()
    customer_keys = materialize(exploded_keys.distinct())
    shared_keys = (
        customer_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("first"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = join_lookups(customer_keys, Lookup(shared_keys, ["trait"], "inner")).select(
        "customer_id", "first"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    customer_groups = (
        customer_keys.filter("size(trait) = 1")
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return join_lookups(customer_groups, Lookup(group_sizes, ["group_id"])).selectExpr(
        "customer_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def _with_global_max(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the global maximum of ``input_col``, materializing ``df`` to avoid a second source scan."""
    df = materialize(df)
    return df.withColumn(output_col, df.agg(F.max(input_col)).scalar())
