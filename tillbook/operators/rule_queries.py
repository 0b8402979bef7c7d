"""Queries that isolate individual model rules over a data folder. Each takes ``(spark, data_dir)``.

Cleaning queries return a rule's output alongside its inputs, for verifying a value or a rule change.
The ``raw_`` prefix marks values as loaded. Aggregate queries return results per group. All queries
select from the models themselves, and Spark prunes unused columns.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, dimensions, facts, queries
from tillbook.operators.cleaning import (
    DATE_COLUMNS,
    LABEL_COLUMNS,
    DECIMAL_PLACES,
    UPPER_CASE_COLUMNS,
)
from tillbook.operators.dimensions import CUSTOMER_KEYS, GEOGRAPHY_KEYS, PRODUCT_KEYS
from tillbook.operators.facts import PROFITABILITY_KEYS
from tillbook.operators.joins import join_lookups
from tillbook.sources import extracts


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze order lines with a missing order ID."""
    return cleaning.drop_null_keys(extracts.read_raw_lines(spark, data_dir))


def parse_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order and ship dates as month/day/year."""
    return _clean_raw_lines(spark, data_dir, *DATE_COLUMNS, raw=DATE_COLUMNS)


def parse_dates_flexible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order and ship dates of branch order lines in any supported format."""
    return _clean_branch_lines(spark, data_dir, *DATE_COLUMNS)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from ten text columns."""
    text_columns = tuple(cleaning.PROFILES["sql"].tidy)
    return _clean_raw_lines(spark, data_dir, *text_columns, raw=text_columns)


def initcap_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize names and labels, treating whitespace and punctuation as word boundaries."""
    return _clean_raw_lines(spark, data_dir, *LABEL_COLUMNS, raw=LABEL_COLUMNS)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case names and labels in branch order lines; any uncased character ends a word."""
    return _clean_branch_lines(spark, data_dir, *LABEL_COLUMNS, "product_name")


def upper_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert region and country to uppercase."""
    return _clean_raw_lines(
        spark, data_dir, *UPPER_CASE_COLUMNS, raw=UPPER_CASE_COLUMNS
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round sales and profit to two decimal places and discount to four."""
    return _clean_raw_lines(spark, data_dir, *DECIMAL_PLACES, raw=DECIMAL_PLACES)


def days_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days from order to shipment."""
    return _clean_raw_lines(spark, data_dir, *DATE_COLUMNS, "days_to_ship")


def shipping_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket days to ship into shipping speed categories."""
    return _clean_raw_lines(spark, data_dir, "days_to_ship", "shipping_speed")


def profit_margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit as a percentage of sales."""
    return _clean_raw_lines(
        spark, data_dir, "profit_margin_pct", raw=["sales", "profit"]
    )


def discounted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales after the discount."""
    return _clean_raw_lines(
        spark, data_dir, "discounted_sales", raw=["sales", "discount"]
    )


def is_loss_making(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order lines with negative profit, including losses under one cent."""
    return _clean_raw_lines(spark, data_dir, "is_loss_making", raw=["profit"])


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from the order date."""
    return _clean_raw_lines(spark, data_dir, "order_date", "order_year", "order_month")


def year_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the order month as a label that sorts chronologically."""
    return _clean_raw_lines(spark, data_dir, "order_date", "order_year_month")


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load timestamp, which is the same for all order lines in a run."""
    return _clean_raw_lines(spark, data_dir, "loaded_at")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer dimension columns used by the sales fact, renamed to match its schema."""
    return facts.build_customer_lookup(queries.dim_customers(spark, data_dir)).table


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the order count of every matching customer dimension row."""
    lines_df = extracts.read_cleaned_lines(spark, data_dir)
    joined_df = join_lookups(
        lines_df, facts.build_customer_lookup(dimensions.dim_customers(lines_df))
    )
    return joined_df.select(
        "row_id", "order_id", "customer_id", "customer_total_orders"
    )


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the average margin of every matching product dimension row."""
    joined_df = queries.line_margin_vs_product(spark, data_dir)
    return joined_df.select("row_id", "order_id", "product_id", "product_avg_margin")


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct order and customer counts per location."""
    geography_df = queries.dim_geography(spark, data_dir)
    return geography_df.select(*GEOGRAPHY_KEYS, "total_orders", "unique_customers")


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact sums of units, revenue, profit and discount rates per profitability group."""
    sum_columns = (
        "total_units_sold",
        "total_revenue",
        "total_profit",
        "total_discount_given",
    )
    return queries.fact_profitability(spark, data_dir).select(
        *PROFITABILITY_KEYS, *sum_columns
    )


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact mean margin (2 decimals) and days to ship (1 decimal) per profitability group."""
    avg_columns = ("avg_profit_margin", "avg_days_to_ship")
    return queries.fact_profitability(spark, data_dir).select(
        *PROFITABILITY_KEYS, *avg_columns
    )


def agg_conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loss-making order lines per product."""
    return queries.dim_products(spark, data_dir).select(
        *PRODUCT_KEYS, "times_sold_at_loss"
    )


def agg_first_last_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order date per customer."""
    customers_df = queries.dim_customers(spark, data_dir)
    return customers_df.select(*CUSTOMER_KEYS, "first_order_date", "last_order_date")


def agg_lifespan_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each customer's first and last order."""
    return queries.dim_customers(spark, data_dir).select(
        *CUSTOMER_KEYS, "customer_lifespan_days"
    )


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profitability group's revenue and the running total for its region."""
    profitability_df = queries.fact_profitability(spark, data_dir)
    return profitability_df.select(
        *PROFITABILITY_KEYS, "total_revenue", "running_revenue_by_region"
    )


def _clean_raw_lines(
    spark: SparkSession, data_dir: str, *columns: str, raw: Iterable[str] = ()
) -> DataFrame:
    return _clean_with_raw_columns(
        extracts.read_raw_lines(spark, data_dir), "sql", columns, raw
    )


def _clean_branch_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _clean_with_raw_columns(
        extracts.read_branch_lines(spark, data_dir), "frame", columns, raw=columns
    )


def _clean_with_raw_columns(
    bronze: DataFrame, profile: str, columns: Iterable[str], raw: Iterable[str]
) -> DataFrame:
    raw_columns = {f"raw_{name}": bronze[name] for name in raw}
    lines_df = cleaning.drop_null_keys(bronze.withColumns(raw_columns))
    cleaned_df = cleaning.clean_lines(lines_df, profile, keep=list(raw_columns))
    return cleaned_df.select("row_id", "order_id", *raw_columns, *columns)
