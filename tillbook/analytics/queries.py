"""Report entry points that read from a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    baskets,
    customers,
    network,
    orders,
    products,
    revenue,
    sketches,
)
from tillbook.operators.dimensions import product_master
from tillbook.sources.extracts import changes, read_cleaned_lines
from tillbook.sources.warehouse import Warehouse


def profitability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, profit, orders and customers over a four-dimensional cube."""
    return revenue.profitability_cube(read_cleaned_lines(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, growth and year-to-date totals per region and category."""
    return revenue.monthly_growth(read_cleaned_lines(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue and moving averages per region and category."""
    return revenue.daily_revenue_trend(read_cleaned_lines(spark, data_dir))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit impact of each discount band per sub-category."""
    return revenue.discount_band_profit(read_cleaned_lines(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year revenue change into price, volume, new and lost product effects."""
    return revenue.revenue_bridge(read_cleaned_lines(spark, data_dir))


def state_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by profit within each region and year."""
    return revenue.state_profit_ranking(read_cleaned_lines(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily restatements of monthly revenue from the change feed."""
    return revenue.revenue_restatements(
        read_cleaned_lines(spark, data_dir), changes(spark, data_dir)
    )


def product_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten products by profit per year, region and category."""
    return products.product_leaders(read_cleaned_lines(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    return products.product_abc(read_cleaned_lines(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product ids with near-duplicate names."""
    return products.similar_product_names(
        product_master(read_cleaned_lines(spark, data_dir))
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of products ordered together."""
    return baskets.product_affinity(read_cleaned_lines(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    return baskets.frequent_baskets(read_cleaned_lines(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    return network.product_rank(read_cleaned_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.customer_rfm(read_cleaned_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for cohorts defined by first order month."""
    return customers.cohort_retention(read_cleaned_lines(spark, data_dir))


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed customers by month."""
    return customers.customer_lifecycle(read_cleaned_lines(spark, data_dir))


def active_customers_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers active in the last 30 and 365 days, per region and day."""
    return customers.active_customers_rolling(read_cleaned_lines(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between each customer's orders and flag overdue customers."""
    return customers.repurchase_intervals(read_cleaned_lines(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and segment."""
    return customers.customer_history(read_cleaned_lines(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that resolve to the same buyer."""
    return customers.customer_identity_groups(read_cleaned_lines(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, revenue and profit per order."""
    return orders.order_summary(read_cleaned_lines(spark, data_dir))


def audit_order_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of orders, stratified by year and ``is_loss_order``."""
    return orders.audit_sample(order_summary(spark, data_dir), seed=seed)


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and 95th percentile days to ship, and the share of slow lines."""
    return orders.shipping_performance(read_cleaned_lines(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of unshipped orders per region and day."""
    return orders.open_order_backlog(read_cleaned_lines(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct customers and orders from stored sketches."""
    monthly_sketches = sketches.build_monthly_sketches(
        read_cleaned_lines(spark, data_dir)
    )
    stored_sketches = Warehouse.temporary(spark).store(
        "gold.monthly_sketches", monthly_sketches
    )
    return sketches.roll_up_distinct_counts(stored_sketches)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line margin quantiles per year and sub-category."""
    return sketches.margin_quantiles(read_cleaned_lines(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that appear on at least 1% of a region's lines."""
    return sketches.heavy_products(read_cleaned_lines(spark, data_dir))
