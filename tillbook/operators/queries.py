"""Model queries over a data folder. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, dimensions, facts
from tillbook.operators.sizes import repartition_small_scan
from tillbook.sources import extracts


def orders_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver order lines used to build the gold models."""
    return extracts.read_cleaned_lines_repartitioned(spark, data_dir)


def orders_cleaned_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the manually maintained branch order lines using the ``frame`` profile."""
    return cleaning.clean_orders(
        repartition_small_scan(extracts.read_branch_lines(spark, data_dir)), "frame"
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric and date columns of branch order lines, listing those that fail to parse."""
    return cleaning.cast_columns(extracts.read_branch_lines(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime orders, sales, profit and order dates per customer."""
    return dimensions.dim_customers(extracts.read_cleaned_lines(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, profit, losses and average price, discount and margin per product."""
    return dimensions.dim_products(extracts.read_cleaned_lines(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, sales, profit and margin per location."""
    return dimensions.dim_geography(extracts.read_cleaned_lines(spark, data_dir))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical name and classification per product ID."""
    return dimensions.product_master(extracts.read_cleaned_lines(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the silver order lines to the customer and product dimensions."""
    return facts.fact_sales(
        orders_cleaned(spark, data_dir), *_lookup_dimensions(spark, data_dir)
    )


def fact_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly profitability by region, product class, segment and shipping speed."""
    sales_df = facts.with_fanout_count(
        orders_cleaned(spark, data_dir), *_lookup_dimensions(spark, data_dir)
    )
    return facts.fact_profitability(sales_df)


def running_revenue_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per region at each month end."""
    lines_df = extracts.read_cleaned_lines(spark, data_dir)
    return facts.month_end_revenue(
        facts.with_fanout_count(lines_df, *_lookup_dimensions(spark, data_dir))
    )


def line_margin_vs_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's margin with its product's average margin."""
    lines_df = extracts.read_cleaned_lines(spark, data_dir)
    return facts.line_margin_vs_product(lines_df, dimensions.dim_products(lines_df))


def _lookup_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return dim_customers(spark, data_dir), dim_products(spark, data_dir)
