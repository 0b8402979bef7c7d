"""Build the gold tables and run data tests on them."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillbook.functions.money import exact_sum
from tillbook.operators import facts
from tillbook.operators.cleaning import clean_orders, cleaning_view_sql
from tillbook.operators.dimensions import DIMENSIONS
from tillbook.operators.grouping import aggregate_in_steps
from tillbook.operators.rows import union_all
from tillbook.operators.sizes import repartition_small_scan
from tillbook.plans.bronze import publish_staging_view, list_staged_tables
from tillbook.quality.data_tests import quality_report
from tillbook.schemas import BRONZE
from tillbook.session import run_concurrently
from tillbook.sources.scratch import short_lived, spool
from tillbook.sources.warehouse import (
    BRONZE_TABLE,
    SILVER_VIEW,
    STAGING_VIEW,
    Warehouse,
)

TEST_REPORT_TABLE = "audit.test_results"

# Gold tables in build order, mapped to their profit column.
PROFIT_COLUMNS = {
    "dim_customers": "lifetime_profit",
    "dim_products": "total_profit_generated",
    "dim_geography": "total_profit",
    "fact_sales": "profit",
    "fact_profitability": "total_profit",
}


def publish_views(warehouse: Warehouse, bronze_path: str | None = None) -> DataFrame:
    """Publish staging and silver as views over bronze and return the silver view.

    The views read the Parquet data at ``bronze_path`` if given, otherwise the warehouse's bronze
    table. No quality gate is applied.
    """
    if bronze_path:
        warehouse.attach(BRONZE_TABLE, bronze_path, BRONZE)
    publish_staging_view(warehouse, attached=bool(bronze_path))
    warehouse.publish_view(
        SILVER_VIEW, cleaning_view_sql(warehouse.catalog_name(STAGING_VIEW))
    )
    return warehouse.published(SILVER_VIEW)


def materialize_cleaned_lines(warehouse: Warehouse) -> DataFrame:
    """Materialize the current contents of the ``publish_views`` silver view for reuse in a build."""
    staged_dfs = (
        repartition_small_scan(warehouse.published(name)).select(*BRONZE)
        for name in list_staged_tables(warehouse)
    )
    return spool(clean_orders(union_all(staged_dfs)))


def build_gold(warehouse: Warehouse, lines: DataFrame) -> None:
    """Rebuild and overwrite the five gold tables from the silver ``lines``."""
    build_models(lines, lambda name, df: warehouse.store(f"gold.{name}", df))


def build_models(
    lines: DataFrame, store: Callable[[str, DataFrame], DataFrame]
) -> None:
    """Build the three dimensions concurrently, then the two facts, writing each with ``store``.

    Each fact reads its upstream tables from storage, so Spark plans joins using their actual sizes.
    """

    def store_dimension(name: str) -> DataFrame:
        return store(name, DIMENSIONS[name](lines, aggregate_in_steps))

    with short_lived():
        jobs = (partial(store_dimension, name) for name in DIMENSIONS)
        dimensions = dict(zip(DIMENSIONS, run_concurrently(lines.sparkSession, jobs)))
        sales = facts.fact_sales(
            lines, dimensions["dim_customers"], dimensions["dim_products"]
        )
        sales = store("fact_sales", sales)
        store(
            "fact_profitability",
            facts.fact_profitability(sales, aggregate=aggregate_in_steps),
        )


def read_gold_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the stored gold tables, keyed by name."""
    return {name: warehouse.read(f"gold.{name}") for name in PROFIT_COLUMNS}


def gold_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count, column count and total profit of each stored gold table."""
    return summarize_tables(read_gold_tables(warehouse))


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and total profit of each gold table in ``tables``."""
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).cast("bigint").alias("column_count"),
            exact_sum(PROFIT_COLUMNS[name]).alias("total_profit"),
        )
        for name, table in tables.items()
    )


def run_data_tests(
    warehouse: Warehouse, staging: DataFrame, lines: DataFrame
) -> DataFrame:
    """Run the data tests on ``staging``, silver ``lines`` and stored gold, and write the report."""
    models = {
        "stg_orders": staging,
        "orders_cleaned": lines,
        **read_gold_tables(warehouse),
    }
    return warehouse.store(TEST_REPORT_TABLE, quality_report(models).coalesce(1))


def all_tests_passed(warehouse: Warehouse) -> bool:
    """Return whether the latest report written by ``run_data_tests`` has no failures."""
    return warehouse.read(TEST_REPORT_TABLE).filter("NOT passed").isEmpty()
