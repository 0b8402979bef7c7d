"""Batch jobs exposed as queries over a data directory, each taking ``(spark, data_dir)``.

Each query runs its job in a new temporary warehouse and returns the stored output.
"""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillbook.operators.cleaning import clean_orders
from tillbook.operators.dimensions import dim_geography
from tillbook.operators.rows import split_by_range, union_all
from tillbook.operators.sizes import repartition_small_scan
from tillbook.plans import bronze, gold, ledger, silver
from tillbook.plans.drill import simulate_restart, simulate_rollback
from tillbook.plans.erasure import PII_COLUMNS, erase_inactive_customers
from tillbook.plans.incremental import IncrementalGold
from tillbook.plans.lines import LineTable
from tillbook.plans.refresh import run_refresh
from tillbook.plans.star import build_star
from tillbook.quality.gates import GateError, union_routed_lines
from tillbook.schemas import BRONZE, quoted
from tillbook.sources import extracts
from tillbook.sources.scratch import spool
from tillbook.sources.warehouse import (
    BRONZE_TABLE,
    SILVER_TABLE,
    STAGING_VIEW,
    Warehouse,
)

ERASURE_CUTOFF = date(2023, 1, 1)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh from CSV exports to gold and return its table and test report."""
    exports_dir = extracts.restore_exports_to_temp_folder(spark, data_dir)
    return run_refresh(Warehouse.temporary(spark), exports_dir, retry_wait=0).report()


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the daily refresh in the gold step, resume it and return each step's attempts."""
    exports_dir = extracts.restore_exports_to_temp_folder(spark, data_dir)
    return simulate_restart(Warehouse.temporary(spark), exports_dir).summary()


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from the CSV exports. The result is empty if no file passes the quality gate."""
    warehouse = Warehouse.temporary(spark)
    with suppress(GateError):
        bronze.load_bronze(
            warehouse, extracts.restore_exports_to_temp_folder(spark, data_dir)
        )
    return warehouse.table(BRONZE_TABLE).read_or_empty()


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze with schema evolution, returning extra columns as ``name=value`` pairs."""
    warehouse = Warehouse.temporary(spark)
    with suppress(GateError):
        bronze.load_bronze(
            warehouse,
            extracts.restore_exports_to_temp_folder(spark, data_dir),
            extra_columns=True,
        )
    bronze_df = warehouse.table(BRONZE_TABLE).read_or_empty()
    extra_columns = sorted(set(bronze_df.columns) - set(BRONZE))
    pairs = (
        concat_ws("", lit(f"{name}="), col(quoted(name))) for name in extra_columns
    )
    return bronze_df.select(*BRONZE, concat_ws("|", *pairs).alias("extras"))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the CSV lines that cannot be parsed as records."""
    lines = extracts.read_export_lines(spark, data_dir)
    return bronze.quarantine_malformed_lines(Warehouse.temporary(spark), lines)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver using the ``frame`` rules. The result is empty if the quality gate fails."""
    warehouse = Warehouse.temporary(spark)
    silver.attempt_load(
        warehouse,
        repartition_small_scan(extracts.read_raw_lines(spark, data_dir)),
        "frame",
    )
    return warehouse.table(SILVER_TABLE).read_or_empty()


def silver_typed_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the restated months to silver, then overwrite with all lines, leaving no stale rows."""
    warehouse = Warehouse.temporary(spark)
    silver.store_silver(
        warehouse, clean_orders(extracts.read_restated_lines(spark, data_dir))
    )
    silver_df = silver.store_silver(
        warehouse, extracts.read_cleaned_lines_repartitioned(spark, data_dir)
    )
    return silver_df.drop("loaded_at")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read, removed and loaded row counts and loaded columns for bronze and silver."""
    return ledger.load_totals(_load_from_exports(spark, data_dir))


def refresh_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily refresh's skipped, rejected, removed and loaded line counts per export."""
    ledger_df = _load_from_exports(spark, data_dir).read(ledger.LEDGER_TABLE)
    return ledger_df.withColumn("file_id", col("file_id").cast("bigint"))


def silver_reload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to load bronze, then the branch lines, into one silver table and audit the result."""
    sources = (
        extracts.read_raw_lines(spark, data_dir),
        extracts.read_branch_lines(spark, data_dir),
    )
    loads = [(repartition_small_scan(lines), "frame") for lines in sources]
    return silver.audit_loads(Warehouse.temporary(spark), loads)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the branch lines to silver or quarantine and return them with their failed checks."""
    warehouse = Warehouse.temporary(spark)
    silver.load_with_quarantine(
        warehouse, repartition_small_scan(extracts.read_branch_lines(spark, data_dir))
    )
    routed_lines = union_routed_lines(
        *map(warehouse.read, (SILVER_TABLE, silver.QUARANTINE_TABLE))
    )
    id_columns = (
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        "customer_id",
        "product_id",
    )
    measures = ("quantity", "sales", "discount", "profit")
    return routed_lines.select("destination", "failed_checks", *id_columns, *measures)


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze as exposed to SQL users through the staging view."""
    warehouse = Warehouse.temporary(spark)
    gold.publish_views(warehouse, extracts.raw_lines_path(data_dir))
    return warehouse.published(STAGING_VIEW)


def view_materialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver SQL view, which cleans bronze on every read."""
    view = gold.publish_views(
        Warehouse.temporary(spark), extracts.raw_lines_path(data_dir)
    )
    return view.drop("loaded_at")


def table_materialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a single gold model as a table and read it back through the catalog."""
    warehouse = Warehouse.temporary(spark)
    warehouse.store(
        "gold.dim_geography",
        dim_geography(extracts.read_cleaned_lines(spark, data_dir)),
    )
    return warehouse.published("gold.dim_geography")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the views over bronze and return each table's size and total profit."""
    warehouse = Warehouse.temporary(spark)
    gold.publish_views(warehouse, extracts.raw_lines_path(data_dir))
    gold.build_gold(warehouse, gold.materialize_cleaned_lines(warehouse))
    return gold.gold_summary(warehouse)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, then run the 15 data tests on the views and gold tables."""
    warehouse = Warehouse.temporary(spark)
    gold.publish_views(warehouse, extracts.raw_lines_path(data_dir))
    lines = gold.materialize_cleaned_lines(warehouse)
    gold.build_gold(warehouse, lines)
    return gold.run_data_tests(warehouse, warehouse.published(STAGING_VIEW), lines)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's fact table: one row per line, with a surrogate key per dimension."""
    return build_star(
        Warehouse.temporary(spark),
        extracts.read_cleaned_lines_repartitioned(spark, data_dir),
    )


def month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after overwriting the partitions of the restated months."""
    silver_table = _build_silver_table(spark, data_dir)
    silver.backfill_months(
        silver_table.warehouse, extracts.read_restated_lines(spark, data_dir)
    )
    return silver_table.read().drop("loaded_at")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging the change feed into it in two batches."""
    silver_table = _build_silver_table(spark, data_dir)
    for batch in split_by_range(extracts.changes(spark, data_dir), "received_at", 2):
        silver_table.merge(batch)
    return silver_table.read().drop("loaded_at")


def dim_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after an incremental update from the change feed."""
    return _run_incremental_models(spark, data_dir, "dim_customers")


def profitability_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profitability fact after an incremental update from the change feed."""
    return _run_incremental_models(
        spark, data_dir, "dim_customers", "dim_products", "fact_profitability"
    )


def corrections_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact after propagating a backfill and the change feed from silver to gold."""
    silver_table = _build_silver_table(spark, data_dir)
    warehouse = silver_table.warehouse
    gold.build_gold(warehouse, silver_table.read())
    silver.backfill_months(warehouse, extracts.read_restated_lines(spark, data_dir))
    silver_table.merge(extracts.changes(spark, data_dir))
    gold.build_gold(warehouse, silver_table.read())
    gold.run_data_tests(
        warehouse, extracts.read_raw_lines(spark, data_dir), silver_table.read()
    )
    return warehouse.published("gold.fact_sales")


def gold_release_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what gold readers see after a release, a failed build, a new release and a rollback."""
    silver_table = _build_silver_table(spark, data_dir)
    original_lines = spool(silver_table.read(), "zstd")
    silver.backfill_months(
        silver_table.warehouse, extracts.read_restated_lines(spark, data_dir)
    )
    return simulate_rollback(
        silver_table.warehouse, original_lines, silver_table.read()
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze, silver and sales fact rows after erasing inactive customers' PII."""
    silver_table = _build_silver_table(spark, data_dir)
    warehouse = silver_table.warehouse
    warehouse.store(BRONZE_TABLE, extracts.read_raw_lines(spark, data_dir))
    gold.build_gold(warehouse, silver_table.read())
    erase_inactive_customers(warehouse, ERASURE_CUTOFF)
    tables = {
        "stg_orders": BRONZE_TABLE,
        "orders_cleaned": SILVER_TABLE,
        "fact_sales": "gold.fact_sales",
    }
    output_columns = ("row_id", "order_id", *PII_COLUMNS, "state", "sales")
    return union_all(
        warehouse.read(table).select(lit(name).alias("table_name"), *output_columns)
        for name, table in tables.items()
    )


def _build_silver_table(spark: SparkSession, data_dir: str) -> LineTable:
    silver_table = LineTable(Warehouse.temporary(spark))
    silver_table.replace(extracts.read_cleaned_lines_repartitioned(spark, data_dir))
    return silver_table


def _run_incremental_models(
    spark: SparkSession, data_dir: str, *models: str
) -> DataFrame:
    incremental_gold = IncrementalGold(
        _build_silver_table(spark, data_dir).warehouse, models
    )
    incremental_gold.catch_up()
    incremental_gold.merge(extracts.changes(spark, data_dir))
    return incremental_gold.read(models[-1])


def _load_from_exports(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    exports_dir = extracts.restore_exports_to_temp_folder(spark, data_dir)
    return run_refresh(warehouse, exports_dir, retries=0, last_step="silver").warehouse
