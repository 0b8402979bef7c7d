"""Query functions that run the streaming jobs on a data folder. Each takes ``(spark, data_dir)``.

Each function replays the recorded input through its job in a new temporary warehouse, restarting
the job between deliveries, and returns the job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.facts import fact_profitability
from tillbook.operators.rows import split_by_range
from tillbook.plans.lines import LineTable
from tillbook.sources import extracts
from tillbook.sources.export_archive import restore_exports
from tillbook.sources.scratch import create_temp_folder
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.alerts import MarginAlerts, UnshippedLines
from tillbook.streaming.feed import replay
from tillbook.streaming.ingest import (
    ExportIngest,
    ExportsToGold,
    LineCleaner,
    SilverUpsert,
)
from tillbook.streaming.totals import CustomerTotals, HourlyRevenue, QualityMonitor

EXPORT_DELIVERIES = 3


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and bronze load counts for each streamed CSV export."""
    job = _run_export_ingest(spark, data_dir, ExportIngest)
    return job.report().withColumn("file_id", col("file_id").cast("bigint"))


def stream_exports_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profitability fact table built from exports that pass both quality gates."""
    warehouse = _run_export_ingest(spark, data_dir, ExportsToGold).warehouse
    table = warehouse.table("gold.fact_profitability")
    return (
        table.read()
        if table.exists()
        else fact_profitability(LineTable(warehouse).read())
    )


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming lines, deduplicated, cleaned and routed to silver or quarantine."""
    routed_df = replay(
        extracts.changes(spark, data_dir), LineCleaner(Warehouse.temporary(spark))
    )
    routing_cols = ("update_id", "destination", "failed_checks")
    line_cols = ("row_id", "order_id", "order_date", "customer_name", "region", "sales")
    derived_cols = (
        "profit_margin_pct",
        "discounted_sales",
        "is_loss_making",
        "shipping_speed",
    )
    return routed_df.select(*routing_cols, *line_cols, *derived_cols)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final silver state of each line changed by the feed."""
    job = SilverUpsert(Warehouse.temporary(spark), with_gold=False)
    job.seed(extracts.read_cleaned_lines_repartitioned(spark, data_dir))
    return replay(extracts.changes(spark, data_dir), job)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals of inserted lines per hour and region, including late arrivals."""
    return replay(
        extracts.changes(spark, data_dir), HourlyRevenue(Warehouse.temporary(spark))
    )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime totals after applying all changes."""
    job = CustomerTotals(Warehouse.temporary(spark))
    job.seed(extracts.read_cleaned_lines(spark, data_dir))
    return replay(extracts.changes(spark, data_dir), job)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate of each cleaned-data row check over a 24-hour sliding window."""
    return replay(
        extracts.changes(spark, data_dir), QualityMonitor(Warehouse.temporary(spark))
    )


def stream_margin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming lines whose margin is out of range or far below the product's baseline."""
    job = MarginAlerts(Warehouse.temporary(spark))
    job.seed(extracts.read_cleaned_lines(spark, data_dir))
    return replay(extracts.changes(spark, data_dir), job)


def stream_unshipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new lines that were neither shipped nor cancelled within five days."""
    return replay(
        extracts.changes(spark, data_dir), UnshippedLines(Warehouse.temporary(spark))
    )


def _run_export_ingest(
    spark: SparkSession, data_dir: str, kind: type[ExportIngest]
) -> ExportIngest:
    archive_df = extracts.read_export_archive(spark, data_dir)
    landing_dir = create_temp_folder(spark)
    job = kind(Warehouse.temporary(spark), landing_dir)
    for delivery_df in split_by_range(archive_df, "file_id", EXPORT_DELIVERIES):
        restore_exports(delivery_df, landing_dir)
        job.start(job.source).awaitTermination()
    return job
