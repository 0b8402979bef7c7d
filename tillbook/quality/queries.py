"""Data quality report queries over a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_orders
from tillbook.operators.models import plan_dimensions, plan_models
from tillbook.operators.sizes import repartition_small_scan
from tillbook.quality import (
    audits,
    data_tests,
    exports,
    gates,
    profiling,
    reconciliation,
)
from tillbook.sources import extracts
from tillbook.sources.csv_exports import summarize_files
from tillbook.sources.export_archive import decode_archived_lines


def validate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw gate's three checks on every delivered CSV file."""
    return gates.validate_raw(
        summarize_files(extracts.read_export_lines(spark, data_dir))
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each file's header to column names, flagging extra, repeated and missing columns."""
    return exports.header_drift(
        decode_archived_lines(extracts.read_export_archive(spark, data_dir))
    )


def validate_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaned gate's seven checks on the manually entered branch lines."""
    return gates.validate_cleaned(
        clean_orders(extracts.read_branch_lines(spark, data_dir), "frame")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that fail a not-null test so they can be fixed at the source."""
    return data_tests.null_failures(
        plan_models(extracts.read_raw_lines(spark, data_dir))
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids with more than one dimension row."""
    return data_tests.unique_failures(
        plan_dimensions(extracts.read_raw_lines(spark, data_dir))
    )


def check_margin_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned lines whose absolute profit margin exceeds 100 percent."""
    return data_tests.margin_failures(
        extracts.read_cleaned_lines(spark, data_dir)
    ).drop("loaded_at")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew, padding, length and range for every bronze column."""
    return profiling.profile_columns(extracts.read_raw_lines(spark, data_dir))


def cleaning_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output of the two cleaning rule sets on the same bronze rows."""
    return profiling.compare_cleaning_rules(
        repartition_small_scan(extracts.read_raw_lines(spark, data_dir))
    )


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-exported bronze lines and flag conflicting row ids."""
    return audits.deduplicate_lines(extracts.read_raw_lines(spark, data_dir))


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines conflict on customer, order date, ship mode or postal code."""
    return audits.order_header_conflicts(extracts.read_cleaned_lines(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced far from the product median, e.g. due to a misplaced decimal point."""
    return audits.unit_price_outliers(extracts.read_cleaned_lines(spark, data_dir))


def postal_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List postal code variants that duplicate a location, each with its standardized code."""
    return audits.postal_code_variants(extracts.read_cleaned_lines(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change feed's daily delivery counts and delays."""
    return audits.feed_lateness(extracts.changes(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids that cause join fan-out in the sales fact, and the extra revenue from each."""
    return audits.join_fanout(extracts.read_cleaned_lines(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and revenue across bronze, silver and both fact tables."""
    models = plan_models(extracts.read_raw_lines(spark, data_dir))
    layers = ("stg_orders", "orders_cleaned", "fact_sales", "fact_profitability")
    return reconciliation.reconcile_layers(*(models[name] for name in layers))


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines added, removed or changed by the restated export, with sales and profit deltas."""
    restated = clean_orders(extracts.read_restated_lines(spark, data_dir))
    return reconciliation.diff_extracts(
        extracts.read_cleaned_lines(spark, data_dir), restated
    )
