"""Read the Parquet extracts in a data folder with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_orders
from tillbook.operators.sizes import repartition_small_scan
from tillbook.schemas import (
    BRONZE,
    CHANGES,
    EXPORT_ARCHIVE,
    BRANCH_LINES,
    Columns,
    to_ddl,
)
from tillbook.session import apply_tuning_defaults
from tillbook.sources.export_archive import decode_archived_lines, restore_exports
from tillbook.sources.scratch import create_temp_folder


def read_extract(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the Parquet file or folder at ``path``. The explicit schema avoids an inference job."""
    return apply_tuning_defaults(spark).read.schema(to_ddl(columns)).parquet(path)


def raw_lines_path(data_dir: str) -> str:
    """Return the path of the bronze order lines in ``data_dir``."""
    return _path(data_dir, "raw_order_lines")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze order lines."""
    return read_extract(spark, raw_lines_path(data_dir), BRONZE)


def read_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze order lines and apply the silver cleaning rules."""
    return clean_orders(read_raw_lines(spark, data_dir))


def read_cleaned_lines_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_cleaned_lines``, but repartition small inputs. For jobs that use most columns."""
    return clean_orders(repartition_small_scan(read_raw_lines(spark, data_dir)))


def read_branch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branches' manually maintained order lines, with all columns as strings."""
    return read_extract(spark, _path(data_dir, "branch_order_lines"), BRANCH_LINES)


def read_restated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the restated lines, a full re-export of some order months."""
    return read_extract(spark, _path(data_dir, "restated_order_lines"), BRONZE)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order system's CDC feed of inserted, updated and deleted lines."""
    return read_extract(spark, _path(data_dir, "order_line_updates"), CHANGES)


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, with one row of raw bytes per line."""
    return read_extract(spark, _path(data_dir, "order_csv_lines"), EXPORT_ARCHIVE)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports as decoded, numbered lines."""
    return decode_archived_lines(
        repartition_small_scan(read_export_archive(spark, data_dir))
    )


def restore_exports_to_temp_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a temporary folder and return its path."""
    folder = create_temp_folder(spark)
    restore_exports(read_export_archive(spark, data_dir), folder)
    return folder


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
