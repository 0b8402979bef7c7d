"""Read and write queries over a data folder. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import BRONZE
from tillbook.sources import csv_inference, extracts
from tillbook.sources.warehouse import BRONZE_TABLE, Warehouse


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records of the Latin-1 exports with an inferred schema and no file validation."""
    return csv_inference.scan_csv(
        spark, extracts.restore_exports_to_temp_folder(spark, data_dir)
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types and flag columns that would lose leading zeros."""
    return csv_inference.infer_schema(extracts.read_export_lines(spark, data_dir))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full bronze table by its catalog name."""
    warehouse = Warehouse.temporary(spark)
    warehouse.attach(BRONZE_TABLE, extracts.raw_lines_path(data_dir), BRONZE)
    return warehouse.published(BRONZE_TABLE)


def bronze_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the data and schema of an all-string branch table with bronze, and read it back."""
    table = Warehouse.temporary(spark).table("bronze.landed_lines")
    table.replace(extracts.read_branch_lines(spark, data_dir))
    table.replace(extracts.read_raw_lines(spark, data_dir))
    return table.read()
