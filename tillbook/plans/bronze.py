"""Load a folder of CSV exports into the bronze table of raw order lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tillbook.operators.rows import union_all
from tillbook.plans.ledger import MALFORMED_LINES_TABLE, open_ledger
from tillbook.quality import gates
from tillbook.quality.exports import malformed_lines
from tillbook.schemas import BRONZE, quoted
from tillbook.session import run_concurrently
from tillbook.sources import csv_exports
from tillbook.sources.warehouse import (
    BRONZE_TABLE,
    INGESTED_TABLE,
    STAGING_VIEW,
    Warehouse,
)

FILE_REPORT_TABLE = "audit.export_files"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeLoad:
    """The result of a bronze load. ``rejected_files`` has ``file_id`` and ``failed_checks``."""

    rows_loaded: int
    columns: list[str]
    rejected_files: DataFrame


def load_bronze(
    warehouse: Warehouse,
    export_folder: str,
    minimum_rows: int = gates.MINIMUM_ROWS,
    *,
    extra_columns: bool = False,
    multiline: bool = False,
    with_ledger: bool = False,
) -> BronzeLoad:
    """Overwrite bronze, including incrementally ingested exports, with files that pass validation.

    Each file's validation result is written to ``audit.export_files``. If no file passes, bronze is
    left unchanged and a ``GateError`` listing the failed checks is raised.

    ``extra_columns`` loads any additional columns of accepted files as strings. ``multiline`` allows
    line breaks inside quoted values. ``with_ledger`` also writes the skipped lines and the file
    ledger, regardless of the validation result.
    """
    lines_df = csv_exports.read_lines(warehouse.spark, export_folder)
    if multiline:
        lines_df = csv_exports.merge_multiline_records(lines_df)
    empty_files = csv_exports.find_empty_files(warehouse.spark, export_folder)
    results_df = gates.add_file_check_results(
        csv_exports.summarize_exports(lines_df, empty_files), minimum_rows
    )
    files_df = warehouse.store(FILE_REPORT_TABLE, results_df)

    jobs = [lambda: _store_records(warehouse, lines_df, files_df, extra_columns)]
    if with_ledger:
        jobs.append(lambda: open_ledger(warehouse, lines_df, files_df))
    bronze_df = run_concurrently(warehouse.spark, jobs)[0]
    rejected_df = (
        files_df.filter("NOT accepted").select("file_id", "failed_checks").distinct()
    )
    result = BronzeLoad(bronze_df.count(), bronze_df.columns, rejected_df)
    log.info(
        "Loaded %d rows into %s with %s",
        result.rows_loaded,
        BRONZE_TABLE,
        result.columns,
    )
    return result


def _store_records(
    warehouse: Warehouse, lines_df: DataFrame, files_df: DataFrame, extra_columns: bool
) -> DataFrame:
    _require_an_accepted_file(files_df)
    accepted_df, extra_names = files_df.filter("accepted"), []
    if extra_columns:
        names_df = accepted_df.select(explode("names").alias("name")).distinct()
        extra_names = sorted(
            {name for (name,) in csv_exports.collect_columns_with_limit(names_df)}
            - {"", *BRONZE}
        )
    records_df = csv_exports.read_records(lines_df, accepted_df, extra_names)
    extra_exprs = (col("extras")[i].alias(name) for i, name in enumerate(extra_names))
    warehouse.redeclare(
        BRONZE_TABLE, {**BRONZE, **dict.fromkeys(extra_names, "string")}
    )
    warehouse.table(BRONZE_TABLE).replace(records_df.select(*BRONZE, *extra_exprs))
    warehouse.table(INGESTED_TABLE).clear()
    publish_staging_view(warehouse)
    return warehouse.read(BRONZE_TABLE)


def list_bronze_tables(warehouse: Warehouse) -> list[str]:
    """List the existing bronze tables: the last full load and the exports ingested since."""
    bronze_table = warehouse.table(BRONZE_TABLE)
    if bronze_table.exists():
        bronze_df = warehouse.spark.read.parquet(bronze_table.location)
        warehouse.redeclare(BRONZE_TABLE, dict(bronze_df.dtypes))
    return [
        name
        for name in (BRONZE_TABLE, INGESTED_TABLE)
        if warehouse.table(name).exists()
    ]


def read_bronze_lines(warehouse: Warehouse) -> DataFrame:
    """Read the 21 order line columns from all bronze tables."""
    table_names = list_bronze_tables(warehouse) or [BRONZE_TABLE]
    return union_all(warehouse.read(name).select(*BRONZE) for name in table_names)


def list_staged_tables(warehouse: Warehouse) -> list[str]:
    """List the bronze tables registered in the catalog, which may include attached external data."""
    table_exists = warehouse.spark.catalog.tableExists
    return [
        name
        for name in (BRONZE_TABLE, INGESTED_TABLE)
        if table_exists(warehouse.catalog_name(name))
    ]


def publish_staging_view(warehouse: Warehouse, attached: bool = False) -> None:
    """Publish bronze, unchanged, as the staging view that the models read."""
    for name in [] if attached else list_bronze_tables(warehouse):
        warehouse.publish_table(name)
    columns_by_table = {
        name: warehouse.published(name).columns
        for name in list_staged_tables(warehouse)
    }
    extra_names = [
        quoted(name)
        for name in columns_by_table.get(BRONZE_TABLE, ())
        if name not in BRONZE
    ]
    null_exprs = [f"string(NULL) AS {name}" for name in extra_names]
    selects = (
        f"SELECT {', '.join([*BRONZE, *(extra_names if name == BRONZE_TABLE else null_exprs)])} "
        f"FROM {warehouse.catalog_name(name)}"
        for name in columns_by_table
    )
    warehouse.publish_view(STAGING_VIEW, " UNION ALL ".join(selects))


def quarantine_malformed_lines(
    warehouse: Warehouse, numbered_lines_df: DataFrame
) -> DataFrame:
    """Write and return the malformed lines skipped by a load, so the exports can be repaired."""
    return warehouse.store(MALFORMED_LINES_TABLE, malformed_lines(numbered_lines_df))


def _require_an_accepted_file(files_df: DataFrame) -> None:
    """Log each of the few failed check combinations; raise ``GateError`` if no file was accepted."""
    file_counts = dict(files_df.groupBy("failed_checks").count().collect())
    accepted_count = file_counts.pop("", 0)
    for failed_checks, count in file_counts.items():
        log.warning(
            "%d files fail %s; %s names them", count, failed_checks, FILE_REPORT_TABLE
        )
    if not accepted_count:
        checks = gates.file_checks()
        failed_names = ",".join(file_counts).split(",")
        raise gates.GateError(
            "raw", [name for name in checks if name in failed_names] or checks
        )
