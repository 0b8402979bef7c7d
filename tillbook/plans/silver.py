"""Silver load strategies: all-or-nothing validation, row-level quarantine and monthly backfill."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from tillbook.functions.money import exact_total
from tillbook.operators.cleaning import clean_lines, clean_orders
from tillbook.plans.lines import LineTable
from tillbook.quality import gates
from tillbook.schemas import SILVER
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import create_small_dataframe
from tillbook.sources.warehouse import SILVER_TABLE, Warehouse

QUARANTINE_TABLE = "quarantine.order_lines"

AUDIT_COLUMNS = {
    "load_no": "bigint",
    "rows_read": "bigint",
    "rows_removed": "bigint",
    "rows_loaded": "bigint",
    "failed_checks": "string",
    "stored_rows": "bigint",
    "stored_sales": "double",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverLoad:
    """Metrics for a silver load. ``rows_removed`` counts rows missing an order id."""

    rows_read: int
    rows_removed: int
    rows_loaded: int
    failed_checks: tuple[str, ...]


@dataclass(frozen=True)
class Backfill:
    """Metrics for a backfill. ``rows_left_out`` counts rows missing an order id or order date."""

    months_replaced: list[str]
    rows_loaded: int
    rows_left_out: int


def load_silver(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    profile: str = "sql",
    minimum_rows: int = gates.MINIMUM_ROWS,
) -> SilverLoad:
    """Run ``attempt_load`` and raise ``GateError`` if any quality check fails."""
    result = attempt_load(warehouse, bronze_df, profile, minimum_rows)
    if result.failed_checks:
        raise gates.GateError("cleaned", result.failed_checks)
    return result


def attempt_load(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    profile: str = "sql",
    minimum_rows: int = gates.MINIMUM_ROWS,
) -> SilverLoad:
    """Clean ``bronze_df`` and overwrite silver only if the result passes the quality gate.

    Validation reads only the six columns it checks, which is cheaper than caching the cleaned
    rows between the validation and write passes.
    """
    lines = clean_orders(bronze_df, profile)
    checks_df = gates.validate_cleaned(lines, minimum_rows)
    rows_read, checks = run_concurrently(
        warehouse.spark, [bronze_df.count, checks_df.collect]
    )
    failed_checks = tuple(check.check_name for check in checks if not check.passed)
    rows_loaded = 0 if failed_checks else store_silver(warehouse, lines).count()
    result = SilverLoad(
        rows_read, rows_read - checks[0].checked_rows, rows_loaded, failed_checks
    )
    log.log(
        logging.WARNING if failed_checks else logging.INFO,
        "%s: %s",
        SILVER_TABLE,
        result,
    )
    return result


def store_silver(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the silver table and update its view. Requires exactly the 30 silver columns."""
    return LineTable(warehouse).replace(lines)


def audit_loads(
    warehouse: Warehouse,
    loads: Iterable[tuple[DataFrame, str]],
    minimum_rows: int = gates.MINIMUM_ROWS,
) -> DataFrame:
    """Attempt each ``(bronze_df, profile)`` load in order, recording table metrics after each."""
    table = warehouse.table(SILVER_TABLE)
    audit_rows = []
    for load_no, (bronze_df, profile) in enumerate(loads, start=1):
        result = attempt_load(warehouse, bronze_df, profile, minimum_rows)
        table_metrics = (
            table.read_or_empty().agg(count("*"), exact_total("sales")).first()
        )
        counts = (result.rows_read, result.rows_removed, result.rows_loaded)
        audit_rows.append(
            (load_no, *counts, ",".join(result.failed_checks), *table_metrics)
        )
    return create_small_dataframe(warehouse.spark, audit_rows, AUDIT_COLUMNS)


def load_with_quarantine(
    warehouse: Warehouse, bronze_df: DataFrame, profile: str = "frame"
) -> None:
    """Overwrite silver with an extract's valid rows and the quarantine table with the rest.

    Quarantined rows retain their ``failed_checks`` and their raw values in the ``source`` struct.
    """
    cleaned_df = clean_lines(
        bronze_df.withColumn("source", struct("*")), profile, keep=["source"]
    )
    is_valid = col("destination") == "silver"
    routed_df = gates.route_lines(cleaned_df).withColumn(
        "source", when(~is_valid, col("source"))
    )
    routed_df = materialize(routed_df)
    jobs = [
        lambda: store_silver(warehouse, routed_df.filter(is_valid).select(*SILVER)),
        lambda: warehouse.store(
            QUARANTINE_TABLE, routed_df.filter(~is_valid).drop("destination")
        ),
    ]
    run_concurrently(warehouse.spark, jobs)


def backfill_months(warehouse: Warehouse, restated_df: DataFrame) -> Backfill:
    """Overwrite the silver partitions for the months present in ``restated_df``.

    Other partitions are neither read nor written.
    """
    lines = clean_lines(restated_df)
    is_valid = expr("order_id IS NOT NULL AND order_date IS NOT NULL")
    months = sort_array(collect_set(when(is_valid, col("order_year_month"))))
    result = Backfill(
        *lines.agg(months, count_if(is_valid), count_if(~is_valid)).first()
    )
    LineTable(warehouse).replace_months(lines.filter(is_valid))
    log.info("%s: %s", SILVER_TABLE, result)
    return result
