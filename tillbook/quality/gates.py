"""Quality gates that data must pass before it overwrites a table.

All checks are evaluated in a single pass, so a rejection reports every failed check at once.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tillbook.operators.rows import explode_records, concat_matching_names, union_all

# A load with this many rows or fewer is treated as a truncated export.
MINIMUM_ROWS = 1000

# Row-level constraints on cleaned lines. Nulls fail, as does NaN, which Spark orders above zero.
ROW_CHECKS = {
    "no_null_order_ids": "order_id IS NOT NULL",
    "no_negative_sales": "sales >= 0 AND NOT isnan(sales)",
    "no_negative_quantity": "quantity > 0",
    "valid_dates": "ship_date >= order_date",
    "valid_discount_range": "discount BETWEEN 0 AND 1",
    "days_to_ship_positive": "days_to_ship >= 0",
}
ROW_COUNT_CHECK = "row_count_above_minimum"


class GateError(ValueError):
    """Raised when a quality gate rejects a load. The target table is left unchanged."""

    def __init__(self, gate: str, failed_checks: Iterable[str]):
        self.failed_checks = tuple(failed_checks)
        super().__init__(f"The {gate} gate failed: {', '.join(self.failed_checks)}")


def file_checks(minimum_rows: int = MINIMUM_ROWS) -> dict[str, Column]:
    """Return the raw gate's pass conditions for each row of ``summarize_files``."""
    return {
        "file_has_rows": col("record_count") > 0,
        "order_id_column_exists": array_contains("names", "order_id"),
        "minimum_row_count": col("record_count") > minimum_rows,
    }


def validate_raw(
    file_summaries: DataFrame, minimum_rows: int = MINIMUM_ROWS
) -> DataFrame:
    """Run the raw gate on file summaries, returning one row per file and check."""
    results = (
        {"check_name": name, "record_count": col("record_count"), "passed": passed}
        for name, passed in file_checks(minimum_rows).items()
    )
    return file_summaries.select("file_id", explode_records(results))


def add_file_check_results(
    file_summaries: DataFrame, minimum_rows: int = MINIMUM_ROWS
) -> DataFrame:
    """Add ``failed_checks`` and ``accepted`` columns to file summaries."""
    failed_checks = concat_matching_names(
        {name: ~passed for name, passed in file_checks(minimum_rows).items()}
    )
    validated = file_summaries.withColumn("failed_checks", failed_checks)
    return validated.withColumn("accepted", col("failed_checks") == "")


def row_failure_conditions() -> dict[str, Column]:
    """Map each of the ``ROW_CHECKS`` to a condition that is true when a cleaned line fails it."""
    return {name: expr(f"({rule}) IS NOT TRUE") for name, rule in ROW_CHECKS.items()}


def validate_cleaned(lines: DataFrame, minimum_rows: int = MINIMUM_ROWS) -> DataFrame:
    """Run the cleaned gate, returning one row per check with the number of failing lines."""
    counts = lines.agg(
        count("*").alias("checked"),
        *(
            count_if(is_invalid).alias(name)
            for name, is_invalid in row_failure_conditions().items()
        ),
    )
    checked_rows = col("checked")
    outcomes = {name: (col(name), col(name) == 0) for name in ROW_CHECKS}
    outcomes[ROW_COUNT_CHECK] = (None, checked_rows > minimum_rows)
    results = (
        {
            "check_name": name,
            "checked_rows": checked_rows,
            "failing_rows": failing_rows,
            "passed": passed,
        }
        for name, (failing_rows, passed) in outcomes.items()
    )
    return counts.select(explode_records(results))


def validate_cleaned_files(
    lines: DataFrame, minimum_rows: int = MINIMUM_ROWS
) -> DataFrame:
    """Run the cleaned gate separately for each ``file_id``, ignoring lines with a null order id."""
    has_order_id = col("order_id").isNotNull()
    failure_flags = {
        name: bool_or(has_order_id & is_invalid)
        for name, is_invalid in row_failure_conditions().items()
    }
    failure_flags[ROW_COUNT_CHECK] = count_if(has_order_id) <= minimum_rows
    validated = lines.groupBy("file_id").agg(
        concat_matching_names(failure_flags).alias("failed_checks")
    )
    return validated.withColumn("accepted", col("failed_checks") == "")


def route_lines(lines: DataFrame) -> DataFrame:
    """Validate each cleaned line, adding ``failed_checks`` and the resulting ``destination``."""
    validated = lines.withColumn(
        "failed_checks", concat_matching_names(row_failure_conditions())
    )
    is_valid = col("failed_checks") == ""
    return validated.withColumn(
        "destination", when(is_valid, "silver").otherwise("quarantine")
    )


def union_routed_lines(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Union a silver table with its quarantine, restoring the columns added by ``route_lines``."""
    valid_lines = silver.withColumns(
        {"destination": lit("silver"), "failed_checks": lit("")}
    )
    return union_all(
        [valid_lines, quarantine.withColumn("destination", lit("quarantine"))]
    )
