"""Data tests for built models. Unlike quality gates, they only report and never block or roll back.

``models`` maps a model name, such as ``dim_customers``, to its DataFrame.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    ifnull,
    isnull,
    lit,
    when,
)

from tillbook.operators.dimensions import DIMENSION_KEYS
from tillbook.operators.facts import PROFITABILITY_KEYS
from tillbook.operators.rows import explode_records, find_duplicate_values, union_all

Models = Mapping[str, DataFrame]

# Maximum absolute profit margin, in percent. Anything larger is treated as a data error.
MARGIN_LIMIT = 100


class DataTest(NamedTuple):
    """A check (``not_null``, ``unique`` or ``margin_range``) on a column of a model."""

    table_name: str
    column_name: str
    check_name: str


DATA_TESTS = (
    DataTest("stg_orders", "order_id", "not_null"),
    DataTest("orders_cleaned", "order_id", "not_null"),
    DataTest("orders_cleaned", "order_date", "not_null"),
    DataTest("orders_cleaned", "sales", "not_null"),
    DataTest("orders_cleaned", "profit_margin_pct", "not_null"),
    DataTest("orders_cleaned", "days_to_ship", "not_null"),
    DataTest("orders_cleaned", "profit_margin_pct", "margin_range"),
    DataTest("dim_customers", "customer_id", "not_null"),
    DataTest("dim_customers", "customer_id", "unique"),
    DataTest("dim_products", "product_id", "not_null"),
    DataTest("dim_products", "product_id", "unique"),
    DataTest("dim_geography", "city", "not_null"),
    DataTest("dim_geography", "state", "not_null"),
    DataTest("fact_sales", "order_id", "not_null"),
    DataTest("fact_profitability", "total_revenue", "not_null"),
)

# Key columns of the aggregated models; all other models are keyed by row_id.
_ROW_KEYS = {**DIMENSION_KEYS, "fact_profitability": PROFITABILITY_KEYS}


def margin_out_of_range(margin: Column | str) -> Column:
    """Check whether the absolute margin strictly exceeds the limit. Returns null for null input."""
    return F.abs(margin) > MARGIN_LIMIT


_FAILURE_PREDICATES = {"not_null": isnull, "margin_range": margin_out_of_range}


def quality_report(models: Models, tests: Sequence[DataTest] = DATA_TESTS) -> DataFrame:
    """Return the failure count for each test. Row-level tests on the same model share one scan."""
    reports = [
        _build_report(
            models[table],
            {test: count_if(_failure_condition(test)) for test in table_tests},
        )
        for table, table_tests in _group_tests_by_table(
            tests, _FAILURE_PREDICATES
        ).items()
    ]
    reports += [
        _build_report(_find_duplicates(models, test), {test: count("*")})
        for test in tests
        if test.check_name == "unique"
    ]
    return union_all(reports).withColumn("passed", col("failures") == 0)


def null_failures(models: Models, tests: Sequence[DataTest] = DATA_TESTS) -> DataFrame:
    """Return the rows that fail ``not_null`` tests, identified by their ``|``-delimited keys."""
    reports = []
    for table, table_tests in _group_tests_by_table(tests, ["not_null"]).items():
        failed_columns = array(
            *(when(_failure_condition(test), test.column_name) for test in table_tests)
        )
        failing_rows = models[table].filter(
            " OR ".join(f"{t.column_name} IS NULL" for t in table_tests)
        )
        reports.append(
            failing_rows.select(
                lit(table).alias("table_name"),
                explode(array_compact(failed_columns)).alias("column_name"),
                _row_key(table).alias("row_key"),
            )
        )
    return union_all(reports)


def unique_failures(
    models: Models, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Return the duplicate values that fail ``unique`` tests, with the row count of each."""
    return union_all(
        _find_duplicates(models, test).select(
            lit(test.table_name).alias("table_name"),
            lit(test.column_name).alias("column_name"),
            col(test.column_name).cast("string").alias("id_value"),
            col("count").alias("row_count"),
        )
        for test in tests
        if test.check_name == "unique"
    )


def margin_failures(lines: DataFrame) -> DataFrame:
    """Return the cleaned lines that fail the ``margin_range`` test."""
    return lines.filter(margin_out_of_range("profit_margin_pct"))


def _failure_condition(test: DataTest) -> Column:
    return _FAILURE_PREDICATES[test.check_name](test.column_name)


def _row_key(table: str) -> Column:
    values = (col(name).cast("string") for name in _ROW_KEYS.get(table, ["row_id"]))
    return concat_ws("|", *(ifnull(value, lit("")) for value in values))


def _find_duplicates(models: Models, test: DataTest) -> DataFrame:
    return find_duplicate_values(models[test.table_name], test.column_name).dropna()


def _build_report(
    df: DataFrame, failure_counts: Mapping[DataTest, Column]
) -> DataFrame:
    counts = df.agg(array(*failure_counts.values()).alias("counts"))
    results = (
        {**test._asdict(), "failures": col("counts")[i]}
        for i, test in enumerate(failure_counts)
    )
    return counts.select(explode_records(results))


def _group_tests_by_table(
    tests: Sequence[DataTest], check_names: Iterable[str]
) -> dict[str, list[DataTest]]:
    tests_by_table = defaultdict(list)
    for test in tests:
        if test.check_name in check_names:
            tests_by_table[test.table_name].append(test)
    return tests_by_table
