"""Helpers for building test inputs and comparing results. All names and orders are synthetic."""

import csv
import io
import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tillbook.check_sql import load_reference_sql
from tillbook.operators.cleaning import clean_orders
from tillbook.schemas import BRONZE, CHANGES, BRANCH_LINES, Columns
from tillbook.sources.tables import create_small_dataframe
from tillbook.sources.warehouse import Warehouse

EXTRACTS = (
    "raw_order_lines",
    "order_csv_lines",
    "order_line_updates",
    "branch_order_lines",
    "restated_order_lines",
)

BASE_LINE = {
    "row_id": 1,
    "order_id": "O1",
    "order_date": "1/8/2016",
    "ship_date": "1/12/2016",
    "ship_mode": "second class",
    "customer_id": "C1",
    "customer_name": "alex doe",
    "segment": "consumer",
    "country": "United States",
    "city": "salem",
    "state": "oregon",
    "postal_code": "97301",
    "region": "West",
    "product_id": "P1",
    "category": "furniture",
    "sub_category": "general",
    "product_name": "Desk lamp",
    "sales": 100.0,
    "quantity": 2,
    "discount": 0.2,
    "profit": 25.0,
}

HEADER = ",".join(name.replace("_", " ").title() for name in BRONZE)

FEED_START = datetime(2025, 1, 1, tzinfo=UTC)

# Ratios and fitted values may differ by floating-point error. Other numbers must match exactly.
UNROUNDED_COLUMNS = {
    "avg_7d",
    "avg_28d",
    "avg_days",
    "avg_gap_days",
    "break_even_discount",
    "cumulative_share",
    "intercept",
    "price_effect",
    "r_squared",
    "revenue_share",
    "slope",
    "volume_effect",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_line(**values: object) -> dict:
    """Build a bronze order line from valid defaults, overridden by ``values``."""
    return {**BASE_LINE, **values}


def make_change(
    update_id: int, kind: str, hour: float, delay: float = 0, **values: object
) -> dict:
    """Build a CDC event at ``hour`` hours after ``FEED_START``, received ``delay`` hours later."""
    changed_at = FEED_START + timedelta(hours=hour)
    return {
        "update_id": update_id,
        "change_type": kind,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
        **(
            {**dict.fromkeys(BRONZE), **values}
            if kind == "delete"
            else make_line(**values)
        ),
    }


def record(**values: object) -> str:
    """Serialize ``make_line(**values)`` as a CSV record matching ``HEADER``."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(make_line(**values).values())
    return buffer.getvalue()


def write_export(path: Path, lines: Sequence[str], line_end: str = "\n") -> str:
    """Write a Latin-1 file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode("latin-1"))
    return str(path.parent)


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Columns
) -> DataFrame:
    return create_small_dataframe(
        spark, ([row[name] for name in schema] for row in rows), schema
    )


def bronze(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, rows, BRONZE)


def silver(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Clean and materialize ``rows`` so that downstream plans exclude the cleaning steps."""
    cleaned_df = clean_orders(bronze(spark, rows))
    return spark.createDataFrame(cleaned_df.toArrow(), cleaned_df.schema)


def create_changes_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, rows, CHANGES)


def as_text(row: Mapping) -> dict:
    return {name: None if value is None else str(value) for name, value in row.items()}


def create_manual_entry_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, map(as_text, rows), BRANCH_LINES)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Simulate a new session by returning a warehouse with the same storage and empty catalog."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.prefix}again_")


def evaluate(
    spark: SparkSession, expression: str, values: Iterable, sql_type: str
) -> list:
    """Evaluate a SQL ``expression`` for each of ``values``, exposed as column ``x``."""
    df = create_small_dataframe(spark, ([value] for value in values), {"x": sql_type})
    return [row[0] for row in df.selectExpr(expression).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture the plan of every Parquet write, checkpoint and collect in the block, by session."""
    plans = defaultdict(list)

    def with_plan_capture(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans[df.sparkSession].append(get_physical_plan(df))
            return action(instance, *args, **kwargs)

        return wrapper

    actions = {
        "parquet": DataFrameWriter,
        "checkpoint": ClassicFrame,
        "collect": ClassicFrame,
    }
    with pytest.MonkeyPatch.context() as patch:
        for name, cls in actions.items():
            patch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        yield plans


def connect_duckdb(extracts_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract in ``extracts_dir``."""
    connection = duckdb.connect()
    for name in EXTRACTS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{extracts_dir}/{name}.parquet')"
        )
    return connection


def by_sql(name: str, extracts_dir: str | Path) -> pa.Table:
    """Run the reference query ``name`` in DuckDB against the extracts in ``extracts_dir``."""
    with connect_duckdb(extracts_dir) as connection:
        return connection.sql(load_reference_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring order but counting duplicates."""
    actual_table = _sort_table(actual)
    expected_table = _sort_table(expected)
    assert (
        actual_table.column_names == expected_table.column_names
    ), f"{actual_table.column_names} != {expected_table.column_names}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual_table.column_names:
        expected_column = expected_table[name].cast(actual_table[name].type)
        if not actual_table[name].equals(expected_column):
            for index, (a, b) in enumerate(
                zip(actual_table[name].to_pylist(), expected_column.to_pylist())
            ):
                assert _values_match(
                    name, a, b
                ), f"{name} is {a!r} in {expected_table.take([index]).to_pylist()}"


def _values_match(column_name: str, a: object, b: object) -> bool:
    if not (isinstance(a, float) and isinstance(b, float)):
        return a == b
    if column_name in UNROUNDED_COLUMNS:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b or (math.isnan(a) and math.isnan(b))


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    names = sorted(
        table.column_names, key=lambda name: (name in UNROUNDED_COLUMNS, name)
    )
    return table.select(names).sort_by([(name, "ascending") for name in names])
