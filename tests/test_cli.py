from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADER,
    bronze,
    make_change,
    data_dir,
    create_changes_df,
    make_line,
    record,
    reopen_warehouse,
    silver,
    collect_sorted_tuples,
    write_export,
)
from tillbook import cli
from tillbook.plans.releases import Releases
from tillbook.plans.star import FACT_TABLE
from tillbook.sources.warehouse import (
    BRONZE_TABLE,
    SILVER_TABLE,
    SILVER_VIEW,
    STAGING_VIEW,
)
from tillbook.streaming.totals import CustomerTotals

NO_MIN_ROWS_FLAG = "--minimum-rows=0"


@pytest.fixture
def command(warehouse):
    def run(*args):
        return cli.main(
            [*args, "--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        )

    return run


def test_pipeline_steps_run_individually(command, warehouse, tmp_path):
    exports_dir = write_export(tmp_path / "in/a.csv", [HEADER, record()])
    assert command("bronze", exports_dir) == 1
    assert command("bronze", exports_dir, NO_MIN_ROWS_FLAG) == 0
    assert command("silver") == 1
    assert command("silver", NO_MIN_ROWS_FLAG) == 0
    assert [command(step) for step in ("gold", "test", "star")] == [0, 0, 0]
    assert collect_sorted_tuples(
        warehouse.published("gold.fact_sales"), "product_name"
    ) == [("Desk Lamp",)]
    assert warehouse.read(FACT_TABLE).count() == 1


def test_failing_data_tests_return_nonzero_exit_code(command, warehouse, tmp_path):
    exports_dir = write_export(tmp_path / "in/a.csv", [HEADER, record(sales=0)])
    assert command("refresh", exports_dir, NO_MIN_ROWS_FLAG) == 1
    assert warehouse.read("gold.fact_profitability").count() == 1
    assert command("test", "--from-view") == 1


def test_quarantine_flag_loads_only_valid_rows(spark, command, warehouse, tmp_path):
    source_path = str(tmp_path / "extract")
    bronze(spark, [make_line(), make_line(row_id=2, quantity=0)]).write.parquet(
        source_path
    )
    assert command("silver", "--source", source_path, "--quarantine") == 0
    assert collect_sorted_tuples(warehouse.read(SILVER_TABLE), "row_id") == [(1,)]


def test_corrections_bootstrap_tables_from_silver(spark, command, warehouse, tmp_path):
    warehouse.store(
        BRONZE_TABLE,
        bronze(spark, [make_line(), make_line(row_id=2, order_date="2/1/2016")]),
    )
    restated_path = str(tmp_path / "restated")
    changes_path = str(tmp_path / "changes")
    bronze(spark, [make_line(row_id=3)]).write.parquet(restated_path)
    create_changes_df(spark, [make_change(1, "delete", 0, row_id=2)]).write.parquet(
        changes_path
    )

    assert command("backfill", restated_path, "--from-view") == 0
    assert collect_sorted_tuples(warehouse.read(SILVER_TABLE), "row_id") == [(2,), (3,)]
    assert command("merge", changes_path, "--from-view") == 0
    months = collect_sorted_tuples(
        warehouse.published("live.fact_profitability"), "order_year_month"
    )
    assert months == [("2016-01",)]
    assert command("stream", "customer_totals", changes_path, "--from-view") == 0
    assert collect_sorted_tuples(CustomerTotals(warehouse).report(), "line_count") == [
        (1,)
    ]


def test_corrections_propagate_to_gold_and_reset_on_refresh(
    spark, command, warehouse, tmp_path
):
    february_records = (
        record(row_id=n, order_date="2/1/2016", ship_date="2/2/2016") for n in (2, 3)
    )
    exports_dir = write_export(
        tmp_path / "in/a.csv", [HEADER, record(), *february_records]
    )
    restated_path = str(tmp_path / "restated")
    changes_path = str(tmp_path / "changes")
    bronze(spark, [make_line(row_id=4, sales=7.0)]).write.parquet(restated_path)
    create_changes_df(spark, [make_change(1, "delete", 0, row_id=2)]).write.parquet(
        changes_path
    )

    def assert_published_row_ids(*row_ids):
        for name in (SILVER_VIEW, "gold.fact_sales", "live.fact_sales"):
            assert collect_sorted_tuples(warehouse.published(name), "row_id") == list(
                zip(row_ids)
            )

    assert (
        command("refresh", exports_dir, NO_MIN_ROWS_FLAG)
        == command("backfill", restated_path)
        == 0
    )
    assert (
        command("merge", changes_path)
        == command("gold")
        == command("report", "order_summary")
        == 0
    )
    assert_published_row_ids(3, 4)
    assert collect_sorted_tuples(
        warehouse.published("reports.order_summary"), "revenue"
    ) == [(107,)]
    assert command("test") == 1, "the restated line has a margin of over 100 percent"

    assert command("refresh", exports_dir, NO_MIN_ROWS_FLAG) == 0
    assert_published_row_ids(1, 2, 3)
    assert command("merge", changes_path) == command("gold") == 0
    assert_published_row_ids(1, 3)


def test_watched_exports_propagate_to_gold_and_persist_after_silver_load(
    command, warehouse, tmp_path
):
    assert (
        command(
            "watch",
            write_export(tmp_path / "in/a.csv", [HEADER, record()]),
            NO_MIN_ROWS_FLAG,
        )
        == 0
    )
    assert command("silver", NO_MIN_ROWS_FLAG) == 0
    for name in (STAGING_VIEW, SILVER_VIEW, "gold.fact_sales"):
        assert warehouse.published(name).count() == 1


def test_release_rollback_does_not_require_silver(spark, command, warehouse):
    for row_id in (1, 2):
        warehouse.store(SILVER_TABLE, silver(spark, [make_line(row_id=row_id)]))
        assert command("release") == 0
        assert collect_sorted_tuples(
            warehouse.published("published.fact_sales"), "row_id"
        ) == [(row_id,)]
    warehouse.table(SILVER_TABLE).clear()
    assert command("rollback") == 0

    release_manager = Releases(reopen_warehouse(warehouse))
    release_manager.attach()
    assert collect_sorted_tuples(
        release_manager.warehouse.published("published.fact_sales"), "row_id"
    ) == [(1,)]
    with pytest.raises(ValueError, match="no earlier release"):
        release_manager.roll_back()


def test_erase_removes_customer_pii_from_all_stored_files(
    spark, command, warehouse, tmp_path
):
    customer_pii = {
        "customer_id": "gone",
        "customer_name": "gone",
        "city": "gone",
        "postal_code": "gone",
    }
    undated_line = make_line(
        **customer_pii | {"customer_id": "gone "},
        row_id=2,
        order_date=None,
        order_id=None
    )
    warehouse.store(
        BRONZE_TABLE,
        bronze(spark, [make_line(**customer_pii), undated_line, make_line(row_id=3)]),
    )
    returning_customer_insert = make_change(
        2, "insert", 0, row_id=4, order_date="1/1/2020"
    )
    changes = [make_change(1, "update", 0, **customer_pii), returning_customer_insert]
    create_changes_df(spark, changes).write.parquet(str(tmp_path / "changes"))
    assert (
        command("merge", str(tmp_path / "changes"), "--from-view")
        == command("gold")
        == 0
    )
    assert command("erase", "2020-01-01") == 0

    for path in Path(warehouse.root).rglob("*.parquet"):
        assert "gone" not in str(pq.ParquetFile(path).read().to_pylist()).lower(), path
    bronze_rows = collect_sorted_tuples(
        warehouse.read(BRONZE_TABLE), "row_id", "customer_id", "sales"
    )
    assert bronze_rows == [(1, None, 100), (2, None, 100), (3, "C1", 100)]


def test_reports_and_predictions_are_stored_as_tables(spark, command, warehouse):
    warehouse.store(SILVER_TABLE, silver(spark, [make_line(), make_line()]))
    assert command("report", "order_summary") == 0
    assert collect_sorted_tuples(
        warehouse.published("reports.order_summary"), "revenue"
    ) == [(200,)]
    assert command("report", "revenue_forecast", "--cutoff", "2016-02-01") == 0
    assert (
        collect_sorted_tuples(
            warehouse.read("reports.revenue_forecast"), "forecast_revenue"
        )
        == [(200,)] * 6
    )


def test_query_command_writes_full_result(spark, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "validate_cleaned", data_dir("sf0.001"), "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 7


def test_list_command_describes_each_query_in_one_line(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.QUERIES)
    assert all(query.__doc__ for query in cli.QUERIES.values())
