"""Test streaming jobs with late, duplicate and out-of-order changes, and a crash after a write."""

from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FEED_START,
    HEADER,
    make_change,
    create_changes_df,
    make_line,
    record,
    reopen_warehouse,
    silver,
    collect_sorted_tuples,
    write_export,
)
from tillbook.session import configured
from tillbook.streaming.alerts import MarginAlerts, UnshippedLines
from tillbook.streaming.feed import read_feed
from tillbook.streaming.ingest import (
    ExportsToGold,
    LineCleaner,
    SilverUpsert,
    read_export_stream,
)
from tillbook.streaming.totals import CustomerTotals, HourlyRevenue, QualityMonitor

HOURS_PER_YEAR = 365 * 24


def run_and_crash_before_commit(job, source):
    """Run ``job`` and inject a failure between writing a micro-batch and committing it."""
    store_batch = job.store_batch

    def store_and_fail(batch_df, batch_id):
        store_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.store_batch = store_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.start(source).awaitTermination()


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Run a job on two batches, crash it on the second, and return its report after a restart."""
    input_folder = str(tmp_path / "inbox")

    def append_to_feed(changes):
        create_changes_df(spark, changes).coalesce(1).write.parquet(
            input_folder, "append"
        )
        return read_feed(spark, input_folder)

    def run_job(make_job, first_batch, second_batch):
        make_job(warehouse).start(append_to_feed(first_batch)).awaitTermination()
        run_and_crash_before_commit(make_job(warehouse), append_to_feed(second_batch))
        restarted = make_job(reopen_warehouse(warehouse))
        restarted.start(read_feed(spark, input_folder)).awaitTermination()
        assert not (Path(restarted.checkpoint_folder) / "state").exists()
        return restarted.report()

    return run_job


def test_exports_are_ingested_exactly_once(spark, warehouse, tmp_path):
    folder = str(tmp_path / "in")
    write_export(
        tmp_path / "in/file_id=1/a.csv", [HEADER, record(), record(order_id="O2")]
    )
    write_export(tmp_path / "in/file_id=4/a.csv", [])
    ExportsToGold(warehouse, folder, 1).start(
        read_export_stream(spark, folder)
    ).awaitTermination()

    write_export(tmp_path / "in/file_id=2/a.csv", [HEADER, record()])
    for shard in "ab":
        write_export(
            tmp_path / f"in/file_id=3/{shard}.csv", [HEADER, record(quantity=None)]
        )
    write_export(tmp_path / "in/file_id=5/a.csv", ["\xef\xbb\xbfOrder ID", "A", "B"])
    write_export(tmp_path / "in/file_id=6/a.csv", [HEADER, record(), record()])
    run_and_crash_before_commit(
        ExportsToGold(warehouse, folder, 1), read_export_stream(spark, folder)
    )

    job = ExportsToGold(reopen_warehouse(warehouse), folder, 1)
    job.start(read_export_stream(spark, folder)).awaitTermination()
    assert collect_sorted_tuples(job.report()) == [
        ("1", True, 2, 2, 4),
        ("2", False, 0, 0, 0),
        ("3", True, 2, 1, 0),
        ("4", False, 0, 0, 0),
        ("5", False, 0, 0, 0),
        ("6", True, 2, 1, 4),
    ]
    rejected = (
        job.verdicts.read().union(job.cleaned_verdicts.read()).filter("NOT accepted")
    )
    assert collect_sorted_tuples(rejected, "file_id", "failed_checks") == [
        ("2", "minimum_row_count"),
        ("3", "no_negative_quantity"),
        ("4", "file_has_rows,order_id_column_exists,minimum_row_count"),
        ("5", "order_id_column_exists"),
    ]
    assert collect_sorted_tuples(
        job.warehouse.read("gold.fact_profitability"), "total_revenue"
    ) == [(400,)]


def test_changes_are_routed_exactly_once(run):
    valid = make_change(1, "insert", HOURS_PER_YEAR)
    unshipped = make_change(2, "update", 0, ship_date=None)
    second_batch = [valid, unshipped, unshipped, make_change(3, "delete", 0, row_id=1)]
    assert collect_sorted_tuples(
        run(LineCleaner, [valid], second_batch), "update_id", "destination"
    ) == [
        (1, "silver"),
        (2, "quarantine"),
    ]


def test_running_job_processes_backlog_in_bounded_batches(spark, warehouse, tmp_path):
    input_folder = str(tmp_path / "inbox")
    for update_id in (1, 2):
        create_changes_df(spark, [make_change(update_id, "insert", 0)]).write.parquet(
            input_folder, "append"
        )
    job = LineCleaner(warehouse)
    query = job.start(
        read_feed(spark, input_folder, bytes_per_batch=1), every="1 second"
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert collect_sorted_tuples(job.silver.read(), "update_id", "batch_id") == [
        (1, 0),
        (2, 1),
    ]


def test_late_update_does_not_restore_deleted_line(spark, warehouse, run):
    def make_job(warehouse):
        job = SilverUpsert(warehouse, with_gold=False)
        job.seed(silver(spark, [make_line(row_id=1), make_line(row_id=2)]))
        return job

    first_batch = [make_change(5, "delete", 9, row_id=1)]
    second_batch = [
        make_change(6, "update", 8, row_id=1),
        make_change(7, "update", 8, row_id=2, sales=7.0),
    ]
    assert collect_sorted_tuples(
        run(make_job, first_batch, second_batch),
        "row_id",
        "update_id",
        "is_live",
        "sales",
    ) == [
        (1, 5, False, None),
        (2, 7, True, 7.0),
    ]


def test_hourly_revenue_includes_year_late_lines_in_any_time_zone(spark, run):
    on_time = make_change(1, "insert", 0.1, delay=1)
    first_batch = [
        on_time,
        make_change(2, "insert", HOURS_PER_YEAR, region=None, sales=None),
    ]
    second_batch = [
        on_time,
        make_change(3, "insert", 0.9, delay=HOURS_PER_YEAR),
        make_change(4, "update", 0),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        hourly_rows = collect_sorted_tuples(
            run(HourlyRevenue, first_batch, second_batch)
        )
    assert [(start.astimezone(UTC), *metrics) for start, *metrics in hourly_rows] == [
        (FEED_START, "WEST", 2, 1, 200.0, 50.0, 1),
        (FEED_START + timedelta(hours=HOURS_PER_YEAR), None, 1, 1, 0.0, 25.0, 0),
    ]


def test_quality_monitor_counts_line_in_four_sliding_windows(run):
    invalid = make_change(1, "insert", 6, quantity=0)
    windows = run(QualityMonitor, [invalid], [invalid, make_change(2, "update", 5.99)])
    failure_rates = windows.filter("check_name = 'no_negative_quantity'").orderBy(
        "window_start"
    )
    assert [row.failing_share for row in failure_rates.collect()] == [
        0,
        0.5,
        0.5,
        0.5,
        1,
    ]


def test_customer_totals_update_when_line_is_reassigned(spark, warehouse, run):
    lines = [
        make_line(row_id=1),
        make_line(row_id=1),
        make_line(row_id=2, customer_id="C2"),
    ]
    CustomerTotals(warehouse).seed(silver(spark, lines))
    inserted = make_change(1, "insert", 0, row_id=3, customer_id="C3", sales=None)
    reassigned = make_change(2, "update", 1, row_id=1, customer_id="C2", profit=-0.1)
    assert collect_sorted_tuples(
        run(CustomerTotals, [inserted], [inserted, reassigned])
    ) == [
        ("C2", 2, 1, 200.0, 24.9),
        ("C3", 1, 0, 0.0, 25.0),
    ]


def test_small_batch_writes_only_changed_totals(spark, warehouse):
    job = CustomerTotals(warehouse)
    job.seed(
        silver(spark, [make_line(row_id=n, customer_id=f"C{n}") for n in range(50)])
    )
    job.store_batch(
        create_changes_df(spark, [make_change(1, "insert", 0, row_id=50)]), 0
    )
    rows_per_batch = (
        warehouse.published("live.customer_totals_log").groupBy("batch_no").count()
    )
    assert collect_sorted_tuples(rows_per_batch) == [(0, 50), (1, 1)]


@pytest.mark.usefixtures("no_broadcast")
def test_margin_alerts_are_raised_exactly_once(spark, warehouse, run):
    MarginAlerts(warehouse).seed(silver(spark, [make_line(profit=30.1)]))
    low_margin = make_change(1, "insert", 0, profit=0.1)
    unknown_product = make_change(3, "update", 0, profit=100.01, product_id=None)
    alerts = run(
        MarginAlerts,
        [low_margin],
        [low_margin, make_change(2, "insert", 0, profit=0.11), unknown_product],
    )
    assert collect_sorted_tuples(alerts, "update_id", "usual_margin", "reason") == [
        (1, 30.1, "below_usual"),
        (3, None, "out_of_range"),
    ]


def test_late_arriving_shipment_retracts_overdue_alert(run):
    unshipped = [
        make_change(n, "insert", 10, row_id=n, ship_date=None) for n in range(1, 6)
    ]
    first_batch = [
        *unshipped[:4],
        make_change(15, "delete", 10, row_id=5),
        make_change(16, "update", 200, row_id=9),
    ]
    second_batch = [
        *unshipped[3:],
        make_change(11, "update", 130, row_id=1),
        make_change(12, "update", 130.01, row_id=2),
        make_change(13, "update", 9.99, row_id=3),
        make_change(17, "insert", 80, row_id=7, ship_date=None),
    ]
    assert collect_sorted_tuples(
        run(UnshippedLines, first_batch, second_batch), "update_id"
    ) == [(2,), (3,), (4,)]


def test_unshipped_line_times_out_when_event_time_advances(run):
    first_batch = [make_change(1, "insert", 0, ship_date=None)]
    second_batch = [make_change(2, "delete", HOURS_PER_YEAR, row_id=9)]
    assert collect_sorted_tuples(
        run(UnshippedLines, first_batch, second_batch), "update_id"
    ) == [(1,)]
