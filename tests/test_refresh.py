"""Test the daily refresh: quality gates, retries and resuming interrupted runs."""

from pathlib import Path

import pytest

from tests.support import (
    HEADER,
    record,
    reopen_warehouse,
    collect_sorted_tuples,
    write_export,
)
from tillbook.plans import gold, refresh
from tillbook.sources.warehouse import BRONZE_TABLE


def run(warehouse, exports, run_id=None):
    return refresh.run_refresh(warehouse, exports, run_id, retry_wait=0, minimum_rows=1)


def list_layer_files(warehouse, *layers):
    return {
        path
        for layer in layers
        for path in Path(warehouse.folder(layer)).rglob("*.parquet")
    }


@pytest.fixture
def exports(tmp_path):
    return write_export(
        tmp_path / "monday/a.csv", [HEADER, record(), record(profit=500.0)]
    )


def test_interrupted_run_resumes_and_rejected_run_preserves_silver_and_gold(
    warehouse, exports, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(gold.facts, "fact_sales", interrupt)
        run(warehouse, exports, "monday")
    assert warehouse.table("gold.dim_products").exists()
    assert not refresh.RunJournal(warehouse, "monday").finished("gold")
    loaded_files = list_layer_files(warehouse, "bronze", "silver")

    resumed = run(reopen_warehouse(warehouse), exports, "monday")
    assert resumed.finished
    assert list_layer_files(warehouse, "bronze", "silver") == loaded_files
    assert collect_sorted_tuples(resumed.summary()) == [
        ("bronze", "ok", 1, 2),
        ("gold", "ok", 2, 6),
        ("silver", "ok", 1, 2),
        ("test", "ok", 1, 1),
    ]

    published_files = list_layer_files(warehouse, "silver", "gold")
    invalid_exports = write_export(
        tmp_path / "tuesday/a.csv", [HEADER, *[record(quantity=0)] * 3]
    )
    rejected = run(warehouse, invalid_exports)
    assert not rejected.finished
    assert rejected.journal.attempts("silver") == 2
    assert list_layer_files(warehouse, "silver", "gold") == published_files
    assert collect_sorted_tuples(rejected.report().drop("item").distinct()) == [
        ("bronze", "ok", 3, None),
        ("gold", "skipped", None, None),
        ("silver", "failed", None, None),
        ("test", "skipped", None, None),
    ]


def test_skips_downstream_stages_when_no_export_is_accepted(warehouse, tmp_path):
    result = run(warehouse, write_export(tmp_path / "in/a.csv", [HEADER]))
    assert not warehouse.table(BRONZE_TABLE).exists()
    assert result.report().count() == 22
    assert collect_sorted_tuples(result.summary()) == [
        ("bronze", "failed", 2, None),
        ("gold", "skipped", 0, None),
        ("silver", "skipped", 0, None),
        ("test", "skipped", 0, None),
    ]


def test_retries_once_after_five_minutes_then_raises(warehouse, exports, monkeypatch):
    events = []

    def fail(*_, **__):
        events.append("attempt")
        raise OSError("storage is away")

    monkeypatch.setattr(refresh, "load_bronze", fail)
    monkeypatch.setattr(refresh, "sleep", events.append)
    with pytest.raises(OSError, match="storage is away"):
        refresh.run_refresh(warehouse, exports)
    assert events == ["attempt", 300, "attempt"]
