from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import reopen_warehouse, collect_sorted_tuples
from tillbook.session import run_concurrently
from tillbook.sources import scratch, upsert_log
from tillbook.sources.files import StateFile
from tillbook.sources.tables import SchemaError
from tillbook.sources.warehouse import Warehouse


def list_data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_store_overwrites_data_and_schema_in_storage_and_catalog(spark, warehouse):
    for row_count in (5, 3):
        warehouse.store("gold.things", spark.range(row_count))
        assert warehouse.published("gold.things").count() == row_count
    warehouse.store("gold.things", spark.range(1).selectExpr("'a' AS name"))
    assert collect_sorted_tuples(warehouse.published("gold.things")) == [("a",)]
    assert collect_sorted_tuples(reopen_warehouse(warehouse).read("gold.things")) == [
        ("a",)
    ]


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "o'vrel & sons"), "odd_path_")
    warehouse.store("gold.things", spark.range(2))
    assert collect_sorted_tuples(warehouse.published("gold.things")) == [(0,), (1,)]


def test_replace_supports_self_overwrite_and_empty_input(spark, warehouse):
    table = warehouse.table("gold.things")
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_tuples(table.read()) == [(10,), (11,)]
    table.replace(table.read().filter("id < 0"))
    assert collect_sorted_tuples(reopen_warehouse(warehouse).read("gold.things")) == []


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("gold.things")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="halfway"):
        table.replace(
            spark.range(9).selectExpr("if(id = 5, raise_error('halfway'), id) AS id")
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


@pytest.mark.parametrize(
    "columns",
    [["id"], ["id", "id AS n", "id AS extra"], ["id", "int(id) AS n"], ["id", "id"]],
)
def test_table_enforces_declared_schema(spark, warehouse, columns):
    table = warehouse.table("silver.things", {"id": "bigint", "n": "bigint"})
    with pytest.raises(SchemaError):
        table.replace(spark.range(1).selectExpr(*columns))
    assert not table.exists()


def test_write_partition_is_idempotent(spark, warehouse):
    table = warehouse.table(
        "audit.things", {"id": "bigint", "batch": "bigint"}, "batch"
    )
    for batch in (0, 1, 1):
        table.write_partition(spark.range(1), batch)
    assert collect_sorted_tuples(table.read()) == [(0, 0), (0, 1)]


def test_write_stage_failure_preserves_partitioned_table(spark, warehouse, monkeypatch):
    table = warehouse.table("silver.things", {"id": "bigint", "part": "bigint"}, "part")
    table.replace(spark.range(3).selectExpr("id", "nullif(id, 0) AS part"))
    table.replace(table.read().filter("id = 2"))
    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 5, raise_error('halfway'), id) AS part"
    )
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="halfway"
    ):
        patch.setattr(table, "_clustered", lambda df: df)
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(2, 2)]


def test_upsert_log_appends_batches_until_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upsert_log, "BATCHES_BETWEEN_COMPACTIONS", 2)
    log = upsert_log.UpsertLog(warehouse, "live.things", ["id"])
    log.write(spark.range(5).selectExpr("id", "0 AS value"), 0)
    initial_files = list_data_files(warehouse.root)
    for batch_no in (1, 1, 2, 3):
        log.write(
            spark.range(batch_no, 4).selectExpr("id", f"{batch_no} AS value"), batch_no
        )
        log.compact_if_due()
        assert (initial_files <= list_data_files(warehouse.root)) == (batch_no == 1)
    log.publish(["id", "value"], "true")
    expected = [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)]
    assert (
        collect_sorted_tuples(log.read())
        == collect_sorted_tuples(warehouse.published("live.things"))
        == expected
    )
    assert collect_sorted_tuples(log.read(through=2, keys=spark.range(3, 4))) == [
        (3, 2)
    ]


def test_state_file_recovers_from_partial_write(spark, tmp_path):
    state = StateFile(spark, str(tmp_path))
    state.update(merges=7)
    (tmp_path / "0.json").write_text('{"merges": 8, "ser')
    assert state.read()["merges"] == 7


def test_scratch_space_uses_session_checkpoint_folder(spark):
    checkpoint_folder = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert scratch.create_temp_folder(spark).startswith(checkpoint_folder)
    assert all(
        checkpoint_folder in path for path in scratch.spool(spark.range(3)).inputFiles()
    )


def test_short_lived_context_deletes_only_its_own_folders_on_exit(spark):
    outer_folder = scratch.create_temp_folder(spark)
    with scratch.short_lived():
        (scoped_folder,) = run_concurrently(
            spark, [lambda: scratch.create_temp_folder(spark)]
        )
        assert Path(scoped_folder).exists()
    assert Path(outer_folder).exists()
    assert not Path(scoped_folder).exists()


def test_cluster_requires_configured_checkpoint_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
