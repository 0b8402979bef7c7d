"""Tests that large tables are aggregated and written without shuffling wide rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.support import assert_same_rows, get_physical_plan, recorded_plans
from tillbook.operators import grouping
from tillbook.sources import tables
from tillbook.sources.scratch import spool


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("clashing", [False, True])
def test_staged_aggregation_is_exact_despite_hash_collisions(
    spark, monkeypatch, clashing
):
    if clashing:
        monkeypatch.setattr(grouping, "fingerprint", lambda keys: xxhash64(keys[0]))
    df = spark.range(90).selectExpr(
        "id",
        "nullif(id % 2, 0) AS a",
        "nullif(id % 3, 0) AS b",
        "nullif(id % 4, 0) AS value",
    )
    measures = {"different": grouping.CountDistinct("value"), "total": F.sum("id")}
    actual_df = grouping.aggregate_in_steps(df, ["a", "b"], measures)
    assert ("partial_sum" in get_physical_plan(actual_df)) == clashing
    assert actual_df.columns == ["a", "b", "different", "total"]
    assert_same_rows(actual_df, grouping.aggregate_at_once(df, ["a", "b"], measures))


def test_large_scan_is_written_without_shuffle(spark, warehouse):
    row_count = tables.IN_PLACE_WRITE_BYTES // 8
    df = spool(
        spark.range(row_count).selectExpr("xxhash64(id) AS id", "id % 3 AS part")
    )
    table = warehouse.table("silver.things", {"id": "bigint", "part": "bigint"}, "part")
    with recorded_plans() as plans:
        table.replace(df)
    assert "Exchange" not in "".join(plans[spark])
    assert (table.partitions(), table.read().count()) == (["0", "1", "2"], row_count)
