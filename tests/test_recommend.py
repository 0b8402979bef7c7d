"""Test the optimizations that reduce the recommender's shuffle size."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tillbook.operators.running import with_group_aggregates
from tillbook.predictive import recommend


def test_group_aggregates_match_window_with_skewed_and_null_keys(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id div 10 END AS key"
    df = spark.range(400).selectExpr("id", key_expr)
    expected = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(
        with_group_aggregates(df, ["key"], {"total": F.sum("id")}), expected
    )


def test_candidates_skip_purchased_ranks_without_explode(spark):
    ranked_items = spark.range(1, 99).selectExpr(
        "0 AS community", "id place", "id item", "1 / id share"
    )
    purchased_bitmask = sum(1 << rank for rank in range(1, 63) if rank != 2)
    affinities = spark.range(1).selectExpr(
        "id AS customer_id",
        "0 AS community",
        "1D AS pull",
        f"{purchased_bitmask}L AS in_front",
    )
    candidates = recommend._candidates_from_head(affinities, ranked_items, 2)
    assert "explode" not in get_physical_plan(candidates)
    assert collect_sorted_tuples(candidates, "item") == [(2,), (63,)]
