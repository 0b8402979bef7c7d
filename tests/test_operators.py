"""Tests comparing generic operators with brute force, covering data skew and large-scale code paths."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_sorted_tuples,
)
from tillbook.operators import running
from tillbook.operators.components import connected_components
from tillbook.operators.joins import Lookup, join_lookups, with_reliable_size_estimate
from tillbook.operators.pairs import frequent_pairs, similar_sets
from tillbook.operators.rows import explode_range, split_by_range
from tillbook.operators.sizes import repartition_small_scan
from tillbook.session import configured
from tillbook.sources.extracts import raw_lines_path
from tillbook.sources.tables import create_small_dataframe


def create_bigint_df(spark, rows, *columns):
    return create_small_dataframe(spark, rows, dict.fromkeys(columns, "bigint"))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return spark.range(0, 4000, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def labels(spark):
    return create_bigint_df(
        spark, [(0, 1), (0, 2), (5, 3), (None, 4), (-1, 5)], "key", "label"
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, labels, how):
    joined_df = join_lookups(skewed, Lookup(labels, ["key"], how))
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(labels, "key", how))
    assert join_lookups(skewed.filter("id < 0"), Lookup(labels, ["key"], how)).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_supports_null_safe_join(skewed, labels):
    joined_df = join_lookups(skewed, Lookup(labels, ["key"], "inner", match_nulls=True))
    assert dict(joined_df.groupBy("label").count().collect()) == {
        1: 2000,
        2: 2000,
        3: 1,
        4: 1000,
    }


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_distributed_across_partitions(spark, skewed, labels):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookups(skewed, Lookup(labels, ["key"]))
        partitions_df = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).filter("key = 0")
        assert partitions_df.distinct().count() >= 4


def test_small_lookup_is_broadcast(skewed, labels):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookups(skewed, Lookup(labels, ["key"]))
    )


@pytest.mark.usefixtures("no_broadcast")
def test_large_lookup_is_materialized_only_once(skewed):
    materialized_df = with_reliable_size_estimate(skewed.groupBy("key").count()).select(
        "key"
    )
    assert materialized_df.inputFiles()
    assert with_reliable_size_estimate(materialized_df) is materialized_df


def test_small_scan_is_repartitioned_evenly_with_pushdown_and_column_pruning(spark):
    scan_df = spark.read.parquet(raw_lines_path(data_dir("sf0.1")))
    lines_df = (
        repartition_small_scan(scan_df)
        .filter("order_id IS NOT NULL")
        .select("order_id")
    )
    assert repartition_small_scan(scan_df).columns == scan_df.columns
    assert "PushedFilters: [IsNotNull(order_id)]" in get_physical_plan(lines_df)
    assert "product_name" not in get_physical_plan(lines_df)
    partition_sizes = [
        size for _, size in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == scan_df.filter("order_id IS NOT NULL").count()
    assert spark.sparkContext.defaultParallelism <= 2 or max(
        partition_sizes
    ) < 1.1 * min(partition_sizes)


@pytest.fixture
def many_slices(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.usefixtures("many_slices")
def test_running_totals_continue_across_partitions(spark):
    amounts = random.Random(3).choices(range(-50, 50), k=500)
    df = create_bigint_df(spark, enumerate(amounts), "place", "amount")
    totals_df = running.running_totals(df, ["place"], {"sum": col("amount")})
    expected = [
        (index, running_sum, sum(amounts))
        for index, running_sum in enumerate(accumulate(amounts))
    ]
    assert (
        collect_sorted_tuples(totals_df, "place", "running_sum", "total_sum")
        == expected
    )


@pytest.mark.usefixtures("many_slices")
def test_medians_are_exact_for_groups_spanning_partitions(spark):
    rng = random.Random(4)
    group_sizes = {None: 600, 1: 1, 2: 2, 3: 75}
    groups = {key: rng.choices(range(300), k=size) for key, size in group_sizes.items()}
    df = create_bigint_df(
        spark, [(key, v) for key, values in groups.items() for v in values], "key", "v"
    )
    expected = [
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    ]
    assert collect_sorted_tuples(running.exact_medians(df, ["key"], "v")) == expected


def test_gaps_are_forward_filled_and_flagged(spark):
    series_df = create_bigint_df(
        spark, [(None, 1, 10), (None, 4, 40), (7, 2, 20)], "key", "step", "value"
    )
    filled_df = running.fill_gaps(series_df, ["key"], "step")
    assert collect_sorted_tuples(filled_df, "key", "step", "value", "is_gap") == [
        (None, 1, 10, False),
        (None, 2, 10, True),
        (None, 3, 10, True),
        (None, 4, 40, False),
        (7, 2, 20, False),
    ]


@pytest.mark.parametrize("values", [[], [7, 7], [-(2**63), -1, 0, 0, 2**63 - 1]])
def test_split_by_range_returns_every_row_once_in_order(spark, values):
    splits = split_by_range(
        create_bigint_df(spark, ([value] for value in values), "id"), "id", 3
    )
    assert [
        value for split_df in splits for (value,) in collect_sorted_tuples(split_df)
    ] == values


def test_explode_range_is_contiguous_across_chunks(spark):
    exploded_df = explode_range(
        create_bigint_df(spark, [(0,), (None,), (25_001,)], "last"), col("last"), "n"
    )
    stats = exploded_df.selectExpr(
        "count(*)", "count(DISTINCT n)", "min(n)", "max(n)"
    ).first()
    assert tuple(stats) == (25_001, 25_001, 1, 25_001)


@pytest.mark.parametrize(("minimum", "tile"), [(3, 256), (3, 4), (7, 4), (1, 4)])
def test_frequent_pairs_are_exact_with_oversized_groups(spark, minimum, tile):
    rng = random.Random(5)
    groups = [
        rng.sample(range(30), size) for size in [30, 30, 25, 12, 12, 9, 9, *[3] * 90, 1]
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    actual_df = frequent_pairs(
        create_bigint_df(spark, rows, "group", "item"), minimum, tile
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= minimum
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(6)
    token_sets = [set()]
    for size in [*range(1, 24), 60]:
        base_tokens = rng.sample(range(80), size)
        for _ in range(8):
            sampled_tokens = rng.sample(
                base_tokens, max(1, size - rng.randint(0, 1 + size // 5))
            )
            token_sets.append(
                {*sampled_tokens, *rng.sample(range(80), rng.choice([0, 0, 1, 2]))}
            )
    rows = [(item, list(map(str, tokens))) for item, tokens in enumerate(token_sets)]
    expected = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
        if len(x & y) >= threshold * len(x | y)
    ]
    df = create_small_dataframe(
        spark, rows, {"item": "bigint", "tokens": "array<string>"}
    )
    assert collect_sorted_tuples(similar_sets(df, threshold, tile=4)) == expected


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(7)
    chain = rng.sample(range(100), 100)
    star = range(100, 400)
    edges = [*pairwise(chain), *((399, node) for node in star), (500, 500)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_bigint_df(spark, edges * 2, "a", "b")
    ).collect():
        nodes_by_component[component].add(node)
    assert nodes_by_component == {0: set(range(1, 100)), 100: set(range(101, 400))}


def test_scan_of_many_small_files_is_repartitioned(spark, tmp_path):
    digest_exprs = (f"sha2(string(id + {n}), 512) AS digest_{n}" for n in (0, 1))
    wide_df = spark.range(0, 12_000, 1, 40).selectExpr(*digest_exprs)
    wide_df.write.parquet(str(tmp_path), "overwrite", compression="none")
    partitions_df = (
        repartition_small_scan(spark.read.parquet(str(tmp_path)))
        .select(spark_partition_id())
        .distinct()
    )
    assert partitions_df.count() > 2
