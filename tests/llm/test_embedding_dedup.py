import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    create_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tillbook.llm import embedding_dedup
from tillbook.llm.embedding_dedup import GraphSettings, group_similar_embeddings
from tillbook.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    greedy_search,
    find_medoid,
    robust_prune,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def collect_embedding_groups(spark, rows, **settings):
    df = with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>"), "node", "kept"
    )
    return sorted(
        group_similar_embeddings(df, 0.9, GraphSettings(**settings)).collect()
    )


def brute_force_components(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return adjacency.sum(1), reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )


def make_similar_pairs(rng, num_pairs, cosine):
    """Generate pairs in which vectors ``2n`` and ``2n + 1`` have exactly this cosine similarity."""
    base, orthogonal = l2_normalize(rng.normal(size=(2, num_pairs, 64)))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(1, keepdims=True) * base
    )
    return np.hstack(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    ).reshape(-1, 64)


def test_edges_near_threshold_have_high_recall_and_no_false_positives(
    spark, no_broadcast
):
    rng = np.random.default_rng(0)
    centroids = np.repeat(l2_normalize(rng.normal(size=(400, 32))), 3, axis=0)
    vectors = centroids + 0.32 * l2_normalize(rng.normal(size=centroids.shape))
    degrees, components = brute_force_components(vectors)
    actual = collect_embedding_groups(
        spark, list(enumerate(vectors.tolist())), shard_rows=200, fan_out=12
    )
    assert all(row.n_links <= degrees[row.vec_id] for row in actual)
    assert all(components[row.component_id] == components[row.vec_id] for row in actual)
    assert (
        actual[0].audited_recall
        == sum(row.n_links for row in actual) / degrees.sum()
        >= 0.95
    )


def test_three_level_partitioning_keeps_all_shard_assignments(spark, monkeypatch):
    rng = np.random.default_rng(5)
    replication_factors = []
    centroids = np.repeat(l2_normalize(rng.normal(size=(1000, 32))), 2, axis=0)
    vectors = np.float32(
        centroids + 0.3 * l2_normalize(rng.normal(size=centroids.shape))
    )
    original_shards = embedding_dedup._shards

    def spy_shards(*args):
        assignments = original_shards(*args)
        replication_factors.append(assignments.count() / len(vectors))
        return assignments

    monkeypatch.setattr(embedding_dedup, "_shards", spy_shards)
    df = create_df(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    actual = group_similar_embeddings(
        df, 0.9, GraphSettings(shard_rows=128, fan_out=8)
    ).collect()
    degrees, _ = brute_force_components(np.float64(vectors))
    assert replication_factors == [27]
    assert all(row.n_links <= degrees[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.95 * degrees.sum()


def test_second_partitioning_level_keeps_near_duplicates_colocated(spark):
    vectors = make_similar_pairs(np.random.default_rng(6), 1000, 0.905)
    nodes = create_df(
        spark, list(enumerate(vectors.tolist())), "node long, embedding array<double>"
    )

    def find_colocated_pairs(shard_rows, expected_replicas):
        assignments = embedding_dedup._shards(
            nodes, 0.9, GraphSettings(shard_rows, fan_out=64)
        )
        assert (
            assignments.groupBy("node").count().agg(F.max("count")).first()[0]
            == expected_replicas
        )
        colocated = (
            assignments.groupBy(expr("node div 2 AS pair"), "shard")
            .count()
            .filter("count = 2")
        )
        return {row.pair for row in colocated.collect()}

    one_level = find_colocated_pairs(94, expected_replicas=3)
    two_levels = find_colocated_pairs(93, expected_replicas=9)
    assert len(one_level) > 900
    assert two_levels == one_level


def test_cluster_larger_than_shard_keeps_its_edges(spark):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(900, 32)))
    vectors[:300] = vectors[0] + 0.1 * l2_normalize(rng.normal(size=(300, 32)))
    vectors[300:350] = vectors[7]
    degrees, components = brute_force_components(vectors)
    actual = collect_embedding_groups(
        spark, list(enumerate(vectors.tolist())), shard_rows=64
    )
    assert {row.vec_id: row.component_id for row in actual} == components
    assert all(row.n_links <= degrees[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.99 * degrees.sum()


def make_cluster(rng, size, spread):
    noise = np.reshape(spread, (-1, 1)) * l2_normalize(rng.normal(size=(size, 32)))
    return l2_normalize(rng.normal(size=32)) + noise


def test_search_cost_is_linear_in_dense_cluster_size(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_row_counts = []
    vectors = np.vstack(
        [make_cluster(rng, 3000, 0.1), l2_normalize(rng.normal(size=(60, 32)))]
    )
    original_search = embedding_dedup._search

    def spy_search(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_search(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "_search", spy_search)
    actual = collect_embedding_groups(
        spark, list(enumerate(vectors.tolist())), shard_rows=64
    )
    assert [row[1:3] for row in actual] == [(2999, 0)] * 3000 + [
        (0, n) for n in range(3000, 3060)
    ]
    assert sum(tile_row_counts) < 5 * len(vectors)


def test_edges_between_cluster_core_and_periphery_are_counted_once(spark, no_broadcast):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [make_cluster(rng, 400, np.linspace(0.05, 0.5, 400)) for _ in range(2)]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::9]]))
    degrees, components = brute_force_components(vectors)
    actual = collect_embedding_groups(
        spark, list(enumerate(vectors.tolist())), shard_rows=64
    )
    assert {row.vec_id: row.component_id for row in actual} == components
    assert all(row.n_links <= degrees[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.99 * degrees.sum()


def record_search_attempts(monkeypatch, exclude_predicate="false"):
    """Record each attempt's overlap. The first attempt skips nodes matching ``exclude_predicate``."""
    original_shards = embedding_dedup._shards
    overlaps = []

    def spy_shards(nodes, threshold, settings):
        overlaps.append(settings.overlap)
        assignments = original_shards(nodes, threshold, settings)
        return (
            assignments.filter(f"NOT ({exclude_predicate})")
            if len(overlaps) == 1
            else assignments
        )

    monkeypatch.setattr(embedding_dedup, "_shards", spy_shards)
    return overlaps


def test_small_cluster_does_not_mask_missed_pairs_in_recall_audit(spark, monkeypatch):
    rng = np.random.default_rng(7)
    overlaps = record_search_attempts(monkeypatch, "node >= 60")
    vectors = (
        make_cluster(rng, 60, 0.1).tolist() + make_similar_pairs(rng, 20, 0.95).tolist()
    )
    actual = collect_embedding_groups(spark, list(enumerate(vectors)))
    assert overlaps == [3, 5]
    assert [row.n_links for row in actual] == [59] * 60 + [1] * 40


def test_audit_without_ground_truth_edges_retries_and_reports_null_recall(
    spark, monkeypatch
):
    overlaps = record_search_attempts(monkeypatch)
    rows = [(0, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1])]
    actual = collect_embedding_groups(spark, rows, audit_rows=0, attempts=2)
    assert overlaps == [3, 5]
    assert {(row.audited_recall, row.audited_vector_recall) for row in actual} == {
        (None, None)
    }


def test_recall_audit_scales_with_table_size_and_runs_in_batches(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_AUDITED_AT_ONCE", 8)
    vectors = make_similar_pairs(np.random.default_rng(8), 500, 0.95)
    nodes = create_df(
        spark, list(enumerate(vectors.tolist())), "node long, embedding array<double>"
    )
    nodes = nodes.selectExpr("*", "2L AS copies", "node % 100 = 0 AS audited")
    sample = embedding_dedup._sample_for_recall(nodes, GraphSettings(audit_rows=2))
    ground_truth = embedding_dedup._count_ground_truth_edges(nodes, sample, 0.9)
    assert sorted(ground_truth.collect()) == [(node, 2) for node in range(0, 1000, 100)]


def test_edge_is_counted_once_when_lowest_common_shard_misses_it(spark, monkeypatch):
    original_search = embedding_dedup._search

    def assign_to_three_shards(nodes, *_):
        return nodes.selectExpr("*", "explode(array(1L, 2L, 3L)) AS shard")

    def search_without_first_shard(tiles, *args):
        return original_search(tiles.filter("shard > 1"), *args)

    monkeypatch.setattr(embedding_dedup, "_shards", assign_to_three_shards)
    monkeypatch.setattr(embedding_dedup, "_search", search_without_first_shard)
    actual = collect_embedding_groups(
        spark, [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0])], attempts=1
    )
    assert [row[:4] for row in actual] == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_edge_case_vectors(spark):
    chain = [(n, [np.cos(0.4 * n), np.sin(0.4 * n)]) for n in range(3)] + [
        (3, [1e300, 0.0])
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 0.0],
        [1.0] * 3,
    ]
    actual = collect_embedding_groups(
        spark, [*chain, chain[0], *enumerate(edge_cases, 4), (None, [1.0, 0.0])]
    )
    assert [row[:4] for row in actual] == [
        (0, 2, 0, True),
        (1, 3, 0, False),
        (2, 1, 0, False),
        (3, 2, 0, False),
        *((n, 0, n, True) for n in range(4, 12)),
    ]


def test_empty_table(spark):
    assert collect_embedding_groups(spark, []) == []


def test_robust_prune_drops_candidate_occluded_by_closer_neighbor():
    vectors = l2_normalize(np.array([[1, 0], [1, 0.1], [1, 0.2], [1, -0.5]]))
    neighbors = robust_prune(
        vectors, np.array([0]), np.array([[3, 2, 1, 1, 0, NO_NODE]]), 3, alpha=1.2
    )
    assert neighbors.tolist() == [[1, 3, NO_NODE]]


def test_greedy_search_from_medoid_reaches_nearly_every_node():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(600, 16)))
    graph = build_graph(vectors, degree=16, beam=24, alpha=1.2)
    nodes, _ = greedy_search(
        graph, vectors, vectors, np.full((600, 1), find_medoid(vectors)), 24
    )
    assert (nodes[:, 0] == np.arange(600)).mean() > 0.98
