import random

import pytest

from tests.llm.corpus import create_df, with_conflicting_columns
from tillbook.llm.top_k import top_k


def create_embeddings_df(spark, rows, element_type="long"):
    return create_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query_vector in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query_vector, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return results


def collect_top_k(*args, **kwargs):
    return sorted(map(tuple, top_k(*args, **kwargs).collect()))


@pytest.mark.parametrize("spread", [1, 1000, 2**30])
def test_matches_brute_force_with_multiple_tiles_and_merge_levels(spark, spread):
    rng = random.Random(spread)
    rows = [
        (i, [rng.randint(-spread, spread) for _ in range(4)]) for i in range(-5, 200)
    ]
    df = with_conflicting_columns(
        create_embeddings_df(spark, rows), "shard", "block", "asks", "score", "rank"
    )
    result = collect_top_k(df.filter("vec_id % 3 = 0"), df, 5, tile_rows=20, fan_in=3)
    assert result == brute_force_top_k(
        [row for row in rows if row[0] % 3 == 0], rows, 5
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [0.0, 0.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [1.0]),
    ]
    df = create_embeddings_df(
        spark, valid_rows + valid_rows[:1] + invalid_rows, "double"
    )
    assert collect_top_k(df, df, 10) == brute_force_top_k(valid_rows, valid_rows, 10)


def test_scores_are_clamped_to_long_range(spark):
    df = create_embeddings_df(spark, [(1, [2**62, 1]), (2, [2**62, 0]), (3, [1, 1])])
    result = collect_top_k(df.filter("vec_id = 1"), df, 5)
    assert result == [(1, 1, 2, 2**63 - 1), (1, 2, 3, 2**62 + 1)]


def test_self_matches_can_be_included(spark):
    df = create_embeddings_df(spark, [(1, [3]), (2, [1])])
    assert collect_top_k(df, df, 1, skip_own_id=False) == [(1, 1, 1, 9), (2, 1, 1, 3)]


def test_empty_tables(spark):
    single_row_df = create_embeddings_df(spark, [(1, [1])])
    empty_df = create_embeddings_df(spark, [])
    assert (
        collect_top_k(single_row_df, empty_df, 3)
        == collect_top_k(empty_df, single_row_df, 3)
        == collect_top_k(single_row_df, single_row_df, 3)
        == []
    )
