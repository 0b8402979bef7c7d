from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_conflicting_columns,
)
from tillbook.llm.mixing import mix_sources, permute_indices, with_targets

SETTINGS = {"weights": (5, 2, 1), "budget": 1.5, "block_words": 16, "shard_blocks": 10}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which each word encodes its document ID and position for traceability."""
    sizes = [1 + 37 * doc_id % 90 for doc_id in range(60)] + [3000]
    texts = [
        " ".join(f"{doc_id}.{pos}" for pos in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    sources = [
        ("hot", "hot", "Zeta", "é", None)[doc_id % 5] for doc_id in range(len(texts))
    ]
    return documents(spark, texts, sources=sources)


@pytest.fixture(scope="module")
def mix(corpus):
    return mix_sources(corpus, **SETTINGS)


def reference_capped_targets(sizes, weights, budget, max_epochs):
    """Compute targets with exact fractions, allocating in the order that sources reach their cap."""
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(weights)
    targets = {}
    for n in sorted(range(len(sizes)), key=lambda n: Fraction(sizes[n], weights[n])):
        targets[n] = min(
            max_epochs * sizes[n], remaining_words * weights[n] / remaining_weight
        )
        remaining_words = remaining_words - targets[n]
        remaining_weight = remaining_weight - weights[n]
    return [float(targets[n]) for n in range(len(sizes))]


@pytest.mark.parametrize(
    "sizes, weights, budget, targets",
    [
        ([10, 40, 150], [5, 2, 1], 1.5, [20, 80, 200]),
        ([100, 100], [3, 1], 1, [150, 50]),
        ([0, 10, 10], [1, 1, 0], 1.5, [0, 20, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, sizes, weights, budget, targets
):
    sources = create_df(
        spark, list(zip(sizes, weights)), "source_size long, weight double"
    )
    assert [row.target for row in with_targets(sources, budget, 2).collect()] == targets


def test_high_cardinality_sources_with_hot_key(spark, no_broadcast):
    docs = spark.range(180_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', concat('site', id)) AS source",
        "repeat('word ', int(1 + id % 7)) AS text",
    )
    sampled_counts = mix_sources(
        docs, (5, 2, 1), 1.5, block_words=4, shard_blocks=500
    ).taken()
    actual = sorted(
        sampled_counts.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    _, sizes, targets, word_counts = zip(*actual)
    assert len(actual) == 120_001
    assert list(targets) == reference_capped_targets(
        sizes, ([5, 2, 1] * len(actual))[: len(actual)], 1.5, 2
    )
    assert list(word_counts) == [round(target) for target in targets]


def test_source_counts_per_shard_follow_multinomial_distribution(spark):
    docs = documents(spark, ["word " * 40_000] * 2, sources=["a", "b"])
    mix = mix_sources(docs, {"a": 3, "b": 1}, block_words=2, shard_blocks=100)
    shards = mix.pieces.filter("doc_id = 0").groupBy("shard", "epoch").count().collect()
    counts = np.bincount(
        [row.shard for row in shards], [row["count"] for row in shards]
    )
    assert len(counts) == 400 and counts.mean() == 75
    assert counts.var() == pytest.approx(100 * 0.75 * 0.25, rel=0.25)
    epochs = [row.epoch for row in sorted(shards)]
    assert epochs == sorted(epochs)


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_keys_select_different_permutations(count):
    permutations = [
        permute_indices(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        ).tolist()
        for key in (1 << 40, 2 << 40)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(count))
    assert count < 16 or permutations[0] != permutations[1]


def test_every_source_meets_its_target_word_count(mix):
    rows = mix.taken().collect()
    sorted_sources = ["Zeta", "hot", "é", None]
    sizes = [
        sum(row.size for row in rows if row.source == source)
        for source in sorted_sources
    ]
    for source, size, target in zip(
        sorted_sources, sizes, reference_capped_targets(sizes, [5, 2, 1, 5], 1.5, 2)
    ):
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        assert sum(row.taken for row in source_rows) == round(target)
    assert all(row.taken <= 2 * row.size for row in rows)


def test_blocks_and_documents_contain_sampled_words(mix):
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    words_per_doc = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert words_per_doc == +Counter(
        {row.doc_id: row.taken for row in mix.taken().collect()}
    )
    assert max(word_counts.values()) == 2
    assert sorted(10 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * 4
    assert len({(block.shard, block.source) for block in blocks}) > 2 * len(blocks) / 10
    assert (
        Counter(w for row in mix.as_documents().collect() for w in row.text.split())
        == word_counts
    )


def test_taken_counts_only_words_packed_into_blocks(mix):
    incomplete_mix = replace(mix, documents=mix.documents.filter("doc_id != 60"))
    planned_counts = dict(mix.pieces.groupBy("doc_id").sum("words").collect())
    assert planned_counts.pop(60) > 0
    assert {
        row.doc_id: row.taken for row in incomplete_mix.taken().collect() if row.taken
    } == planned_counts


def test_block_metadata_maps_tokens_to_documents(mix):
    for block in mix.blocks().collect():
        token_doc_ids = [int(word.split(".")[0]) for word in block.tokens]
        assert np.repeat(block.doc_ids, block.doc_words).tolist() == token_doc_ids


def test_mix_depends_on_seed_but_not_partitioning(corpus, mix):
    repartitioned_mix = mix_sources(corpus.repartition(7), **SETTINGS)
    assert sorted(repartitioned_mix.pieces.collect()) == sorted(mix.pieces.collect())
    reseeded_mix = mix_sources(corpus, **SETTINGS, seed=1)
    assert sorted(reseeded_mix.taken().collect()) != sorted(mix.taken().collect())


def test_edge_case_rows(spark, no_broadcast):
    ids = [*range(len(EDGE_CASE_TEXTS)), 4, None]
    docs = documents(spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], "no id"], ids)
    docs = with_conflicting_columns(
        docs, "size", "taken", "epoch", "spans", "row", "a.b"
    )
    mix = mix_sources(docs, {"web": 1}, budget=2)
    sizes = [0, 0, 0, 1, 2, 5, 1]
    assert sorted(
        (row.doc_id, row.size, row.taken) for row in mix.taken().collect()
    ) == [(doc_id, size, 2 * size) for doc_id, size in enumerate(sizes)]
    assert mix.as_documents().columns == docs.columns
    assert sorted(row.text for row in mix.as_documents().collect()) == sorted(
        EDGE_CASE_TEXTS[3:] * 2
    )


def test_empty_table(spark):
    mix = mix_sources(documents(spark, []), **SETTINGS)
    assert (
        mix.taken().collect()
        == mix.blocks().collect()
        == mix.as_documents().collect()
        == []
    )
