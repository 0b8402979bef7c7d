import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.simhash import (
    find_near_duplicate_edges,
    find_pairs_within_radius,
    drop_near_duplicates,
    simhash_groups,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def make_fingerprint_cluster(size, num_variable_bits):
    """Generate distinct fingerprints within a small Hamming distance of a random centre."""
    rng = random.Random(size)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), num_variable_bits)
    bit_flips = (rng.sample(variable_bits, rng.randint(1, 5)) for _ in range(size))
    return sorted({centre ^ sum(1 << bit for bit in bits) for bits in bit_flips})


def test_simhash_groups_match_brute_force(spark, no_broadcast):
    base_words = generate_text(1, 600).split()
    variants = [
        " ".join(base_words[:i] + ["EDIT"] + base_words[i + 1 :])
        for i in range(0, 600, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        generate_text(2, 40),
        generate_text(2, 40).upper(),
        generate_text(3, 40),
        "a b " * 40_000,
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "node", "component_id"
    )
    actual = sorted(simhash_groups(docs_df).collect())
    assert [row.fingerprint % 2**64 for row in actual] == fingerprints
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_connected_components(range(len(texts)), edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_pairs_within_radius_match_brute_force(radius):
    fingerprints = make_fingerprint_cluster(150, 64) * 2
    bucket_ends = np.array(
        [70 if i < 70 else len(fingerprints) for i in range(len(fingerprints))]
    )
    expected = {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if b < bucket_ends[a]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    }
    assert (
        set(
            zip(
                *find_pairs_within_radius(
                    np.array(fingerprints, np.uint64), bucket_ends, radius
                )
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_fingerprint_cluster(250, 22)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, list(enumerate(signed_fingerprints)), "node long, fingerprint long"
    )
    nodes = range(len(fingerprints))
    expected_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    actual_edges = find_near_duplicate_edges(
        fingerprints_df, radius=2, bucket_rows=8
    ).collect()
    assert reference_connected_components(
        nodes, actual_edges
    ) == reference_connected_components(nodes, expected_edges)


def test_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark, ["same text here"] * 3 + [generate_text(5, 30)], ids=[4, 4, None, None]
    )
    component_ids = [row.component_id for row in simhash_groups(docs_df).collect()]
    assert sorted(component_ids, key=str) == [4, 4, 4, None]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.collect()] == [4]


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
