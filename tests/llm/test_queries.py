"""Test the operators on the sample tables using production settings."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents
from tests.llm.test_repeats import brute_force_remove_repeats as plain_repeats
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_same_rows, data_dir
from tillbook.check_sql import load_reference_sql
from tillbook.llm import queries


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def read_column_by_id(folder, table, column):
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


def reference_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    matches = (
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_nearest_vectors_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'"
        )
        expected = connection.sql(
            load_reference_sql("nearest_vectors")
        ).to_arrow_table()
    actual = queries.nearest_vectors(spark, folder)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(actual, expected)


def test_repeated_passages_match_brute_force(spark, folder, texts):
    assert sorted(map(tuple, queries.repeated_passages(spark, folder).collect())) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in plain_repeats(texts).items()
    ]


def test_secret_spans_include_all_regex_matches_and_few_crf_spans(spark, folder, texts):
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id])
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert sum("crf" in row.spans for row in rows) <= len(rows) // 200


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake test credentials.
    fragments = [
        "Token",
        "API_key",
        "passwd",
        "=",
        " : ",
        '"',
        "abc",
        "AKIA",
        "MADEUP00",
        "0a" * 6,
    ]
    fragments += [
        "\n",
        "\0",
        "é",
        "😀",
        "\N{KELVIN SIGN}",
        "AKIAMADEUP00MADEUP0",
        "0a" * 11,
    ]
    rng = random.Random(3)
    texts = ['é token = "abcdef"', None, ""]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert rows[0].base_sha256 == sha256(b"assign:2:17").hexdigest()
    for row, text in zip(rows, texts, strict=True):
        serialized_spans = ",".join(reference_secret_spans(text or ""))
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        assert row[1:5] == (*counts, sha256(serialized_spans.encode()).hexdigest())


def test_duplicates_share_simhash_component(spark, folder, texts):
    rows = queries.simhash_components(spark, folder).collect()
    assert {row.doc_id: row.fingerprint for row in rows} == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        {*texts.values()}
    )


def test_source_mix_samples_150_percent_of_corpus(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    words_per_source = Counter()
    for row in rows:
        assert row.taken <= 2 * row.size == 2 * len(texts[row.doc_id].encode().split())
        words_per_source[row.source] += row.taken
    assert all(abs(words_per_source[row.source] - row.target) <= 0.5 for row in rows)
    assert words_per_source.total() == pytest.approx(
        1.5 * sum(row.size for row in rows), abs=len(words_per_source)
    )


def test_toxicity_classifier_meets_f1_threshold_on_holdout_set(spark, folder):
    labels = read_column_by_id(folder, "labels", "toxic")
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.8
    )
