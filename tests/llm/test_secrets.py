"""Tests for secret detection and redaction. All credentials are fake."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.arrays import Ragged
from tillbook.llm.crf import compute_marginals, viterbi
from tillbook.llm.secret_examples import generate_synthetic_examples
from tillbook.llm.secrets import TAGGER_KIND, find_secrets, fit_tagger, redact_secrets

HEX_TOKEN = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        documents(
            spark, [*EDGE_CASE_TEXTS, *(generate_text(n, 200) for n in range(20))]
        )
    )


def spans(spark, tagger, texts):
    rows = find_secrets(
        with_conflicting_columns(documents(spark, texts), "spans"), tagger
    ).collect()
    return [
        [(kind, texts[doc_id][start:end]) for kind, start, end in doc_spans]
        for doc_id, doc_spans in sorted(rows)
    ]


def path_score(path, emissions, transitions):
    padded_path = [0, *path, 0]
    return (
        emissions[range(len(path)), path].sum()
        + transitions[padded_path[:-1], padded_path[1:]].sum()
    )


@pytest.mark.parametrize("size", [1, 63, 64, 65, 700])
@pytest.mark.parametrize("stickiness", [0, 40])
def test_vectorized_viterbi_finds_optimal_path(size, stickiness):
    rng = np.random.default_rng(size)
    emissions = rng.integers(-2, 3, (size, 3)).astype(float)
    transitions = rng.integers(-2, 3, (3, 3)) * (1 - np.eye(3)) + stickiness * np.eye(3)
    best_scores = transitions[0] + emissions[0]
    for emission in emissions[1:]:
        best_scores = (best_scores[:, None] + transitions).max(0) + emission
    path = viterbi(emissions, transitions)
    assert (
        path_score(path, emissions, transitions)
        == (best_scores + transitions[:, 0]).max()
    )


def test_forward_backward_matches_sum_over_all_paths():
    emissions, transitions = np.split(np.random.default_rng(0).normal(size=(7, 3)), [4])
    paths = np.array(list(product(range(3), repeat=4)))
    weights = np.exp([path_score(path, emissions, transitions) for path in paths])
    boundary = [0, -1000, -1000]
    padded_emissions = np.vstack([boundary, emissions, boundary])
    marginals, transition_counts = compute_marginals(
        padded_emissions, transitions, padded_emissions[:, 1] == -1000
    )
    one_hot = np.eye(3)[np.pad(paths, ((0, 0), (1, 1)))]
    assert np.allclose(marginals, np.average(one_hot, 0, weights))
    assert np.allclose(
        transition_counts,
        np.average(one_hot[:, :-1].transpose(0, 2, 1) @ one_hot[:, 1:], 0, weights),
    )


def test_tagger_predicts_exact_byte_spans_for_held_out_secrets(tagger):
    examples = generate_synthetic_examples(
        generate_text(99, 2000).split(), 1000, seed=1
    )
    texts = Ragged.of_bytes(pa.array(["".join(example) for example in examples]))
    starts = (
        offset + len(example[0]) for offset, example in zip(texts.offsets, examples)
    )
    expected = {
        (start, start + len(secret))
        for start, (_, secret, _) in zip(starts, examples)
        if secret
    }
    predicted = set(zip(*tagger.spans(texts)))
    assert len(expected & predicted) > 0.9 * max(len(expected), len(predicted))


def test_regex_patterns_detect_expected_secrets(spark, tagger):
    cases = {
        f'😀é API_Key" = "{HEX_TOKEN}"': [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
        "passwd:abcde secret='abc.def'": [("assign", "abc.def")],
        "token=token:abcdefgh": [],
        "to\N{KELVIN SIGN}en=abcdefgh token\t=abcdefgh": [],
        f"{AWS_ACCESS_KEY[:-1]} x{AWS_ACCESS_KEY}x": [("access", AWS_ACCESS_KEY)],
        f"{HEX_TOKEN[:23]} g{HEX_TOKEN[:24]}g {HEX_TOKEN.upper()}": [
            ("hex", HEX_TOKEN[:24])
        ],
    }
    actual = spans(spark, tagger, list(cases))
    assert [[span for span in row if span[0] != TAGGER_KIND] for row in actual] == list(
        cases.values()
    )


def test_tagger_detects_secrets_missed_by_regex_without_false_positives(spark, tagger):
    token = "ghp_" + "x7Qm2LpZ9aKd4TnB" * 2
    texts = [
        f"é {generate_text(1, 40_000)} {token} {generate_text(2, 5)}",
        "connect to mysql://admin:s3cr9tPw4@db.example.org/main today",
        f"{generate_text(3, 9)} 4000123412341234 or +1 (555) 555-0100 at 10.2.33.4, {generate_text(4, 300)}.",
    ]
    assert spans(spark, tagger, texts) == [
        [(TAGGER_KIND, token)],
        [(TAGGER_KIND, "s3cr9tPw4")],
        [],
    ]


def test_edge_case_rows(spark, tagger):
    assert spans(spark, tagger, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert spans(spark, fit_tagger(documents(spark, []), examples=50), []) == []


def test_redaction_changes_only_secrets(spark, tagger):
    texts = [*EDGE_CASE_TEXTS, *[f'é token = "{HEX_TOKEN}" and {AWS_ACCESS_KEY}'] * 2]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "spans", "_0", "a.b"
    )
    redacted = redact_secrets(docs, tagger)
    assert redacted.columns == docs.columns
    assert redacted.drop("text").collect() == docs.drop("text").collect()
    expected_text = 'é token = "[SECRET]" and [SECRET]'
    assert [row.text for row in redacted.collect()] == [
        *EDGE_CASE_TEXTS,
        expected_text,
        expected_text,
    ]
