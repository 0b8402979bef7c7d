import os
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.piece_lattice import log_probabilities
from tillbook.llm.pieces import (
    explode_segmentations,
    decode_ids,
    encode_portion,
    encode_texts,
)
from tillbook.llm.queries import PIECE_MODEL, load_piece_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def best_scores(model, piece_scores, text, n_best):
    """Return the n-best segmentation scores by trying every first piece of every suffix."""

    @cache
    def score_suffix(suffix):
        if not suffix:
            return [0.0]
        prefixes = (
            (size, model.piece_to_id(suffix[:size]))
            for size in range(1, len(suffix) + 1)
        )
        scores = [
            piece_scores[p] + s
            for size, p in prefixes
            if p
            for s in score_suffix(suffix[size:])
        ]
        return sorted(scores, reverse=True)[:n_best]

    return score_suffix("▁" + text.replace(" ", "▁"))


@pytest.mark.parametrize("n_best", [1, 2, 25])
def test_n_best_segmentations_match_brute_force(spark, vocabulary, model, n_best):
    texts = [
        "a",
        "7",
        "the the the the",
        "Unbelievable,  isn't it? ",
        "Größe über",
        generate_text(1, 25),
    ]
    encoded = encode_texts(documents(spark, texts), vocabulary, n_best)
    segmentations = sorted(
        decode_ids(explode_segmentations(encoded), vocabulary).collect()
    )
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in segmentations if row.doc_id == doc_id]
        assert [row.score for row in doc_rows] == best_scores(
            model, vocabulary.scores, text, n_best
        )
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)
        for row in doc_rows:
            assert row.score == vocabulary.scores[row.ids].sum()
            assert row.text == model.decode(row.ids) == text


def test_log_probabilities_converts_ranks_and_preserves_existing_log_probs():
    log_probs = log_probabilities(np.array([-7.0, -2.0, -1e9]))
    assert np.exp(log_probs) == pytest.approx([3 / 11, 6 / 11, 2 / 11])
    assert log_probabilities(np.array([-3.25, -8.0])).tolist() == [-3.25, -8.0]


def test_best_segmentation_approximates_sentencepiece(vocabulary, model):
    text = (
        "The government published further information about international transportation, "
        "although several important questions remained completely unanswered throughout December."
    )
    ids = encode_portion(pa.array([text]), vocabulary, 2)[0][0].as_py()
    reference_ids = model.encode(text)
    assert len(ids) <= 1.05 * len(reference_ids)
    assert (Counter(ids) & Counter(reference_ids)).total() >= 0.8 * len(reference_ids)


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text() | strategies.text(" ▁a\n<s>"), min_size=1))
def test_any_text_round_trips(vocabulary, model, texts):
    ids, _, round_trip, _ = encode_portion(pa.array(texts), vocabulary, 3)
    assert round_trip.false_count == 0
    assert [model.decode(token_ids) for token_ids in ids.to_pylist()] == texts


def test_edge_case_rows(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 50_000), "twice", "twice"]
    docs = documents(spark, texts, ids=[*range(len(texts) - 2), None, None])
    encoded = encode_texts(with_conflicting_columns(docs, "ids", "score"), vocabulary)
    decoded = decode_ids(encoded, vocabulary).collect()
    assert [row.text for row in decoded] == [text or "" for text in texts]
    assert all(row.round_trip for row in decoded) and decoded[-1] == decoded[-2]
    assert decoded[0][1:] == decoded[1][1:] == ([], 0, True, [], "")
    assert encode_texts(documents(spark, []), vocabulary).collect() == []


def test_decodes_edge_case_ids(spark, vocabulary, model):
    word_id = model.piece_to_id("▁word")
    lead_byte_id = model.piece_to_id("<0xC3>")
    id_lists = [None, [1, word_id, None, -4, 10**6, 2], [lead_byte_id]]
    df = create_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    assert [row.text for row in decode_ids(df, vocabulary).collect()] == [
        "",
        "word",
        "\ufffd",
    ]
