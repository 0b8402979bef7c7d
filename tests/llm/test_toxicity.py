import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.text_cnn import train_text_cnn
from tillbook.llm.toxicity import calibrate_thresholds, drop_toxic, classify_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def text(seed, *phrases):
    words = generate_text(seed, 60).split()
    rng = random.Random(seed)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_toxic_text(seed):
    """Generate text containing two inflections of a synthetic toxic word."""
    return text(
        seed, *("blarg" + suffix for suffix in random.Random(seed).sample(SYLLABLES, 2))
    )


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)]
    return create_df(
        spark,
        [*label_rows, label_rows[0], (201, None), (None, 1), (10**9, 1)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def texts():
    return [make_toxic_text(n) if n % 5 == 0 else text(n) for n in range(300)]


def test_classifies_held_out_and_edge_case_documents(
    spark, texts, labels, no_broadcast
):
    long_text = generate_text(1, 30_000) + " “BLARGXY”!"
    all_texts = [*texts, long_text, *EDGE_CASE_TEXTS]
    docs_df = documents(
        spark,
        all_texts,
        langs=[("en", "de", None)[n % 3] for n in range(len(all_texts))],
    )
    predictions = sorted(
        classify_toxicity(
            with_conflicting_columns(docs_df, "score", "toxic"), labels
        ).collect()
    )
    assert [row.doc_id for row in predictions if row.rejected] == list(range(0, 301, 5))
    assert len(predictions) == len(all_texts) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert predictions[301].score == predictions[302].score


def test_rows_with_duplicate_or_null_ids_are_classified_independently(
    spark, texts, labels
):
    extra_texts = [make_toxic_text(1), text(2), text(2), make_toxic_text(3), text(4)]
    docs_df = documents(
        spark, texts + extra_texts, ids=[*range(300), 900, 900, 900, None, None]
    )
    docs_df = with_conflicting_columns(docs_df, "id", "row_hash", "rejected")
    filtered_df = drop_toxic(docs_df, labels)
    assert filtered_df.columns == docs_df.columns
    non_toxic_texts = [doc for doc in texts + extra_texts if "blarg" not in doc]
    assert sorted(row.text for row in filtered_df.collect()) == sorted(non_toxic_texts)


def test_wide_conv_filters_learn_word_order():
    labels = np.arange(900) % 2
    texts = pa.array(
        [text(n, "zib zab" if label else "zab zib") for n, label in enumerate(labels)]
    )
    model = train_text_cnn([texts[:700]], labels[:700])
    assert ((model.scores(texts[700:]) >= 0.5) == labels[700:]).mean() > 0.9


def test_calibrates_thresholds_per_language(spark):
    scores = {"en": (0.01, 0.99), "de": (0.555, 0.9), None: (0.02, 0.105)}
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in [0, 1] * 5
    ]
    rows = [
        (n, *row) for n, row in enumerate([*rows, ("rare", 0.9, 1), ("rare", 0.8, 0)])
    ]
    df = create_df(spark, rows, "doc_id long, lang string, score double, toxic int")
    thresholds_df = calibrate_thresholds(df.drop("toxic"), df.select("doc_id", "toxic"))
    assert dict(thresholds_df.collect()) == {"en": 0.3, "de": 0.56, None: 0.1}


def test_empty_tables(spark, labels):
    assert classify_toxicity(documents(spark, []), labels).collect() == []
    unlabelled_df = drop_toxic(
        documents(spark, EDGE_CASE_TEXTS), create_df(spark, [], LABELS_SCHEMA)
    )
    assert unlabelled_df.count() == len(EDGE_CASE_TEXTS)
