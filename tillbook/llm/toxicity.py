"""Toxicity scoring with a convolutional classifier, and filtering by per-language thresholds."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.llm.batches import map_texts, column_to_numpy, iter_chunks, sample_texts
from tillbook.llm.text_cnn import TextCnn, train_text_cnn
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.sources.scratch import spool

DEFAULT_THRESHOLD = 0.3

_THRESHOLD_STEPS = 100


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, **train_kwargs
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` for each document.

    The classifier is trained on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and takes the full text
    as its only input. A document is rejected if it scores at or above its language's threshold.
    ``row_hash`` distinguishes rows that share an id.

    Null text is scored as an empty string, null languages form their own group, and null labels
    are ignored. Duplicate rows and rows with a null id are scored normally; other columns are
    ignored. Nothing is rejected if there are no toxic labels. Empty input returns no rows.
    """
    model = train_classifier(documents, labels, **train_kwargs)
    hashed = documents.select(
        "doc_id", "lang", "text", _row_hash(documents).alias("row_hash")
    )
    scored = spool(score_documents(hashed, model))
    thresholds = Lookup(
        calibrate_thresholds(scored, labels), ["lang"], match_nulls=True
    )
    with_thresholds = join_lookups(scored, thresholds).fillna(
        DEFAULT_THRESHOLD, "threshold"
    )
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(documents: DataFrame, labels: DataFrame, **train_kwargs) -> DataFrame:
    """Drop the rows of ``documents`` that ``classify_toxicity`` rejects."""
    classified = classify_toxicity(documents, labels, **train_kwargs)
    rejected = (
        classified.filter("rejected").selectExpr("doc_id AS id", "row_hash").distinct()
    )
    join_condition = documents.doc_id.eqNullSafe(rejected.id) & (
        _row_hash(documents) == rejected.row_hash
    )
    return documents.join(rejected, join_condition, "left_anti")


def _row_hash(documents: DataFrame) -> Column:
    return xxhash64(documents.text, documents.lang)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 32 << 20,
) -> TextCnn:
    """Train on a random labelled sample, capped at ``sample_rows`` and ``sample_bytes`` of text."""
    candidates = _deduplicate_labels(labels).withColumn("priority", xxhash64("doc_id"))
    sample = sample_texts(documents, candidates, sample_rows, sample_bytes)
    texts = (chunk["text"] for chunk in iter_chunks(sample.to_batches(), "text"))
    return train_text_cnn(texts, column_to_numpy(sample, "toxic"))


def score_documents(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Replace ``text`` with a ``score`` from 0 to 1. The broadcast model is a fixed 32 MB."""
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> list:
        return [TextCnn(**broadcast_params.value).scores(texts)]

    return map_texts(
        documents, score_batch, "score double", documents.drop("text").columns
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_per_class: int = 5
) -> DataFrame:
    """Return the ``threshold`` per ``lang``, in steps of 0.01, that maximizes F1 on labelled rows.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_per_class``
    toxic or non-toxic rows are omitted.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    counts = (
        scored.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", score_bin)
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("rows"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    num_toxic = F.sum("toxic").over(lang_window)
    num_rows = F.sum("rows").over(lang_window)
    default_bin = lit(round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
    # All thresholds down to the next non-empty bin reject the same rows.
    nearest_bin = greatest(
        least("step", default_bin), lead("step", 1, 0).over(desc_window) + 1
    )
    candidates = counts.select(
        "lang",
        (
            F.sum("toxic").over(desc_window)
            / (F.sum("rows").over(desc_window) + num_toxic)
        ).alias("half_f1"),
        (-F.abs(nearest_bin - default_bin)).alias("nearness"),
        (nearest_bin / _THRESHOLD_STEPS).alias("threshold"),
        (
            (least(num_toxic, num_rows - num_toxic) >= min_per_class)
            & (col("step") > 0)
        ).alias("usable"),
    )
    best_threshold = F.max(struct("half_f1", "nearness", "threshold"))["threshold"]
    return (
        candidates.filter("usable")
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, resolving conflicting labels as toxic."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
