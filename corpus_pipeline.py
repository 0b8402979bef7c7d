"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage reads the materialized output of the previous one, so losing an executor only recomputes
part of a single stage. This module is part of ``tillbook.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm.pieces import encode_texts
from tillbook.llm.queries import (
    SIMHASH_PARAMS,
    load_piece_vocabulary,
    table,
    load_training_labels,
    build_training_mix,
)
from tillbook.llm.secrets import fit_tagger, redact_secrets
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.toxicity import drop_toxic
from tillbook.sources.scratch import spool


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold; keep null and empty texts."""
    return drop_toxic(docs, load_training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group; all texts with no words form one group."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No documents are dropped, and null texts remain null."""
    return _recompute_n_chars(redact_secrets(docs, fit_tagger(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row of sampled words each time a document is sampled."""
    return _recompute_n_chars(build_training_mix(docs).as_documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the n-best segmentations for every row of the training mix, including duplicates."""
    return encode_texts(docs, load_piece_vocabulary())


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
