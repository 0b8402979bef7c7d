"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillbook.llm.embedding_dedup import group_similar_embeddings
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.mixing import MixPlan, mix_sources
from tillbook.llm.piece_lattice import Vocabulary
from tillbook.llm.pieces import encode_texts
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.secrets import PATTERNS, find_secrets, fit_tagger
from tillbook.llm.simhash import simhash_groups
from tillbook.llm.top_k import top_k
from tillbook.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from tillbook.llm.vectors import quantize

PIECE_MODEL = "piece_bpe_32k.model"
SIMHASH_PARAMS = {"shingle_words": 3, "radius": 2}
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 4 = 2"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the quarter held out for evaluation."""
    return table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, cycling through weights 5, 2 and 1, in at most two epochs."""
    return mix_sources(documents, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    sampled_counts = build_training_mix(table(spark, data_dir, "documents")).taken()
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector by quantized inner product."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its group, linked by Hamming distance <= 2."""
    groups = simhash_groups(table(spark, data_dir, "documents"), **SIMHASH_PARAMS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with pattern match counts and digest."""
    documents = table(spark, data_dir, "documents")
    return find_secrets(documents, fit_tagger(documents), whole_matches=True).select(
        "doc_id",
        *(
            size(_filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(_format_spans(_filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes and return per-document counts and a digest of what remains."""
    return remove_repeats(table(spark, data_dir, "documents"), length=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its group and whether it is kept."""
    return group_similar_embeddings(table(spark, data_dir, "embeddings"), threshold=0.9)


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    return encode_texts(table(spark, data_dir, "documents"), load_piece_vocabulary())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it by the default and per-language thresholds."""
    classified = classify_toxicity(
        table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    held_out = expr(HOLDOUT_PREDICATE).alias("held_out")
    return classified.select(
        "doc_id", held_out, "score", predicted, "lang", "threshold", "rejected"
    )
