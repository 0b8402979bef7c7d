"""Detect license notices in documents with MinHash LSH, using only built-in Spark functions.

Documents and templates are split into overlapping windows of word shingles. A template becomes a
candidate when one of its windows shares a MinHash band with a document window. Candidates are then
verified by the fraction of template shingles found near that window. No text is shuffled.
"""

import random
from collections.abc import Mapping, Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.license_templates import LICENSE_TEMPLATES

WINDOW = 4
STRIDE = 2
PREFERRED_BANDS = 32
# Limits the size of the broadcast index, which has at most one entry per word and band.
MAX_TEMPLATE_CHARACTERS = 1_000_000

_SECTION_LENGTH = 512


def scan_licenses(
    documents_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    shingle_size: int = 3,
    min_containment: float = 0.8,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license`` detected anywhere in the document's ``text``.

    ``containment`` is the exact fraction of a template's distinct shingles found within one
    template length before or after the window at word offset ``near_word``. It must be at least
    ``min_containment``. ``template`` is the index of the best-matching template, with ties broken
    by earliest position. Matching ignores case and punctuation. LSH misses a match with
    probability at most ``false_negative_rate``.

    Null, empty and unlicensed texts produce no rows, as does an empty input. Rows with the same
    ID, including a null ID, are aggregated together. Other columns are ignored.
    """
    templates_df = _template_shingles(
        documents_df.sparkSession, templates, shingle_size
    )
    min_len, max_len = templates_df.agg(
        F.min(size("shingles")), F.max(size("shingles"))
    ).first()
    if not min_len:
        raise ValueError(f"Every template needs at least {shingle_size} words")
    bands = _make_hash_multipliers(
        *choose_lsh_params(
            min_jaccard_similarity(min_len, min_containment), false_negative_rate
        )
    )

    last_start = greatest(size("shingles") - WINDOW, lit(0))
    windows_df = templates_df.withColumn("at", explode(sequence(lit(0), last_start)))
    index_df = (
        _with_band_keys(windows_df, bands).select("band_key", "wording").distinct()
    )

    sections_df = _split_into_sections(
        _with_shingles(documents_df.select("doc_id", "text"), shingle_size), max_len
    )
    windows_df = sections_df.withColumn(
        "at", explode(sequence("first", "last", lit(STRIDE)))
    )
    candidates_df = (
        _with_band_keys(windows_df, bands)
        .join(broadcast(index_df), "band_key")
        .select("doc_id", "origin", "shingles", "wording", "at")
        .groupBy("doc_id", "origin", "shingles", "wording")
        .agg(collect_set("at").alias("places"))
    )

    lookup_df = templates_df.select(
        "wording",
        "license",
        "template",
        array_distinct("shingles").alias("wanted"),
        size("shingles").alias("reach"),
    )
    best_match = array_min(transform("places", _score_window)).alias("best")
    scored_df = candidates_df.join(broadcast(lookup_df), "wording").select(
        "doc_id", "license", best_match
    )
    matches_df = scored_df.groupBy("doc_id", "license").agg(F.min("best").alias("best"))
    return matches_df.selectExpr(
        "doc_id",
        "license",
        "-best.negated AS containment",
        "best.near_word",
        "best.template",
    ).filter(col("containment") >= min_containment)


def min_jaccard_similarity(template_len: int, containment: float) -> float:
    """Return a lower bound on the Jaccard similarity of the best window pair in a match."""
    overlap = min(
        ceil(containment * template_len), int(containment * WINDOW), WINDOW - 1
    )
    overlap = max(overlap, 1)
    return overlap / (WINDOW + min(template_len, WINDOW) - overlap)


def choose_lsh_params(similarity: float, false_negative_rate: float) -> tuple[int, int]:
    """Return the number of bands ``b`` and the number of hashes per band ``r``.

    They satisfy ``(1 - similarity ** r) ** b <= false_negative_rate``. Bands are made as selective
    as possible without needing more than ``PREFERRED_BANDS`` of them.
    """

    def get_num_bands(band_size: int) -> int:
        return ceil(log(false_negative_rate) / log(1 - similarity**band_size))

    band_size = 1
    while get_num_bands(band_size + 1) <= PREFERRED_BANDS:
        band_size += 1
    return get_num_bands(band_size), band_size


def _make_hash_multipliers(num_bands: int, band_size: int) -> list[list[int]]:
    """Generate odd multipliers, each defining a permutation of the 32-bit shingle hashes."""
    rng = random.Random(0)
    return [
        [rng.randrange(2**30 + 1, 2**31, 2) for _ in range(band_size)]
        for _ in range(num_bands)
    ]


def _template_shingles(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], shingle_size: int
) -> DataFrame:
    if (
        sum(len(text) for texts in templates.values() for text in texts)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} template characters at once"
        )
    entries = [
        struct(
            lit(name).alias("license"), lit(n).alias("template"), lit(t).alias("text")
        )
        for name, texts in templates.items()
        for n, t in enumerate(texts)
    ]
    templates_df = spark.range(1, numPartitions=1).select(posexplode(array(*entries)))
    return _with_shingles(
        templates_df.selectExpr("pos AS wording", "col.*"), shingle_size
    )


def _with_shingles(df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, an array of shingle hashes in text order.

    Each array is emitted by a generator (``explode``), which prevents the optimizer from inlining
    and recomputing it at every reference.
    """
    tokens = array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")
    words = col("words")
    first_words = F.slice(words, 1, greatest(size(words) - shingle_size + 1, lit(0)))
    hashes = transform(
        first_words,
        lambda word, i: F.hash(word, *(words[i + n] for n in range(1, shingle_size))),
    )
    tokenized_df = df.withColumn("words", explode(array(tokens)))
    return tokenized_df.withColumn("shingles", explode(array(hashes))).drop(
        "text", "words"
    )


def _split_into_sections(df: DataFrame, margin: int) -> DataFrame:
    """Split documents into bounded-length sections, each starting at shingle offset ``origin``.

    Window starts range from ``first`` to ``last``, with ``margin`` extra shingles on each side.
    """
    num_shingles = size("shingles")
    start = col("start")
    starts = when(
        num_shingles > 0, sequence(lit(0), num_shingles - 1, lit(_SECTION_LENGTH))
    )
    offset = greatest(start - margin, lit(0))
    return df.withColumn("start", explode(starts)).select(
        "doc_id",
        offset.alias("origin"),
        (start - offset).alias("first"),
        (least(start + _SECTION_LENGTH, num_shingles) - 1 - offset).alias("last"),
        F.slice("shingles", offset + 1, _SECTION_LENGTH + WINDOW + 2 * margin).alias(
            "shingles"
        ),
    )


def _with_band_keys(windows_df: DataFrame, bands: list[list[int]]) -> DataFrame:
    """Emit one row per band, with the ``band_key`` of the shingle window at offset ``at``."""
    positions = (least(col("at") + n, size("shingles") - 1) for n in range(WINDOW))
    shingle_cols = {
        f"member_{n}": coalesce(get("shingles", position), lit(0)).cast("long")
        for n, position in enumerate(positions)
    }
    bands_sql = ", ".join(
        f"struct({', '.join(f'{m}L' for m in band)})" for band in bands
    )
    factor_cols = [f"factor_{n}" for n in range(len(bands[0]))]
    banded_df = windows_df.withColumns(shingle_cols).select(
        "*", inline(expr(f"array({bands_sql})")).alias(*factor_cols)
    )
    min_hashes = [
        least(
            *((col(name) * col(factor)).bitwiseAND(2**32 - 1) for name in shingle_cols)
        )
        for factor in factor_cols
    ]
    salted_hash = shiftleft(factor_cols[0], 32).bitwiseOR(min_hashes[0])
    return banded_df.withColumn("band_key", xxhash64(salted_hash, *min_hashes[1:]))


def _score_window(at: Column) -> Column:
    """Score template containment around a window, as a struct that sorts the best match first."""
    start = greatest(at - col("reach"), lit(0))
    context = F.slice("shingles", start + 1, at + WINDOW + col("reach") - start)
    containment = size(array_intersect("wanted", context)) / size("wanted")
    near_word = (col("origin") + at).alias("near_word")
    return struct((-containment).alias("negated"), near_word, "template")
