"""Bloom filtering to separate rows that cannot match a join before they are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, xxhash64

from tillbook.operators.joins import Lookup

# Bloom filter size in 64-bit words. More keys raise the false positive rate, but not this size.
SIEVE_WORDS = 1 << 20


def split_by_possible_match(
    rows: DataFrame, *lookups: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible lookup matches and definite non-matches, without shuffling them.

    The first DataFrame contains every match plus some false positives, so an exact join must
    follow. The join keys must have the same types on both sides.
    """
    word_index = expr(f"pmod(shiftright(_hash, 18), {SIEVE_WORDS})").alias("_word")
    bit_positions = (f"int(shiftright(_hash, {shift}) & 63)" for shift in (0, 6, 12))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    probed_df = rows.withColumn("_possible", lit(False))
    for lookup in lookups:
        key_hash = xxhash64(*lookup.keys).alias("_hash")
        bloom_filter_df = (
            lookup.table.select(key_hash)
            .groupBy(word_index)
            .agg(bit_or(bitmask).alias("_bits"))
        )
        probed_df = probed_df.select("*", key_hash).select("*", word_index)
        probed_df = probed_df.join(broadcast(bloom_filter_df), "_word", "left")
        might_match = col("_possible") | col("_bits").bitwiseAND(bitmask).eqNullSafe(
            bitmask
        )
        probed_df = probed_df.select(*rows.columns, might_match.alias("_possible"))
    return tuple(
        probed_df.filter(condition).drop("_possible")
        for condition in ("_possible", "NOT _possible")
    )
