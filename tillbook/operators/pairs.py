"""Exact frequent pair mining and set similarity joins that prune before generating pairs."""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import explode_records
from tillbook.sources.scratch import materialize, spool

# Larger groups are oversized. An item pairs with at most about this many others per join key.
TILE_SIZE = 256

_MAX_DEFERRED_GROUPS = 4
_MAX_SHORT_SET_SIZE = 15
_MAX_SIGNATURE_TOKENS = 4


def frequent_pairs(
    members_df: DataFrame, min_support: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return item pairs (``a`` < ``b``) that co-occur in at least ``min_support`` groups.

    ``members_df`` must have distinct ``group`` and ``item`` rows, and is read several times. The
    ``together`` output column holds the co-occurrence count.

    Infrequent items are pruned first. Each item then defers up to ``min_support - 1`` of its largest
    oversized groups. A qualifying pair is still generated from its smallest shared group, so
    deferred groups are only probed for existing candidates. A group containing the whole catalogue
    therefore generates no pairs, and all counts remain exact.
    """
    frequent_df = members_df.groupBy("item").count().filter(col("count") >= min_support)
    sized_df = _with_group_sizes(
        join_lookups(members_df, Lookup(frequent_df, ["item"], "left_semi"))
    )
    oversized_df = sized_df.filter(col("size") > tile)
    if oversized_df.isEmpty():
        counts_df = _count_cooccurrences(sized_df, tile)
    else:
        size_window = Window.partitionBy("item").orderBy(desc("size"), "group")
        ranked_df = oversized_df.withColumn("place", row_number().over(size_window))
        is_deferred = col("place") <= min(min_support - 1, _MAX_DEFERRED_GROUPS)
        deferred_df = materialize(ranked_df.filter(is_deferred).select("group", "item"))
        candidates_df = _count_cooccurrences(
            sized_df.join(deferred_df, ["group", "item"], "left_anti"), tile
        )
        counts_df = _add_deferred_cooccurrences(
            materialize(candidates_df), deferred_df, oversized_df
        )
    return counts_df.filter(col("together") >= min_support)


def similar_sets(
    sets_df: DataFrame, threshold: Fraction, tile: int = TILE_SIZE
) -> DataFrame:
    """Return all item pairs (``a`` < ``b``) with a Jaccard similarity of at least ``threshold``.

    ``sets_df`` has one row per ``item`` with its distinct ``tokens``. The result includes each
    pair's intersection size (``shared``) and union size (``either``). Only items with a common
    signature are compared, and every qualifying pair is guaranteed to have one. Identical sets are
    deduplicated before comparison.
    """
    sets_df = spool(
        sets_df.filter("size(tokens) > 0").withColumn("tokens", sort_array("tokens"))
    )
    distinct_sets_df = spool(
        sets_df.groupBy("tokens").agg(F.min("item").alias("group"))
    )
    members_df = join_lookups(sets_df, Lookup(distinct_sets_df, ["tokens"], "inner"))
    members_df = spool(
        members_df.selectExpr("`group`", "item", "bigint(size(tokens)) AS shared")
    )
    identical_df = _generate_cooccurrences(
        _with_group_sizes(members_df), tile, "shared"
    )

    representatives_df = distinct_sets_df.selectExpr("`group` AS item", "tokens")
    similar_df = _similar_distinct_sets(representatives_df, threshold, tile)
    items_a_df, items_b_df = (
        members_df.select("group", "item").toDF(side, f"item_{side}") for side in "ab"
    )
    # Repartition after expanding one side's duplicates, before the second join fans out further.
    similar_df = join_lookups(
        similar_df.join(items_a_df, "a").repartition("item_a"),
        Lookup(items_b_df, ["b"]),
    )
    pair_exprs = (
        "least(item_a, item_b) AS a",
        "greatest(item_a, item_b) AS b",
        "shared",
        "either",
    )
    return similar_df.selectExpr(*pair_exprs).unionByName(
        identical_df.withColumn("either", col("shared"))
    )


def _similar_distinct_sets(
    sets_df: DataFrame, threshold: Fraction, tile: int
) -> DataFrame:
    tokens_df = sets_df.select("item", explode("tokens").alias("token"))
    frequency_sorted_df = (
        join_lookups(
            tokens_df, Lookup(tokens_df.groupBy("token").count(), ["token"], "inner")
        )
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
        )
    )
    signatures_df = frequency_sorted_df.select(
        "item", explode(_prefix_signatures(threshold)).alias("group")
    )
    candidates_df = _generate_cooccurrences(
        _with_group_sizes(materialize(signatures_df)), tile
    ).distinct()

    token_lookups = (
        Lookup(sets_df.toDF(side, f"tokens_{side}"), [side], "inner") for side in "ab"
    )
    intersection_size = size(array_intersect("tokens_a", "tokens_b")).cast("bigint")
    union_size = size("tokens_a") + size("tokens_b") - intersection_size
    return (
        join_lookups(candidates_df, *token_lookups)
        .select("a", "b", intersection_size.alias("shared"), union_size.alias("either"))
        .filter(
            col("shared") * threshold.denominator >= col("either") * threshold.numerator
        )
    )


def _prefix_signatures(threshold: Fraction) -> Column:
    """Hash a set's rarest ``tokens`` into signatures such that similar sets share at least one.

    A similar set lacks at most ``max_missing`` of the tokens, so the k rarest shared tokens lie
    within the first ``max_missing + k`` of each set. Short sets hash every k-combination of that
    prefix, which stays selective even when all tokens are common. Long sets have too many
    combinations and hash single tokens instead. Sets near the size boundary use both schemes.
    """
    max_distance = 1 - threshold
    min_overlap = (
        math.ceil(threshold / max_distance) if max_distance else _MAX_SIGNATURE_TOKENS
    )
    k = min(min_overlap, _MAX_SIGNATURE_TOKENS)
    index_combinations = combinations(
        range(math.floor(_MAX_SHORT_SET_SIZE * max_distance) + k), k
    )
    index_arrays = ", ".join(
        f"array({', '.join(map(str, indices))})" for indices in index_combinations
    )
    selected_tokens = ", ".join(f"get(tokens, choice[{i}])" for i in range(k))
    max_missing = (
        f"int(size(tokens) * {max_distance.numerator}L div {max_distance.denominator})"
    )

    prefix_combinations = f"filter(array({index_arrays}), choice -> choice[{k - 1}] < {max_missing} + {k})"
    short_set_signatures = (
        f"transform({prefix_combinations}, choice -> xxhash64({selected_tokens}))"
    )
    long_set_signatures = (
        f"transform(slice(tokens, 1, {max_missing} + 1), token -> xxhash64(token))"
    )
    min_long_set_size = math.ceil((_MAX_SHORT_SET_SIZE + 1) * threshold)
    return expr(f"""array_union(
            if(size(tokens) <= {_MAX_SHORT_SET_SIZE}, {short_set_signatures}, array()),
            if(size(tokens) >= {min_long_set_size}, {long_set_signatures}, array())
        )""")


def _with_group_sizes(members_df: DataFrame) -> DataFrame:
    """Add each group's ``size`` and drop single-member groups."""
    sizes_df = (
        members_df.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    return materialize(join_lookups(members_df, Lookup(sizes_df, ["group"], "inner")))


def _generate_cooccurrences(
    sized_df: DataFrame, tile: int, *extra_columns: str
) -> DataFrame:
    """Emit one row per pair (``a`` < ``b``) per group, splitting large groups across join keys."""
    num_tiles = ceil(col("size") / tile)
    all_tile_ids = explode(sequence(lit(0), num_tiles - 1))
    left_df = sized_df.select(
        "group", all_tile_ids.alias("part"), col("item").alias("a"), *extra_columns
    )
    tile_id = pmod(xxhash64("item"), num_tiles)
    right_df = sized_df.select("group", tile_id.alias("part"), col("item").alias("b"))
    return (
        left_df.join(right_df.hint("merge"), ["group", "part"])
        .filter("a < b")
        .select("a", "b", *extra_columns)
    )


def _count_cooccurrences(sized_df: DataFrame, tile: int) -> DataFrame:
    return (
        _generate_cooccurrences(sized_df, tile)
        .groupBy("a", "b")
        .agg(count("*").alias("together"))
    )


def _add_deferred_cooccurrences(
    counts_df: DataFrame, deferred_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Increase each pair's count by the number of shared groups that either item deferred."""
    directions = (
        {"item": col(side), "other": col(other_side)}
        for side, other_side in ("ab", "ba")
    )
    probes_df = join_lookups(
        counts_df.select("a", "b", explode_records(directions)),
        Lookup(deferred_df, ["item"], "inner"),
    )
    other_items_df = members_df.select("group", col("item").alias("other"))
    membership_lookup = Lookup(other_items_df, ["group", "other"], "left_semi")
    matched_df = (
        join_lookups(probes_df, membership_lookup).select("a", "b", "group").distinct()
    )
    cooccurrences_df = counts_df.unionByName(
        matched_df.select("a", "b", lit(1).alias("together"))
    )
    return cooccurrences_df.groupBy("a", "b").agg(F.sum("together").alias("together"))
