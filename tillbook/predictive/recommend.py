"""Product recommendations based on co-purchase communities.

Communities are detected by label propagation between products and the orders that contain them.
Each iteration uses every purchase without enumerating product pairs, so the cost stays linear
regardless of order size or the number of purchases per customer.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tillbook.analytics.baskets import build_basket_items
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import explode_records, filter_without_pushdown
from tillbook.operators.running import running_totals, with_group_aggregates
from tillbook.sources.scratch import spool

# Weight each purchase gives to overall popularity; community membership weights range from 0 to 1.
POPULARITY_WEIGHT = 0.3

_CATALOGUE = 0
# Number of top ranks tracked per community, limited by the width of a bigint bitmask.
_HEAD_SIZE = 63
_PREFERENCE_KEYS = ["customer_id", "community"]


def recommend_products(
    lines: DataFrame, cutoff: date, top: int = 10, passes: int = 4
) -> DataFrame:
    """Recommend the ``top`` products that each customer had not purchased before ``cutoff``.

    Every product is ranked in its community and in the full catalogue. A customer's affinity
    (``pull``) for either is the sum of their purchased products' membership weights. A product's
    ``score`` is that affinity times the product's share, taking the higher of the two results.

    The ranking is exact without scoring the full catalogue. Product order within a community is the
    same for all customers, so the best candidates rank at the top or just after a purchased product.
    """
    customer_product_keys = ["customer_id", "product_id"]
    history = filter_without_pushdown(
        lines.dropna(subset=customer_product_keys), col("order_date") < lit(cutoff)
    )
    history = spool(history.select("order_id", *customer_product_keys))
    purchases = spool(
        history.selectExpr("customer_id", "product_id AS item").distinct()
    )
    rankings = spool(_rank_items(purchases, build_basket_items(history), passes))

    ranked_purchases = spool(
        join_lookups(purchases, Lookup(rankings.drop("share"), ["item"])).drop("item")
    )
    purchased_mask_sql = (
        f"bit_or(if(place <= {_HEAD_SIZE}, shiftleft(1L, int(place)), 0L)) AS in_front"
    )
    max_rank = (count("*") + top).alias("reach")
    affinity = F.sum("tie").cast("double").alias("pull")
    preferences = spool(
        ranked_purchases.groupBy(_PREFERENCE_KEYS).agg(
            affinity, max_rank, expr(purchased_mask_sql)
        )
    )
    fits_in_head = bit_count("in_front") + top <= _HEAD_SIZE
    candidates = _candidates_from_head(preferences.filter(fits_in_head), rankings, top)
    if not (overflow_preferences := preferences.filter(~fits_in_head)).isEmpty():
        candidates = candidates.unionByName(
            _candidates_from_full_ranking(
                overflow_preferences, ranked_purchases, rankings, top
            )
        )

    # A product appears in at most two rankings, so 2 * top candidates suffice before deduplication.
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    rank_no = row_number().over(score_window)
    return (
        candidates.selectExpr(
            "customer_id", "item AS product_id", "pull * share AS score"
        )
        .withColumn("rank_no", rank_no)
        .filter(col("rank_no") <= 2 * top)
        .groupBy(*customer_product_keys)
        .agg(F.max("score").alias("score"))
        .withColumn("rank_no", rank_no)
        .filter(col("rank_no") <= top)
        .select("customer_id", col("rank_no").cast("bigint"), "product_id", "score")
    )


def _candidates_from_head(
    preferences: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` products per customer and community not set in the ``in_front`` bitmask."""
    head_items = sort_array(collect_list(struct("place", "item", "share"))).alias(
        "front"
    )
    community_heads = (
        rankings.filter(col("place") <= _HEAD_SIZE).groupBy("community").agg(head_items)
    )
    unpurchased_sql = f"slice(filter(front, offer -> getbit(in_front, int(offer.place)) = 0), 1, {top})"
    joined = join_lookups(preferences, Lookup(community_heads, ["community"], "inner"))
    return joined.selectExpr("customer_id", "pull", f"inline({unpurchased_sql})").drop(
        "place"
    )


def _candidates_from_full_ranking(
    preferences: DataFrame, ranked_purchases: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Return unpurchased products in the first ``top`` ranks or the ``top`` after a purchased one."""
    purchased_ranks = join_lookups(
        ranked_purchases.drop("tie"),
        Lookup(spool(preferences), _PREFERENCE_KEYS, "inner"),
    )
    unpurchased_ranks = (
        purchased_ranks.filter("place <= reach")
        .unionByName(preferences.withColumn("place", lit(0)))
        .withColumn("step", explode(sequence(lit(0), lit(top))))
        .groupBy(*_PREFERENCE_KEYS, "pull", "reach", expr("place + step AS place"))
        .agg(F.min("step").alias("step"))
        .filter("step > 0 AND place <= reach")
    )
    candidates = join_lookups(
        unpurchased_ranks, Lookup(rankings, ["community", "place"], "inner")
    )
    return candidates.select("customer_id", "pull", "item", "share")


def _rank_items(
    purchases: DataFrame, basket_items: DataFrame, passes: int
) -> DataFrame:
    """Rank each ``item`` in the catalogue and its community, with ``tie``, ``place`` and ``share``."""
    buyer_counts = purchases.groupBy("item").agg(count("*").alias("buyers"))
    products = buyer_counts.join(
        _score_membership(basket_items, _detect_communities(basket_items, passes)),
        "item",
        "left",
    )
    membership_weight = least(col("evidence") / col("buyers"), lit(1))
    membership_records = (
        {"community": _CATALOGUE, "weight": col("buyers"), "tie": POPULARITY_WEIGHT},
        {
            "community": col("label"),
            "weight": col("evidence"),
            "tie": membership_weight,
        },
    )
    # Decimal sums are order-independent, which keeps scores deterministic across runs.
    decimal_columns = {
        name: col(name).cast("decimal(24, 6)") for name in ("weight", "tie")
    }
    memberships = (
        products.select("item", explode_records(membership_records))
        .withColumns(decimal_columns)
        .filter("weight > 0")
    )
    measures = {"items": lit(1), "weight": col("weight")}
    return running_totals(
        memberships, [desc("weight"), "item"], measures, ["community"]
    ).selectExpr(
        "item",
        "community",
        "tie",
        "running_items AS place",
        "double(weight) / total_weight share",
    )


def _sample_label_sources(basket_items: DataFrame, passes: int) -> DataFrame:
    """Sample a label source (``speaker_<n>``) per iteration for each item in a multi-item order.

    Sampling does not depend on the labels, so a single shuffle covers all iterations.
    """
    aggregates = {"size": count("*")}
    source_exprs = []
    for n in range(passes):
        sample_hash = xxhash64("group", "item", lit(n))
        aggregates |= {
            f"first_{n}": max_by("item", sample_hash),
            f"second_{n}": min_by("item", sample_hash),
        }
        source_exprs.append(
            f"if(item = first_{n}, second_{n}, first_{n}) AS speaker_{n}"
        )
    sampled = with_group_aggregates(
        basket_items.dropna(subset="group"), ["group"], aggregates
    )
    return sampled.filter("size > 1").selectExpr("item", *source_exprs)


def _detect_communities(basket_items: DataFrame, passes: int) -> DataFrame:
    """Assign each ``item`` a community ``label`` using label propagation.

    In each iteration, one random item per order sends its label to the others and receives the
    label of a second item. A label's support is its observed count minus the count expected by
    chance, minus one standard deviation, so a label received once has none. A product adopts its
    best-supported label only if it is smaller than its current one, which prevents oscillation.
    """
    label_sources = spool(_sample_label_sources(basket_items, passes))
    labels = spool(
        basket_items.select("item", xxhash64("item").alias("label")).distinct()
    )
    for iteration in range(passes):
        edges = label_sources.selectExpr("item", f"speaker_{iteration} AS speaker")
        label_lookup = Lookup(labels.toDF("speaker", "heard"), ["speaker"])
        label_counts = spool(
            join_lookups(edges, label_lookup).groupBy("item", "heard").count()
        )
        best_labels = _select_best_label(label_counts)
        update_exprs = ("item", "least(label, best.heard) AS label")
        labels = spool(
            labels.join(best_labels, "item", "left").selectExpr(*update_exprs)
        )
    return labels


def _score_membership(basket_items: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each co-purchased ``item`` with its ``label`` and membership score (``evidence``).

    Each order contributes the fraction of its other items that share the product's label, minus that
    label's share of all memberships. This counts every co-purchase without enumerating pairs.
    """
    with_basket_size = with_group_aggregates(
        basket_items.dropna(subset="group"), ["group"], {"size": count("*")}
    )
    labelled_items = spool(
        join_lookups(with_basket_size.filter("size > 1"), Lookup(labels, ["item"]))
    )
    same_label_share = expr("(alike - 1) / (size - 1)").cast("decimal(24, 12)")
    item_stats = spool(
        with_group_aggregates(labelled_items, ["group", "label"], {"alike": count("*")})
        .groupBy("item", "label")
        .agg(
            F.sum(same_label_share).cast("double").alias("shared"),
            count("*").alias("orders"),
        )
    )
    membership_counts = item_stats.groupBy("label").agg(
        F.sum("orders").alias("memberships")
    )
    expected_overlap = (
        col("memberships") / item_stats.agg(F.sum("orders")).scalar() * col("orders")
    )
    membership_score = (col("shared") - expected_overlap).alias("evidence")
    return join_lookups(item_stats, Lookup(membership_counts, ["label"])).select(
        "item", "label", membership_score
    )


def _select_best_label(label_counts: DataFrame) -> DataFrame:
    marginal_lookups = (
        Lookup(
            label_counts.groupBy(key).agg(F.sum("count").alias(f"{key}_count")), [key]
        )
        for key in ("item", "heard")
    )
    expected_count = (
        col("item_count")
        / label_counts.agg(F.sum("count")).scalar()
        * col("heard_count")
    )
    support = col("count") - sqrt("count") - expected_count
    repeated_labels = join_lookups(label_counts.filter("count > 1"), *marginal_lookups)
    supported_labels = repeated_labels.withColumn("evidence", support).filter(
        "evidence > 0"
    )
    return supported_labels.groupBy("item").agg(
        F.max(struct("evidence", "heard")).alias("best")
    )
