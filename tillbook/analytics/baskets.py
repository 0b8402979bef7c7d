"""Market basket analysis. A basket is the set of distinct products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    size,
)

from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.pairs import frequent_pairs
from tillbook.operators.rows import union_all
from tillbook.sources.scratch import spool


def build_basket_items(lines: DataFrame) -> DataFrame:
    """Return distinct order (``group``) and product (``item``) pairs, materialized for reuse."""
    basket_items = lines.selectExpr("order_id AS `group`", "product_id AS item")
    return spool(basket_items.filter("item IS NOT NULL").distinct())


def product_affinity(lines: DataFrame, minimum_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs in at least ``minimum_orders`` orders."""
    basket_items = build_basket_items(lines)
    basket_count = _count_baskets(basket_items)
    item_counts = basket_items.groupBy("item").count()
    lookups = (
        Lookup(item_counts.toDF(side, f"orders_{side}"), [side], "inner")
        for side in "ab"
    )
    pair_orders = col("together")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return join_lookups(frequent_pairs(basket_items, minimum_orders), *lookups).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_orders.alias("pair_orders"),
        orders_a,
        orders_b,
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (
            pair_orders * float(basket_count) / (orders_a.cast("double") * orders_b)
        ).alias("lift"),
    )


def frequent_baskets(
    lines: DataFrame,
    minimum_orders: int = 5,
    minimum_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Find all frequent itemsets of two or more products, with no upper limit on size.

    Itemsets are extended one product at a time. Each occurrence tracks its candidate extensions in
    ``rest``: the later products in its basket that form a frequent pair with every item in the set.
    Only frequent products are collected, which bounds the arrays at the mean basket size divided by
    ``minimum_support``, however large a single basket is.
    """
    basket_items = build_basket_items(lines)
    basket_count = _count_baskets(basket_items)
    min_count = max(minimum_orders, math.ceil(basket_count * minimum_support))
    pairs = spool(frequent_pairs(basket_items, min_count))
    adjacency = pairs.groupBy(col("a").alias("item")).agg(
        collect_list("b").alias("partners")
    )
    paired_items = pairs.select(explode(array("a", "b")).alias("item")).distinct()

    baskets = (
        join_lookups(basket_items, Lookup(paired_items, ["item"], "left_semi"))
        .groupBy("group")
        .agg(collect_list("item").alias("rest"))
    )
    empty_itemsets = baskets.filter("size(rest) > 1").selectExpr(
        "array() AS items", "rest"
    )
    occurrences = _extend_itemsets(
        _extend_itemsets(empty_itemsets, adjacency), adjacency
    )
    itemsets = [
        pairs.select(array("a", "b").alias("items"), col("together").alias("count"))
    ]
    while True:
        frequent_lookup = Lookup(itemsets[-1], ["items"], "left_semi")
        extensible = spool(
            join_lookups(occurrences.filter("size(rest) > 0"), frequent_lookup)
        )
        if extensible.isEmpty():
            break
        occurrences = _extend_itemsets(extensible, adjacency)
        candidate_counts = _append_next_item(extensible).groupBy("items").count()
        itemsets.append(candidate_counts.filter(col("count") >= min_count))
    return union_all(itemsets).select(
        array_join("items", ",").alias("product_ids"),
        size("items").cast("bigint").alias("set_size"),
        col("count").alias("order_count"),
        (col("count") / basket_count).alias("support"),
    )


def _append_next_item(occurrences: DataFrame) -> DataFrame:
    exploded = occurrences.withColumn("item", explode("rest"))
    return exploded.withColumn("items", concat("items", array("item")))


def _extend_itemsets(occurrences: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Extend each itemset occurrence by one product and prune its remaining candidates."""
    extended = join_lookups(_append_next_item(occurrences), Lookup(adjacency, ["item"]))
    return extended.select("items", array_intersect("rest", "partners").alias("rest"))


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.agg(count_distinct("group")).first()[0]
