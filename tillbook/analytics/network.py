"""Centrality metrics for the product co-purchase graph.

An order with n products implies n * (n - 1) edges, so the edge list is never materialized. Both
PageRank and neighbour counts are computed from basket-product rows instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    zeroifnull,
)

from tillbook.analytics.baskets import build_basket_items
from tillbook.operators.joins import Lookup, join_lookups, with_reliable_size_estimate
from tillbook.operators.running import running_totals
from tillbook.session import configured
from tillbook.sources.scratch import cached, spool

# Larger baskets are summed with a distributed aggregation instead of a single-task window.
MAX_WINDOWED_BASKET_SIZE = 100_000

_ITERATIONS_PER_CHECKPOINT = 5
_MEMBERS_PER_BLOCK = 2_000_000
_MIN_ANCHOR_SIZE = 64
_WORD_BITS = 64

# Allow a join on block and product to reuse the existing partitioning by block.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def product_rank(
    lines: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    largest_windowed_basket: int = MAX_WINDOWED_BASKET_SIZE,
) -> DataFrame:
    """Compute each product's degree (``neighbours``) and PageRank ``score``.

    Each edge is weighted by the number of orders that contain both products.
    """
    basket_items = build_basket_items(lines)
    best_sellers_first = [desc("count"), "item"]
    numbered = running_totals(
        basket_items.groupBy("item").count(), best_sellers_first, {"no": lit(1)}
    )
    products = spool(numbered.select("item", col("running_no").alias("node")))
    basket_sizes = (
        basket_items.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    baskets = spool(basket_sizes.withColumn("basket", monotonically_increasing_id()))
    memberships = spool(
        join_lookups(
            basket_items,
            Lookup(baskets, ["group"], "inner"),
            Lookup(products, ["item"]),
        ).select("basket", "size", "node")
    )
    linked_nodes = spool(
        memberships.groupBy("node").agg(
            F.sum(col("size") - 1).alias("link_weight"),
            F.max("size").alias("anchor_size"),
            max_by("basket", "size").alias("anchor"),
        )
    )
    scores, isolated_score = _page_rank(
        memberships,
        linked_nodes,
        products.count(),
        iterations,
        damping,
        largest_windowed_basket,
    )
    return (
        products.join(scores, "node", "left")
        .join(_count_neighbours(memberships, linked_nodes), "node", "left")
        .select(
            col("item").alias("product_id"),
            zeroifnull("neighbours").alias("neighbours"),
            coalesce("score", lit(isolated_score)).alias("score"),
        )
    )


def _page_rank(
    memberships: DataFrame,
    linked_nodes: DataFrame,
    product_count: int,
    iterations: int,
    damping: float,
    largest_windowed_basket: int,
) -> tuple[DataFrame, float]:
    """Return the PageRank scores of linked products and the score shared by all isolated ones.

    Isolated products receive only the uniformly distributed rank, so their score is one scalar.

    Baskets are partitioned into blocks once and never reshuffled. In each iteration, a product
    sends one contribution to every block that contains it and receives the sum of all contributions
    in its baskets, excluding its own.
    """
    linked_count = linked_nodes.count()
    base_score = 1 / max(product_count, 1)
    teleport_score = (1 - damping) * base_score
    isolated_fraction = (product_count - linked_count) * base_score

    is_large = col("size") > largest_windowed_basket
    large_baskets = (
        None if memberships.filter(is_large).isEmpty() else memberships.filter(is_large)
    )
    spark = memberships.sparkSession
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        memberships.count() // _MEMBERS_PER_BLOCK + 1,
    )
    small_baskets = memberships.filter(~is_large).selectExpr(
        f"int(pmod(xxhash64(basket), {num_blocks})) AS block", "basket", "node"
    )
    small_baskets = small_baskets.repartitionById(
        num_blocks, "block"
    ).sortWithinPartitions("block", "basket")
    routing_table = small_baskets.groupBy("node").agg(
        collect_set("block").alias("blocks")
    )
    routing_table = linked_nodes.select("node", "link_weight").join(
        routing_table, "node", "left"
    )

    scores = linked_nodes.select("node", lit(base_score).alias("score"))
    with configured(spark, _COPARTITIONED_JOIN_CONF), cached(small_baskets), cached(
        routing_table
    ):
        for remaining in reversed(range(iterations)):
            node_contribs = routing_table.join(scores.hint("merge"), "node")
            node_contribs = node_contribs.selectExpr(
                "node", "blocks", "score / link_weight AS offer"
            )
            contribs = _compute_block_contributions(
                small_baskets, node_contribs, num_blocks
            )
            if large_baskets is not None:
                contribs = contribs.unionByName(
                    _compute_large_basket_contributions(large_baskets, node_contribs)
                )
            base_score = teleport_score + damping * isolated_fraction * base_score
            incoming = F.sum(col("offered") - col("offer"))
            scores = contribs.groupBy("node").agg(
                (incoming * damping + base_score).alias("score")
            )
            if large_baskets is not None or remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = spool(scores)
    return scores, base_score


def _compute_block_contributions(
    memberships: DataFrame, node_contribs: DataFrame, num_blocks: int
) -> DataFrame:
    """Return each basket member's contribution (``offer``) and its basket's total (``offered``).

    The join is co-partitioned by block, so ``memberships`` is not shuffled.
    """
    messages = node_contribs.select(explode("blocks").alias("block"), "node", "offer")
    messages = messages.repartitionById(num_blocks, "block").hint("shuffle_hash")
    basket_total = F.sum("offer").over(Window.partitionBy("block", "basket"))
    return memberships.join(messages, ["block", "node"]).select(
        "node", "offer", basket_total.alias("offered")
    )


def _compute_large_basket_contributions(
    memberships: DataFrame, node_contribs: DataFrame
) -> DataFrame:
    contribs = join_lookups(memberships, Lookup(node_contribs.drop("blocks"), ["node"]))
    totals = contribs.groupBy("basket").agg(F.sum("offer").alias("offered"))
    return join_lookups(contribs, Lookup(totals, ["basket"])).select(
        "node", "offer", "offered"
    )


def _count_neighbours(memberships: DataFrame, linked_nodes: DataFrame) -> DataFrame:
    """Return the exact size of the union of each product's baskets, excluding the product itself.

    Baskets are merged as bitmaps with 64 products per word. If a product's largest basket reaches
    ``_MIN_ANCHOR_SIZE``, it becomes the anchor and is counted by size without expanding its bitmap.
    The other baskets then contribute only the bits not set in the anchor.
    """
    bitmaps = memberships.groupBy(
        "basket", expr(f"node div {_WORD_BITS}").alias("word")
    ).agg(expr(f"bit_or(shiftleft(1L, int(node % {_WORD_BITS}))) AS bits"))
    bitmaps = with_reliable_size_estimate(bitmaps)
    anchors = linked_nodes.filter(col("anchor_size") >= _MIN_ANCHOR_SIZE).select(
        "node", "anchor"
    )
    with_anchors = join_lookups(memberships.drop("size"), Lookup(anchors, ["node"]))
    non_anchor_memberships = with_anchors.filter("NOT basket <=> anchor")
    merged_bitmaps = (
        join_lookups(non_anchor_memberships, Lookup(bitmaps, ["basket"], "inner"))
        .groupBy("node", "anchor", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("node", "anchor", expr("if(anchor IS NULL, NULL, word) AS word"))
        .agg(F.sum(bit_count("bits")).alias("reached"), bit_or("bits").alias("bits"))
    )
    anchor_lookup = Lookup(
        bitmaps.toDF("anchor", "word", "anchor_bits"), ["anchor", "word"]
    )
    non_anchor_counts = join_lookups(merged_bitmaps, anchor_lookup).selectExpr(
        "node", "reached - bit_count(bits & coalesce(anchor_bits, 0L)) AS neighbours"
    )
    anchor_counts = linked_nodes.selectExpr(
        "node",
        f"if(anchor_size >= {_MIN_ANCHOR_SIZE}, anchor_size, 0) - 1 AS neighbours",
    )
    counts = anchor_counts.unionByName(non_anchor_counts)
    return counts.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
