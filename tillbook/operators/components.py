"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with the longest path, and the edge count never increases. Each
step is an aggregation and a lookup join, so no node's adjacency list is ever materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from tillbook.operators.joins import Lookup, join_lookups
from tillbook.sources.scratch import spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to.

    ``edges`` has two columns of non-null nodes. The smallest node of each component is omitted.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = spool(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = spool(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbour_lookup(edges: DataFrame, join_key: str) -> Lookup:
    """Build a lookup on ``join_key`` of each node's smallest lower neighbour (``least``), if any."""
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return Lookup(min_neighbours, [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its smallest lower neighbour, if it has one."""
    joined = join_lookups(edges, _min_neighbour_lookup(edges, "low"))
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    joined = join_lookups(edges, _min_neighbour_lookup(edges, "high"))
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    )
    return not nodes.agg(bool_or("unsettled")).first()[0]
