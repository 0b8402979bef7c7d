"""Near-duplicate embedding detection using range search over a sharded proximity graph.

Exact duplicates are collapsed first, and each distinct vector is assigned to the shards of its
nearest centroids. Each shard builds a graph, adjacency lists are merged across shards, and every
vector queries the merged graph within each of its shards. Vectors with a verified edge in any shard
are then compared pairwise in all of their shards, so that each edge is counted exactly once. Tasks
emit only edge counts and a spanning forest.

Clustering cannot split a dense group of near-duplicates. The group's *core* is the set of vectors
within half the threshold angle of its centroid. A core is a clique, so its edges are counted
without enumerating pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillbook.llm import proximity_graph as graphs
from tillbook.llm.arrays import Ragged, splitmix64, build_spanning_edges
from tillbook.llm.batches import column_to_numpy, deduplicate_by_key
from tillbook.llm.proximity_graph import NO_NODE
from tillbook.llm.vectors import is_finite
from tillbook.operators.components import connected_components
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import union_all
from tillbook.sources.scratch import spool

_SHARD_ASSIGNMENT_SCHEMA = "node long, shard long"
_AUDITED_AT_ONCE = 8192
_COMPARISON_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building and searching the index.

    Clusters are split recursively into at most ``fan_out`` shards until each has about
    ``shard_rows`` rows, using centroids fitted on about ``sample_rows`` vectors. Each split assigns
    a vector to the ``overlap`` nearest shards of every cluster it belongs to. All assignments are
    kept, since any one may be the only shard shared with a near-duplicate. The search also
    traverses vectors up to ``slack`` below the similarity threshold.

    Recall is measured by brute force on every vector whose ID is divisible by ``audit_every``,
    plus enough others to reach that sampling rate and a minimum of roughly ``audit_rows``. If
    either recall metric is below ``least_recall``, or near-duplicates are found but are too rare to
    appear in the sample, the search is retried with wider settings, up to ``attempts`` total runs.
    """

    shard_rows: int = 1024
    overlap: int = 3
    fan_out: int = 256
    sample_rows: int = 8192
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    slack: float = 0.05
    audit_rows: int = 2000
    least_recall: float = 0.9
    attempts: int = 3
    audit_every: int = 100

    def wider(self) -> "GraphSettings":
        return replace(
            self, overlap=self.overlap + 2, beam=2 * self.beam, slack=2 * self.slack
        )


def group_similar_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components, returning one row per ``vec_id``.

    Two vectors share an edge if the search finds the pair and their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` is a vector's edge count, ``component_id`` is
    the minimum ID in its component, and ``kept`` flags the vector with that ID.

    ``audited_recall`` is the fraction of the sampled vectors' ground-truth edges found in this run.
    ``audited_vector_recall`` is the mean per-vector recall over sampled vectors that have edges.
    Both exclude edges within a core and are null if the sample has no other edges.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no edges.
    Vectors of different dimensions never match. Rows with a null ID are dropped, and rows sharing
    an ID are deduplicated to the vector that sorts first. Empty input returns no rows. Other
    columns are ignored.
    """
    # Keep float32 input as is to halve the data transferred; tasks upcast it losslessly.
    is_float32 = embeddings_df.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    vector = when(is_valid, vector).alias("embedding")
    vectors_df = embeddings_df.select(col("vec_id").cast("long"), vector)
    vectors_df = spool(
        deduplicate_by_key(vectors_df, "vec_id", asc_nulls_last("embedding"))
    )
    is_audited = bool_or(col("vec_id") % settings.audit_every == 0).alias("audited")
    distinct_df = spool(
        vectors_df.filter(col("embedding").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"), is_audited)
    )
    nodes = distinct_df.drop("audited")
    ground_truth_df = _count_ground_truth_edges(
        nodes, _sample_for_recall(distinct_df, settings), threshold
    )
    for _ in range(settings.attempts):
        sharded_df = _shards(nodes, threshold, settings)
        cores_df = _find_dense_cores(sharded_df, threshold, settings.shard_rows)
        partitioned_df = _split_shards_by_core(
            sharded_df, cores_df, 2 * settings.shard_rows
        )
        matched_df = spool(
            _search(
                _build_tiles(nodes, partitioned_df, settings), threshold, settings
            ).distinct()
        )
        tile_counts_df = spool(
            _count(partitioned_df.join(matched_df, "node", "semi"), threshold)
        )
        edges_df = union_all(
            [tile_counts_df, cores_df.withColumnRenamed("core", "least")]
        )
        count_cols = ["links", "core_links"]
        edge_counts_df = edges_df.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        node_stats_df = nodes.join(edge_counts_df, "node", "left").fillna(0, count_cols)
        recall, vector_recall = _measure_recall(node_stats_df, ground_truth_df)
        if recall is None:
            if node_stats_df.filter("links > 0").isEmpty():
                break
        elif min(recall, vector_recall) >= settings.least_recall:
            break
        settings = settings.wider()

    components_df = connected_components(edges_df.select("node", "least"))
    component_lookup = Lookup(
        node_stats_df.join(components_df, "node", "left"), ["embedding"]
    )
    component_id = coalesce("component", "node", "vec_id")
    return join_lookups(vectors_df, component_lookup).select(
        "vec_id",
        expr("zeroifnull(links + core_links + copies - 1)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
        lit(vector_recall).cast("double").alias("audited_vector_recall"),
    )


def _split_shards(sharded_df: DataFrame, partition_rows: int) -> DataFrame:
    """Hash-partition each shard, adding its size (``rows``), ``parts`` count and ``part`` index."""
    shard_sizes_df = sharded_df.groupBy("shard").agg(count("*").alias("rows"))
    num_partitions = F.ceil(col("rows") / partition_rows)
    with_sizes_df = join_lookups(sharded_df, Lookup(shard_sizes_df, ["shard"], "inner"))
    return with_sizes_df.withColumns(
        {"parts": num_partitions, "part": pmod(xxhash64("node"), num_partitions)}
    )


def _map_centroid_similarities(
    partitioned_df: DataFrame,
    sample_rows: int,
    fit: Callable[[np.ndarray, int], np.ndarray],
    transform: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition and its cosine similarities to the shard's centroids.

    ``fit`` computes centroids from a sample and the shard size. Single-partition shards have none.
    """

    def fit_shard(sample: pa.Table) -> pa.Table:
        centroids = fit(
            _normalize_embeddings(sample.sort_by("node")), sample["rows"][0].as_py()
        )
        return sample.select(["shard", "parts"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def transform_partition(partition: pa.Table, centroid_table: pa.Table) -> pa.Table:
        if not len(partition) or not len(centroid_table):
            return transform(partition, np.zeros((len(partition), 0)))
        vectors = _normalize_embeddings(partition)
        centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        return transform(partition, vectors @ centroids.T)

    is_sampled = pmod(xxhash64("shard", "node"), col("rows")) < sample_rows
    samples_by_shard = partitioned_df.filter(is_sampled & (col("parts") > 1)).groupBy(
        "shard"
    )
    centroids_df = spool(
        samples_by_shard.applyInArrow(
            fit_shard, "shard long, parts long, centres binary"
        )
    )
    centroids_df = centroids_df.selectExpr(
        "shard", "explode(sequence(0L, parts - 1)) AS part", "centres"
    )
    cogrouped = partitioned_df.groupBy("shard", "part").cogroup(
        centroids_df.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(transform_partition, schema)


def _shards(nodes: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Assign vectors to overlapping shards, returning one row per vector and ``shard``."""
    # A split only shrinks shards if the number of centroids exceeds the overlap.
    fan_out = max(settings.fan_out, 2 * settings.overlap)

    def fit(sample: np.ndarray, rows: int) -> np.ndarray:
        num_shards = ceil(settings.overlap * rows / settings.shard_rows)
        return _fit_centroids(sample, min(num_shards, fan_out), threshold)

    def assign_shards(partition: pa.Table, similarities: np.ndarray) -> pa.Table:
        if similarities.shape[1] <= settings.overlap:
            return partition.select(["node", "shard"])
        nearest = np.argsort(-similarities, axis=1)[:, : settings.overlap]
        shards = (
            splitmix64(column_to_numpy(partition, "shard").view(np.uint64)).view(
                np.int64
            )[:, None]
            + nearest
        )
        ids = np.repeat(column_to_numpy(partition, "node"), settings.overlap)
        return pa.table({"node": ids, "shard": shards.ravel()})

    sharded_df = nodes.selectExpr("*", "bigint(size(embedding)) AS shard")
    expected_shard_rows = nodes.count()
    while expected_shard_rows > settings.shard_rows:
        expected_shard_rows *= settings.overlap / fan_out
        partitioned_df = _split_shards(sharded_df, settings.shard_rows)
        assignments_df = _map_centroid_similarities(
            partitioned_df,
            settings.sample_rows,
            fit,
            assign_shards,
            _SHARD_ASSIGNMENT_SCHEMA,
        )
        sharded_df = spool(nodes.join(assignments_df.hint("merge"), "node"))
    return sharded_df


def _fit_centroids(
    vectors: np.ndarray, num_centroids: int, threshold: float
) -> np.ndarray:
    """Run spherical k-means, deduplicating similar centroids so near-duplicates stay together."""
    centroids = np.random.default_rng(0).permutation(vectors)[:num_centroids]
    for _ in range(8):
        sums = 1e-6 * centroids
        np.add.at(sums, (vectors @ centroids.T).argmax(1), vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(1)]


def _find_dense_cores(
    sharded_df: DataFrame, threshold: float, shard_rows: int
) -> DataFrame:
    """Find cores with more than ``shard_rows`` nodes.

    Returns each member ``node``, its ``core`` (the minimum node ID) and its ``core_links`` count.
    A dense group spans several shards; its vectors use the largest shard's core to stay together.
    """
    core_threshold = sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def fit(sample: np.ndarray, _: int) -> np.ndarray:
        medoid = sample[graphs.find_medoid(sample)]
        centroid = medoid + sample[sample @ medoid >= max(threshold, 0)].sum(0)
        return centroid / np.linalg.norm(centroid)

    def filter_core_members(partition: pa.Table, similarities: np.ndarray) -> pa.Table:
        in_core = (similarities >= core_threshold).any(1)
        return partition.select(["node", "copies", "rows", "shard"]).filter(in_core)

    oversized_df = _split_shards(sharded_df, 2 * shard_rows).filter("parts > 1")
    schema = "node long, copies long, rows long, shard long"
    candidates_by_node = _map_centroid_similarities(
        oversized_df, shard_rows, fit, filter_core_members, schema
    ).groupBy("node", "copies")
    assignments_df = spool(
        candidates_by_node.agg(F.max(struct("rows", "shard"))["shard"].alias("shard"))
    )
    cores_df = assignments_df.groupBy("shard").agg(
        F.min("node").alias("core"),
        F.sum("copies").alias("vectors"),
        count("*").alias("rows"),
    )
    large_core_lookup = Lookup(
        cores_df.filter(col("rows") > shard_rows), ["shard"], "inner"
    )
    return join_lookups(assignments_df, large_core_lookup).selectExpr(
        "node", "core", "vectors - copies AS core_links"
    )


def _split_shards_by_core(
    sharded_df: DataFrame, cores_df: DataFrame, partition_rows: int
) -> DataFrame:
    """Split each shard into ``parts`` partitions; the first ``core_parts`` hold its largest core.

    Vectors outside any ``core`` become singleton cores. Shards made up of one dense core are dropped.
    """
    sharded_df = sharded_df.join(cores_df.select("node", "core"), "node", "left")
    largest_core = F.max(when(isnotnull("core"), struct("count", "core"))).alias(
        "largest"
    )
    counts_by_shard = sharded_df.groupBy("shard", "core").count().groupBy("shard")
    shard_sizes_df = counts_by_shard.agg(
        F.sum("count").alias("rows"), largest_core
    ).selectExpr(
        "shard",
        "largest.core AS largest_core",
        f"ceil(zeroifnull(largest.count) / {partition_rows}) AS core_parts",
        f"ceil((rows - zeroifnull(largest.count)) / {partition_rows}) AS other_parts",
    )
    partition_expr = """if(
        core = largest_core,
        pmod(xxhash64(node), core_parts),
        core_parts + pmod(xxhash64(node), other_parts)
    )"""
    with_sizes_df = join_lookups(
        sharded_df, Lookup(shard_sizes_df.filter("other_parts > 0"), ["shard"], "inner")
    )
    return with_sizes_df.selectExpr(
        *sharded_df.drop("core").columns,
        "coalesce(core, node) AS core",
        "core_parts",
        "core_parts + other_parts AS parts",
        f"{partition_expr} AS part",
    )


def _build_tiles(
    nodes: DataFrame, partitioned_df: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Attach merged ``neighbours`` to each vector and replicate it per tile (partition pair).

    Oversized shards get one graph per partition. Within a tile, the ``asking`` partition queries
    the graph of the ``searched`` partition. Core partitions only appear on the query side.
    """

    def build_partition_graph(partition: pa.Table) -> pa.Table:
        partition, graph = partition.sort_by("node"), np.full(
            (len(partition), 1), NO_NODE
        )
        if partition["part"][0].as_py() >= partition["core_parts"][0].as_py():
            vectors = _normalize_embeddings(partition).astype(np.float32)
            graph = graphs.build_graph(
                vectors, settings.degree, settings.beam, settings.alpha
            )
        src, slot = np.nonzero(graph != NO_NODE)
        adjacency = graphs.build_adjacency_lists(
            src, column_to_numpy(partition, "node")[graph[src, slot]], len(partition)
        )
        return partition.select(["node"]).append_column(
            "neighbours", adjacency.to_lists()
        )

    adjacency_df = (
        partitioned_df.groupBy("shard", "part")
        .applyInArrow(build_partition_graph, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
            )
        )
    )
    graph_df = nodes.select("node", "embedding").join(
        adjacency_df.hint("merge"), "node"
    )
    return _explode_to_tiles(
        partitioned_df.drop("embedding").join(graph_df.hint("merge"), "node")
    )


def _explode_to_tiles(partitioned_df: DataFrame) -> DataFrame:
    paired_partitions = "sequence(if(part < core_parts, core_parts, 0), parts - 1)"
    return partitioned_df.selectExpr(
        "*", f"explode({paired_partitions}) AS other"
    ).selectExpr(
        "*", "least(part, other) AS asking", "greatest(part, other) AS searched"
    )


def _split_tile_rows(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the query (``asking``) and target (``searched``) partitions."""
    partition_ids = column_to_numpy(tile, "part")
    return [
        np.flatnonzero(partition_ids == column_to_numpy(tile, side))
        for side in ("asking", "searched")
    ]


def _search(tiles: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Run the range search, returning each ``node`` once per tile where it has a verified edge."""
    return tiles.groupBy("shard", "asking", "searched").applyInArrow(
        lambda tile: _search_tile(tile, threshold, settings), "node long"
    )


def _search_tile(tile: pa.Table, threshold: float, settings: GraphSettings) -> pa.Table:
    tile = tile.sort_by("node").combine_chunks()
    ids = column_to_numpy(tile, "node")
    core_ids = column_to_numpy(tile, "core")
    vectors_f64 = _normalize_embeddings(tile)
    query_rows, target_rows = _split_tile_rows(tile)
    has_edge = np.zeros(len(tile), bool)
    if len(target_rows):
        adjacency = Ragged.of_lists(tile["neighbours"].chunk(0))
        in_target = np.isin(adjacency.values, ids[target_rows])
        local_indices = np.searchsorted(ids[target_rows], adjacency.values[in_target])
        graph = graphs.pad_adjacency_lists(
            graphs.build_adjacency_lists(
                adjacency.owners()[in_target], local_indices, len(tile)
            )
        )
        vectors_f32 = vectors_f64.astype(np.float32)
        medoid = graphs.find_medoid(vectors_f32[target_rows])
        entry_points = np.insert(
            np.where(graph == medoid, NO_NODE, graph)[query_rows], 0, medoid, axis=1
        )
        search_threshold = threshold - settings.slack
        for query, node in graphs.range_search(
            graph[target_rows],
            vectors_f32[target_rows],
            vectors_f32[query_rows],
            entry_points,
            settings.beam,
            search_threshold,
        ):
            src, dst = query_rows[query], target_rows[node]
            verified = (
                graphs.paired_dot_products(vectors_f64, src, vectors_f64, dst)
                >= threshold
            )
            verified &= core_ids[src] != core_ids[dst]
            has_edge[src[verified]] = has_edge[dst[verified]] = True
    return tile.select(["node"]).filter(has_edge)


def _count(partitioned_df: DataFrame, threshold: float) -> DataFrame:
    """Return each node's per-tile edge count (``links``) and minimum connected node (``least``)."""
    shards = collect_list("shard").over(Window.partitionBy("node"))
    tiles = _explode_to_tiles(partitioned_df.withColumn("shards", shards))
    return tiles.groupBy("shard", "asking", "searched").applyInArrow(
        lambda tile: _count_tile_edges(tile, threshold),
        "node long, links long, least long",
    )


def _count_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node").combine_chunks()
    ids = column_to_numpy(tile, "node")
    copies = column_to_numpy(tile, "copies")
    vectors = _normalize_embeddings(tile)
    core_ids = column_to_numpy(tile, "core")
    query_rows, target_rows = _split_tile_rows(tile)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for batch_rows in np.array_split(
        query_rows, 1 + len(query_rows) // _COMPARISON_BATCH_SIZE
    ):
        is_candidate = (
            vectors[batch_rows] @ vectors[target_rows].T
            >= threshold - _ROUNDING_TOLERANCE
        )
        row, column = np.nonzero(
            is_candidate & (core_ids[batch_rows, None] != core_ids[target_rows])
        )
        src, dst = np.sort([batch_rows[row], target_rows[column]], axis=0)
        verified = graphs.paired_dot_products(vectors, src, vectors, dst) >= threshold
        adjacency[src[verified], dst[verified]] = True

    # An edge appears in every shard its endpoints share, so count it only in the lowest shard ID.
    shards = Ragged.of_lists(tile["shards"].chunk(0))
    is_lower_shard = shards.values < tile["shard"][0].as_py()
    lower_shard_ids, column = np.unique(
        shards.values[is_lower_shard], return_inverse=True
    )
    lower_membership = np.zeros((len(tile), len(lower_shard_ids)), np.float32)
    lower_membership[shards.owners()[is_lower_shard], column] = 1
    edge_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for batch_rows in np.array_split(
        np.flatnonzero(adjacency.any(1)), 1 + len(tile) // 256
    ):
        owned_edges = adjacency[batch_rows] & (
            lower_membership[batch_rows] @ lower_membership.T == 0
        )
        edge_counts[batch_rows] += owned_edges @ copies
        edge_counts += copies[batch_rows] @ owned_edges
        row, dst = np.nonzero(adjacency[batch_rows])
        children, new_roots = build_spanning_edges(
            np.append(batch_rows[row], roots), np.append(dst, range(len(tile)))
        )
        roots[children] = new_roots
    result = pa.table({"node": ids, "links": edge_counts, "least": ids[roots]})
    return result.filter((edge_counts > 0) | (ids[roots] != ids))


def _sample_for_recall(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Select ``audited`` vectors, adding random ones if the table is small or its IDs are skewed."""
    num_rows, num_audited = nodes.agg(count("*"), count_if("audited")).first()
    num_missing = (
        max(settings.audit_rows, num_rows // settings.audit_every) - num_audited
    )
    is_sampled = (
        pmod(xxhash64("node", lit("audit")), lit(max(num_rows - num_audited, 1)))
        < num_missing
    )
    return nodes.filter(col("audited") | is_sampled).drop("audited")


def _count_ground_truth_edges(
    nodes: DataFrame, sample_df: DataFrame, threshold: float
) -> DataFrame:
    """Compute ``true_links`` for each sampled ``node`` that has edges, one block at a time."""
    num_blocks = 1 + sample_df.count() // _AUDITED_AT_ONCE
    block_id = pmod(xxhash64("node"), lit(num_blocks))
    return union_all(
        [
            _count_edges_brute_force(
                nodes, sample_df.filter(block_id == i).toArrow(), threshold
            )
            for i in range(num_blocks)
        ]
    )


def _count_edges_brute_force(
    nodes: DataFrame, block: pa.Table, threshold: float
) -> DataFrame:
    broadcast_queries = nodes.sparkSession.sparkContext.broadcast(
        _group_by_dimension(block)
    )

    def count_matches(batches):
        for batch in batches:
            for dim, (ids, copies, vectors) in _group_by_dimension(
                pa.table(batch)
            ).items():
                query_ids, _, queries = broadcast_queries.value.get(
                    dim, (ids[:0], None, vectors[:0])
                )
                edge_counts = np.zeros(len(queries), np.int64)
                for batch_rows in np.array_split(
                    np.arange(len(ids)), 1 + len(ids) // _COMPARISON_BATCH_SIZE
                ):
                    is_match = vectors[batch_rows] @ queries.T >= threshold
                    is_match &= ids[batch_rows, None] != query_ids
                    has_match = is_match.any(0)
                    edge_counts[has_match] += (
                        copies[batch_rows] @ is_match[:, has_match]
                    )
                yield pa.record_batch({"node": query_ids, "links": edge_counts}).filter(
                    edge_counts > 0
                )

    partial_counts_df = nodes.mapInArrow(count_matches, "node long, links long")
    ground_truth_df = spool(
        partial_counts_df.groupBy("node").agg(F.sum("links").alias("true_links"))
    )
    broadcast_queries.destroy()
    return ground_truth_df


def _measure_recall(
    node_stats_df: DataFrame, ground_truth_df: DataFrame
) -> tuple[float | None, float | None]:
    """Return micro-averaged edge recall and macro-averaged recall over vectors that have edges.

    Edges within a core are excluded because their volume would mask any misses. Smaller dense
    groups can still dominate the micro average, so the macro average is reported as well.
    """
    expected = col("true_links") - col("core_links")
    found = least("links", expected)
    # Decimal sums are order-independent, which keeps the retry decision deterministic across runs.
    recall_sum = F.sum((found / expected).cast("decimal(24, 12)")).cast("double")
    evaluation_df = node_stats_df.join(ground_truth_df, "node").filter(expected > 0)
    return tuple(
        evaluation_df.agg(
            F.sum(found) / F.sum(expected), recall_sum / count("*")
        ).first()
    )


def _group_by_dimension(
    nodes: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    dims = nodes["embedding"].combine_chunks().value_lengths().to_numpy()
    groups = {dim: nodes.filter(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (
            column_to_numpy(g, "node"),
            column_to_numpy(g, "copies"),
            _normalize_embeddings(g),
        )
        for dim, g in groups.items()
    }


def _normalize_embeddings(rows: pa.Table) -> np.ndarray:
    """L2-normalize embeddings, scaling by the maximum absolute value first to avoid overflow."""
    vectors = (
        Ragged.of_lists(rows["embedding"].combine_chunks())
        .to_matrix()
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
