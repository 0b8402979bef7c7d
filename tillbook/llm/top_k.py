"""Exact maximum inner product search using tiled matrix multiplication.

Each (query block, candidate shard) pair is scored in one task of bounded size. The task keeps the
top k matches per query, and these partial results are merged by tree aggregation.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillbook.llm.arrays import Ragged, lengths_to_offsets
from tillbook.llm.batches import column_to_numpy, deduplicate_by_key
from tillbook.llm.vectors import is_finite
from tillbook.session import get_shuffle_partitions

_MAX_SCORES_PER_BATCH = 1 << 21
_LONG_MAX = 2**63 - 1


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_rows: int = 32_768,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    id, and a query with fewer than ``k`` candidates returns them all. If both embeddings are
    integral, scores are exact longs that saturate on overflow; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded. The
    result is empty if either input is empty.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    dtype = "long" if is_integral else "double"
    num_blocks = max(1, ceil(queries.count() / tile_rows))
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    num_shards = max(
        ceil(candidates.count() / tile_rows), ceil(num_partitions / num_blocks)
    )

    query_blocks = _shard_and_replicate(
        queries, dtype, "block", num_blocks, "shard", num_shards
    ).withColumn("asks", lit(True))
    candidate_shards = _shard_and_replicate(
        candidates, dtype, "shard", num_shards, "block", num_blocks
    )
    tiles = query_blocks.unionByName(
        candidate_shards.withColumn("asks", lit(False))
    ).groupBy("block", "shard")
    search = partial(_search_tile, k=k, skip_own_id=skip_own_id)
    matches = tiles.applyInArrow(
        lambda tile: search(tile),
        f"query_id long, shard long, best array<struct<cost: {dtype}, vec_id: long>>",
    )
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while num_shards > 1:
        matches = matches.groupBy(
            "query_id", expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged)
        num_shards = ceil(num_shards / fan_in)
    ranked = matches.select("query_id", posexplode(sort_array("best")))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.cost AS score"
    )


def _shard_and_replicate(
    df: DataFrame,
    dtype: str,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash valid, deduplicated vectors into buckets and replicate each ``num_replicas`` times."""
    valid_df = df.filter(is_finite(col("embedding"))).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{dtype}>")
    )
    return deduplicate_by_key(valid_df, "vec_id", "embedding").select(
        "*",
        pmod(xxhash64("vec_id"), lit(num_buckets)).alias(bucket_col),
        explode(sequence(lit(0).cast("long"), lit(num_replicas - 1))).alias(
            replica_col
        ),
    )


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    """Return each query's top ``k`` in one shard. Cost is the negated score, so lower is better."""
    tile = tile.sort_by("vec_id")
    vectors = Ragged.of_lists(tile["embedding"].combine_chunks()).to_matrix()
    ids = column_to_numpy(tile, "vec_id")
    is_query = column_to_numpy(tile, "asks")
    candidate_ids = ids[~is_query]
    query_ids = ids[is_query & ~is_query.all()]
    exact_vectors = vectors.astype(_select_exact_dtype(vectors))
    query_matrix = exact_vectors[is_query]
    candidate_matrix = exact_vectors[~is_query].T

    counts = [ids[:0]]
    costs = [np.zeros(0, vectors.dtype)]
    match_ids = [ids[:0]]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(1, len(candidate_ids)))
    for start in range(0, len(query_ids), batch_size):
        cost = -(query_matrix[start : start + batch_size] @ candidate_matrix)
        if cost.dtype == object:
            cost = cost.clip(-_LONG_MAX, _LONG_MAX)
        cost = cost.astype(vectors.dtype, copy=False)
        allowed = (query_ids[start : start + batch_size, None] != candidate_ids) | (
            not skip_own_id
        )
        top_k_mask = _smallest_k_mask(cost, allowed, k)
        counts.append(top_k_mask.sum(1))
        costs.append(cost[top_k_mask])
        match_ids.append(candidate_ids[np.nonzero(top_k_mask)[1]])

    entries = pa.StructArray.from_arrays(
        map(np.concatenate, (costs, match_ids)), ["cost", "vec_id"]
    )
    best = Ragged(entries, lengths_to_offsets(np.concatenate(counts))).to_lists()
    return pa.table(
        {"query_id": query_ids, "shard": tile["shard"][: len(query_ids)], "best": best}
    )


def _select_exact_dtype(vectors: np.ndarray) -> type:
    """Return the fastest dtype that computes integer inner products without rounding."""
    if vectors.dtype.kind == "f":
        return np.float64
    max_sq_norm = np.square(vectors, dtype=np.float64).sum(1).max(initial=0)
    return (
        np.float64
        if max_sq_norm < 2**52
        else np.int64 if max_sq_norm < 2**62 else object
    )


def _smallest_k_mask(cost: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Flag the ``k`` smallest allowed entries per row without sorting; ties go to lower indices."""
    cost = np.where(allowed, cost, cost.max())
    kth = min(k, cost.shape[1]) - 1
    cutoff = np.partition(cost, kth, axis=1)[:, kth, None]
    below = cost < cutoff
    tied = (cost == cutoff) & allowed
    remaining = k - below.sum(1, keepdims=True)
    return below | (tied & (tied.cumsum(1, dtype=np.int32) <= remaining))
