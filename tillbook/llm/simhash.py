"""SimHash near-duplicate detection, comparing 64 fingerprints at a time on vertical bit planes.

Fingerprints are deduplicated, then bucketed on subsets of their bits, chosen so that every pair
within the Hamming radius shares a bucket. Bucket size is bounded and no matching pair is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)

from tillbook.llm.arrays import concat_ranges, build_spanning_edges
from tillbook.llm.batches import (
    map_texts,
    column_to_numpy,
    deduplicate_by_key,
    rebatch_by_key,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.sources.scratch import spool

HASH_SEED = 42
LANES = 64

_ALL_BITS = np.uint64(2**64 - 1)
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. ``bucket_rows`` limits the work per task without
    affecting the result.

    Texts that are null or contain no words get fingerprint zero and are matched as usual. Duplicate
    rows are preserved. A row with a null id takes the component of documents with an identical
    fingerprint, or null if there are none. Other columns are ignored.
    """
    fingerprints_df = spool(compute_fingerprints(documents, shingle_words))
    nodes_df = fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes_df = spool(nodes_df.filter(col("node").isNotNull()))
    components_df = connected_components(
        find_near_duplicate_edges(nodes_df, radius, bucket_rows)
    )
    component_lookup_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    joined_df = join_lookups(
        fingerprints_df, Lookup(component_lookup_df, ["fingerprint"])
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, **simhash_kwargs) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null ids are dropped."""
    canonical_df = simhash_groups(documents, **simhash_kwargs).filter(
        "doc_id = component_id"
    )
    deduplicated_df = deduplicate_by_key(documents, "doc_id", xxhash64("text"))
    return deduplicated_df.join(canonical_df.select("doc_id"), "doc_id", "left_semi")


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the signed 64-bit ``fingerprint`` of each document's full text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[_compute_fingerprint(text or b"", shingle_words) for text in encoded]]

    return map_texts(documents, fingerprint_batch, "fingerprint long", ["doc_id"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def find_near_duplicate_edges(
    nodes_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return spanning edges connecting nodes whose fingerprints differ in at most ``radius`` bits.

    Fingerprints must be distinct. Within a bucket they differ only in the ``free`` bits, so an
    oversized bucket can be split on those bits until it is small enough.
    """
    bucket_key = xxhash64("free", col("fingerprint").bitwiseAND(bitwise_not("free")))
    masks = array(
        *(lit(mask).cast("long") for mask in _covering_masks(-1, radius, fixed=3))
    )
    candidates_df = nodes_df.select("node", "fingerprint", explode(masks).alias("free"))
    schema, finalized_dfs = candidates_df.schema, []
    while True:
        candidates_df = candidates_df.withColumn("bucket", bucket_key)
        sizes_df = (
            candidates_df.filter(bit_count("free") > radius).groupBy("bucket").count()
        )
        oversized_df = spool(
            sizes_df.filter(col("count") > bucket_rows).select("bucket")
        )
        if oversized_df.isEmpty():
            break
        finalized_dfs.append(
            join_lookups(candidates_df, Lookup(oversized_df, ["bucket"], "left_anti"))
        )
        skewed_df = join_lookups(
            candidates_df, Lookup(oversized_df, ["bucket"], "left_semi")
        ).select(*schema.names)
        candidates_df = spool(
            skewed_df.mapInArrow(
                partial(_split_buckets, radius=radius), schema
            ).distinct()
        )
    for finalized_df in finalized_dfs:
        candidates_df = candidates_df.unionByName(finalized_df)
    buckets_df = (
        candidates_df.drop("free").repartition("bucket").sortWithinPartitions("bucket")
    )
    return buckets_df.mapInArrow(
        partial(_link_buckets, radius=radius), "node long, other long"
    )


def _covering_masks(free_mask: int, radius: int, fixed: int) -> list[int]:
    """Return submasks of ``free_mask`` such that any ``radius`` of its bits fit in one submask."""
    bits = [1 << bit for bit in range(63) if free_mask >> bit & 1] + [-(1 << 63)] * (
        free_mask < 0
    )
    blocks = [sum(bits[block :: radius + fixed]) for block in range(radius + fixed)]
    return sorted({sum(subset) for subset in combinations(blocks, radius)})


def _split_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = column_to_numpy(batch, "free")
        for free_mask in np.unique(masks):
            rows = batch.filter(masks == free_mask).drop_columns("free")
            for submask in _covering_masks(int(free_mask), radius, fixed=1):
                yield rows.append_column("free", pa.array(np.full(len(rows), submask)))


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = column_to_numpy(batch, "bucket")
        nodes = column_to_numpy(batch, "node")
        ends = np.searchsorted(buckets, buckets, "right")
        left, right = find_pairs_within_radius(
            column_to_numpy(batch, "fingerprint").view(np.uint64), ends, radius
        )
        yield pa.record_batch(
            list(build_spanning_edges(nodes[left], nodes[right])), ["node", "other"]
        )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    Bit plane ``b`` packs bit ``b`` of 64 fingerprints into each word, so one word operation updates
    64 Hamming distances. The distance counters are also bit-sliced, and are initialized to overflow
    once the radius is exceeded. A block is pruned as soon as all of its lanes have overflowed.
    """
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % LANES, np.uint64)]
    )
    planes = np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )

    query_idx = np.flatnonzero(ends > np.arange(len(fingerprints)) + 1)
    first_block = (query_idx + 1) // LANES
    num_blocks = (ends[query_idx] - 1) // LANES - first_block + 1
    query, block = np.repeat(query_idx, num_blocks), concat_ranges(
        first_block, num_blocks
    )
    skip_low = np.maximum(query + 1 - block * LANES, 0).astype(np.uint64)
    skip_high = np.maximum((block + 1) * LANES - ends[query], 0).astype(np.uint64)
    active_lanes = (_ALL_BITS << skip_low) & (_ALL_BITS >> skip_high)

    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(query), _ALL_BITS * (initial_count >> bit & 1))
        for bit in range(counter_bits)
    ]
    for plane_idx in range(0, 64, 2):
        query_bits = fingerprints[query] >> plane_idx
        low_diff = planes[plane_idx][block] ^ (query_bits & 1) * _ALL_BITS
        high_diff = planes[plane_idx + 1][block] ^ (query_bits >> 1 & 1) * _ALL_BITS
        parity = low_diff ^ high_diff
        counter[0], carry = counter[0] ^ parity, (low_diff & high_diff) | (
            counter[0] & parity
        )
        for bit in range(1, counter_bits):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        active_lanes &= ~carry
        active_idx = np.flatnonzero(active_lanes)
        query, block, active_lanes, *counter = (
            a[active_idx] for a in (query, block, active_lanes, *counter)
        )

    match_idx, lane = np.nonzero(_unpack_bits(active_lanes))
    return query[match_idx], block[match_idx] * LANES + lane
