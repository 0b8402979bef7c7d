"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the minimum
hash of its 24-byte substrings, so identical windows have the same anchor. A *fragment* is a span of
consecutive windows that share an anchor. Fragments are sharded by anchor, which co-locates all
copies of a window. Within each shard, a suffix array with longest common prefix (LCP) lengths
identifies the first occurrence.

Three optimizations reduce shard size without changing the result. Fragments with a unique anchor
contain no duplicates and are not shuffled. Identical fragments are deduplicated to their earliest
occurrence. Leading and trailing windows are trimmed from a fragment if no other window with the
same anchor has the same prefix and suffix.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    struct,
)

from tillbook.llm.arrays import (
    Ragged,
    changes,
    sliding_uint64,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from tillbook.llm.batches import (
    MAX_CHUNK_BYTES,
    column_to_numpy,
    deduplicate_by_key,
    iter_chunks,
)
from tillbook.llm.external import SortedBatchCursor, PageStore, ExternalSortQueue
from tillbook.llm.induced_sort import iter_sorted_suffixes
from tillbook.operators.joins import MAX_HOT_KEYS
from tillbook.sources.files import Location
from tillbook.sources.scratch import create_temp_folder

ANCHOR_BYTES = 24

_MERGED_WINDOWS = 128
_HASH_BATCH_SIZE = 1 << 15
_MAX_CACHED_FRAGMENTS = 200_000
# A fragment's ``place`` packs its start offset, window count and these flags into one integer.
_RECURS_NEARBY, _FOLLOWS_ANOTHER = 1, 2
_START_SHIFT, _WINDOWS_SHIFT = 24, 4
_ANCHORS_SCHEMA = "doc_id long not null, anchor long not null, place long not null"
_FRAGMENTS_SCHEMA = "doc_id long, anchor long not null, start int, text binary not null"
_RUNS_SCHEMA = "doc_id long not null, place long not null"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    length: int = 100,
    shard_bytes: int = 1 << 20,
    memory_bytes: int = 64 << 20,
    crowded_fragments: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes per document.

    A byte is removed if it is part of a ``length``-byte UTF-8 substring that also occurs earlier,
    either in a document with a smaller id or in the same document, including overlaps. Substrings
    never cross documents and are matched against the original input. Matching is byte-level, so
    ``kept`` may end or resume in the middle of a character.

    A shard ends after the anchor that takes it past ``shard_bytes`` of text. Its queues need about
    50 times the text size; they keep ``memory_bytes`` in memory and spill the rest to the shared
    checkpoint directory. To limit skew, the hottest anchors with more than ``crowded_fragments``
    fragments are partitioned by individual window. None of these settings affects the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows with a null
    id are dropped, and duplicate ids keep the lexicographically smallest text. Empty input returns
    no rows. Other columns are ignored.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"Repeats must be at least {ANCHOR_BYTES} bytes long")
    spark = documents.sparkSession
    text_col = coalesce("text", lit("")).cast("binary").alias("text")
    texts_df = deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), text_col), "doc_id", "text"
    )

    candidates_df = texts_df.join(
        _find_duplicate_candidates(texts_df, length), "doc_id", "left"
    )
    fragments_df = _build_distinct_fragments(
        candidates_df.dropna(subset="suspects"), length, crowded_fragments
    )
    store = partial(
        PageStore, Location(spark, create_temp_folder(spark)).absolute(), memory_bytes
    )
    first_occurrences_df = (
        fragments_df.sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(
            partial(_firsts, length=length, shard_bytes=shard_bytes, store=store),
            _RUNS_SCHEMA,
        )
        .groupBy("doc_id")
        .agg(collect_list("place").alias("firsts"))
    )
    joined_df = candidates_df.join(first_occurrences_df, "doc_id", "left")
    return joined_df.mapInArrow(
        partial(_remove_duplicate_windows, length=length), _RESULT_SCHEMA
    )


def _find_duplicate_candidates(texts_df: DataFrame, length: int) -> DataFrame:
    """Collect, per document, the anchor and ``place`` of each fragment with a non-unique anchor.

    Only an anchor's first fragment in each chunk is left unsalted, so even the hottest anchor sends
    just one row per megabyte of text to its partition. Later ones are already known candidates.
    """
    anchors_df = texts_df.mapInArrow(
        partial(_anchor_fragments, length=length), _ANCHORS_SCHEMA
    )
    salt = expr(f"if(place & {_FOLLOWS_ANOTHER} > 0, hash(doc_id, place), 0)")
    counts_df = anchors_df.withColumn(
        "met", count("*").over(Window.partitionBy("anchor", salt))
    )
    candidates_col = flatten(collect_list(array("anchor", "place"))).alias("suspects")
    return (
        counts_df.filter(f"met > 1 OR place & {_RECURS_NEARBY} > 0")
        .groupBy("doc_id")
        .agg(candidates_col)
    )


def _build_distinct_fragments(
    candidates_df: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    """Return the earliest occurrence of each distinct fragment, partitioned by anchor."""

    def extract(hot_anchors: Column) -> DataFrame:
        flagged_df = candidates_df.withColumn(
            "crowded", array_intersect("suspects", hot_anchors)
        )
        return flagged_df.mapInArrow(
            partial(_extract_fragments, length=length), _FRAGMENTS_SCHEMA
        )

    hot_anchors_sql = f"filter(approx_top_k(anchor, {MAX_HOT_KEYS}), top -> top.count > {skew_threshold}).item"
    hot_anchors = (
        extract(array().cast("array<long>")).agg(expr(hot_anchors_sql)).scalar()
    )
    keys = ("anchor", "text")
    earliest = F.min(struct("doc_id", "start")).alias("at")
    return (
        extract(hot_anchors)
        .repartition("anchor")
        .groupBy(*keys)
        .agg(earliest)
        .select(*keys, "at.*")
    )


def _anchor_fragments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        texts = Ragged.of_bytes(chunk["text"])
        window_counts = np.maximum(texts.lengths - length + 1, 0)
        if not window_counts.any():
            continue
        change_points, hashes = _find_anchor_changes(texts.values, length)
        stops = texts.offsets[:-1] + window_counts
        starts = np.sort(
            np.concatenate([change_points, texts.offsets[:-1][window_counts > 0]])
        )
        starts = starts[changes(starts) & (starts < stops[texts.owner_of(starts)])]
        doc_idx = texts.owner_of(starts)
        anchors = hashes[np.searchsorted(change_points, starts, "right") - 1]

        _, first_idx, anchor_counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        flags = np.full(len(anchors), _RECURS_NEARBY | _FOLLOWS_ANOTHER)
        flags[first_idx] = _RECURS_NEARBY * (anchor_counts > 1)
        # In periodic text the anchor shifts at every step but keeps its hash; merge such fragments.
        is_run_start = changes(anchors) | changes(doc_idx)
        offset_in_run = starts - np.maximum.accumulate(
            np.where(is_run_start, starts, 0)
        )
        keep_idx = np.flatnonzero(
            is_run_start | changes(offset_in_run // _MERGED_WINDOWS)
        )
        starts = starts[keep_idx]
        doc_idx = doc_idx[keep_idx]
        flags = flags[keep_idx]
        ends = np.minimum(np.append(starts[1:], len(texts.values)), stops[doc_idx])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "anchor": anchors[keep_idx].view(np.int64),
                "place": _place(starts - texts.offsets[doc_idx], ends - starts) | flags,
            }
        )


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor hashes."""
    hashes_per_window = length - ANCHOR_BYTES + 1
    index_mask = np.uint64(2**32 - 1)
    change_points, anchors, prev_position = [], [], -1
    for chunk_start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _HASH_BATCH_SIZE + length - 1]
        num_hashes = len(chunk) - ANCHOR_BYTES + 1
        words = splitmix64(sliding_uint64(chunk).copy())
        hashes = words[:num_hashes]
        for offset in range(8, ANCHOR_BYTES, 8):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + words[offset : offset + num_hashes]
            )
        minima = hashes & ~index_mask | np.arange(num_hashes, dtype=np.uint64)
        width = 1
        while step := min(width, hashes_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changed = changes(minima)
        changed[0] = chunk_start + int(minima[0] & index_mask) != prev_position
        prev_position = chunk_start + int(minima[-1] & index_mask)
        change_points.append(chunk_start + np.flatnonzero(changed))
        anchors.append(hashes[minima[changed] & index_mask])
    return np.concatenate(change_points), np.concatenate(anchors)


def _place(starts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    return starts.astype(np.int64) << _START_SHIFT | window_counts << _WINDOWS_SHIFT


def _runs(places: Ragged, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``places`` into each run's start offset in ``texts`` and its window count."""
    starts, low_bits = np.divmod(places.values, 1 << _START_SHIFT)
    return texts.offsets[places.owners()] + starts, low_bits >> _WINDOWS_SHIFT


def _unpack_candidates(candidates: pa.Array) -> tuple[np.ndarray, Ragged]:
    values, offsets = Ragged.of_lists(candidates)
    return values[::2], Ragged(values[1::2], offsets // 2)


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate fragment unless this task recently emitted an earlier occurrence."""
    seen = {}
    for chunk in iter_chunks(batches, "text"):
        for batch in _extract_chunk_fragments(chunk, length):
            keep_mask = np.zeros(len(batch), bool)
            columns = (
                column_to_numpy(batch, name).tolist()
                for name in ("text", "doc_id", "start")
            )
            for row, (text, *position) in enumerate(zip(*columns)):
                if position <= seen.get(text, position):
                    seen[text], keep_mask[row] = position, True
            if len(seen) > _MAX_CACHED_FRAGMENTS:
                seen.clear()
            yield batch.filter(keep_mask)


def _extract_chunk_fragments(
    chunk: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragments, splitting those with hot anchors into windows keyed by their full hash."""
    texts = Ragged.of_bytes(chunk["text"])
    anchors, places = _unpack_candidates(chunk["suspects"])
    (starts, window_counts), doc_idx = _runs(places, texts), places.owners()
    is_hot = np.isin(anchors, Ragged.of_lists(chunk["crowded"]).values)
    num_parts = np.where(is_hot, window_counts, 1)
    sizes = np.where(is_hot, length, window_counts + length - 1)
    for indices in np.array_split(
        np.arange(len(num_parts)), 1 + num_parts @ sizes // MAX_CHUNK_BYTES
    ):
        row = np.repeat(indices, num_parts[indices])
        start = concat_ranges(starts[indices], num_parts[indices])
        fragments = Ragged.cut(texts.values, start, sizes[row])
        anchor = anchors[row]
        hot_idx = np.flatnonzero(is_hot[row])
        anchor[hot_idx] = hash_strings(fragments.take(hot_idx)).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx[row]),
                "anchor": anchor,
                "start": (start - texts.offsets[doc_idx[row]]).astype(np.int32),
                "text": fragments.to_binary().cast(pa.binary()),
            }
        )


def _firsts(
    batches: Iterable[pa.RecordBatch],
    length: int,
    shard_bytes: int,
    store: Callable[[], PageStore],
) -> Iterator[pa.RecordBatch]:
    with store() as unique_store:
        unique_pages = []

        def iter_trimmed_fragments() -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "text"):
                fragments, unique_runs = _trim_fragments(chunk, length)
                unique_pages.append(unique_store.put(unique_runs))
                yield fragments

        for _, shard in groupby(
            _assign_shards(iter_trimmed_fragments(), shard_bytes),
            key=lambda item: item[0],
        ):
            with store() as shard_store:
                yield from find_first_occurrences(
                    (batch for _, batch in shard), length, shard_store
                )
            while unique_pages:
                yield unique_store.pop(unique_pages.pop())


def _trim_fragments(
    fragments: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Trim unique leading and trailing windows; return the trimmed fragments and the unique runs.

    The input must be sorted by anchor. Fragments of the first and last anchor are not trimmed,
    since they may have duplicates in adjacent chunks.
    """
    texts = Ragged.of_bytes(fragments["text"])
    anchors = column_to_numpy(fragments, "anchor")
    window_counts = texts.lengths - length + 1
    windows = Ragged(
        concat_ranges(texts.offsets[:-1], window_counts),
        lengths_to_offsets(window_counts),
    )
    words = sliding_uint64(texts.values)
    anchor = np.repeat(anchors.view(np.uint64), window_counts)
    signatures = (
        splitmix64(anchor + words[windows.values]) + words[windows.values + length - 8]
    )
    codes = pa.array(signatures).dictionary_encode().indices.to_numpy()
    is_candidate = (
        (np.bincount(codes)[codes] > 1) | (anchor == anchor[0]) | (anchor == anchor[-1])
    )
    prefix_sums = lengths_to_offsets(is_candidate)
    keep_mask = prefix_sums[1:] > np.repeat(
        prefix_sums[windows.offsets[:-1]], window_counts
    )
    keep_mask &= prefix_sums[:-1] < np.repeat(
        prefix_sums[windows.offsets[1:]], window_counts
    )

    def extract_runs(mask: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        starts, ends = windows.runs(mask)
        fragment_idx = windows.owner_of(starts)
        starts_in_doc = (
            column_to_numpy(fragments, "start")[fragment_idx]
            + starts
            - windows.offsets[fragment_idx]
        )
        rows = (
            fragments.select(["doc_id", "anchor"])
            .take(fragment_idx)
            .append_column("start", starts_in_doc)
        )
        return rows, windows.values[starts], ends - starts

    trimmed, byte_offsets, run_lengths = extract_runs(keep_mask)
    text = Ragged.cut(texts.values, byte_offsets, run_lengths + length - 1).to_binary()
    outer_runs, _, run_lengths = extract_runs(~keep_mask)
    unique_runs = {
        "doc_id": outer_runs["doc_id"],
        "place": _place(column_to_numpy(outer_runs, "start"), run_lengths),
    }
    return trimmed.append_column("text", text), pa.record_batch(unique_runs)


def _assign_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(shard_id, fragments)`` pairs."""
    total_bytes, shard_id, last_anchor = 0, 0, None
    for batch in batches:
        anchors = column_to_numpy(batch, "anchor")
        is_new_anchor = changes(anchors)
        offsets = total_bytes + Ragged.of_bytes(batch["text"]).offsets
        is_new_anchor[0] = anchors[0] != last_anchor
        shard_ids = np.maximum.accumulate(
            np.where(is_new_anchor, offsets[:-1] // shard_bytes, shard_id)
        )
        total_bytes = offsets[-1]
        last_anchor = anchors[-1]
        for shard_id in np.unique(shard_ids):
            yield shard_id, batch.filter(shard_ids == shard_id)


def find_first_occurrences(
    shard: Iterable[pa.RecordBatch], length: int, store: PageStore
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows with no earlier occurrence. Each anchor's fragments must be sorted."""
    metadata_pages = []

    def iter_text_blocks() -> Iterator[Ragged]:
        for chunk in iter_chunks(shard, "text", store.batch_bytes // length):
            block = Ragged.of_bytes(chunk["text"])
            metadata = chunk.select(["doc_id", "start"]).append_column(
                "size", block.lengths
            )
            metadata_pages.append(store.put(metadata))
            yield block

    # Identical windows are adjacent in the suffix array. All but the earliest are duplicates.
    duplicates = ExternalSortQueue(store, "position")
    earliest = -1
    for positions, lcp in iter_sorted_suffixes(iter_text_blocks(), length, store):
        positions = np.insert(positions, 0, earliest)
        is_group_start = np.insert(lcp < length, 0, True)
        min_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        duplicate_positions = positions[
            positions != min_positions[np.cumsum(is_group_start) - 1]
        ]
        duplicates.push(pa.record_batch({"position": duplicate_positions}))
        earliest = min_positions[-1]

    duplicates = SortedBatchCursor(duplicates.drain(), "position")
    block_start = 0
    for fragments in map(store.pop, metadata_pages):
        sizes = column_to_numpy(fragments, "size")
        is_first = Ragged(np.zeros(sizes.sum(), bool), lengths_to_offsets(sizes))
        is_first.values[concat_ranges(is_first.offsets[:-1], sizes - length + 1)] = True
        is_first.values[
            duplicates.column_below(block_start + sizes.sum(), "position") - block_start
        ] = False
        block_start += sizes.sum()
        starts, ends = is_first.runs(is_first.values)
        fragment_idx = is_first.owner_of(starts)
        starts_in_doc = (
            column_to_numpy(fragments, "start")[fragment_idx]
            + starts
            - is_first.offsets[fragment_idx]
        )
        place = _place(starts_in_doc, ends - starts)
        yield pa.record_batch(
            {"doc_id": fragments["doc_id"].take(fragment_idx), "place": place}
        )


def _remove_duplicate_windows(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Remove every candidate window that its shard did not identify as a first occurrence."""
    for chunk in iter_chunks(batches, "text"):
        texts = Ragged.of_bytes(chunk["text"])
        is_duplicate = np.zeros(len(texts.values), bool)
        is_duplicate[
            concat_ranges(*_runs(_unpack_candidates(chunk["suspects"])[1], texts))
        ] = True
        is_duplicate[concat_ranges(*_runs(Ragged.of_lists(chunk["firsts"]), texts))] = (
            False
        )
        _, ends = texts.runs(is_duplicate)
        is_duplicate[concat_ranges(ends, np.full(len(ends), length - 1))] = True

        starts, ends = texts.runs(is_duplicate)
        doc_offsets = texts.offsets[texts.owner_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        deduplicated = Ragged(
            texts.values[~is_duplicate], lengths_to_offsets(texts.sums(~is_duplicate))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": texts.lengths,
                "removed": Ragged(
                    spans, np.searchsorted(starts, texts.offsets)
                ).to_lists(),
                "kept": deduplicated.to_binary().cast(pa.binary()),
            }
        )
