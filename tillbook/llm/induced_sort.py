"""Build the suffix array of many short strings by induced sorting in external memory.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). An *LMS* (leftmost S-type) position starts a run of equal symbols with greater ones on both
sides. LMS suffixes are sorted by assigning lexicographic names to the LMS substrings and recursing
on the names. They induce the order of the L-type suffixes in an ascending scan, which induce the
order of the S-type suffixes in a descending scan. The text is only ever read block by block: each
suffix is queued as a tuple holding its preceding symbols (``chain``) and the number of those not
yet consumed (``left``).

At the top level a tuple also holds ``lcp``, the length of its longest common prefix (LCP) with the
previous suffix, and ``run``, the run length of its first symbol. Only adjacent LMS suffixes are
compared byte by byte; all other LCP values are induced along with the order.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import Ragged, changes
from tillbook.llm.batches import column_to_numpy
from tillbook.llm.external import (
    BucketQueue,
    SortedBatchCursor,
    PageStore,
    ExternalSortQueue,
)

UP, DOWN = 1, -1

_TUPLE_BYTES = 64


def iter_sorted_suffixes(
    blocks: Iterable[Ragged], max_lcp: int, store: PageStore
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of suffix positions and LCP values in descending lexicographic order.

    ``blocks`` hold whole byte strings, and positions are global offsets across all of them. A
    suffix ends with its string. Each LCP is relative to the previous suffix, capped at ``max_lcp``.
    """
    for batch in _RecursionLevel(store, np.arange(257), np.uint8, max_lcp).sort(blocks):
        yield column_to_numpy(batch, "position"), column_to_numpy(batch, "lcp")


class _RecursionLevel:
    """One level of the recursion. Bucket ``b`` covers symbols in ``[bounds[b], bounds[b + 1])``.

    A bucket either has a single symbol and is streamed, or is small enough to fit in memory.
    """

    def __init__(
        self, store: PageStore, bounds: np.ndarray, symbol_type: type, max_lcp: int = 0
    ):
        self.store = store
        self.bounds = bounds
        self.symbol_type = symbol_type
        self.depth = max_lcp

    def sort(self, blocks: Iterable[Ragged]) -> Iterator[pa.RecordBatch]:
        page_ids = []
        lms_queue = ExternalSortQueue(self.store, "stretch")
        num_lms = 0
        for block in blocks:
            block = Ragged(block.values, block.offsets[changes(block.offsets)])
            page_ids.append(
                self.store.put(pa.record_batch({"string": block.to_binary()}))
            )
            substrings = _encode_lms_substrings(block)
            index = num_lms + np.arange(len(substrings))
            lms_queue.push(pa.record_batch({"stretch": substrings, "index": index}))
            num_lms += len(substrings)
        ranks = self._rank_valleys(page_ids, lms_queue, num_lms)

        queue = BucketQueue(self.store)
        seeds = self._seeds(page_ids, ranks, queue)
        l_type_page_ids = [
            self.store.put(self._spent(batch.filter(is_induced)))
            for batch, is_induced in self._sweep(seeds, queue, UP)
            if is_induced.any()
        ]
        for batch, _ in self._sweep(self._backwards(l_type_page_ids), queue, DOWN):
            yield batch

    def _block(self, page: pa.RecordBatch) -> Ragged:
        return Ragged.of_bytes(page["string"], self.symbol_type)

    def _rank_valleys(
        self, page_ids: list[int], lms_queue: ExternalSortQueue, num_lms: int
    ) -> SortedBatchCursor:
        """Return a cursor over each LMS suffix's ``rank``, ordered by its ``index`` in the text."""
        step = min(max(num_lms // 8, 8192), 1 + self.store.batch_bytes // _TUPLE_BYTES)
        names = ExternalSortQueue(self.store, "index")
        bounds = [0]
        offset, last_name, last_substring = 0, -1, None
        for batch in lms_queue.drain():
            substrings = batch["stretch"]
            is_new = changes(substrings.dictionary_encode().indices.to_numpy())
            is_new[0] = substrings[0].as_py() != last_substring
            name = last_name + np.cumsum(is_new)
            names.push(pa.record_batch({"index": batch["index"], "rank": name}))
            splitters = name[-offset % step :: step]
            bounds += [*splitters, *(splitters + 1)]
            offset = offset + len(name)
            last_name = name[-1]
            last_substring = substrings[-1].as_py()
        names = SortedBatchCursor(names.drain(), "index")
        if last_name + 1 == num_lms:
            return names

        next_level = _RecursionLevel(
            self.store, np.unique([*bounds, last_name + 1]), np.int64
        )
        ranks = ExternalSortQueue(self.store, "index")
        for batch in next_level.sort(self._named_blocks(page_ids, names)):
            rank = num_lms - 1 - np.arange(len(batch))
            ranks.push(pa.record_batch({"index": batch["position"], "rank": rank}))
            num_lms -= len(batch)
        return SortedBatchCursor(ranks.drain(), "index")

    def _named_blocks(
        self, page_ids: list[int], names: SortedBatchCursor
    ) -> Iterator[Ragged]:
        num_lms = 0
        for page_id in page_ids:
            block = self._block(self.store.read(page_id))
            lms_pos, _ = _find_lms_positions(block)
            num_lms += len(lms_pos)
            yield Ragged(
                names.column_below(num_lms, "rank"),
                np.searchsorted(lms_pos, block.offsets),
            )

    def _seeds(
        self, page_ids: list[int], ranks: SortedBatchCursor, queue: BucketQueue
    ) -> Iterator[pa.RecordBatch]:
        """Return the sorted LMS tuples. String ends sort first, so they induce immediately."""
        seeds = ExternalSortQueue(self.store, "rank")
        block_offset = 0
        num_lms = 0
        for page_id in page_ids:
            block = self._block(self.store.pop(page_id))
            lms_pos, _ = _find_lms_positions(block)
            splits = np.sort(np.concatenate([block.offsets, lms_pos]))
            columns = {
                "symbol": np.append(block.values, 0)[splits[1:]],
                "position": block_offset + splits[1:],
                "left": np.diff(splits).astype(np.int32),
                "chain": Ragged(block.values, splits).to_binary(),
            }
            tuples = pa.record_batch(columns)
            ends = block.offsets[1:]
            last_symbols = block.values[block.offsets[1:] - 1]
            ones = np.ones(block.size, np.int32)
            lcp_cols = {"lcp": ones, "run": ones} if self.depth else {}
            self._push(
                queue, tuples, np.searchsorted(splits, ends) - 1, last_symbols, lcp_cols
            )

            block_offset = block_offset + len(block.values)
            num_lms = num_lms + len(lms_pos)
            extra_cols = {"rank": ranks.column_below(num_lms, "rank")}
            if self.depth:
                extra_cols |= _get_lms_prefixes(block, lms_pos, self.depth)
            seeds.push(
                _with_columns(
                    tuples.take(np.searchsorted(splits, lms_pos) - 1), **extra_cols
                )
            )
        sorted_seeds = (batch.drop_columns("rank") for batch in seeds.drain())
        return (
            _compute_seed_lcp(sorted_seeds, self.depth) if self.depth else sorted_seeds
        )

    def _sweep(
        self, seeds: Iterable[pa.RecordBatch], queue: BucketQueue, sign: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield ``seeds`` merged with the tuples they induce, plus a mask of the induced rows."""
        seeds = SortedBatchCursor(seeds, "symbol", sign)
        lcp_inducer = _LcpInducer(self.depth)
        for bucket in range(len(self.bounds) - 1)[::sign]:
            low, high = self.bounds[bucket : bucket + 2]
            queued = queue.drain(bucket)
            bucket_seeds = seeds.below(high if sign == UP else 1 - low)
            if high - low > 1:
                yield from self._sweep_in_memory(
                    list(queued), list(bucket_seeds), queue, sign, bucket
                )
                continue
            for is_induced, batches in ((True, queued), (False, bucket_seeds)):
                for batch in batches:
                    rows, before = self._inducing(batch, sign)
                    lcp_cols = {}
                    if self.depth:
                        batch = lcp_inducer.joined(batch, low, is_induced)
                        lcp_cols = lcp_inducer.induce(batch, low, rows, before)
                    self._push(queue, batch, rows, before, lcp_cols)
                    yield batch, np.full(len(batch), is_induced)

    def _sweep_in_memory(
        self, queued: list, seeds: list, queue: BucketQueue, sign: int, bucket: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Induce all suffixes within a multi-symbol bucket, then sort them together in memory."""
        if not queued and not seeds:
            return
        low, high = self.bounds[bucket : bucket + 2]
        frontiers = [pa.concat_batches(queued + seeds)]
        start = 0
        num_initial = len(frontiers[0])
        num_queued = sum(map(len, queued))
        successors = [np.arange(num_initial)]
        while len(frontiers[-1]):
            rows, before = self._inducing(frontiers[-1], sign)
            in_bucket = (before >= low) & (before < high)
            successors.append(start + rows[in_bucket])
            start += len(frontiers[-1])
            frontiers.append(
                _get_predecessor_tuples(
                    frontiers[-1], rows[in_bucket], before[in_bucket]
                )
            )
        tuples = pa.concat_batches(frontiers)
        successor = np.concatenate(successors)

        # For equal symbols, queued tuples sort first, then newly induced tuples, then seeds.
        size = len(tuples)
        row_idx = np.arange(len(tuples))
        is_seed = (row_idx >= num_queued) & (row_idx < num_initial)
        tiebreaker = np.where(row_idx < num_initial, row_idx + is_seed, num_queued)
        key = sign * (column_to_numpy(tuples, "symbol") - low) * (size + 1) + tiebreaker
        while (rank := np.unique(key, return_inverse=True)[1]).max() < size - 1:
            key = rank * size + rank[successor]
            successor = successor[successor]
        order = np.empty_like(rank)
        order[rank] = row_idx

        tuples = tuples.take(order)
        rows, before = self._inducing(tuples, sign)
        outside_bucket = (before < low) | (before >= high)
        self._push(queue, tuples, rows[outside_bucket], before[outside_bucket], {})
        yield tuples, ~is_seed[order]

    def _inducing(
        self, tuples: pa.RecordBatch, sign: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that induce a predecessor in this scan, and their preceding symbols."""
        chains = Ragged.of_bytes(tuples["chain"], self.symbol_type)
        remaining = column_to_numpy(tuples, "left")
        rows = np.flatnonzero(remaining)
        before = chains.values[chains.offsets[rows] + remaining[rows] - 1]
        inducible = np.flatnonzero(
            sign * (before - column_to_numpy(tuples, "symbol")[rows]) >= 0
        )
        return rows[inducible], before[inducible]

    def _push(
        self,
        queue: BucketQueue,
        tuples: pa.RecordBatch,
        rows: np.ndarray,
        before: np.ndarray,
        lcp_cols: dict[str, np.ndarray],
    ) -> None:
        buckets = (
            before if self.depth else np.searchsorted(self.bounds, before, "right") - 1
        )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(len(self.bounds))), kind="stable"
        )
        lcp_cols = {name: values[order] for name, values in lcp_cols.items()}
        queue.push(
            _get_predecessor_tuples(tuples, rows[order], before[order], **lcp_cols),
            buckets[order],
        )

    def _spent(self, l_type_tuples: pa.RecordBatch) -> pa.RecordBatch:
        """Prevent tuples that induced in the ascending scan from inducing in the descending one."""
        remaining = column_to_numpy(l_type_tuples, "left").copy()
        remaining[self._inducing(l_type_tuples, UP)[0]] = 0
        return _with_columns(l_type_tuples, left=remaining)

    def _backwards(self, page_ids: list[int]) -> Iterator[pa.RecordBatch]:
        carry = 0
        for page_id in reversed(page_ids):
            batch = self.store.pop(page_id)
            batch = batch.take(np.arange(len(batch) - 1, -1, -1))
            if self.depth:
                lcp = np.insert(column_to_numpy(batch, "lcp"), 0, carry)
                batch = _with_columns(batch, lcp=lcp[:-1])
                carry = lcp[-1]
            yield batch


class _LcpInducer:
    """Induces LCP values during one scan over the byte buckets.

    Two suffixes induced consecutively into a bucket share their first byte, so their LCP is one
    plus the minimum LCP scanned between their successors.
    """

    def __init__(self, max_lcp: int):
        self._depth = max_lcp
        self._least_since = np.zeros(256, np.int32)
        self._last_symbol = self._last_induced = self._last_run = None

    def joined(
        self, batch: pa.RecordBatch, symbol: int, is_induced: bool
    ) -> pa.RecordBatch:
        """Fix the LCP at the batch boundary. L-type and S-type suffixes share only their run."""
        lcp = column_to_numpy(batch, "lcp").copy()
        run = column_to_numpy(batch, "run")
        if symbol != self._last_symbol:
            lcp[0] = 0
        elif is_induced != self._last_induced:
            lcp[0] = min(run[0], self._last_run)
        self._last_symbol, self._last_induced, self._last_run = (
            symbol,
            is_induced,
            run[-1],
        )
        return _with_columns(batch, lcp=lcp)

    def induce(
        self, batch: pa.RecordBatch, symbol: int, rows: np.ndarray, before: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute ``lcp`` and ``run`` for the suffixes at ``rows`` with ``before`` prepended."""
        lcp = column_to_numpy(batch, "lcp").astype(np.min_scalar_type(self._depth))
        order = np.argsort(before, kind="stable")
        buckets, ends = before[order], rows[order] + 1
        is_first = changes(buckets)
        min_lcp = _range_minima(
            lcp, np.where(is_first, 0, np.roll(ends, 1)), ends
        ).astype(np.int32)
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self._least_since[buckets[is_first]]
        )
        induced_lcp = np.empty_like(min_lcp)
        induced_lcp[order] = np.minimum(min_lcp + 1, self._depth)

        suffix_min = np.append(np.minimum.accumulate(lcp[::-1])[::-1], self._depth)
        is_last = np.roll(is_first, -1)
        self._least_since = np.minimum(self._least_since, suffix_min[0])
        self._least_since[buckets[is_last]] = suffix_min[ends[is_last]]
        extended_run = np.minimum(column_to_numpy(batch, "run")[rows] + 1, self._depth)
        return {"lcp": induced_lcp, "run": np.where(before == symbol, extended_run, 1)}


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute ``values[start:end].min()`` for each range using a sparse table."""
    level = np.frexp(ends - starts)[1] - 1
    table = np.tile(values, (level.max(initial=0) + 1, 1))
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    return np.minimum(table[level, starts], table[level, ends - (1 << level)])


def _find_lms_positions(block: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the LMS positions and the position of the first greater symbol after each."""
    is_string_start = np.zeros(len(block.values), bool)
    is_string_start[block.offsets[:-1]] = True
    run_starts = np.flatnonzero(changes(block.values) | is_string_start)
    symbols = block.values[run_starts]
    is_interior = ~is_string_start[run_starts]
    is_local_min = (symbols[:-2] > symbols[1:-1]) & (symbols[2:] > symbols[1:-1])
    lms_runs = np.flatnonzero(is_local_min & is_interior[1:-1] & is_interior[2:]) + 1
    return run_starts[lms_runs], run_starts[lms_runs + 1]


def _encode_lms_substrings(block: Ragged) -> pa.Array:
    """Encode LMS substrings as order-preserving bytes.

    Each extends through the first greater symbol after the next LMS position, or to the string end.
    """
    lms_pos, run_ends = _find_lms_positions(block)
    ends = np.repeat(
        block.offsets[1:], np.diff(np.searchsorted(lms_pos, block.offsets))
    )
    ends[:-1] = np.minimum(ends[:-1], run_ends[1:] + 1)
    big_endian = block.values.astype(block.values.dtype.newbyteorder(">"))
    return Ragged.cut(big_endian, lms_pos, ends - lms_pos).to_binary()


def _get_lms_prefixes(block: Ragged, lms_pos: np.ndarray, max_lcp: int) -> dict:
    """Return ``max_lcp`` bytes from each LMS position, and how many lie within its string."""
    prefixes = sliding_window_view(np.pad(block.values, (0, max_lcp)), max_lcp)[lms_pos]
    ends = np.repeat(
        block.offsets[1:], np.diff(np.searchsorted(lms_pos, block.offsets))
    )
    return {
        "ahead": Ragged(
            prefixes.ravel(), max_lcp * np.arange(len(lms_pos) + 1)
        ).to_binary(),
        "room": np.minimum(ends - lms_pos, max_lcp).astype(np.int32),
    }


def _compute_seed_lcp(
    seeds: Iterable[pa.RecordBatch], max_lcp: int
) -> Iterator[pa.RecordBatch]:
    """Compute ``lcp`` and ``run`` from the prefixes of the sorted LMS suffixes."""
    last_prefix = np.zeros((1, max_lcp), np.uint8)
    last_length = 0
    for batch in seeds:
        prefixes = Ragged.of_bytes(batch["ahead"]).values.reshape(-1, max_lcp)
        lengths = np.insert(column_to_numpy(batch, "room"), 0, last_length)
        raw_lcp = _common_prefix_lengths(
            prefixes, np.concatenate([last_prefix, prefixes[:-1]])
        )
        lcp = np.minimum(raw_lcp, np.minimum(lengths[1:], lengths[:-1]))
        run = _common_prefix_lengths(prefixes, prefixes[:, :1])
        yield _with_columns(batch.drop_columns(["ahead", "room"]), lcp=lcp, run=run)
        last_prefix = prefixes[-1:]
        last_length = lengths[-1]


def _common_prefix_lengths(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows, other_rows, out=is_mismatch[:, :-1])
    return is_mismatch.argmax(1).astype(np.int32)


def _get_predecessor_tuples(
    tuples: pa.RecordBatch, rows: np.ndarray, before: np.ndarray, **lcp_cols: np.ndarray
) -> pa.RecordBatch:
    """Build tuples for the suffixes that start one symbol before those at ``rows``."""
    columns = {
        "symbol": before.astype(np.int64),
        "position": column_to_numpy(tuples, "position")[rows] - 1,
        "left": column_to_numpy(tuples, "left")[rows] - 1,
        "chain": tuples["chain"].take(rows),
    }
    return pa.record_batch(columns | lcp_cols)


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
