"""External-memory queues of Arrow records that spill to files beyond a fixed memory budget."""

import re
import uuid
from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from tillbook.llm.arrays import changes
from tillbook.llm.batches import column_to_numpy

_FAN_IN = 32


def to_arrow_uri(path: str) -> str:
    """Convert a Hadoop path for Arrow by URL-encoding URIs and mapping s3a and s3n to s3."""
    if path.startswith("/"):
        return path
    return quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@")


class PageStore:
    """Stores record batches by page ID, spilling to ``spill_dir`` beyond ``memory_bytes``.

    Spill files are written once, to a unique subdirectory, so ``spill_dir`` can be on any file
    system that Arrow supports and a retried task never sees files from a failed attempt.
    """

    def __init__(self, spill_dir: str, memory_bytes: int):
        self.batch_bytes = memory_bytes // 8
        self.spilled_bytes = 0
        self._parent = spill_dir
        self._budget = memory_bytes
        self._system = self._folder = None
        self._numbers = count()
        self._resident, self._resident_bytes = {}, 0
        self._stored, self._unread = {}, Counter()

    def __enter__(self) -> "PageStore":
        return self

    def __exit__(self, *_) -> None:
        if self._system:
            self._system.delete_dir(self._folder)

    def put(self, batch: pa.RecordBatch) -> int:
        """Store a copy and return its page ID. A slice would keep its parent batch in memory."""
        page_id = next(self._numbers)
        self._resident[page_id] = copy = pa.concat_batches([batch])
        self._resident_bytes += copy.get_total_buffer_size()
        if self._resident_bytes > self._budget:
            self._spill()
        return page_id

    def read(self, page_id: int) -> pa.RecordBatch:
        if page_id in self._resident:
            return self._resident[page_id]
        path, offset, size, uncompressed_size, schema = self._stored[page_id]
        with self._system.open_input_file(path) as file:
            message = pa.decompress(
                file.read_at(size, offset), uncompressed_size, "zstd"
            )
        return pa.ipc.read_record_batch(message, schema)

    def pop(self, page_id: int) -> pa.RecordBatch:
        """Remove a page from the store and return it."""
        batch = self.read(page_id)
        if page_id in self._resident:
            self._resident_bytes -= self._resident.pop(page_id).get_total_buffer_size()
        else:
            path = self._stored.pop(page_id)[0]
            self._unread[path] -= 1
            if not self._unread[path]:
                self._system.delete_file(path)
        return batch

    def _spill(self) -> None:
        if not self._system:
            self._system, parent = FileSystem.from_uri(to_arrow_uri(self._parent))
            self._folder = f"{parent}/queues-{uuid.uuid4().hex}"
            self._system.create_dir(self._folder)
        path = f"{self._folder}/{len(self._unread)}"
        with self._system.open_output_stream(path) as file:
            for page_id, batch in self._resident.items():
                message = batch.serialize()
                compressed = pa.compress(message, "zstd")
                self._stored[page_id] = (
                    path,
                    file.tell(),
                    len(compressed),
                    len(message),
                    batch.schema,
                )
                file.write(compressed)
        self._unread[path] = len(self._resident)
        self.spilled_bytes += self._resident_bytes
        self._resident, self._resident_bytes = {}, 0


class ExternalSortQueue:
    """A priority queue backed by an external merge sort. Push all records before draining."""

    def __init__(self, store: PageStore, key: str):
        self._store, self._key = store, key
        self._waiting, self._waiting_bytes = [], 0
        self._runs = []

    def push(self, batch: pa.RecordBatch) -> None:
        if len(batch):
            self._waiting.append(batch)
            self._waiting_bytes += batch.nbytes
        if self._waiting_bytes > self._store.batch_bytes:
            self._runs.append(self._run(self._take_waiting()))

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Return all records as batches in ascending key order."""
        if not self._runs:
            return iter(self._take_waiting())
        runs = [*self._runs, self._run(self._take_waiting())]
        while len(runs) > _FAN_IN:
            runs = [*runs[_FAN_IN:], self._run(self._merged(runs[:_FAN_IN]))]
        return self._merged(runs)

    def _take_waiting(self) -> list[pa.RecordBatch]:
        buffered, self._waiting, self._waiting_bytes = self._waiting, [], 0
        return [self._sorted(buffered)] if buffered else []

    def _sorted(self, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(batches)
        keys = batch[self._key]
        if not pa.types.is_integer(keys.type):
            encoded = keys.dictionary_encode()
            keys = pc.rank(encoded.dictionary).take(encoded.indices)
        return batch.take(np.argsort(keys.to_numpy()))

    def _run(self, sorted_batches: Iterable[pa.RecordBatch]) -> list[tuple]:
        """Store a sorted run as pages and return the first key and ID of each page."""
        run = []
        for batch in sorted_batches:
            page_rows = 1 + len(batch) * self._store.batch_bytes // (
                _FAN_IN * batch.nbytes
            )
            pages = (
                batch.slice(start, page_rows)
                for start in range(0, len(batch), page_rows)
            )
            run += [
                (page[self._key][0].as_py(), self._store.put(page)) for page in pages
            ]
        return run

    def _merged(self, runs: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        """Merge runs, reading pages by first key. At most one page per run is carried over."""
        pages = sorted(page for run in runs for page in run)
        carryover = []
        for start in range(0, len(pages), _FAN_IN):
            loaded = [
                self._store.pop(page_id)
                for _, page_id in pages[start : start + _FAN_IN]
            ]
            batch = self._sorted(carryover + loaded)
            num_ready = len(batch)
            if start + _FAN_IN < len(pages):
                next_key = pages[start + _FAN_IN][0]
                num_ready = bisect_right(
                    batch[self._key], next_key, key=lambda key: key.as_py()
                )
            carryover = [batch.slice(num_ready)]
            yield batch.slice(0, num_ready)


class BucketQueue:
    """A priority queue keyed by bucket number, with FIFO order within each bucket."""

    def __init__(self, store: PageStore):
        self._store = store
        self._pages = defaultdict(deque)

    def push(self, batch: pa.RecordBatch, buckets: np.ndarray) -> None:
        """Enqueue records, which must already be grouped by ``buckets``."""
        for start, end in pairwise(
            [*np.flatnonzero(changes(buckets)).tolist(), len(batch)]
        ):
            self._pages[buckets[start]].append(
                self._store.put(batch.slice(start, end - start))
            )

    def drain(self, bucket: int) -> Iterator[pa.RecordBatch]:
        """Yield a bucket's records, including any pushed while it is being drained."""
        page_ids = self._pages[bucket]
        while page_ids:
            batches, total_bytes = [], 0
            while page_ids and total_bytes <= self._store.batch_bytes:
                batches.append(self._store.pop(page_ids.popleft()))
                total_bytes += batches[-1].get_total_buffer_size()
            yield pa.concat_batches(batches)


class SortedBatchCursor:
    """Reads consecutive key ranges from batches sorted by ``sign * key``."""

    def __init__(self, batches: Iterable[pa.RecordBatch], key: str, sign: int = 1):
        self._rest = ((batch, sign * column_to_numpy(batch, key)) for batch in batches)
        self._head = next(self._rest, None)

    def below(self, upper_bound: int) -> Iterator[pa.RecordBatch]:
        while self._head:
            batch, keys = self._head
            split_idx = int(np.searchsorted(keys, upper_bound))
            if split_idx:
                yield batch.slice(0, split_idx)
            if split_idx < len(keys):
                self._head = batch.slice(split_idx), keys[split_idx:]
                return
            self._head = next(self._rest, None)

    def column_below(self, upper_bound: int, column: str) -> np.ndarray:
        chunks = [column_to_numpy(batch, column) for batch in self.below(upper_bound)]
        return np.concatenate([np.zeros(0, np.int64), *chunks])
