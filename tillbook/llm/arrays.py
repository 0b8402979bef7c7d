"""NumPy views of Arrow data and array utilities shared across operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype=np.uint8) -> "Ragged":
        """View the bytes of a string or binary array as ``dtype``, treating nulls as empty."""
        strings = strings.cast(pa.large_binary())
        if strings.null_count:
            strings = strings.fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from a numeric list array, treating nulls as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def cut(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Copy the given slices of ``values`` into a ragged array. Slices may overlap."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the sequence index of every value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the sequence indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> "Ragged":
        return self.cut(self.values, self.offsets[indices], self.lengths[indices])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights``, one per value, within each sequence."""
        totals = np.zeros(self.size, np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return totals

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal true runs in ``mask``, split by sequence."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_matrix(self) -> np.ndarray:
        """Return a zero-padded matrix with one row per sequence."""
        lengths = self.lengths
        matrix = np.zeros((self.size, lengths.max(initial=0)), self.values.dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = self.values
        return matrix


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: Ragged) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    positions = concat_ranges(np.ones(strings.size, np.int64), strings.lengths)
    byte_hashes = splitmix64((positions << 8 | strings.values).view(np.uint64))
    return splitmix64(strings.sums(byte_hashes.view(np.int64)).view(np.uint64))


def factorize_strings(strings: Ragged) -> tuple[Ragged, np.ndarray]:
    """Dictionary-encode ``strings``, returning the distinct values and each string's code."""
    encoded = strings.to_binary().dictionary_encode()
    return Ragged.of_bytes(encoded.dictionary), encoded.indices.to_numpy()


def build_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest linking each node to the minimum node in its component."""
    node_ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = indices[: len(src)]
    right = indices[len(src) :]
    parents = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    non_root = parents != np.arange(len(node_ids))
    return node_ids[non_root], node_ids[parents[non_root]]
