"""NumPy helpers for vectorised operations on batches of variable-length rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Build from a string or binary column, viewing its bytes as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a list column. Nulls become empty rows."""
        values = column.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, column.value_lengths().fill_null(0).to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.starts, self.lengths)

    def firsts(self) -> np.ndarray:
        """Return a boolean mask marking the first value of each row."""
        mask = np.zeros(len(self.values) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def holding(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def without(self, mask: np.ndarray) -> RaggedArray:
        """Drop the values where ``mask`` is true, preserving the number of rows."""
        return RaggedArray(
            self.values[~mask],
            self.offsets - np.searchsorted(np.flatnonzero(mask), self.offsets),
        )

    def sums(self) -> np.ndarray:
        is_non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.starts[is_non_empty])
        totals = np.zeros(len(self), non_empty_sums.dtype)
        totals[is_non_empty] = non_empty_sums
        return totals

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each row of integers."""
        position_hashes = splitmix64(np.arange(self.lengths.max(initial=0)), seed)
        return self.holding(
            splitmix64(
                self.values.astype(np.uint64) ^ position_hashes[self.positions()]
            )
        ).sums()

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Deduplicate rows by content, returning the unique rows and the inverse indices."""
        encoded = self.to_binary(pa.large_binary()).dictionary_encode()
        return RaggedArray.of_bytes(
            encoded.dictionary, self.values.dtype
        ), encoded.indices.to_numpy().astype(np.int64)

    def to_binary(self, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            arrow_type
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Convert a non-empty binary column of equal-length rows to a matrix."""
    return RaggedArray.of_bytes(column, dtype).values.reshape(len(column), -1)


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(
        np.ascontiguousarray(matrix).ravel(),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.array([seed + 1], np.uint64) * _SPLITMIX_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``budget``. An oversized item gets its own slice."""
    cum_costs = np.cumsum(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_costs, cum_costs[start] - costs[start] + budget, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def rebatch_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], min_size: int
) -> Iterator[np.ndarray]:
    """Rebatch pairs for efficient vectorisation. Every batch but the last has at least ``min_size`` pairs."""
    buffer, size = [], 0
    for left, right in pairs:
        buffer.append(np.stack([left, right]))
        if (size := size + len(left)) >= min_size:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.hstack(buffer)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Link ``left`` to ``right`` with vectorised union-find and return the lowest index in each node's component."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
