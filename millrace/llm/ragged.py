"""Ragged arrays (variable-length rows backed by a flat NumPy array) and related hashing utilities."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of an Arrow string array."""
        _, offsets, data = strings.buffers()
        offset_dtype = np.int64 if pa.types.is_large_string(strings.type) else np.int32
        bounds = np.frombuffer(offsets, offset_dtype)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Create an array whose row ``i`` holds ``sizes[i]`` consecutive integers starting at ``starts[i]``."""
        rows = cls.of_sizes(np.arange(sizes.sum()), sizes)
        return rows.with_values(
            rows.values + np.repeat(starts - rows.offsets[:-1], sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype=np.float64) -> np.ndarray:
        """Return the sum of each row."""
        totals = np.zeros(len(self), dtype)
        non_empty_rows = np.flatnonzero(self.sizes)
        totals[non_empty_rows] = np.add.reduceat(
            self.values, self.offsets[non_empty_rows], dtype=dtype
        )
        return totals

    def sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def to_binary(self, data_type: pa.DataType | None = None) -> pa.Array:
        """Pack each row's bytes into one Arrow value, which is binary unless ``data_type`` is the string type."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(data_type or pa.binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        """Convert each row of UTF-8 bytes to an Arrow string."""
        return self.to_binary(pa.string())

    def to_lists(self) -> pa.ListArray:
        """Convert each row to an Arrow list. Hashes are reinterpreted as signed because Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each input bit affects all output bits."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, limits: np.ndarray, length: int
) -> np.ndarray:
    """Compute an order-sensitive hash of ``length`` values from each start, truncated at its exclusive limit."""
    padded = np.append(hashes, np.zeros(length, np.uint64))
    combined = np.zeros(len(starts), np.uint64)
    n_available = limits - starts
    for offset in range(length):
        combined = mix64(combined ^ (padded[offset:][starts] * (n_available > offset)))
    return combined


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    if not len(right):
        return 0
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
