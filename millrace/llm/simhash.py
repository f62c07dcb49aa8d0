"""SimHash (Charikar, 2002) for short strings, split into blocks for pigeonhole search (Manku et al., 2007).

The features are a string's eight-byte shingles. Each signature bit is a majority vote over their hashes, so the Hamming
distance between two signatures grows with the fraction of shingles that differ. Signatures whose Hamming distance is
less than the number of blocks must match on at least one block.

If every shingle contributed to every bit, a one-word edit would flip a bit in every block wide enough to avoid random
collisions. The projections are therefore sparse: each block depends on a few shingles (``n_voters``), sampled by hash
from the whole string. An edit then changes some blocks and leaves the rest intact, regardless of string length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.ragged import Ragged, mix64

SHINGLE_BYTES = 8
BLOCK_BITS = 64

_PADDING = " " * (SHINGLE_BYTES - 1)
_EMPTY_SLOT = np.iinfo(np.uint64).max

# Limit the number of strings and bytes hashed at a time so that the arrays fit in the CPU cache.
_SLICE_STRINGS = 512
_SLICE_BYTES = 2**15


@dataclass(frozen=True)
class SimHash:
    """SimHash signature configuration. Raise ``n_blocks`` to improve recall, or ``n_voters`` to reduce false positives.

    Strings whose shingle sets have Jaccard similarity ``j`` match on a given block with probability
    ``j ** n_voters``.
    """

    n_blocks: int = 20
    n_voters: int = 5

    @property
    def max_distance(self) -> int:
        """The Hamming distance above which a block match is treated as a false positive.

        Unrelated strings differ in about half of their signature bits.
        """
        return 3 * BLOCK_BITS * self.n_blocks // 8

    def of(self, strings: pa.Array) -> np.ndarray:
        """Compute the signature of each string as a row of 64-bit blocks."""
        blocks = np.empty((len(strings), self.n_blocks), np.uint64)
        for start in range(0, len(strings), _SLICE_STRINGS):
            samples = _sample_shingles(
                strings[start : start + _SLICE_STRINGS], self.n_voters * self.n_blocks
            )
            blocks[start : start + _SLICE_STRINGS] = _bitwise_majority(
                np.split(mix64(samples), self.n_voters, axis=1)
            )
        return blocks


def _sample_shingles(strings: pa.Array, n_slots: int) -> np.ndarray:
    """Return each string's first shingle hash after each of ``n_slots`` evenly spaced points on the hash ring."""
    data = Ragged.of_bytes(pc.binary_join_element_wise(_PADDING, strings, ""))
    padded = np.append(data.values, np.frombuffer(_PADDING.encode(), np.uint8))
    shingles = np.ndarray(len(data.values), "<u8", padded, strides=1)
    min_hashes = np.full(len(data) * n_slots, _EMPTY_SLOT, np.uint64)
    slot_offsets = np.arange(len(data)) * n_slots
    for start in range(0, len(shingles), _SLICE_BYTES):
        hashes = mix64(shingles[start : start + _SLICE_BYTES])
        slots = ((hashes >> 32) * n_slots >> 32).view(np.int64)
        slots += np.repeat(
            slot_offsets, np.diff(data.offsets.clip(start, start + _SLICE_BYTES))
        )
        np.minimum.at(min_hashes, slots, hashes)
    successors = np.minimum.accumulate(
        min_hashes.reshape(-1, n_slots)[:, ::-1], axis=1
    )[:, ::-1]
    return np.where(successors == _EMPTY_SLOT, successors[:, :1], successors)


def _bitwise_majority(arrays: list[np.ndarray]) -> np.ndarray:
    """Return the bits that are set in more than half of the input arrays."""
    count_exceeds = [np.zeros_like(arrays[0]) for _ in range(len(arrays) // 2 + 1)]
    for bits in arrays:
        for count in range(len(count_exceeds) - 1, 0, -1):
            count_exceeds[count] |= count_exceeds[count - 1] & bits
        count_exceeds[0] |= bits
    return count_exceeds[-1]
