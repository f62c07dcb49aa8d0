"""Near-duplicate document detection with HyperMinHash (Yu and Weber, 2020).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash in a 16-bit register, encoded like a
floating-point number: the leading-zero count and the ten bits after the first set bit. Documents that match on an LSH
band of registers become candidate pairs. Their similarity is estimated from the registers, corrected for expected
collisions, and only pairs that could reach the threshold are verified against their full shingle sets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.llm.near_copies import group_documents, keep_first_per_group
from millrace.llm.ragged import Ragged, intersection_size, mix64
from millrace.llm.words import split_words

N_REGISTERS = 256
MANTISSA_BITS = 10

_FRACTION_BITS = 52
_MAX_LEADING_ZEROS = _FRACTION_BITS - MANTISSA_BITS - 1
_EMPTY_REGISTER = 0xFFFF

# Maximum LSH false-negative rate for a pair at the threshold, and the estimate's margin in standard deviations.
_MISS_RATE = 1e-5
_DEVIATIONS = 5


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` for each row.

    Documents are linked when the Jaccard similarity of their ASCII-lowercased shingle sets is greater than or equal to
    ``threshold``. Texts are never truncated, and a text with too few words forms a single shingle. Null texts and
    texts without words are never linked. Duplicate rows get identical results, and ``component_id`` is null only if
    the component has no non-null id. Empty input gives an empty result, and other columns are ignored.
    """
    groups = group_documents(docs, HyperMinHash(shingle_words, threshold))
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id",
        col("set_size").alias("n_shingles"),
        "component_id",
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each :func:`find_near_duplicates` group.

    The row with the lowest id is kept, even if it is duplicated. Ties on id are broken by a hash of the text.
    """
    return keep_first_per_group(
        docs, group_documents(docs, HyperMinHash(shingle_words, threshold))
    )


@dataclass(frozen=True)
class HyperMinHash:
    """Matches word-shingle sets using LSH banding over HyperMinHash registers."""

    shingle_words: int
    threshold: float

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def band_width(self) -> int:
        """The largest number of registers per band that meets the false-negative target at the threshold."""
        widths = range(1, N_REGISTERS + 1)
        return max(
            (
                w
                for w in widths
                if (1 - self.threshold**w) ** (N_REGISTERS // w) <= _MISS_RATE
            ),
            default=1,
        )

    def sets(self, texts: pa.Array) -> Ragged:
        return split_words(pc.ascii_lower(texts)).shingles(self.shingle_words).sets()

    def buckets(self, sets: Ragged) -> Ragged:
        width = self.band_width
        n_bands = N_REGISTERS // width
        bands = _densify(compute_sketches(sets))[:, : n_bands * width].reshape(
            len(sets), n_bands, width
        )
        keys = mix64(np.arange(n_bands, dtype=np.uint64))
        for offset in range(width):
            keys = mix64(keys ^ bands[:, :, offset])
        return Ragged.of_sizes(keys.ravel(), np.full(len(sets), n_bands))

    def payloads(self, sets: Ragged) -> list[bytes]:
        return [
            registers.tobytes() + shingles.tobytes()
            for registers, shingles in zip(compute_sketches(sets), sets)
        ]

    def comparer(self, payloads: Sequence[bytes]) -> "_SketchComparer":
        return _SketchComparer(payloads, self.threshold)


def compute_sketches(sets: Ragged) -> np.ndarray:
    """Compute each set's registers. Leading-zero counts are inverted so that registers sort in hash order."""
    fraction = (sets.values >> np.uint64(64 - _FRACTION_BITS)).astype(
        np.float64
    ) / 2**_FRACTION_BITS
    significand, exponent = np.frexp(
        np.maximum(fraction, 2.0 ** -(_MAX_LEADING_ZEROS + 1))
    )
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    compressed = (_MAX_LEADING_ZEROS + exponent).astype(
        np.uint16
    ) << MANTISSA_BITS | mantissa
    registers = np.full(len(sets) * N_REGISTERS, _EMPTY_REGISTER, np.uint16)
    np.minimum.at(
        registers,
        sets.row_numbers() * N_REGISTERS + (sets.values % N_REGISTERS).astype(int),
        compressed,
    )
    return registers.reshape(len(sets), N_REGISTERS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates against other sketches, and the number of registers used for each.

    Two unrelated registers collide when they have the same leading-zero count and, by chance, the same mantissa.
    """
    is_filled = registers != _EMPTY_REGISTER
    n_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_used = np.count_nonzero((other_registers != _EMPTY_REGISTER) | is_filled, axis=1)
    collisions = (
        _leading_zero_probabilities(other_sizes)
        @ _leading_zero_probabilities(size)
        * N_REGISTERS
        / 2**MANTISSA_BITS
    )
    return (n_matches - collisions) / n_used, n_used


def _leading_zero_probabilities(sizes: np.ndarray | int) -> np.ndarray:
    """Return the probability distribution of a register's leading-zero count for each set size."""
    log_survival = np.log1p(-(0.5 ** np.arange(_MAX_LEADING_ZEROS + 2)) / N_REGISTERS)
    return np.diff(np.exp(np.multiply.outer(sizes, log_survival)))


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from a non-empty one, using a fixed random order per bucket (Shrivastava, 2017).

    Without this, short texts would match on empty bands. The source bucket's index is packed into the high bits.
    """
    bucket_ids = np.arange(N_REGISTERS, dtype=np.uint32)
    hashes = (
        mix64(np.arange(N_REGISTERS**2, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(N_REGISTERS, N_REGISTERS)
    )
    np.fill_diagonal(hashes, 0)
    priorities = hashes // N_REGISTERS * N_REGISTERS + bucket_ids[:, None]

    source_buckets = np.tile(bucket_ids, (len(registers), 1))
    is_filled = registers != _EMPTY_REGISTER
    for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
        source_buckets[row] = priorities[is_filled[row]].min(axis=0) % N_REGISTERS
    return np.take_along_axis(registers, source_buckets, axis=1) | source_buckets << 16


class _SketchComparer:
    def __init__(self, payloads: Sequence[bytes], threshold: float):
        self._threshold = threshold
        self._exact_threshold = Fraction(str(threshold))
        self._registers = np.stack(
            [np.frombuffer(payload, np.uint16, N_REGISTERS) for payload in payloads]
        )
        self._sets = [
            np.frombuffer(payload, np.uint64, offset=2 * N_REGISTERS)
            for payload in payloads
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])

    def shortlist(self, index: int, candidates: np.ndarray) -> np.ndarray:
        registers, sizes = self._registers, self._sizes
        estimates, n_used = estimate_jaccard(
            registers[index], sizes[index], registers[candidates], sizes[candidates]
        )
        margin = (
            _DEVIATIONS * np.sqrt(self._threshold * (1 - self._threshold) / n_used)
            + 1 / n_used
        )
        order = np.argsort(-estimates)
        return candidates[order[(estimates + margin >= self._threshold)[order]]]

    def confirm(self, index: int, candidate: int) -> bool:
        left = self._sets[index]
        right = self._sets[candidate]
        n_common = intersection_size(left, right)
        return (
            Fraction(n_common, len(left) + len(right) - n_common)
            >= self._exact_threshold
        )
