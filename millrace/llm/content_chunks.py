"""Split texts into content-defined chunks with a rolling hash, and merge per-chunk encodings into full-text encodings.

A chunk boundary depends only on the 16 bytes up to it (Xia et al., 2016), so a passage is split identically in every
document that contains it. Boundaries can fall inside words and split tokens. Each boundary is therefore re-encoded in a
window that expands until its first and last tokens match the chunks' tokens at those positions. From a matching token
onward, byte-pair encoding gives the same result regardless of the preceding text, so the spliced ids are exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.ragged import Ragged, mix64
from millrace.llm.token_ids import find_word_boundaries

WINDOW_BYTES = 16

_GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class Chunks:
    """UTF-8 encoded ``texts`` and the byte offsets of their chunk boundaries (``bounds``). Chunks are never empty."""

    texts: Ragged
    bounds: np.ndarray

    @classmethod
    def cut(cls, strings: pa.Array, mean_bytes: int) -> "Chunks":
        """Split at character boundaries, roughly every ``mean_bytes`` and at most once per hash window."""
        texts = Ragged.of_bytes(strings)
        rolling_hash = _GEAR[texts.values]
        for span in (1, 2, 4, 8):
            rolling_hash[span:] += rolling_hash[:-span] << span
        cuts = np.flatnonzero(rolling_hash <= (2**16 - 1) // mean_bytes)
        text_starts = texts.offsets[texts.offsets.searchsorted(cuts, "right") - 1]
        cuts = cuts[
            (texts.values[cuts] & 0xC0 != 0x80) & (cuts - text_starts >= WINDOW_BYTES)
        ]
        return cls(
            texts,
            np.union1d(cuts[np.diff(cuts, prepend=0) >= WINDOW_BYTES], texts.offsets),
        )

    @property
    def strings(self) -> pa.Array:
        """The chunks of all texts, in order."""
        return Ragged(self.texts.values, self.bounds).to_strings()

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each chunk belongs to."""
        return self.texts.offsets.searchsorted(self.bounds[:-1], "right") - 1

    def join(self, ids: Ragged, encode: Callable[[pa.Array], Ragged]) -> Ragged:
        """Merge the per-chunk ``ids`` from ``encode`` into the ids it would return for each full text."""
        boundaries = np.flatnonzero(np.diff(self.owners) == 0) + 1
        word_starts = find_word_boundaries(self.texts)
        offsets = ids.offsets[self.bounds.searchsorted(self.texts.offsets)]
        if not len(boundaries):
            return Ragged(ids.values, offsets)
        radius = np.ones(len(boundaries), np.int64)
        while not (
            patches := self._patches(ids, encode, boundaries, word_starts, radius)
        ).agree.all():
            radius[np.repeat(~patches.agree, patches.n_joins)] *= 2

        starts, sizes = np.empty((2, 2 * len(patches.ids) + 1), np.int64)
        starts[::2], starts[1::2] = (
            np.append(0, patches.ends),
            len(ids.values) + patches.ids.offsets[:-1],
        )
        sizes[::2], sizes[1::2] = (
            np.append(patches.starts, len(ids.values)) - starts[::2],
            patches.ids.sizes,
        )
        spliced = np.concatenate([ids.values, patches.ids.values])[
            Ragged.of_ranges(starts, sizes).values
        ]
        offset_shifts = np.append(
            0, np.cumsum(patches.ids.sizes - (patches.ends - patches.starts))
        )
        return Ragged(
            spliced,
            offsets
            + offset_shifts[patches.owners.searchsorted(np.arange(len(offsets)))],
        )

    def _patches(
        self,
        ids: Ragged,
        encode: Callable[[pa.Array], Ragged],
        boundaries: np.ndarray,
        word_starts: np.ndarray,
        radius: np.ndarray,
    ) -> "_Patches":
        """Re-encode each split word with ``radius`` words of context per side, merging windows that touch."""
        cuts = self.bounds[boundaries]
        text_indices = self.owners[boundaries]
        text_starts = self.texts.offsets[text_indices]
        text_ends = self.texts.offsets[text_indices + 1]
        lows = word_starts.take(
            word_starts.searchsorted(cuts) - 1 - radius, mode="clip"
        ).clip(min=text_starts)
        highs = word_starts.take(
            word_starts.searchsorted(cuts, "right") + radius, mode="clip"
        ).clip(max=text_ends)
        lows = np.minimum.accumulate(lows[::-1])[::-1]
        highs = np.maximum.accumulate(highs)
        first_idx = np.flatnonzero(
            np.append(True, (lows[1:] > highs[:-1]) | (np.diff(text_indices) > 0))
        )
        last_idx = np.append(first_idx[1:], len(boundaries)) - 1
        lows, highs = lows[first_idx], highs[last_idx]

        # A window's overlap with its first and last chunks determines how many of their token ids it replaces.
        begins = np.concatenate([lows, lows, cuts[last_idx]])
        ends = np.concatenate([highs, cuts[first_idx], highs])
        spans = Ragged.of_ranges(begins, ends - begins)
        window_ids, heads, tails = _split_into_thirds(
            encode(spans.with_values(self.texts.values[spans.values]).to_strings())
        )
        starts = ids.offsets[boundaries[first_idx]] - heads.sizes
        tail_starts = ids.offsets[boundaries[last_idx]]
        head_matches = _matches_at(heads, ids.values, starts) & _same_boundary_token(
            window_ids, heads, 0
        )
        tail_matches = _matches_at(
            tails, ids.values, tail_starts
        ) & _same_boundary_token(window_ids, tails, -1)
        converged = (head_matches | (lows == text_starts[first_idx])) & (
            tail_matches | (highs == text_ends[last_idx])
        )
        return _Patches(
            window_ids,
            starts,
            tail_starts + tails.sizes,
            text_indices[first_idx],
            last_idx - first_idx + 1,
            converged,
        )


@dataclass(frozen=True)
class _Patches:
    """Re-encoded windows: each one's ``ids``, the token range they replace, its text index and its boundary count."""

    ids: Ragged
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    n_joins: np.ndarray
    agree: np.ndarray


def _split_into_thirds(rows: Ragged) -> list[Ragged]:
    n_rows = len(rows) // 3
    parts = (
        rows.offsets[start : start + n_rows + 1]
        for start in range(0, len(rows), n_rows)
    )
    return [
        Ragged(rows.values[offsets[0] : offsets[-1]], offsets - offsets[0])
        for offsets in parts
    ]


def _matches_at(rows: Ragged, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    actual = values.take(Ragged.of_ranges(starts, rows.sizes).values, mode="clip")
    return rows.with_values(actual != rows.values).sums(np.int64) == 0


def _same_boundary_token(left: Ragged, right: Ragged, position: int) -> np.ndarray:
    """Return whether each pair of rows has the same token at ``position``: 0 for the first, -1 for the last."""
    non_empty = np.flatnonzero((left.sizes > 0) & (right.sizes > 0))
    left_ids, right_ids = (
        rows.values[rows.offsets[non_empty - position] + position]
        for rows in (left, right)
    )
    return np.isin(np.arange(len(left)), non_empty[left_ids == right_ids], kind="table")
