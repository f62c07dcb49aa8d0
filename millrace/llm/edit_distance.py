"""Levenshtein distance (insertions, deletions and substitutions) and threshold checks on it."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np

# Alignment takes one step per character, so strings longer than this are first split at shared word n-grams.
_LONG_CHARS = 1000
_ANCHOR_WORDS = 3

# Short q-grams can give a tighter lower bound, but in long strings they match by chance.
_QGRAM_SIZES = (3, 5)

# Batch alignment trims common prefixes and suffixes in steps of this size.
_TRIM_CHARS = 32

# Initial band width of a long alignment, in diagonals, and the factor it grows by on each retry.
_FIRST_BAND = 1024
_BAND_GROWTH = 8

# Number of characters aligned between early-termination checks.
_STRIDE_CHARS = 32


def within_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``.

    The result is exact. Cheap bounds resolve most pairs; the rest are aligned without their common prefix and suffix.
    """
    if abs(len(first) - len(second)) > limit:
        return False
    if _word_edit_upper_bound(first.split(" "), second.split(" "), limit) <= limit:
        return True
    if any(
        _qgram_lower_bound(first, second, limit, width) > limit
        for width in _QGRAM_SIZES
    ):
        return False
    if (
        len(first) > _LONG_CHARS
        and _anchored_upper_bound(first, second, limit) <= limit
    ):
        return True
    return _bounded_distance(first, second, limit) <= limit


def edit_distances(query: str, candidates: Sequence[str]) -> np.ndarray:
    """Return the distance to each candidate, batching those that share the same prefix and suffix with ``query``."""
    by_affix_lengths = defaultdict(list)
    distances = np.zeros(len(candidates), int)
    for i, candidate in enumerate(candidates):
        prefix_len = _common_prefix_length(query, candidate)
        by_affix_lengths[
            prefix_len,
            _common_prefix_length(
                query[prefix_len:][::-1], candidate[prefix_len:][::-1]
            ),
        ].append(i)
    for (prefix_len, suffix_len), indices in by_affix_lengths.items():
        trimmed = [
            candidates[i][prefix_len : len(candidates[i]) - suffix_len] for i in indices
        ]
        distances[indices] = _align_many(
            trimmed, query[prefix_len : len(query) - suffix_len]
        )
    return distances


def _common_prefix_length(first: str, second: str) -> int:
    length = 0
    while length + _TRIM_CHARS <= len(first) and second.startswith(
        first[length : length + _TRIM_CHARS], length
    ):
        length += _TRIM_CHARS
    return length


def _word_edit_upper_bound(first: list[str], second: list[str], limit: int) -> int:
    """Return the character cost of greedy word-level edits, which is an upper bound if it is within ``limit``."""
    cost = 0
    while first and second:
        a, b = first.pop(), second.pop()
        if a == b:
            continue
        if cost > limit:
            return cost
        if first[-2:] == [*second[-1:], b]:
            second.append(b)
            cost += len(a) + 1
        elif second[-2:] == [*first[-1:], a]:
            first.append(a)
            cost += len(b) + 1
        else:
            cost += max(len(a), len(b))
    return cost + sum(len(word) + 1 for word in first + second)


def _qgram_lower_bound(first: str, second: str, limit: int, width: int) -> int:
    """Count the disjoint q-grams of ``first`` that have no match in ``second`` within the alignment band.

    This is a lower bound for distances within ``limit``.
    """
    length_diff = len(second) - len(first)
    behind = (limit - length_diff) // 2
    ahead = (limit + length_diff) // 2 + width
    find = second.find
    starts = range(0, len(first), width)
    return [
        find(first[pos : pos + width], pos - behind if pos > behind else 0, pos + ahead)
        for pos in starts
    ].count(-1)


def _anchored_upper_bound(first: str, second: str, limit: int) -> int:
    """Return an upper bound by splitting at shared word n-grams, as in patience diff, and summing segment distances."""
    first_ngrams = _unique_ngrams(first)
    second_ngrams = _unique_ngrams(second)
    anchors = _longest_increasing_subsequence(
        [
            (start, second_ngrams[ngram])
            for ngram, start in first_ngrams.items()
            if ngram in second_ngrams
        ]
    )
    if not anchors:
        return max(len(first), len(second))
    cuts = [(0, 0), *anchors, (len(first), len(second))]
    return sum(
        _bounded_distance(first[a:next_a], second[b:next_b], limit)
        for (a, b), (next_a, next_b) in pairwise(cuts)
    )


def _unique_ngrams(text: str) -> dict[tuple[str, ...], int]:
    """Map each word n-gram that occurs exactly once to its start offset, in text order."""
    words, starts = text.split(" "), {}
    ngrams = zip(*(words[shift:] for shift in range(_ANCHOR_WORDS)))
    for ngram, start in zip(
        ngrams, accumulate((len(word) + 1 for word in words), initial=0)
    ):
        starts[ngram] = None if ngram in starts else start
    return {ngram: start for ngram, start in starts.items() if start is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs whose second elements are strictly increasing."""
    tails, chains = [], [None]
    for pair in pairs:
        length = bisect_left(tails, pair[1])
        tails[length : length + 1] = [pair[1]]
        chains[length + 1 : length + 2] = [(pair, chains[length])]
    chain, reversed_pairs = chains[-1], []
    while chain:
        pair, chain = chain
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _bounded_distance(first: str, second: str, limit: int) -> int:
    """Return the edit distance if it is within ``limit``, otherwise an upper bound. Runs in O(length * distance)."""
    if first == second:
        return 0
    for _ in range(2):
        prefix_len = len(commonprefix([first, second]))
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    text, pattern = sorted((first, second), key=len)
    if not text or len(pattern) - len(text) > limit:
        return len(pattern)
    band = min(limit, max(_FIRST_BAND, len(pattern) - len(text)))
    while (cost := _align(pattern, text, band)) > band and band < limit:
        band = min(limit, cost, band * _BAND_GROWTH)
    return cost


def _align(pattern: str, text: str, band: int) -> int:
    """Return the cost of a banded alignment (Ukkonen, 1985) of ``pattern`` with a shorter ``text``.

    The cost is optimal if the edit distance is at most ``band``. Following Myers (1999), bit vectors hold the deltas
    between adjacent cells of one DP column. The text is processed in blocks, each against the rows reachable within the
    band. ``cost`` is the cell above those rows. Values never decrease along a diagonal, so once the final cell's
    diagonal exceeds the band, the remaining characters are counted as substitutions.
    """
    length_diff = len(pattern) - len(text)
    width = max(band, _FIRST_BAND)
    margin = (band - length_diff) // 2
    cost = top = bottom = rising = falling = 0
    for start in range(0, len(text), width):
        block = text[start : start + width]
        n_dropped = max(0, start - margin) - top
        dropped_mask = (1 << n_dropped) - 1
        retained_mask = (1 << bottom - top - n_dropped) - 1
        cost += (rising & dropped_mask).bit_count() - (
            falling & dropped_mask
        ).bit_count()
        top = top + n_dropped
        bottom = min(len(pattern), start + width + length_diff + margin)
        char_masks, row_mask = {}, (1 << bottom - top) - 1
        for pos, character in enumerate(pattern[top:bottom]):
            char_masks[character] = char_masks.get(character, 0) | 1 << pos
        rising = rising >> n_dropped | row_mask ^ retained_mask
        falling = falling >> n_dropped
        for offset in range(0, len(block), _STRIDE_CHARS):
            rising, falling = _last_column(
                char_masks,
                row_mask,
                1,
                block[offset : offset + _STRIDE_CHARS],
                rising,
                falling,
            )
            n_read = start + min(len(block), offset + _STRIDE_CHARS)
            prefix_mask = (1 << n_read + length_diff - top) - 1
            diagonal = (
                cost
                + n_read
                - start
                + (rising & prefix_mask).bit_count()
                - (falling & prefix_mask).bit_count()
            )
            if diagonal > band:
                return diagonal + len(text) - n_read
        cost += len(block)
    return cost + rising.bit_count() - falling.bit_count()


def _align_many(patterns: Sequence[str], text: str) -> np.ndarray:
    """Compute unbanded distances with all patterns in one bit vector. A padding bit after each absorbs its carries."""
    code_points = np.frombuffer(" ".join([*patterns, ""]).encode("utf-32-le"), "<u4")
    bounds = np.cumsum([0, *(len(pattern) + 1 for pattern in patterns)])
    is_used = np.ones(len(code_points), bool)
    is_used[bounds[1:] - 1] = False

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def count_bits_per_pattern(column: int) -> np.ndarray:
        data = np.frombuffer(
            column.to_bytes(len(code_points) // 8 + 1, "little"), np.uint8
        )
        return np.add.reduceat(
            np.unpackbits(data, bitorder="little"), bounds[:-1], dtype=int
        )

    char_masks = {
        character: pack_bits(is_used & (code_points == ord(character)))
        for character in set(text)
    }
    row_mask = pack_bits(is_used)
    rising, falling = _last_column(
        char_masks, row_mask, pack_bits(np.roll(~is_used, 1)), text, row_mask, 0
    )
    return len(text) + count_bits_per_pattern(rising) - count_bits_per_pattern(falling)


def _last_column(
    places: dict[str, int],
    everything: int,
    starts: int,
    text: str,
    rising: int,
    falling: int,
) -> tuple[int, int]:
    for character in text:
        match_mask = places.get(character, 0) | falling
        diagonal_zero = ((match_mask & rising) + rising ^ rising) | match_mask
        horiz_pos = (falling | everything ^ (diagonal_zero | rising)) << 1 | starts
        horiz_neg = (rising & diagonal_zero) << 1
        rising = (horiz_neg | everything ^ (diagonal_zero | horiz_pos)) & everything
        falling = horiz_pos & diagonal_zero & everything
    return rising, falling
