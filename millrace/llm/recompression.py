"""Run-length grammar built by recompression (Jeż, 2015), with longest common extension (LCE) queries (I, 2017).

Two steps alternate until one symbol remains. Block compression replaces each maximal run of a single symbol. Pair
compression partitions the alphabet into left and right symbols and replaces each adjacent left-right pair. Both depend
only on the symbols, so equal substrings are parsed identically except near their boundaries and can be compared in a
logarithmic number of steps regardless of length. Symbols are identified by rule, not by hash, so results are exact.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from millrace.llm.ragged import mix64

FORWARD, BACKWARD = 1, -1


class RunLengthGrammar:
    """Grammar for a sequence of small non-negative integers whose first and last values are unique sentinels.

    Each rule expands to a pair of symbols or to a run of one symbol. For each direction and position, the grammar also
    stores the largest symbol in the parse that starts there, along with its run length from that position.
    """

    def __init__(self, text: np.ndarray):
        self._n_terminals = self._n_symbols = int(text.max()) + 1
        self._largest = {
            direction: text.astype(np.int32) for direction in (FORWARD, BACKWARD)
        }
        self._in_a_row = {
            direction: np.ones(len(text), np.int32) for direction in (FORWARD, BACKWARD)
        }
        self._new_rules = [np.ones((4, self._n_terminals), np.int32)]

        symbols = text.astype(np.int64)
        offsets = np.arange(len(text) + 1)
        for level in count():
            if len(symbols) == 1:
                break
            if level % 2:
                is_left = (
                    mix64((symbols + (level << 32)).view(np.uint64)).view(np.int64) < 0
                )
                merge_mask = is_left[:-1] & ~is_left[1:]
            else:
                merge_mask = symbols[:-1] == symbols[1:]
            if merge_mask.any():
                symbols, offsets = self._replace(symbols, offsets, merge_mask)
        first_children, last_children, self._copies, self._lengths = np.concatenate(
            self._new_rules, axis=1
        )
        self._children = {FORWARD: first_children, BACKWARD: last_children}

    @property
    def n_rules(self) -> int:
        """The number of grammar rules, which is small for repetitive text."""
        return self._n_symbols - self._n_terminals

    def extensions(
        self, left: np.ndarray, right: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the length of the longest common extension in ``direction`` for each pair of distinct positions.

        Matching symbols are skipped without expansion, up to the shorter of the two runs. On a mismatch, the more
        recently created symbol is expanded, until two terminals differ. Each step is vectorised across all queries.
        """
        largest = self._largest[direction]
        run_lengths = self._in_a_row[direction]
        children = self._children[direction]
        lce, active, positions = (
            np.zeros(len(left), np.int64),
            np.arange(len(left)),
            np.stack([left, right]),
        )
        symbols, repeats = largest[positions], run_lengths[positions]
        while len(active):
            is_match = symbols[0] == symbols[1]
            is_newer = symbols > symbols[::-1]
            match_lengths = is_match * self._lengths[symbols[0]] * repeats.min(axis=0)
            lce[active] += match_lengths
            positions += direction * match_lengths
            is_active = is_match | (symbols.max(axis=0) >= self._n_terminals)
            repeats = np.where(
                is_match,
                run_lengths[positions],
                np.where(is_newer, self._copies[symbols], repeats),
            )
            symbols = np.where(
                is_match,
                largest[positions],
                np.where(is_newer, children[symbols], symbols),
            )
            active, positions, symbols, repeats = (
                arr[..., is_active] for arr in (active, positions, symbols, repeats)
            )
        return lce

    def _replace(
        self, symbols: np.ndarray, offsets: np.ndarray, merge_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each span marked by ``merge_mask`` with one symbol. ``offsets`` are the symbols' start positions."""
        boundaries = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
        merged_spans = np.flatnonzero(np.diff(boundaries) > 1)
        starts = boundaries[merged_spans]
        ends = boundaries[merged_spans + 1]
        first_children = symbols[starts]
        last_children = symbols[ends - 1]
        is_block = first_children == last_children

        right_indices = np.flatnonzero(merge_mask) + 1
        span_ids = np.repeat(np.arange(len(merged_spans)), ends - starts - 1)
        for direction, symbol_indices, positions, n_remaining in (
            (
                FORWARD,
                right_indices,
                offsets[right_indices],
                ends[span_ids] - right_indices,
            ),
            (
                BACKWARD,
                right_indices - 1,
                offsets[right_indices] - 1,
                right_indices - starts[span_ids],
            ),
        ):
            self._largest[direction][positions] = symbols[symbol_indices]
            self._in_a_row[direction][positions] = np.where(
                is_block[span_ids], n_remaining, 1
            )

        repeats = np.where(is_block, ends - starts, 1)
        rule_keys = pa.array(
            first_children << 32 | np.where(is_block, repeats, last_children)
        ).dictionary_encode()
        rule_ids = rule_keys.indices.to_numpy()
        rules = np.empty((4, len(rule_keys.dictionary)), np.int32)
        rules[:, rule_ids] = (
            first_children,
            last_children,
            repeats,
            offsets[ends] - offsets[starts],
        )
        compressed = symbols[boundaries[:-1]]
        compressed[merged_spans] = self._n_symbols + rule_ids
        self._new_rules.append(rules)
        self._n_symbols += len(rule_keys.dictionary)
        return compressed, offsets[boundaries]
