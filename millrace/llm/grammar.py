"""Re-Pair compression (Larsson and Moffat, 2000) of one shard of token ids, with many pairs replaced per pass."""

from dataclasses import dataclass

import numpy as np

from millrace.llm.ragged import Ragged

# A rule stores two symbols and a length, so it needs at least this many uses to save space.
_MIN_USES = 5

# Stop when a pass shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02

# Use 16-bit symbols as long as a quarter of the symbol space remains available for rules.
_MAX_NARROW_TERMINALS = 3 * 2**14

_PAIRS_PER_PASS = 2**15 - 1
_SLOT_BITS = 19


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ``symbols``. The lowest values index the ids in ``terminals``; the rest refer to rules.

    Row ``r`` of ``rules`` holds the two earlier symbols the rule expands to, and ``lengths[r]`` its expanded length.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Repeatedly replace frequent pairs with new symbols until the compression gain is too small."""
        is_present = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_present).astype("<u4")
        dtype = _symbol_type(len(terminals))
        symbols = (np.cumsum(is_present) - 1).astype(dtype)[ids]
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(len(terminals), "<u4")
        while len(symbols) > _MIN_USES and (
            n_free_symbols := np.iinfo(dtype).max + 1 - len(lengths)
        ):
            n_before = len(symbols)
            symbols, pairs = _replace_pairs(
                symbols, len(lengths), min(n_free_symbols, _PAIRS_PER_PASS)
            )
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate(
                [lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]
            )
            if len(symbols) > (1 - _MIN_GAIN) * n_before:
                break
        return cls(terminals, rules, lengths[len(terminals) :], symbols)

    @classmethod
    def from_bytes(
        cls, terminals: bytes, rules: bytes, lengths: bytes, symbols: bytes
    ) -> "Grammar":
        """Deserialize a grammar from the output of :meth:`to_bytes`."""
        ids = np.frombuffer(terminals, "<u4")
        dtype = _symbol_type(len(ids))
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(
            ids, pairs, np.frombuffer(lengths, "<u4"), np.frombuffer(symbols, dtype)
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize the four arrays as little-endian integers, keyed by field name."""
        return {name: array.tobytes() for name, array in vars(self).items()}

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, using the rule lengths to expand only the symbols in that range."""
        if start >= stop:
            return self.terminals[:0]
        sizes = np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])
        ends = np.cumsum(sizes[self.symbols])
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        range_symbols = self.symbols[first : last + 1]
        is_used = np.bincount(range_symbols, minlength=len(sizes)) > 0
        expansions = Ragged.of_sizes(
            self._expand(np.flatnonzero(is_used)), sizes * is_used
        )
        offset = start - (ends[first] - sizes[range_symbols[0]])
        return (
            expansions.to_lists()
            .take(range_symbols)
            .values.to_numpy()[offset : offset + stop - start]
        )

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        n_terminals = len(self.terminals)
        while (is_rule := symbols >= n_terminals).any():
            children = self.rules[symbols[is_rule] - n_terminals].ravel()
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[np.repeat(is_rule, 1 + is_rule)] = children
        return self.terminals[symbols]


def _symbol_type(n_terminals: int) -> np.dtype:
    return np.dtype("<u2" if n_terminals <= _MAX_NARROW_TERMINALS else "<u4")


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass, returning the shortened sequence and the pair that each new symbol expands to.

    When two frequent pairs overlap, the more frequent one is replaced, as in sequential Re-Pair. In a run of identical
    symbols, every second pair is replaced.
    """
    key_dtype = np.dtype(f"u{2 * symbols.itemsize}")
    keys = (
        symbols[:-1].astype(key_dtype) << key_dtype.type(8 * symbols.itemsize)
        | symbols[1:]
    )
    ranks = _frequency_ranks(keys, max_pairs)
    padded_priority = np.zeros(len(keys) + 2, np.uint16)
    padded_priority[1:-1] = ranks << 1
    padded_priority[1:-1:2] |= 1
    priority = padded_priority[1:-1]
    positions = np.flatnonzero(
        (ranks > 0)
        & (priority > padded_priority[:-2])
        & (priority > padded_priority[2:])
    )

    selected_ranks = ranks[positions]
    has_min_uses = np.bincount(selected_ranks, minlength=1) >= _MIN_USES
    should_replace = has_min_uses[selected_ranks]
    positions = positions[should_replace]
    rule_indices = (np.cumsum(has_min_uses) - 1)[selected_ranks[should_replace]]
    pair_starts = np.empty(np.count_nonzero(has_min_uses), np.int64)
    pair_starts[rule_indices] = positions

    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = next_symbol + rule_indices
    keep_mask[positions + 1] = False
    return replaced[np.flatnonzero(keep_mask)], np.stack(
        [symbols[pair_starts], symbols[pair_starts + 1]], axis=1
    )


def _frequency_ranks(keys: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return each key's 1-based rank among the most frequent keys, in ascending frequency, or 0 if it is not one.

    Ranks are looked up in a hash table. On a collision, the less frequent key is deferred to the next pass.
    """
    sorted_keys = np.sort(keys)
    # Drop the first _MIN_USES - 1 entries of each run, so that only keys frequent enough for a rule are counted.
    sorted_keys = sorted_keys[_MIN_USES - 1 :][
        sorted_keys[_MIN_USES - 1 :] == sorted_keys[: 1 - _MIN_USES]
    ]
    if not len(sorted_keys):
        return np.zeros(len(keys), np.uint16)
    run_ends = np.append(
        np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]), len(sorted_keys) - 1
    )
    frequent_keys = sorted_keys[
        run_ends[np.argsort(np.diff(run_ends, prepend=-1), kind="stable")[-max_pairs:]]
    ]

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return values * values.dtype.type(
            0x9E3779B97F4A7C15 >> (64 - bits)
        ) >> values.dtype.type(bits - _SLOT_BITS)

    rank_table = np.zeros(2**_SLOT_BITS, np.uint16)
    np.maximum.at(
        rank_table,
        hash_to_slots(frequent_keys),
        np.arange(1, len(frequent_keys) + 1, dtype=np.uint16),
    )
    ranks = rank_table.take(hash_to_slots(keys).astype(np.intp))
    return ranks * (
        np.concatenate([frequent_keys[:1], frequent_keys]).take(ranks) == keys
    )
