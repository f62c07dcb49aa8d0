"""Segmentation lattice for a batch of words over a fixed subword vocabulary (Kudo, 2018)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from millrace.llm.ragged import Ragged

# SentencePiece's marker for the space before a word.
_WORD_START = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as bytes, with their natural-log probabilities. Piece 0 is empty and marks the end of a text.

    Every single byte is a piece (byte fallback), so any word can be segmented.
    """

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load the pieces and scores from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integer frequency ranks, which are converted
        to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_token_checks)
        ]
        pieces = [
            model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in piece_ids
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.minimum(-scores, len(scores)))
        return cls.of_scores(dict(zip(pieces, scores)))

    @classmethod
    def of_scores(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalising log scores. The end token and missing bytes get the minimum score."""
        table = (
            dict.fromkeys(
                [b"", *(bytes([byte]) for byte in range(256))], min(scores.values())
            )
            | scores
        )
        values = np.array(list(table.values()))
        return cls(tuple(table), values - np.logaddexp.reduce(values))

    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a trie, returning ``children[node, byte]`` and the piece id at each node (0 if none).

        Node 0 is both the root and "no child". Leaves are numbered last and share the final row, which keeps the
        table small.
        """
        internal_prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece))}
        )
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                dict.fromkeys([*internal_prefixes, *self.pieces])
            )
        }
        children = np.zeros((len(internal_prefixes) + 1, 256), np.int32)
        piece_ids = np.zeros(len(node_ids), np.int32)
        for prefix, node_id in list(node_ids.items())[1:]:
            children[node_ids[prefix[:-1]], prefix[-1]] = node_id
        piece_ids[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return children, piece_ids


class Lattice:
    """A lattice with one edge for every piece match in a batch of words, each prefixed with a space.

    A position that no piece spans lies on every path, so the segments between such positions are independent. The
    forward and backward passes are vectorised over all segments in the batch and take one step per byte of the longest
    one. Even text without spaces needs few steps, unless its pieces overlap throughout, as in a long run of one letter.
    """

    def __init__(self, words: pa.Array, trie: tuple[np.ndarray, np.ndarray]):
        children, piece_ids = trie
        word_bytes = Ragged.of_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        word_indices = word_bytes.row_numbers()
        starts = np.arange(len(word_bytes.values))
        nodes = np.zeros(len(starts), np.int32)
        n_remaining = word_bytes.offsets[1:][word_indices] - starts
        edges = []
        while len(starts):
            length = len(edges) + 1
            nodes = children[
                np.minimum(nodes, len(children) - 1),
                word_bytes.values[starts + (length - 1)],
            ]
            matches = np.flatnonzero(piece_ids[nodes])
            edges.append(
                (starts[matches], starts[matches] + length, piece_ids[nodes[matches]])
            )
            active = np.flatnonzero((nodes > 0) & (n_remaining > length))
            starts = starts[active]
            nodes = nodes[active]
            n_remaining = n_remaining[active]

        starts, ends, self._pieces = (np.concatenate(column) for column in zip(*edges))
        n_spanning = np.cumsum(np.bincount(starts + 1) - np.bincount(ends))
        segments = Ragged(word_bytes.values, np.flatnonzero(n_spanning == 0))
        self._words = word_indices[segments.offsets[:-1]]
        self._owners = segments.row_numbers()[starts]
        # A segment of n bytes has n + 1 states.
        self._sources, self._targets = starts + self._owners, ends + self._owners
        self._firsts = segments.offsets[:-1] + np.arange(len(segments))
        self._lasts = self._firsts + segments.sizes

    @property
    def n_steps(self) -> int:
        """The number of steps in one forward or backward pass."""
        return int((self._lasts - self._firsts).max())

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        forward = self._sweep(
            log_probabilities, self._firsts, self._sources, self._targets
        )
        return np.bincount(self._words, forward[self._lasts])

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._sweep(
            log_probabilities, self._firsts, self._sources, self._targets
        )
        backward = self._sweep(
            log_probabilities, self._lasts, self._targets, self._sources
        )
        log_joint = (
            forward[self._sources]
            + log_probabilities[self._pieces]
            + backward[self._targets]
        )
        posteriors = np.exp(log_joint - forward[self._lasts][self._owners])
        return np.bincount(
            self._pieces,
            posteriors * word_counts[self._words][self._owners],
            len(log_probabilities),
        )

    def _sweep(
        self,
        weights: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return, for each state, the log-sum-exp of all path weights from its segment's origin."""
        distances = np.abs(targets - origins[self._owners])
        order = np.argsort(distances << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        weights = weights[self._pieces[order]]
        edge_offsets = np.append(
            np.flatnonzero(np.diff(targets, prepend=-1)), len(targets)
        )
        step_offsets = np.searchsorted(edge_offsets, np.cumsum(np.bincount(distances)))

        totals = np.zeros(self._lasts[-1] + 1)
        for lo, hi in pairwise(step_offsets.tolist()):
            starts = edge_offsets[lo:hi]
            span = slice(edge_offsets[lo], edge_offsets[hi])
            totals[targets[starts]] = np.logaddexp.reduceat(
                totals[sources[span]] + weights[span], starts - span.start
            )
        return totals
