"""Find and collapse spans where a text repeats itself verbatim, as in spam and looping generated text.

A run of period ``q`` has many consecutive positions whose word recurs ``q`` words later, so it must intersect a grid with
that count as its stride. The grids for all periods total about ``n log n`` points. From each point whose word recurs,
two longest common extension queries on the text's grammar give the exact boundaries of the run.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.corpus import select_texts
from millrace.llm.ragged import Ragged
from millrace.llm.recompression import BACKWARD, FORWARD, RunLengthGrammar
from millrace.llm.tasks import map_texts
from millrace.llm.words import split_words

_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
)

# Approximate number of grid points per batch, which keeps memory linear in the longest text.
_GRID_POINTS = 2**20


@dataclass(frozen=True)
class RepetitionConfig:
    """Run detection thresholds: a run spans at least ``min_words`` words and at least ``min_repeats`` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")

    def min_length(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length, in words, for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def find_periodic_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the ``collapsed`` text for each row.

    A run is a periodic span of words that cannot be extended either way with the same smallest period. It is described by
    ``start``, ``length`` and ``period`` in words. Runs are sorted by start, then period, and may overlap or nest. A word
    is dropped if it lies in any run after that run's first period, and ``collapsed`` joins the rest with single spaces.
    Words are compared exactly.

    Texts of any length are searched in full, in one scan without a shuffle. A null or empty text has no runs and
    collapses to an empty string. Rows are processed independently, so null ids and duplicate rows are preserved and
    empty input gives an empty result. Other columns are ignored.
    """
    return map_texts(
        select_texts(docs).drop("text_hash"),
        partial(_detect_and_collapse_runs, repetition),
        _SCHEMA,
    )


def maximal_runs(texts: Ragged, repetition: RepetitionConfig) -> np.ndarray:
    """Return the runs of all texts as a 3 x n array of start offsets into the flattened values, lengths and periods."""
    # A unique sentinel before each text and after the last stops extensions at text boundaries.
    sentinels = texts.values.max(initial=0) + 1 + np.arange(len(texts) + 1)
    delimited = np.insert(texts.values, texts.offsets, sentinels)
    text_starts = texts.offsets[:-1] + np.arange(len(texts)) + 1
    grammar = RunLengthGrammar(delimited)
    all_runs = np.empty((3, 0), np.int64)
    for points, periods in _harmonic_grid(text_starts, texts.sizes, repetition):
        is_repeat = delimited[points] == delimited[points + periods]
        points = points[is_repeat]
        periods = periods[is_repeat]
        left_extensions = grammar.extensions(points - 1, points + periods - 1, BACKWARD)
        lengths = (
            left_extensions
            + periods
            + grammar.extensions(points, points + periods, FORWARD)
        )
        runs = np.stack([points - left_extensions, lengths, periods])[
            :, lengths >= repetition.min_length(periods)
        ]
        all_runs = _smallest_periods(np.concatenate([all_runs, runs], axis=1))
    all_runs[0] -= text_starts.searchsorted(all_runs[0], "right")
    return all_runs[:, np.lexsort(all_runs[[2, 0]])]


def _harmonic_grid(
    text_starts: np.ndarray, sizes: np.ndarray, repetition: RepetitionConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of points and periods, such that every run contains a point of its period and the word a period later."""
    periods_by_text = Ragged.of_ranges(
        np.ones_like(sizes), sizes // repetition.min_repeats
    )
    periods = periods_by_text.values
    text_indices = periods_by_text.row_numbers()
    strides = repetition.min_length(periods) - periods
    counts = (sizes[text_indices] - periods) // strides
    batch_boundaries = np.flatnonzero(np.diff(np.cumsum(counts) // _GRID_POINTS)) + 1
    for low, high in pairwise([0, *batch_boundaries, len(counts)]):
        steps = Ragged.of_ranges(np.ones(high - low, np.int64), counts[low:high])
        grid_indices = low + steps.row_numbers()
        yield text_starts[text_indices[grid_indices]] + steps.values * strides[
            grid_indices
        ] - 1, periods[grid_indices]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate spans, keeping the smallest period. A span is found from several points and at multiples of its period."""
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[:, np.diff(sorted_runs[:2], prepend=-1).any(axis=0)]


def _detect_and_collapse_runs(
    repetition: RepetitionConfig, chunk: pa.RecordBatch
) -> dict:
    words = split_words(chunk["text"])
    starts, lengths, periods = maximal_runs(words.codes, repetition)
    n_drop_starts, n_drop_ends = (
        np.bincount(starts + n, minlength=len(words.codes.values) + 1)
        for n in (periods, lengths)
    )
    retained_codes = words.codes.where(np.cumsum(n_drop_starts - n_drop_ends)[:-1] == 0)
    starts_by_text = Ragged(starts, starts.searchsorted(words.codes.offsets))
    relative_starts = starts - words.codes.offsets[starts_by_text.row_numbers()]
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    return {
        "n_words": words.codes.sizes,
        "n_dropped": words.codes.sizes - retained_codes.sizes,
        "runs": pa.ListArray.from_arrays(starts_by_text.offsets.astype(np.int32), runs),
        "collapsed": pc.binary_join(words.spell(retained_codes), " "),
    }
