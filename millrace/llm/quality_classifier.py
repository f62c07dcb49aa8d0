"""Document quality classifier trained with positive-unlabelled (PU) learning, so no negative examples are needed.

Each text feature is binned using fixed thresholds, giving at most 46,080 bin combinations regardless of corpus size.
Spark counts the documents per combination, and the risk computed from those counts equals the risk over the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, lit

from millrace.frames import collect_bounded
from millrace.llm.corpus import select_texts
from millrace.llm.pu_learning import estimate_prior, minimise_risk
from millrace.llm.ragged import Ragged
from millrace.llm.tasks import map_texts
from millrace.llm.words import STOP_WORDS, split_words

FEATURE_THRESHOLDS = {
    "n_words": (10, 50, 250),
    "word_length": (3.5, 6.5, 9.0),
    "symbol_words": (0.02, 0.1, 0.25),
    "capital_words": (0.05, 0.2, 0.5),
    "stop_words": (0.03, 0.1, 0.2),
    "number_words": (0.05, 0.25),
    "repeated_windows": (0.05, 0.15, 0.3, 0.5),
    "repeated_lines": (0.2, 0.5),
}

_WORD_PATTERNS = {
    "symbol_words": r"[#*$%&|<>{}^~=_\\]|[!?]{2}",
    "capital_words": r"\p{Lu}{2}",
    "number_words": "[0-9]",
}


@dataclass(frozen=True)
class QualityModel:
    """Logistic model of document quality.

    ``prior`` is the estimated fraction of high-quality documents. ``weights`` holds the bias, followed by one weight
    per threshold in ``FEATURE_THRESHOLDS``.
    """

    prior: float
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Return the probability that a row from :func:`extract_text_features` is high quality."""
        bias, *weights = self.weights
        logit = sum(
            (
                weight * flag
                for weight, flag in zip(weights, _threshold_indicators(), strict=True)
            ),
            lit(bias),
        )
        return 1 / (1 + exp(-logit))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the features in ``FEATURE_THRESHOLDS`` for each row, computed from its full text only.

    All features are zero for null or empty text. Null ids and duplicate rows are preserved, empty input returns an
    empty result, and other columns are ignored.
    """
    schema = ", ".join(
        ["doc_id bigint", *[f"{name} double" for name in FEATURE_THRESHOLDS]]
    )
    return map_texts(
        select_texts(docs).drop("text_hash"), _compute_text_statistics, schema
    )


def fit_quality_model(
    features_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on the output of :func:`extract_text_features`, using each ``doc_id`` in ``trusted_df`` as positive.

    ``prior`` is estimated if not provided. Duplicates and nulls in ``trusted_df`` are ignored. If there are no trusted
    documents, every score is 0.5.
    """
    labels_df = (
        trusted_df.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    bins_df = features_df.where("doc_id IS NOT NULL").join(labels_df, "doc_id", "left")
    bins_df = bins_df.unionByName(
        features_df.where("doc_id IS NULL"), allowMissingColumns=True
    )
    bins_df = bins_df.groupBy(*_threshold_indicators()).agg(
        count("is_trusted"), count("*")
    )
    bin_counts = np.array(
        sorted((1, *row) for row in collect_bounded(bins_df, "cells")), float
    )
    if not len(bin_counts) or not bin_counts[:, -2].any():
        return QualityModel(0.5, (0.0,) * (1 + len(_threshold_indicators())))

    inputs = bin_counts[:, :-2]
    positive = bin_counts[:, -2]
    unlabelled = bin_counts[:, -1]
    prior = estimate_prior(inputs, positive, unlabelled) if prior is None else prior
    return QualityModel(
        prior, tuple(minimise_risk(inputs, positive, unlabelled, prior).tolist())
    )


def _threshold_indicators() -> list[Column]:
    return [
        (col(name) > cutoff).cast("int")
        for name, cutoffs in FEATURE_THRESHOLDS.items()
        for cutoff in cutoffs
    ]


def _compute_text_statistics(chunk: pa.RecordBatch) -> dict:
    def row_means(rows: Ragged) -> np.ndarray:
        return rows.sums() / np.maximum(rows.sizes, 1)

    def duplicate_ratio(rows: Ragged) -> np.ndarray:
        return (rows.sizes - rows.sets().sizes) / np.maximum(rows.sizes, 1)

    words = split_words(chunk["text"])
    lines = pc.split_pattern(chunk["text"], "\n")
    trimmed = pc.ascii_trim_whitespace(lines.values)
    line_codes = Ragged(
        trimmed.dictionary_encode().indices.to_numpy(), lines.offsets.to_numpy()
    )
    masks = {
        name: pc.match_substring_regex(words.vocabulary, pattern)
        for name, pattern in _WORD_PATTERNS.items()
    }
    return {
        "n_words": words.codes.sizes.astype(float),
        "word_length": row_means(words.lookup(pc.utf8_length(words.vocabulary))),
        "stop_words": row_means(words.lookup(words.among(STOP_WORDS))),
        "repeated_windows": duplicate_ratio(words.shingles(3)),
        "repeated_lines": duplicate_ratio(
            line_codes.where(np.asarray(pc.binary_length(trimmed)) > 0)
        ),
        **{name: row_means(words.lookup(mask)) for name, mask in masks.items()},
    }
