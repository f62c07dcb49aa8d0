"""Test the lattice against exhaustive segmentation, and document scores against a pure Python reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from millrace.llm.lattice import Lattice, Vocabulary
from millrace.llm.likelihood import DEFAULT_VOCABULARY, score_documents
from millrace.llm.token_ids import tokenizer_file
from tests.helpers import assert_same_rows, collect_rows, run_concurrently
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    collect_sorted_tuples,
    split_words,
)

SMALL_VOCABULARY = Vocabulary.of_scores(
    {b" ": -2, b"a": -1, b"b": -2, b"ab": -1.5, b" a": -1, b" the": -1, b"bab": -3}
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if piece and data.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(data[len(piece) :])
            )


def log10_marginal(word):
    data = f" {word}".encode()
    log_probs = dict(zip(SMALL_VOCABULARY.pieces, SMALL_VOCABULARY.log_probabilities))
    forward = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(0, end - 4), end)
            if data[start:end] in log_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[data[start:end]] for start in starts]
            )
        )
    return forward[-1] / math.log(10)


def test_forward_backward_sums_over_all_segmentations():
    words = ["abab", "the", "b", "é🙂", "ababab"]
    counts = np.array([1, 2, 3, 4, 5])
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY.trie())
    marginals = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        path_probs = np.exp(
            [SMALL_VOCABULARY.log_probabilities[path].sum() for path in paths]
        )
        marginals.append(np.log(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(expected_counts, path, count * posterior)
    assert lattice.log_marginals(SMALL_VOCABULARY.log_probabilities) == pytest.approx(
        marginals
    )
    assert lattice.expected_counts(
        SMALL_VOCABULARY.log_probabilities, counts
    ) == pytest.approx(expected_counts)


def test_text_without_spaces_is_scored_exactly_in_few_steps():
    words = [
        "".join(np.random.default_rng(0).choice(list("ab語"), 20_000)),
        "",
        "ab" * 30,
    ]
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY.trie())
    assert lattice.n_steps == 61
    marginals = lattice.log_marginals(SMALL_VOCABULARY.log_probabilities) / math.log(10)
    assert marginals == pytest.approx(list(map(log10_marginal, words)), rel=1e-10)
    piece_counts = lattice.expected_counts(
        SMALL_VOCABULARY.log_probabilities, np.array([2, 0, 1])
    )
    assert piece_counts @ list(map(len, SMALL_VOCABULARY.pieces)) == pytest.approx(
        2 * (1 + len(words[0].encode())) + 61
    )


@pytest.mark.parametrize("frequent_words", [0, 12, 10**6])
def test_scores_match_reference_for_frequent_and_rare_words(spark, frequent_words):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 6] + [
        (n, generate_text(n, 40).title()) for n in range(10, 40)
    ]
    tokens_by_doc = [[*split_words(ascii_lower(row[1])), None] for row in rows]
    held_out_mask = [row[0] is not None and row[0] % 2 == 0 for row in rows]
    train_counts = Counter(
        token
        for tokens, held_out in zip(tokens_by_doc, held_out_mask)
        if not held_out
        for token in tokens
    )
    scores = {
        token: log10_marginal(token)
        for token in {token for tokens in tokens_by_doc for token in tokens[:-1]}
    }
    scores[None] = SMALL_VOCABULARY.log_probabilities[0] / math.log(10)
    normalizer = train_counts.total() + 0.5 * (len(train_counts) + 1)
    expected = [
        {
            "doc_id": row[0],
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in train_counts for token in tokens),
            "train_tokens": train_counts.total(),
            "word_score": sum(
                math.log10((train_counts[token] + 0.5) / normalizer) for token in tokens
            ),
            "score": float(sum(map(scores.get, tokens))),
        }
        for row, tokens, held_out in zip(rows, tokens_by_doc, held_out_mask)
    ]
    result = score_documents(
        documents(spark, rows),
        SMALL_VOCABULARY,
        col("doc_id") % 2 == 0,
        0,
        frequent_words,
    )
    assert_same_rows(collect_rows(result), expected)


def test_fitting_improves_held_out_score_without_data_leakage(spark):
    vocabulary = Vocabulary.read(tokenizer_file(DEFAULT_VOCABULARY))
    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    rows = [(n, generate_text(n, 400)) for n in range(60)] + [
        (-1, generate_text("new", 200)),
        (-2, generate_text("new", 200)[::-1]),
    ]

    def make_scoring_task(extra_rows, n_rounds):
        docs = documents(spark.newSession(), rows + extra_rows)
        return lambda: dict(
            collect_sorted_tuples(
                score_documents(docs, vocabulary, col("doc_id") < 0, n_rounds),
                "doc_id",
                "score",
            )
        )

    futures = run_concurrently(
        dict(
            enumerate(
                [
                    make_scoring_task([], 0),
                    make_scoring_task([], 2),
                    make_scoring_task([(-3, "zzz " * 5000)], 2),
                ]
            )
        )
    )
    baseline, fitted, with_extra_held_out = (
        future.result() for future in futures.values()
    )
    assert fitted[-1] > 0.8 * baseline[-1] and fitted[-1] > 0.8 * fitted[-2]
    assert {n: with_extra_held_out[n] for n in fitted} == pytest.approx(fitted)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = collect_rows(
        score_documents(documents(spark, [(1, "ab")]), SMALL_VOCABULARY, lit(True))
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["word_score"],
    ) == (2, 0, 0, 0.0)
    assert score_documents(documents(spark, []), SMALL_VOCABULARY).isEmpty()
