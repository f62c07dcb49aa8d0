"""Score documents with a subword unigram language model, marginalised over all segmentations.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its words' lattices and its log
probability is the sum of theirs. Spark therefore counts the words in the corpus, runs the forward algorithm once per
distinct word, and sums the results per document. A text's tokens are its ASCII-lowercased words plus one end token.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    sign,
)

from millrace.frames import collect_bounded
from millrace.llm.corpus import scratch_space, select_texts
from millrace.llm.lattice import Lattice, Vocabulary
from millrace.llm.ragged import Ragged
from millrace.llm.tasks import LARGE_CHUNK_BYTES, map_texts, text_chunks
from millrace.llm.words import EncodedWords, hash_strings, split_words
from millrace.sources.storage import materialize

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""

_LATTICE_BYTES = 2**17
_SMOOTHING = 0.5
_SUM_COLUMNS = ("n_known", "word_score", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    em_iterations: int = 2,
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``word_score``, ``score`` per row.

    ``score`` is the log10 probability of the text. The vocabulary's pieces are fixed, but their probabilities are first
    refitted on the training rows (those not ``held_out``) with ``em_iterations`` of expectation maximisation; pass 0
    to use them unchanged. ``word_score`` is a word-level baseline fitted on the same rows with add-half smoothing.
    ``n_known`` counts the row's tokens seen in training, and ``train_tokens`` is the total number of training tokens.
    At most ``max_broadcast_words`` frequent words are broadcast; the rest go through a shuffle join.

    Texts and words are never truncated. A null or empty text consists of just the end token, and a null ``held_out``
    is treated as false. Every row is counted and scored, even with a null or duplicate id. Empty input gives an empty
    result, and other columns are ignored.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_texts(docs, is_held_out.alias("held_out")).drop("text_hash")
    with scratch_space(docs.sparkSession) as persist:
        counts = map_texts(
            texts,
            _count_tokens,
            "word string, n_all bigint, n_train bigint",
            LARGE_CHUNK_BYTES,
        )
        counts = materialize(
            counts.groupBy("word").agg(
                *[F.sum(n).alias(n) for n in ("n_all", "n_train")]
            )
        )
        bins = _log2_frequency_histogram(counts)
        n_train = sum(row.n_train for row in bins)
        n_distinct = sum(row.n_known for row in bins)
        for _ in range(em_iterations):
            vocabulary = refit_vocabulary(
                vocabulary, counts.where("n_train > 0").select("word", "n_train")
            )

        word_score = log10(
            (col("n_train") + _SMOOTHING) / (n_train + _SMOOTHING * (n_distinct + 1))
        )
        lexicon = materialize(_score_words(counts, vocabulary))
        lexicon = lexicon.withColumns(
            {"n_known": sign("n_train"), "word_score": word_score}
        )
        scores = persist(
            _sum_per_document(
                texts,
                lexicon,
                col("n_all") >= _min_frequency(bins, max_broadcast_words),
            )
        )
    n_known = col("n_known").cast("bigint")
    train_tokens = lit(n_train).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", n_known, train_tokens, "word_score", "score"
    )


def refit_vocabulary(vocabulary: Vocabulary, counts: DataFrame) -> Vocabulary:
    """Run one iteration of expectation maximisation, weighting each ``word`` by its ``n_train`` count.

    The current probabilities act as a prior worth one pseudo-count per piece, so no probability drops to zero.
    """

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = vocabulary.trie()
        totals = np.zeros(len(vocabulary.pieces))
        for chunk in text_chunks(batches, _LATTICE_BYTES, "word"):
            word_counts = chunk["n_train"].to_numpy()
            is_end = np.asarray(pc.equal(chunk["word"], _END_TOKEN))
            totals += Lattice(chunk["word"], trie).expected_counts(
                vocabulary.log_probabilities, word_counts * ~is_end
            )
            totals[0] += word_counts[is_end].sum()
        yield pa.record_batch(
            {"piece": np.flatnonzero(totals), "uses": totals[totals != 0]}
        )

    expected = (
        counts.mapInArrow(compute_expected_counts, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_counts = len(vocabulary.pieces) * np.exp(vocabulary.log_probabilities)
    for piece_id, count in collect_bounded(expected, "pieces", len(piece_counts)):
        piece_counts[piece_id] += count
    return Vocabulary(vocabulary.pieces, np.log(piece_counts / piece_counts.sum()))


def _tokens(texts: pa.Array) -> EncodedWords:
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(
        words.codes.values, words.codes.offsets[1:], len(words.vocabulary)
    )
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    return EncodedWords(vocabulary, Ragged.of_sizes(codes, words.codes.sizes + 1))


def _count_tokens(chunk: pa.RecordBatch) -> dict:
    tokens = _tokens(chunk["text"])
    train_codes = tokens.codes.values[
        np.repeat(~np.asarray(chunk["held_out"]), tokens.codes.sizes)
    ]
    n_train = np.bincount(train_codes, minlength=len(tokens.vocabulary))
    return {
        "word": tokens.vocabulary,
        "n_all": np.bincount(tokens.codes.values),
        "n_train": n_train,
    }


def _log2_frequency_histogram(counts: DataFrame) -> list[Row]:
    """Aggregate word counts into log2 frequency bins, highest frequency first."""
    totals = counts.groupBy((length(F.bin("n_all")) - 1).alias("octave")).agg(
        F.count("*").alias("n_words"),
        F.sum("n_train").alias("n_train"),
        count_if(col("n_train") > 0).alias("n_known"),
    )
    return sorted(collect_bounded(totals, "powers of two"), reverse=True)


def _min_frequency(bins: list[Row], max_words: int) -> int:
    """Return the smallest power-of-two frequency threshold that selects at most ``max_words`` words."""
    for row in bins:
        max_words -= row.n_words
        if max_words < 0:
            return 2 ** (row.octave + 1)
    return 1


def _score_words(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = vocabulary.trie()
        weights = vocabulary.log_probabilities
        for chunk in text_chunks(batches, _LATTICE_BYTES, "word"):
            log_marginals = Lattice(chunk["word"], trie).log_marginals(weights)
            scores = np.where(
                pc.equal(chunk["word"], _END_TOKEN), weights[0], log_marginals
            ) / math.log(10)
            yield chunk.append_column("score", pa.array(scores))

    return counts.mapInArrow(
        score_batches, "word string, n_all bigint, n_train bigint, score double"
    )


def _sum_per_document(
    texts: DataFrame, lexicon: DataFrame, is_frequent: Column
) -> DataFrame:
    """Sum word scores per document. Broadcast frequent words and shuffle only rare ones to avoid hot join keys."""
    frequent = lexicon.where(is_frequent).select("word", *_SUM_COLUMNS).toArrow()
    hashes = hash_strings(frequent["word"].combine_chunks())
    order = np.argsort(hashes)
    lookup = {
        name: np.append(frequent[name].to_numpy()[order], 0.0) for name in _SUM_COLUMNS
    }
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (np.append(hashes[order], np.uint64(2**64 - 1)), lookup)
    )

    def sum_frequent_scores(chunk: pa.RecordBatch) -> dict:
        (keys, values), tokens = broadcast.value, _tokens(chunk["text"])
        word_hashes = hash_strings(tokens.vocabulary)
        indices = keys.searchsorted(word_hashes)
        is_found = keys[indices] == word_hashes
        rare_words = tokens.spell(tokens.codes.where(~is_found[tokens.codes.values]))
        sums = {
            name: tokens.lookup(values[name][indices] * is_found).sums()
            for name in _SUM_COLUMNS
        }
        return {"n_tokens": tokens.codes.sizes, "rare": rare_words, **sums}

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, rare array<string>, "
    partial_sums = map_texts(
        texts,
        sum_frequent_scores,
        schema + ", ".join(f"{name} double" for name in _SUM_COLUMNS),
    )
    partial_sums = materialize(
        partial_sums.withColumn("row_no", monotonically_increasing_id())
    )
    broadcast.destroy()

    rare_sums = partial_sums.select("row_no", explode("rare").alias("word")).join(
        lexicon.where(~is_frequent), "word"
    )
    rare_sums = rare_sums.groupBy("row_no").agg(
        *[F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS]
    )
    totals = [
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in _SUM_COLUMNS
    ]
    return partial_sums.join(rare_sums, "row_no", "left").select(
        "doc_id", "held_out", "n_tokens", *totals
    )
