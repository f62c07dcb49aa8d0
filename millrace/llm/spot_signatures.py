"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

A signature combines an anchor word, such as an article, with the chain of content words after it. Anchors are common in
prose and rare in boilerplate such as menus and banners, so a fingerprint captures a page's main content. Fingerprints
are compared by Jaccard similarity, with two lossless pruning steps. Length filtering partitions sets by size, since
similar sets have similar sizes. Prefix filtering indexes only each set's rarest signatures, since similar sets must
share one of them.
"""

import base64
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, desc, explode, lit, octet_length

from millrace.llm.corpus import scratch_space, select_texts
from millrace.llm.near_copies import group_documents
from millrace.llm.ragged import Ragged, hash_ngrams, intersection_size, mix64
from millrace.llm.tasks import SMALL_CHUNK_BYTES, map_texts, text_chunks
from millrace.llm.words import (
    STOP_WORDS,
    as_bytes,
    hash_strings,
    normalize_text,
    split_words,
)

# Articles and the most common forms of "to be" in English, German, French and Spanish, one language per line.
ANCHORS = frozenset("""
    the a an is are was were be
    der die das den dem ein eine ist sind war
    le la les un une des est sont
    el la los las un una es son
    """.split())
CHAIN_WORDS = 3

# A word becomes a fallback anchor if none of the preceding GAP_WORDS words is in ANCHORS.
GAP_WORDS = 32

# Amount of text sampled to estimate signature frequencies. Affects performance only, not results.
_SAMPLE_BYTES = 64 * 2**20
_MIN_RECURRENCES = 4
_MAX_COMMON = 100_000

_PARITY_BITS = 2048


def fingerprint_documents(
    docs: DataFrame,
    compare_cols: Sequence[str] = (),
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` and ``fingerprint`` (the text's sorted 64-bit signatures in Base64) for each row.

    ``compare_cols`` lists additional text columns, such as other versions of a page. Each adds a ``<name>_fingerprint``
    column and a ``near_<name>`` column holding its similarity to ``text``.

    Lists, code and other languages contain few of the fixed anchors, so a word with none in the preceding ``GAP_WORDS``
    words becomes a fallback anchor. This depends only on local context, so an edit changes only nearby signatures.

    Identical texts have identical fingerprints, and case and ASCII punctuation are ignored. The first word is always an
    anchor, so the fingerprint is empty only if the text is null or has no words. Texts are never truncated. Rows are
    processed independently, so null ids and duplicate rows are preserved and empty input returns an empty result. Other
    columns are ignored.
    """

    def to_base64(sets: Iterable[np.ndarray]) -> list[bytes]:
        return [base64.b64encode(row.astype("<u8", copy=False)) for row in sets]

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        # Process each distinct text once, even if it is in several columns (e.g. when comparing consecutive versions).
        encoded = pa.concat_arrays(
            [chunk[name] for name in ("text", *compare_cols)]
        ).dictionary_encode()
        batches = text_chunks(
            [pa.record_batch({"text": encoded.dictionary})], SMALL_CHUNK_BYTES
        )
        sets = [row for batch in batches for row in compute_signatures(batch["text"])]
        base, *versions = (
            [sets[i] for i in column]
            for column in encoded.indices.to_numpy().reshape(-1, len(chunk))
        )
        columns = {"fingerprint": to_base64(base)}
        for name, other in zip(compare_cols, versions):
            columns |= {
                f"{name}_fingerprint": to_base64(other),
                f"near_{name}": list(map(pruned_jaccard, base, other)),
            }
        return columns

    texts_df = docs.select(
        *passthrough_cols,
        *[coalesce(c, lit("")).alias(c) for c in ("text", *compare_cols)],
    )
    fields = [
        f"`{name}` {dtype}" for name, dtype in docs.select(*passthrough_cols).dtypes
    ] + ["fingerprint string"]
    fields += [
        f"`{name}_fingerprint` string, `near_{name}` double" for name in compare_cols
    ]
    return map_texts(texts_df, fingerprint_chunk, ", ".join(fields))


def fingerprint_similarity(
    first: Column, second: Column, threshold: float = 0.0
) -> Column:
    """Return the :func:`pruned_jaccard` similarity of two stored fingerprints, treating null as empty."""
    exact_threshold = Fraction(str(threshold))

    @arrow_udf("double")
    def spot_likeness(left: pa.Array, right: pa.Array) -> pa.Array:
        decoded = [
            (np.frombuffer(base64.b64decode(value), "<u8") for value in as_bytes(col))
            for col in (left, right)
        ]
        return pa.array(
            [pruned_jaccard(a, b, exact_threshold) for a, b in zip(*decoded)],
            pa.float64(),
        )

    return spot_likeness(coalesce(first, lit("")), coalesce(second, lit("")))


def find_spot_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``text_hash``, ``n_signatures`` and ``group_id`` for each row.

    Every pair with similarity greater than or equal to ``threshold`` is linked, and ``group_id`` is the lowest id in
    the connected component. Texts without words are never linked. Duplicate rows get identical results, ``group_id`` is
    null only if the group has no non-null id, empty input returns an empty result, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    groups_df = group_documents(
        docs, _SpotSigs(Fraction(str(threshold)), *_common_signatures(docs))
    )
    return groups_df.drop("is_first").withColumnsRenamed(
        {"set_size": "n_signatures", "component_id": "group_id"}
    )


def compute_signatures(texts: pa.Array) -> Ragged:
    """Compute each text's sorted signature set. Chains skip stop words and are truncated at the end of the text."""
    words = split_words(normalize_text(texts))
    hashes = words.lookup(hash_strings(words.vocabulary))
    is_content = ~words.lookup(words.among(STOP_WORDS)).values
    is_anchor = words.lookup(words.among(ANCHORS)).values
    anchors_before = np.append(0, np.cumsum(is_anchor))
    gap_starts = np.maximum(
        np.arange(len(is_anchor)) - GAP_WORDS,
        np.repeat(hashes.offsets[:-1], hashes.sizes),
    )
    is_anchor |= anchors_before[:-1] == anchors_before[gap_starts]

    content = hashes.where(is_content)
    anchors = hashes.where(is_anchor)
    starts = np.cumsum(is_content)[is_anchor]
    limits = np.repeat(content.offsets[1:], anchors.sizes)
    return anchors.with_values(
        mix64(anchors.values ^ hash_ngrams(content.values, starts, limits, CHAIN_WORDS))
    ).sets()


def pruned_jaccard(
    first: np.ndarray, second: np.ndarray, threshold: Fraction | int = 0
) -> float:
    """Return the Jaccard similarity of two sorted sets, or 0 if it is below the threshold. Two empty sets score 1.

    The intersection is skipped when the set sizes alone show that the threshold cannot be reached.
    """
    smaller, larger = sorted((first, second), key=len)
    if not len(larger):
        return 1.0
    if len(smaller) < threshold * len(larger):
        return 0.0
    overlap = intersection_size(smaller, larger)
    union_size = len(first) + len(second) - overlap
    return overlap / union_size if overlap >= threshold * union_size else 0.0


def _common_signatures(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent signatures in a bounded sample, sorted by value, and their sample counts."""
    texts_df = select_texts(docs).select("text")
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    sample_df = texts_df.sample(min(1.0, _SAMPLE_BYTES / n_bytes), seed=0)
    sets_df = map_texts(
        sample_df,
        lambda chunk: {"set": compute_signatures(chunk["text"]).to_lists()},
        "set array<bigint>",
    )
    counts_df = (
        sets_df.select(explode("set").alias("signature")).groupBy("signature").count()
    )
    with scratch_space(docs.sparkSession):
        top = (
            counts_df.where(F.col("count") >= _MIN_RECURRENCES)
            .orderBy(desc("count"))
            .limit(_MAX_COMMON)
            .toArrow()
        )
    signatures = top["signature"].to_numpy().view(np.uint64)
    order = np.argsort(signatures)
    return signatures[order], top["count"].to_numpy()[order]


@dataclass(frozen=True)
class _SpotSigs:
    threshold: Fraction
    common: np.ndarray
    counts: np.ndarray

    def sets(self, texts: pa.Array) -> Ragged:
        return compute_signatures(texts)

    def buckets(self, sets: Ragged) -> Ragged:
        """Build blocking keys from each set's rarest signatures (prefix filtering).

        A match shares at least ``min_overlap`` signatures, so the rarest shared one is among the rarest
        ``size - min_overlap + 1`` of both sets. Keys are emitted for the set's own size partition and for that of its
        smallest possible match. Partitions are wide enough that a match is always in the same or an adjacent one.
        """
        rows, sizes = sets.row_numbers(), sets.sizes
        min_overlap = np.ceil(sizes * float(self.threshold) - 1e-9).astype(int)
        rarest_first = sets.with_values(
            sets.values[np.lexsort((self._counts_of(sets.values), rows))]
        )
        prefixes = rarest_first.where(
            np.arange(len(rows)) - sets.offsets[rows] <= (sizes - min_overlap)[rows]
        )

        log_width = np.log(2 / float(self.threshold))
        partitions = (
            (np.log(np.maximum([sizes, min_overlap], 1)) // log_width)
            .astype(np.uint64)
            .T
        )
        keys = prefixes.values[:, None] ^ mix64(partitions)[prefixes.row_numbers()]
        return Ragged(keys.ravel(), 2 * prefixes.offsets).sets()

    def payloads(self, sets: Ragged) -> pa.Array:
        return sets.to_binary()

    def comparer(self, payloads: Sequence[bytes]) -> "SetComparer":
        return SetComparer(payloads, self.threshold)

    def _counts_of(self, signatures: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.zeros(len(signatures), int)
        indices = self.common.searchsorted(signatures).clip(max=len(self.common) - 1)
        return self.counts[indices] * (self.common[indices] == signatures)


class SetComparer:
    """Verifies candidate pairs in a group of signature sets, intersecting only those that could reach the threshold.

    Each set is hashed into a parity bitmap (Sandes, Teodoro and Melo, 2020). The bitmap Hamming distance and the size
    difference are both lower bounds on the symmetric difference of two sets, so one vectorised operation prunes most
    pages that only share a template.
    """

    def __init__(self, payloads: Sequence[bytes], threshold: Fraction):
        self._threshold = threshold
        self._sets = [np.frombuffer(payload, np.uint64) for payload in payloads]
        self._sizes = np.array([len(signatures) for signatures in self._sets])
        self._parities = np.stack(
            [_parity_bits(signatures) for signatures in self._sets]
        )

    def shortlist(self, item: int, candidates: np.ndarray) -> np.ndarray:
        item_size = self._sizes[item]
        candidate_sizes = self._sizes[candidates]
        hamming_distances = np.bitwise_count(
            self._parities[candidates] ^ self._parities[item]
        ).sum(axis=1, dtype=int)
        min_difference = np.maximum(
            hamming_distances, np.abs(candidate_sizes - item_size)
        )
        upper_bounds = (item_size + candidate_sizes - min_difference) / (
            item_size + candidate_sizes + min_difference
        )
        order = np.argsort(-upper_bounds)
        return candidates[order[upper_bounds[order] >= float(self._threshold) - 1e-9]]

    def confirm(self, item: int, candidate: int) -> bool:
        return (
            pruned_jaccard(self._sets[item], self._sets[candidate], self._threshold) > 0
        )


def _parity_bits(hashes: np.ndarray) -> np.ndarray:
    counts = np.bincount((hashes % _PARITY_BITS).astype(int), minlength=_PARITY_BITS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)
