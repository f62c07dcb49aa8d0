"""Remove exact and near-duplicate lines across a corpus.

Lines are normalized to lowercase words without ASCII punctuation. Exact duplicates are removed in one aggregation. The
distinct lines are joined on their SimHash blocks, and candidates within the Hamming threshold are verified by edit
distance. Until then, only digests and signatures are shuffled; the text is fetched once, and only for candidates.

A single edit changes most of a very short line's SimHash. Short lines are therefore also keyed by their
single-character deletion variants, which finds every single edit and keeps buckets small at any corpus size.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.corpus import (
    DOCUMENT_KEY,
    WORD,
    document_order,
    join_documents,
    scratch_space,
    select_texts,
    select_texts_with_row,
)
from millrace.llm.edit_distance import edit_distances, within_distance
from millrace.llm.linking import link_buckets
from millrace.llm.ragged import Ragged
from millrace.llm.shared_keys import find_shared_keys
from millrace.llm.simhash import SimHash
from millrace.llm.tasks import map_texts
from millrace.llm.words import as_bytes, compute_digests, normalize_text
from millrace.operators.joins import broadcast_if_small, join_null_safe
from millrace.sources.storage import materialize

SIMILARITY = 0.85
SHORT_CHARS = 24

_CONTENT_PATTERN = r"[0-9A-Za-z\P{ASCII}]"

# Below this many lines, pairwise comparison is faster than batch alignment.
_MIN_ALIGNMENT_BATCH_SIZE = 4


def dedup_lines(
    docs: DataFrame, similarity: float = SIMILARITY, simhash: SimHash = SimHash()
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed`` for each row.

    Texts are split on line feeds. Two lines are linked if they are equal after normalization, or if they are candidates
    whose edit distance is at most ``1 - similarity`` times the longer normalized length. Digits are treated like
    letters, so rows of different numbers are kept. Each connected component keeps its first occurrence, ordered by id
    (nulls last), text hash and line number. Lines without a letter or digit are always kept.

    Candidates are selected by hashing, so near-duplicates can be missed. This is rare when a few words differ, and
    likely when typos affect more than one character in twenty. A ``simhash`` with more blocks improves recall.

    Lines and texts are never truncated; aligning two long lines that are close to the threshold takes quadratic time.
    A null text stays null and counts as one empty line. Rows with the same id and text count as one document and get
    identical results. Empty input gives an empty result, and other columns are ignored.
    """
    rewritten = _rewrite_texts(docs.select("doc_id", "text"), similarity, simhash)
    return rewritten.select("row.doc_id", "text", "n_lines", "n_removed")


def remove_repeated_lines(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    simhash: SimHash = SimHash(),
    min_words: int = 1,
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, preserving all other columns.

    A row that had lines removed is dropped if it is left with no content or fewer than ``min_words`` words.
    """
    has_enough_content = col("text").rlike(_CONTENT_PATTERN) & col("text").rlike(
        rf"\A(?:\s*+{WORD}+){{{min_words}}}"
    )
    retained_rows = _rewrite_texts(docs, similarity, simhash).where(
        (col("n_removed") == 0) | has_enough_content
    )
    return retained_rows.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Normalize each line to lowercase words without ASCII punctuation, separated by single spaces."""
    data = Ragged.of_bytes(
        pc.ascii_trim_whitespace(normalize_text(lines, fold_digits=False))
    )
    is_space = data.values == ord(" ")
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    return Ragged(
        np.delete(data.values, extra_spaces),
        data.offsets - extra_spaces.searchsorted(data.offsets),
    ).to_strings()


def bucket_keys(lines: pa.Array, simhash: SimHash) -> Ragged:
    """Return the candidate bucket keys for each normalized line. SimHash blocks match only at the same position."""
    lengths = pc.utf8_length(lines).to_numpy()
    blocks = simhash.of(lines.filter(lengths > 0)) + np.arange(
        simhash.n_blocks, dtype=np.uint64
    )
    short_idx = np.flatnonzero((lengths > 0) & (lengths <= SHORT_CHARS))
    sizes = simhash.n_blocks * (lengths > 0)
    variants = [
        {line[:i] + line[i + 1 :] for i in range(len(line) + 1)}
        for line in lines.take(short_idx).to_pylist()
    ]
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(variant.encode())
            for group in variants
            for variant in group
        ],
        np.uint64,
    )
    line_indices = np.repeat(short_idx, np.array(list(map(len, variants)), int))
    keys = np.insert(blocks.ravel(), np.cumsum(sizes)[line_indices], hashes)
    return Ragged.of_sizes(
        keys, sizes + np.bincount(line_indices, minlength=len(lines))
    )


def _rewrite_texts(docs: DataFrame, similarity: float, simhash: SimHash) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text``, ``n_lines`` and ``n_removed``."""
    rows = join_documents(
        select_texts_with_row(docs),
        _find_retained_lines(select_texts(docs), similarity, simhash),
        "left",
    )
    retained = coalesce("kept", array())

    def build_result(lines: Column) -> Column:
        text = when(
            col("row.text").isNotNull(),
            concat_ws("\n", transform(retained, lambda i: lines[i])),
        )
        n_lines = size(lines).cast("bigint")
        return struct(
            text.alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(retained)).alias("n_removed"),
        )

    # Read the text from the row struct so that a shuffle join transfers it only once.
    all_lines = split(coalesce("row.text", lit("")), "\n")
    return rows.select("row", inline(transform(array(all_lines), build_result)))


def _find_retained_lines(
    texts: DataFrame, similarity: float, simhash: SimHash
) -> DataFrame:
    """Materialize the sorted retained line numbers, as ``kept``, for each document key that has any."""
    with scratch_space(texts.sparkSession) as persist_result:
        schema = "doc_id bigint, text_hash bigint, line_no int, digest binary, n_bytes int, keys binary"
        lines = map_texts(texts, partial(_extract_line_features, simhash), schema)
        position = document_order("line_no")
        # Lines without content are keyed by position, so they are never deduplicated.
        distinct_lines = lines.groupBy(
            coalesce("digest", xxhash64(position).cast("string").cast("binary")).alias(
                "form"
            )
        ).agg(
            F.min(position).alias("first"),
            first("n_bytes").alias("n_bytes"),
            first("keys").alias("keys"),
        )
        distinct_lines = materialize(
            distinct_lines.withColumn("node", monotonically_increasing_id()).drop(
                "form"
            )
        )
        candidates = materialize(
            find_shared_keys(distinct_lines).join(distinct_lines.drop("keys"), "node")
        )

        fetch = partial(_fetch_lines, texts, simhash)
        comparer = partial(LineComparer, similarity, simhash)
        components = broadcast_if_small(link_buckets(candidates, fetch, comparer))
        singletons = distinct_lines.join(components, "node", "left_anti").select(
            "first"
        )
        representatives = (
            distinct_lines.join(components, "node")
            .groupBy("component")
            .agg(F.min("first"))
            .drop("component")
        )
        retained = singletons.union(representatives).select("first.*")
        return persist_result(
            retained.groupBy(*DOCUMENT_KEY).agg(
                sort_array(collect_set("line_no")).alias("kept")
            )
        )


def _extract_line_features(simhash: SimHash, chunk: pa.RecordBatch) -> dict:
    lines = pc.split_pattern(chunk["text"], "\n")
    doc_indices = pc.list_parent_indices(lines).to_numpy()
    normalized = normalize_lines(lines.values)
    return {
        **{key: chunk[key].take(doc_indices) for key in DOCUMENT_KEY},
        "line_no": np.arange(len(doc_indices)) - lines.offsets.to_numpy()[doc_indices],
        "digest": compute_digests(normalized),
        "n_bytes": pc.binary_length(normalized),
        "keys": bucket_keys(normalized, simhash).to_binary(),
    }


def _fetch_lines(texts: DataFrame, simhash: SimHash, wanted: DataFrame) -> DataFrame:
    """Return the SimHash and normalized text of each line in ``wanted``, read from its first occurrence."""

    def build_payloads(chunk: pa.RecordBatch) -> dict:
        normalized = normalize_lines(chunk["text"])
        return {
            "payload": [
                blocks.tobytes() + line
                for blocks, line in zip(simhash.of(normalized), as_bytes(normalized))
            ]
        }

    positions = broadcast_if_small(
        wanted.select("node", "first.doc_id", "first.text_hash", "first.line_no")
    )
    source_texts = join_null_safe(texts, positions, DOCUMENT_KEY, "left_semi")
    lines = source_texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "text")
    )
    matched_lines = join_null_safe(lines, positions, [*DOCUMENT_KEY, "line_no"])
    return map_texts(
        matched_lines.select("node", "text"),
        build_payloads,
        "node bigint, payload binary",
    )


class LineComparer:
    """Compares pairs of lines in a group, filtering by length and Hamming distance before checking edit distance."""

    def __init__(self, similarity: float, simhash: SimHash, payloads: Sequence[bytes]):
        signature_bytes = 8 * simhash.n_blocks
        self._max_distance = simhash.max_distance
        self._signatures = [
            int.from_bytes(payload[:signature_bytes]) for payload in payloads
        ]
        self._forms = [payload[signature_bytes:].decode() for payload in payloads]
        self._edit_share = 1 - similarity
        self._waiting, self._verdicts = [], {}

    def shortlist(self, item: int, others: np.ndarray) -> np.ndarray:
        item_length = len(self._forms[item])
        signature = self._signatures[item]
        candidates = []
        for other in others.tolist():
            other_length = len(self._forms[other])
            distance = (signature ^ self._signatures[other]).bit_count()
            is_candidate = (
                distance <= self._max_distance
                or max(other_length, item_length) <= SHORT_CHARS
            )
            if is_candidate and abs(other_length - item_length) <= self._limit(
                item, other
            ):
                candidates.append((distance, other))
        self._waiting, self._verdicts = [other for _, other in sorted(candidates)], {}
        return np.array(self._waiting, int)

    def confirm(self, item: int, other: int) -> bool:
        """Verify a candidate pair by edit distance.

        After one false positive more are likely, so the rest of a long shortlist is aligned in one batch and cached.
        """
        if (item, other) in self._verdicts:
            return self._verdicts[item, other]
        if within_distance(
            self._forms[item], self._forms[other], self._limit(item, other)
        ):
            return True
        if (
            len(remaining := [i for i in self._waiting if i != other])
            >= _MIN_ALIGNMENT_BATCH_SIZE
        ):
            distances = edit_distances(
                self._forms[item], [self._forms[i] for i in remaining]
            ).tolist()
            self._verdicts = {
                (item, i): distance <= self._limit(item, i)
                for i, distance in zip(remaining, distances)
            }
        return False

    def _limit(self, item: int, other: int) -> int:
        return int(
            self._edit_share * max(len(self._forms[item]), len(self._forms[other]))
            + 1e-9
        )
