"""Detect personal data (PII) by bootstrapping from known examples, following Agichtein and Gravano (2000).

Email addresses, IP addresses, card numbers and phone numbers can be validated by format and serve as seeds. The words
around them become context patterns. A pattern's confidence comes from the values it matches, and a value's from its best
pattern. Spark iteratively propagates scores over this bipartite graph, so that patterns reveal identifiers in unknown
formats, which in turn reveal new patterns.
"""

import re
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
)

from millrace.frames import collect_bounded
from millrace.llm.corpus import (
    DOCUMENT_KEY,
    join_documents,
    scratch_space,
    select_texts,
)
from millrace.llm.identifiers import (
    CANDIDATE_KIND,
    PII_KINDS,
    compile_values_pattern,
    find_candidate_spans,
    find_validated_spans,
    context_patterns,
)
from millrace.llm.tasks import map_texts
from millrace.operators.joins import join_summary
from millrace.sources.storage import materialize, materialize_counted

_MENTION_FIELDS = {
    "kind": "string",
    "start": "int",
    "end": "int",
    "value": "string",
    "patterns": "array<string>",
}

# Seeds in this format are already extracted as candidates, so a join can match any number of them.
_SINGLE_TOKEN_SEED_PATTERN = r"\A(?=.{6})(?=.*[0-9@])[+@]?\w++(?:[-./@:]\w++)*+\z"
MAX_SEARCHED_SEEDS = 10_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting new identifiers.

    A pattern's confidence is the sum of its distinct values' confidences divided by (their count + ``doubt``), so it needs
    several high-confidence values. Confidence decays with each hop from the seeds, ending the search before semantic drift.
    """

    min_confidence: float = 0.7
    doubt: float = 1.0
    max_rounds: int = 10


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are in code points, and spans are sorted by start, then in ``PII_KINDS`` order. Validated spans are always kept.
    Discovered spans have kind ``identifier``, never overlap another, and are tagged wherever their value occurs. ``seeds``
    may supply more known identifiers, in any format, in a ``value`` column. Patterns discover values of six or more
    characters: tokens with a digit or an @, digit groups, and names joined by a dot or an underscore. Plain words are only
    found if seeded. Seeds other than tokens with a digit or an @ are sent to every task and each slows the search, so
    supplying more than ``MAX_SEARCHED_SEEDS`` of them raises an error.

    Texts are searched in full, in linear time. A null text becomes an empty string. Null ids and duplicate rows get
    spans like any other row, and duplicates do not increase confidence. Empty input gives an empty result, and other
    columns are ignored.
    """
    texts = select_texts(docs)
    seed_pattern = compile_values_pattern(_collect_search_seeds(seeds))
    with scratch_space(docs.sparkSession) as persist_result:
        schema = ", ".join(
            ["doc_id bigint, text_hash bigint", *map(" ".join, _MENTION_FIELDS.items())]
        )
        mentions = materialize(
            map_texts(texts, partial(_extract_mentions, seed_pattern), schema)
        )
        is_candidate = col("kind") == CANDIDATE_KIND
        accepted = (
            score_values(mentions, seeds, settings)
            .where("confidence > 0")
            .select("value", "n_rows")
        )
        discovered = join_summary(
            mentions.where(is_candidate), accepted, ["value"]
        ).drop("n_rows")
        pii_mentions = mentions.where(~is_candidate).unionByName(discovered)

        triple = array(
            "start", array_position(_all_kinds(), col("kind")).cast("int"), "end"
        )
        flat_spans = persist_result(
            pii_mentions.groupBy(*DOCUMENT_KEY).agg(
                flatten(sort_array(collect_set(triple))).alias("flat")
            )
        )
    return join_documents(texts, flat_spans, "left").select(
        "doc_id", "text", _unflatten_spans(col("flat")).alias("spans")
    )


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, replacing each span from :func:`find_personal_data` with its kind, e.g. ``<email>``."""

    def mask_spans(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    def redact_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "text": list(
                map(mask_spans, chunk["text"].to_pylist(), chunk["spans"].to_pylist())
            )
        }

    return map_texts(
        annotated_docs.select("doc_id", "text", "spans"),
        redact_chunk,
        "doc_id bigint, text string",
    )


def score_values(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return each mentioned ``value`` with its ``n_rows`` and ``confidence`` (1 for a seed, 0 if not accepted).

    Iteration stops when a round accepts no new values.
    """
    is_seed = F.max((col("kind") != CANDIDATE_KIND).cast("double")).alias("confidence")
    values = mentions.groupBy("value").agg(count("*").alias("n_rows"), is_seed)
    if seeds is not None:
        values = _update_confidence(
            values, seeds.select("value").distinct().withColumn("support", lit(1.0))
        )
    values = materialize(values)
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )

    n_accepted = values.where("confidence > 0").count()
    for _ in range(settings.max_rounds):
        support = F.round(F.sum("confidence") / (count("*") + settings.doubt), 9).alias(
            "support"
        )
        patterns = (
            join_summary(edges, values, ["value"])
            .groupBy("pattern")
            .agg(count("*").alias("n_rows"), support)
        )
        reliable_patterns, n_reliable = materialize_counted(
            patterns.where(col("support") >= settings.min_confidence)
        )
        if not n_reliable:
            break
        value_support = (
            join_summary(edges, reliable_patterns, ["pattern"])
            .groupBy("value")
            .agg(F.max("support").alias("support"))
        )
        values = materialize(_update_confidence(values, value_support))
        n_before = n_accepted
        n_accepted = values.where("confidence > 0").count()
        if n_accepted == n_before:
            break
    return values


def _collect_search_seeds(seeds: DataFrame | None) -> list[str]:
    if seeds is None:
        return []
    search_seeds = (
        seeds.select("value")
        .where(~col("value").rlike(_SINGLE_TOKEN_SEED_PATTERN))
        .distinct()
    )
    return sorted(
        str(row["value"])
        for row in collect_bounded(
            search_seeds, "seeds of other forms", MAX_SEARCHED_SEEDS
        )
    )


def _update_confidence(values: DataFrame, value_support: DataFrame) -> DataFrame:
    confidence = greatest("confidence", "support").alias("confidence")
    return values.join(value_support, "value", "left").select(
        "value", "n_rows", confidence
    )


def _all_kinds() -> Column:
    return lit([*PII_KINDS, CANDIDATE_KIND])


def _unflatten_spans(flat_spans: Column) -> Column:
    """Build span structs from (start, kind index, end) triples, which are stored flat so that their size is known."""
    placeholders = array_repeat(
        lit(0), (coalesce(array_size(flat_spans), lit(0)) / 3).cast("int")
    )

    def build_span(_: Column, i: Column) -> Column:
        kind = element_at(_all_kinds(), flat_spans[3 * i + 1])
        return struct(
            kind.alias("kind"),
            flat_spans[3 * i].alias("start"),
            flat_spans[3 * i + 2].alias("end"),
        )

    return transform(placeholders, build_span)


def _extract_mentions(known: re.Pattern | None, chunk: pa.RecordBatch) -> dict:
    row_indices, mentions = [], []
    for row_index, text in enumerate(chunk["text"].to_pylist()):
        validated_spans = find_validated_spans(text)
        for span in [
            *validated_spans,
            *find_candidate_spans(text, validated_spans, known),
        ]:
            row_indices.append(row_index)
            mentions.append(
                (*span, text[span.start : span.end], context_patterns(text, span))
            )
    key_columns = {
        key: chunk[key].take(pa.array(row_indices, pa.int64())) for key in DOCUMENT_KEY
    }
    return key_columns | {
        name: [mention[i] for mention in mentions]
        for i, name in enumerate(_MENTION_FIELDS)
    }
