"""Group near-duplicate documents by the similarity of their hashed feature sets, with pluggable candidate generation."""

from collections.abc import Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)

from millrace.llm.corpus import (
    DOCUMENT_KEY,
    document_order,
    join_documents,
    scratch_space,
    select_texts,
    select_texts_with_row,
)
from millrace.llm.linking import Comparer, link_buckets
from millrace.llm.ragged import Ragged
from millrace.llm.tasks import map_texts
from millrace.llm.words import compute_digests
from millrace.operators.joins import broadcast_if_small, join_summary
from millrace.sources.storage import materialize


class SetSimilarityMethod(Protocol):
    """Strategy for converting texts to feature sets and finding similar sets."""

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted feature hashes of each text."""

    def buckets(self, sets: Ragged) -> Ragged:
        """Return the bucket keys of each set. Similar sets share at least one key."""

    def payloads(self, sets: Ragged) -> Sequence[bytes] | pa.Array:
        """Return the payload that :meth:`comparer` needs for each set."""

    def comparer(self, payloads: Sequence[bytes]) -> Comparer:
        """Build a comparer for a group of candidates."""


def group_documents(docs: DataFrame, method: SetSimilarityMethod) -> DataFrame:
    """Return each row's document key, ``set_size``, ``component_id`` (the lowest id in its group) and ``is_first``.

    ``is_first`` flags the group's first document key. Documents with identical sets are collapsed into one item before the
    search, so any number of exact duplicates costs a single aggregation. Empty sets never match.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> dict:
        sets = method.sets(chunk["text"])
        return {
            "set_size": sets.sizes,
            "digest": compute_digests(sets.to_binary()),
            "buckets": method.buckets(sets).to_lists(),
        }

    def compute_payloads(chunk: pa.RecordBatch) -> dict:
        return {"payload": method.payloads(method.sets(chunk["text"]))}

    def fetch_payloads(candidates: DataFrame) -> DataFrame:
        candidate_texts = join_documents(
            select_texts(docs),
            candidates.select("node", "first.doc_id", "first.text_hash"),
        )
        return map_texts(
            candidate_texts.select("node", "text"),
            compute_payloads,
            "node bigint, payload binary",
        )

    with scratch_space(docs.sparkSession) as persist_result:
        schema = "doc_id bigint, text_hash bigint, set_size bigint, digest binary, buckets array<bigint>"
        signatures = materialize(
            map_texts(select_texts(docs), compute_signatures, schema)
        )
        non_empty = signatures.where("set_size > 0")
        unique_sets = non_empty.groupBy(
            "digest", (8 * col("set_size")).alias("n_bytes")
        ).agg(
            F.min(document_order()).alias("first"),
            count("*").alias("n_rows"),
            first("buckets").alias("buckets"),
        )
        unique_sets = materialize(
            unique_sets.withColumn("node", monotonically_increasing_id())
        )
        components = link_buckets(unique_sets, fetch_payloads, method.comparer)

        representatives = with_component_representative(
            unique_sets.drop("buckets", "n_bytes"), components
        )
        representatives = representatives.select(
            "digest",
            "n_rows",
            *[col("first")[key].alias(f"first_{key}") for key in DOCUMENT_KEY],
        )
        is_first = col("doc_id").eqNullSafe(col("first_doc_id")) & (
            col("text_hash") == col("first_text_hash")
        )
        grouped = join_summary(non_empty, representatives, ["digest"]).select(
            *DOCUMENT_KEY, "set_size", "first_doc_id", is_first
        )
        singletons = signatures.where("set_size = 0").select(
            *DOCUMENT_KEY, "set_size", "doc_id", lit(True)
        )
        return persist_result(
            grouped.union(singletons).toDF(
                *DOCUMENT_KEY, "set_size", "component_id", "is_first"
            )
        )


def with_component_representative(items: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each item's ``first`` with the minimum ``first`` in its component."""
    components = broadcast_if_small(components)
    linked = items.join(components, "node")
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("first"), count("*").alias("n_rows")
    )
    other_columns = struct(*items.drop("first").columns).alias("rest")
    updated = join_summary(
        linked.select("component", other_columns), representatives, ["component"]
    ).select("rest.*", "first")
    return items.join(components, "node", "left_anti").unionByName(updated)


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per group from :func:`group_documents`."""
    first_keys = materialize(
        groups.where("is_first").groupBy(*DOCUMENT_KEY).agg(count("*").alias("n_rows"))
    )
    deduped = join_documents(
        select_texts_with_row(docs), first_keys.where("n_rows = 1"), "left_semi"
    )
    duplicate_keys = first_keys.where("n_rows > 1")
    if not duplicate_keys.isEmpty():
        deduped = deduped.union(
            join_documents(
                select_texts_with_row(docs), duplicate_keys, "left_semi"
            ).dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduped.select("row.*")
