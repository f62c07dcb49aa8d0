"""Cluster similar items that share a bucket, without enumerating all pairs in any bucket.

The first pass compares every item with one pivot and a bounded number of other items assigned to that pivot. For true
duplicates, this linear pass finds the entire cluster. The second pass exhaustively compares only the buckets that still
span multiple components, in block pairs of bounded size, skipping pairs within a bucket's largest component and pairs
covered by the first pass. Any two items in a bucket therefore end up either connected or compared, and a task emits
only edges that merge two components.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.llm.components import connected_components
from millrace.llm.tasks import map_groups
from millrace.operators.joins import broadcast_if_small, join_summary
from millrace.settings import Limit
from millrace.sources.storage import materialize, materialize_counted

# Payload bytes per block of items. A task compares at most two blocks.
BLOCK_BYTES = Limit("spark.millrace.blockBytes", 8 * 2**20)

# Lower bound on an item's estimated size, which also caps the number of items per block.
_MIN_ITEM_BYTES = 32 * 2**10

# Together these allow about 250,000 hot buckets and limit any other bucket to about 1e-5 of the rows.
_SAMPLE_ROWS = 2_000_000
_MIN_RECURRENCES = 8

# Columns that identify which items were compared in the first pass.
_HISTORY_COLUMNS = ("node", "pivot", "meeting")


class Comparer(Protocol):
    """Decides which items in a task match. Built from their payloads; methods refer to items by index."""

    def shortlist(self, item: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` worth verifying, most likely match first."""

    def confirm(self, item: int, candidate: int) -> bool:
        """Return whether the two items match."""


def link_buckets(
    items: DataFrame,
    fetch_payloads: Callable[[DataFrame], DataFrame],
    make_comparer: Callable[[Sequence[bytes]], Comparer],
) -> DataFrame:
    """Return a materialized DataFrame of ``node`` and ``component`` for every item that matches another.

    ``items`` is materialized and has a unique ``node``, a ``buckets`` array and ``n_bytes``, the approximate bytes needed
    to compare the item. ``fetch_payloads`` receives a materialized DataFrame of the items that share a bucket, and returns
    ``node`` and the binary ``payload`` used to compare them. It may return duplicate rows.
    """
    weight = greatest("n_bytes", lit(_MIN_ITEM_BYTES)).cast("bigint")
    candidates = (
        _find_candidates(items)
        .join(items.drop("buckets"), "node")
        .withColumn("weight", weight)
    )
    n_groups = ceil(
        col("star.size") * col("weight") / BLOCK_BYTES.of(items.sparkSession)
    )
    group_key = xxhash64("star.bucket", pmod(xxhash64("node"), n_groups))
    candidates, n_candidates = materialize_counted(
        candidates.withColumns({"pivot": col("star.pivot"), "meeting": group_key})
    )
    if not n_candidates:
        return candidates.select("node", col("node").alias("component"))
    payloads = materialize(fetch_payloads(candidates)).dropDuplicates(["node"])

    def find_edges(
        members: DataFrame, keys: Sequence[str], history: Sequence[str] = ()
    ) -> DataFrame:
        with_payloads = members.join(payloads, "node").select(
            *keys, "component", "payload", *history
        )
        return map_groups(
            with_payloads,
            keys,
            partial(_spanning_links, make_comparer),
            "a bigint, b bigint",
        )

    components = connected_components(
        find_edges(_build_pivot_groups(candidates), ["meeting"])
    )
    members = candidates.join(broadcast_if_small(components), "node", "left").select(
        explode("buckets").alias("bucket"),
        *_HISTORY_COLUMNS,
        "weight",
        coalesce("component", "node").alias("component"),
    )
    block_pairs = _build_block_pairs(members)
    if block_pairs.isEmpty():
        return components
    return connected_components(
        find_edges(block_pairs, ["bucket", "low", "high"], _HISTORY_COLUMNS).union(
            components
        )
    )


def _find_candidates(items: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket, its shared ``buckets``, and the one with the lowest pivot as ``star``.

    A bucket's pivot is one of its nodes. Hot buckets are detected by sampling, which also gives each a pivot and an
    estimated size, so that their members do not have to be shuffled to a single task.
    """
    fraction = min(
        1.0, _SAMPLE_ROWS / (items.agg(F.sum(F.size("buckets"))).first()[0] or 1)
    )

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select(explode("buckets").alias("bucket"), "node")

    sample_stats = explode_buckets(items.sample(fraction, seed=0)).groupBy("bucket")
    sample_stats = sample_stats.agg(F.min("node").alias("pivot"), count("*").alias("n"))
    bucket_info = struct("bucket", "pivot", (col("n") / fraction).alias("size")).alias(
        "crowded"
    )
    hot_buckets = broadcast(
        sample_stats.where(col("n") >= _MIN_RECURRENCES).select("bucket", bucket_info)
    )

    # A single integer key, rather than a (bucket, salt) pair, keeps rows narrow and lets Spark use radix sort.
    salted_key = when(col("crowded").isNull(), col("bucket")).otherwise(
        xxhash64("bucket", "node")
    )
    salted = (
        explode_buckets(items)
        .join(hot_buckets, "bucket", "left")
        .withColumn("bucket", salted_key)
    )
    bucket_window = Window.partitionBy("bucket")
    pivot = coalesce("crowded.pivot", F.min("node").over(bucket_window)).alias("pivot")
    size = coalesce("crowded.size", count("*").over(bucket_window)).alias("size")
    members = salted.select(
        "node", pivot, size, coalesce("crowded.bucket", "bucket").alias("bucket")
    )
    pivot_bucket = min_by(
        struct("bucket", "pivot", "size"), struct("pivot", -col("size"), "bucket")
    )
    return (
        members.where("size > 1")
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), pivot_bucket.alias("star"))
    )


def _build_pivot_groups(candidates: DataFrame) -> DataFrame:
    """Return each pivot's items in groups of about one block, keyed by ``meeting``, with the pivot in every group."""
    endpoints = candidates.where("node != pivot").select(
        "meeting", explode(array("node", "pivot")).alias("end")
    )
    return endpoints.distinct().select(
        "meeting", col("end").alias("node"), col("end").alias("component")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Return the members of each block pair (``low``, ``high``) that still needs comparing within a bucket.

    Blocks of items outside the bucket's largest component are numbered first.
    """
    block_bytes = BLOCK_BYTES.of(members.sparkSession)
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"),
        count("*").alias("n_rows"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component", "weight").alias("main"),
        ceil(F.max("weight") / block_bytes).alias("n_main"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("n_stray"),
        F.sum("n_rows").alias("n_rows"),
        bit_xor("roster").alias("roster"),
    )
    # Deduplicate buckets with identical members, since only one needs comparing.
    unresolved_buckets = (
        bucket_stats.where("n_stray > 0")
        .dropDuplicates(["roster", "n_rows"])
        .drop("roster")
    )

    in_main = col("component") == col("main")
    node_hash = xxhash64("node")
    n_main_blocks = col("n_main")
    n_minor_blocks = col("n_stray")
    block = when(in_main, n_minor_blocks + pmod(node_hash, n_main_blocks)).otherwise(
        pmod(node_hash, n_minor_blocks)
    )
    max_other_block = (
        when(in_main, n_minor_blocks).otherwise(n_minor_blocks + n_main_blocks) - 1
    )
    other_block = explode(sequence(lit(0), max_other_block)).alias("other")
    paired = join_summary(members, unresolved_buckets, ["bucket"]).select(
        "*", block.alias("own"), other_block
    )
    low = least("own", "other")
    high = greatest("own", "other")
    return paired.where("own != other").select(
        "bucket", low.alias("low"), high.alias("high"), "component", *_HISTORY_COLUMNS
    )


def _spanning_links(
    make_comparer: Callable[[Sequence[bytes]], Comparer],
    components: Sequence[int],
    payloads: Sequence[bytes],
    *history: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield each pair of components merged by a match, skipping item pairs that are already connected or compared."""
    labels = np.array(components)
    needs_comparison = labels[:, None] != labels
    if history:
        nodes, pivots, group_keys = map(np.array, history)
        is_pivot_pair = pivots[:, None] == nodes
        needs_comparison &= ~(
            is_pivot_pair | is_pivot_pair.T | (group_keys[:, None] == group_keys)
        )
        if not needs_comparison.any():
            return
    comparer = make_comparer(payloads)
    for item in range(1, len(labels)):
        candidates = (
            (labels[:item] != labels[item]) & needs_comparison[item, :item]
        ).nonzero()[0]
        pending = (
            comparer.shortlist(item, candidates) if len(candidates) else candidates
        )
        while len(pending):
            candidate, pending = pending[0], pending[1:]
            if comparer.confirm(item, candidate):
                item_label = int(labels[item])
                match_label = int(labels[candidate])
                yield item_label, match_label
                labels[labels == item_label] = match_label
                pending = pending[labels[pending] != match_label]
