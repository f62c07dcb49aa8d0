"""Find keys shared by multiple items, where each item has many keys and nearly all keys are unique.

Spark's per-row overhead far exceeds an eight-byte key, so tasks pack their keys into one binary value per hash range
before shuffling by range. The number of ranges scales with the key count, so the size of each range stays bounded.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, octet_length

from millrace.llm.ragged import Ragged
from millrace.settings import ROWS_PER_TASK

_KEY_BYTES = 8


def find_shared_keys(items_df: DataFrame) -> DataFrame:
    """Return each ``node`` with a key that occurs more than once, listing all such keys it has in ``buckets``.

    ``items_df`` must be materialised, with a unique, non-negative ``node`` and 64-bit hashes packed into the binary
    column ``keys``. The result is exact. Items without keys are excluded, and empty input returns an empty result.
    """
    n_bytes = items_df.agg(F.sum(octet_length("keys"))).first()[0] or 0
    n_ranges = n_bytes // (_KEY_BYTES * ROWS_PER_TASK.of(items_df.sparkSession)) + 1
    keys_df = items_df.where(octet_length("keys") > 0).select("node", "keys")
    packed_df = keys_df.mapInArrow(
        partial(_partition_keys, n_ranges), "part bigint, keys binary, nodes binary"
    )
    duplicates_df = packed_df.groupBy("part").applyInArrow(
        _find_duplicate_keys, "node bigint, bucket bigint"
    )
    return (
        duplicates_df.repartition("node")
        .groupBy("node")
        .agg(collect_set("bucket").alias("buckets"))
    )


def _partition_keys(
    n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition keys by hash range, deduplicating within each batch to avoid skew from hot keys.

    Keys duplicated within a batch are also emitted, with all their nodes, to a partition dedicated to that batch.
    """
    for batch in filter(len, batches):
        data = Ragged.of_bytes(batch["keys"])
        node_ids = batch["node"].to_numpy()
        keys, nodes, is_first, is_duplicate = _sort_and_flag_duplicates(
            data.values.view(np.uint64), np.repeat(node_ids, data.sizes // _KEY_BYTES)
        )
        unique_keys = keys[is_first]
        yield _build_partition_batch(
            (unique_keys / 2.0**64 * n_ranges).astype(np.int64),
            unique_keys,
            nodes[is_first],
        )
        if is_duplicate.any():
            yield _build_partition_batch(
                np.full(is_duplicate.sum(), -1 - node_ids[0]),
                keys[is_duplicate],
                nodes[is_duplicate],
            )


def _build_partition_batch(
    partition_ids: np.ndarray, keys: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    offsets = np.flatnonzero(np.r_[True, partition_ids[1:] != partition_ids[:-1], True])
    packed = {
        "keys": Ragged(keys, offsets).to_binary(),
        "nodes": Ragged(nodes, offsets).to_binary(),
    }
    return pa.record_batch({"part": partition_ids[offsets[:-1]], **packed})


def _find_duplicate_keys(parcels: pa.Table) -> pa.Table:
    keys, nodes = (
        Ragged.of_bytes(parcels[name].combine_chunks()).values.view(np.int64)
        for name in ("keys", "nodes")
    )
    keys, nodes, _, is_duplicate = _sort_and_flag_duplicates(keys, nodes)
    return pa.table({"node": nodes[is_duplicate], "bucket": keys[is_duplicate]})


def _sort_and_flag_duplicates(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the keys and nodes sorted by key, a first-occurrence mask, and a mask of all non-unique keys."""
    order = keys.argsort()
    keys = keys[order]
    is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
    return keys, nodes[order], is_boundary[:-1], ~(is_boundary[:-1] & is_boundary[1:])
