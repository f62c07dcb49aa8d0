"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from millrace.operators.joins import join_summary
from millrace.settings import ROWS_PER_TASK
from millrace.sources.storage import materialize, materialize_counted


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges ``a``, ``b``.

    A component is labeled with one of its node ids. Each node merges into the neighbor with the lowest hash, which
    shrinks any graph, even a long chain, by a constant factor. This repeats until the edges fit the per-task row limit.
    """
    edges, n_edges = materialize_counted(edges.select("a", "b"))
    if n_edges <= ROWS_PER_TASK.of(edges.sparkSession):
        return materialize(
            edges.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
        )

    min_node = when(
        xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("leader")
    )
    min_leader = min_by("leader", xxhash64(lit(seed), "leader"))
    leaders = materialize(
        candidates.groupBy("node").agg(
            min_leader.alias("leader"), count("*").alias("n_rows")
        )
    )

    for _ in range(2):
        with_leader = join_summary(
            edges.withColumnRenamed("a", "node"), leaders, ["node"]
        )
        edges = with_leader.select(col("b").alias("a"), col("leader").alias("b"))
    contracted_edges = edges.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    leader_components = connected_components(
        contracted_edges.distinct(), seed + 1
    ).withColumnRenamed("node", "leader")

    summary = (
        leaders.groupBy("leader")
        .agg(count("*").alias("n_rows"))
        .join(leader_components, "leader", "left")
    )
    labeled_nodes = join_summary(leaders.drop("n_rows"), summary, ["leader"])
    return materialize(
        labeled_nodes.select("node", coalesce("component", "leader").alias("component"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_numpy().tolist(), batch["b"].to_numpy().tolist()):
            low, high = sorted((find_root(a), find_root(b)))
            parents[high] = low
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )
