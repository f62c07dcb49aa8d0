"""Compress embeddings to one byte per subvector with product quantization (Jégou, Douze and Schmid, 2011).

All arithmetic uses integers, so codebooks and codes do not depend on partitioning. Each training iteration is one
scan: tasks compute partial sums per centroid, and Spark aggregates them. Vectors are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    forall,
    lit,
    size,
    struct,
)

from millrace.frames import collect_bounded
from millrace.functions.arrays import to_lists, to_matrix
from millrace.llm.grid_cells import CellSearch
from millrace.llm.ragged import Ragged
from millrace.sources import storage

# Number of vector components per nearest-centroid search batch.
_SLICE_COMPONENTS = 2**18


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) indexed by subvector, centroid and component, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        """The dimension of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]


def fit_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train a codebook for each of the ``n_parts`` equal-length subvectors of ``embedding``, using all valid rows.

    Each component ``x`` is quantized to ``floor(scale * x)``. Centroids are initialized from the vectors with the
    lowest ``vec_id``, with null ids last and ties broken by vector. Each iteration sets every centroid to the floored
    mean of its assigned subvectors; a centroid with none is unchanged. Duplicate rows are counted separately.

    A vector is valid if it has no null or non-finite component and has the most common length among those divisible
    by ``n_parts`` (the shortest on ties). Components are clipped so that squared distances cannot overflow 64 bits.
    With fewer valid rows than ``n_entries`` there is one centroid per valid row, and none for empty input.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError("there must be at least one part, and from 1 to 256 entries")
    dim = size("embedding")
    dim_counts = (
        vectors.where(_is_finite() & (dim > 0) & (dim % n_parts == 0))
        .groupBy(dim.alias("n"))
        .count()
    )
    most_common = dim_counts.orderBy(desc("count"), "n").first()
    if most_common is None:
        return Codebooks(np.empty((n_parts, 0, 0), np.int64), scale)

    valid_df = _filter_valid_vectors(vectors, most_common["n"])
    seed_df = (
        valid_df.select("vec_id", "embedding")
        .orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
    )
    codebooks = Codebooks(
        _to_integer_subvectors(
            np.array([row.embedding for row in seed_df.collect()]), n_parts, scale
        ),
        scale,
    )
    for _ in range(n_rounds):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep_cols: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Encode each valid row, returning ``keep_cols``, a ``code`` of one byte per subvector, and its ``error``.

    Each byte is the index of the nearest centroid (the lowest on ties), and ``error`` is the sum of squared integer
    distances. Rows are dropped if the vector is null, has a null or non-finite component, or does not match the
    codebook dimension. Null ids and duplicate rows are preserved, empty input produces an empty result, and other
    columns are ignored.
    """
    df = _filter_valid_vectors(vectors, codebooks.dimension).select(
        struct(*keep_cols).alias("row"), "embedding"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, centroid_ids, errors in _assign_centroids(batches, codebooks):
            codes = Ragged.of_sizes(
                centroid_ids.T.astype(np.uint8).ravel(),
                np.full(len(batch), len(centroid_ids)),
            )
            yield pa.record_batch(
                {"row": batch["row"], "code": codes.to_binary(), "error": errors}
            )

    schema = df.select(
        "row", lit(b"").alias("code"), lit(0).cast("bigint").alias("error")
    ).schema
    return df.mapInArrow(encode_partition, schema.toNullable()).select(
        "row.*", "code", "error"
    )


def decode_vectors(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct vectors from codes, using the midpoint of each quantization step. Null codes decode to null."""
    midpoints = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)

    @arrow_udf("array<float>")
    def decode(codes: pa.Array) -> pa.Array:
        indices = Ragged.of_bytes(codes.drop_null()).values.reshape(-1, len(midpoints))
        vectors = to_lists(
            midpoints[np.arange(len(midpoints)), indices].reshape(
                len(indices), codebooks.dimension
            )
        )
        is_null = np.asarray(codes.is_null())
        return vectors.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    return decode(code)


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks as a JSON file."""
    entries = codebooks.entries
    storage.write_json_record(
        spark,
        path,
        {"scale": codebooks.scale, "shape": entries.shape, "entries": entries.tolist()},
    )


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by :func:`save_codebooks`."""
    record = storage.read_json_record(spark, path)
    if record is None:
        raise FileNotFoundError(f"no codebooks were saved to {path}")
    return Codebooks(
        np.array(record["entries"], np.int64).reshape(record["shape"]), record["scale"]
    )


def _is_finite() -> Column:
    """Check that all components are finite. NaN fails as Spark orders it above infinity; nulls propagate."""
    return forall("embedding", lambda component: F.abs(component) < math.inf)


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.where(
        lit(dimension > 0) & (size("embedding") == dimension) & _is_finite()
    )


def _to_integer_subvectors(vectors: np.ndarray, n_parts: int, scale: int) -> np.ndarray:
    """Quantize vectors to an integer array indexed by subvector, row and component."""
    limit = math.isqrt(2**63 // vectors.shape[1]) // 4
    quantized = np.floor(
        vectors.astype(np.float64).clip(-limit / scale, limit / scale) * scale
    ).astype(np.int64)
    return quantized.reshape(len(vectors), n_parts, -1).swapaxes(0, 1)


def _assign_centroids(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[tuple]:
    """Yield slices of the input batches, each with its subvectors, nearest centroid ids and per-row errors."""
    searchers = list(map(CellSearch, codebooks.entries))
    n_rows = max(1, _SLICE_COMPONENTS // codebooks.dimension)
    for chunk in (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    ):
        subvectors = _to_integer_subvectors(
            to_matrix(chunk["embedding"]), len(searchers), codebooks.scale
        )
        centroid_ids, distances = zip(
            *(
                searcher.nearest(points)
                for searcher, points in zip(searchers, subvectors)
            )
        )
        yield chunk, subvectors, np.stack(centroid_ids), sum(distances)


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one iteration of Lloyd's algorithm. Each task emits one row per component of the centroids it assigned."""
    centroids = codebooks.entries

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, *centroids.shape), np.int64)
        for _, subvectors, centroid_ids, _ in _assign_centroids(batches, codebooks):
            indices = np.arange(len(centroids))[:, None], centroid_ids
            np.add.at(sums, indices, subvectors)
            np.add.at(counts, indices, 1)
        used_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "place": used_indices,
                "total": sums.flat[used_indices],
                "n": counts.flat[used_indices],
            }
        )

    totals = vectors.mapInArrow(
        compute_partial_sums, "place bigint, total bigint, n bigint"
    ).groupBy("place")
    totals = totals.agg(F.sum(col("total").cast("decimal(28, 0)")), F.sum("n"))
    new_centroids = centroids.copy()
    for flat_index, total, count in collect_bounded(
        totals, "components of entries", centroids.size
    ):
        new_centroids.flat[flat_index] = int(total) // count
    return replace(codebooks, entries=new_centroids)
