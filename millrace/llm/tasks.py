"""Helpers for running NumPy code over size-bounded text chunks and groups of rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.joins import join_summary

# Small chunks keep their arrays in the CPU cache; large chunks share one vocabulary across more texts.
SMALL_CHUNK_BYTES = 2**20
LARGE_CHUNK_BYTES = 8 * 2**20

_ROWS_PER_BATCH = 10_000


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    chunk_bytes: int = SMALL_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows.

    ``func`` returns columns by name. Any ``schema`` columns it omits are passed through from the input chunk.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, chunk_bytes):
            columns = dict(zip(chunk.schema.names, chunk.columns)) | dict(func(chunk))
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(process_batches, schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries, so each chunk's text exceeds ``chunk_bytes`` by at most one row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        split_points = np.linspace(
            0, end_offsets[-1], end_offsets[-1] // chunk_bytes + 2
        )[1:-1]
        for start, end in pairwise(
            sorted(
                {0, *np.searchsorted(end_offsets, split_points).tolist(), len(batch)}
            )
        ):
            yield batch.slice(start, end - start)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def salt_groups(
    df: DataFrame, key: str, salt: str, limit: int, weight: Column | None = None
) -> DataFrame:
    """Add a ``part`` column that splits each group by ``salt`` into buckets with a mean weight of at most ``limit``."""
    total_weight = count("*") if weight is None else F.sum(weight)
    sizes_df = df.groupBy(key).agg(
        count("*").alias("n_rows"), ceil(total_weight / limit).alias("n_parts")
    )
    salt_bucket = pmod(xxhash64(salt), col("n_parts"))
    return join_summary(df, sizes_df, [key]).select(
        *df.columns, salt_bucket.alias("part")
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` on each group, passing one tuple per non-key column, and return the yielded rows as a DataFrame.

    Unlike ``applyInArrow``, this transfers many small groups in one batch. The caller must bound the group sizes.
    """
    output_schema = arrow_schema(schema)
    n_keys = len(keys)

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 1024)
            for batch in batches
            for start in range(0, len(batch), 1024)
        )
        results = []
        for _, group in groupby(
            (row for chunk in chunks for row in iter_rows(chunk)),
            lambda row: row[:n_keys],
        ):
            results.extend(func(*list(zip(*group))[n_keys:]))
            if len(results) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*results)), output_schema)
                results = []
        if results:
            yield pa.record_batch(list(zip(*results)), output_schema)

    sorted_df = (
        df.select(*keys, *df.drop(*keys).columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return sorted_df.mapInArrow(process_batches, schema)
