"""DataFrame helpers: bounded collects, literal tables and concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Row limit for collecting metadata-sized results: one row per batch, column, class, task or epoch.
MAX_COLLECTED_ROWS = 250_000
MAX_CONCURRENT_JOBS = 8
_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20

# Indices of the unfinished jobs in each enclosing run_concurrently call.
_ACTIVE_JOBS: ContextVar[tuple[set[int], ...]] = ContextVar(
    "unfinished_jobs", default=()
)


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver, raising rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a low-cardinality column, such as a batch or epoch number."""
    return sorted(
        row[0]
        for row in collect_bounded(df.select(column).distinct(), f"values of {column}")
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and runs no Python task for it."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def literal_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is not found."""
    branches = [
        when(key == lit(map_key), lit(value)) for map_key, value in mapping.items()
    ]
    return coalesce(*branches, lit(None))


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits. Large scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if n_bytes >= cores * _MAX_SPLIT_BYTES:
        return df
    # Spark creates enough splits for a medium-sized file, but splits without a row group are empty.
    if (
        n_bytes >= cores * _MIN_SPLIT_BYTES
        and 2 * df.select(spark_partition_id()).distinct().count() > cores
    ):
        return df
    return df.repartition(cores, *keys)


def get_python_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a Python-heavy stage, whose cost Spark would underestimate from data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_available_cores(spark: SparkSession) -> int:
    """Return the calling job's share of the cores, which grows as other :func:`run_concurrently` jobs finish."""
    n_jobs = math.prod(
        min(len(unfinished), MAX_CONCURRENT_JOBS) for unfinished in _ACTIVE_JOBS.get()
    )
    return math.ceil(spark.sparkContext.defaultParallelism / n_jobs)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so short stages can use cores that other jobs leave idle."""
    items = list(items)
    unfinished = set(range(len(items)))

    def run(index: int) -> Result:
        _ACTIVE_JOBS.set((*_ACTIVE_JOBS.get(), unfinished))
        try:
            return job(items[index])
        finally:
            unfinished.remove(index)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the target per item, because threads must not share one copy of Spark's local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(run), i)
            for i in range(len(items))
        ]
        return [future.result() for future in futures]
