"""Helpers for folders, write-once tables and small JSON records on the cluster's shared file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from millrace.frames import literal_table

# Folders created in the innermost active staging scope.
_STAGING_SCOPE: ContextVar[list[str] | None] = ContextVar("stage_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark).rstrip('/')}/millrace-{app_id}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder from :func:`new_folder` and delete it on exit."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


@contextmanager
def stage_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track data written by :func:`materialize` and :func:`checkpoint` within the block and delete it on exit.

    Yields a function that materializes a DataFrame outside the scope, for results that must outlive it.
    """
    parent_scope = _STAGING_SCOPE.get()
    staging_folders = []
    token = _STAGING_SCOPE.set(staging_folders)
    try:
        yield lambda frame: write_table(frame, _new_staging_folder(parent_scope, spark))
    finally:
        _STAGING_SCOPE.reset(token)
        for folder in staging_folders:
            _delete_folder(spark, folder)


def _new_staging_folder(scope: list[str] | None, spark: SparkSession) -> str:
    folder = new_folder(spark, "stage")
    if scope is not None:
        scope.append(folder)
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def output_folder(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    """Return ``output_dir``, or a new folder if it is None. Raise ``FileExistsError`` if it is not empty."""
    if output_dir is None:
        return new_folder(spark, purpose)
    if list_names(spark, output_dir):
        raise FileExistsError(f"output folder {output_dir} is not empty")
    return output_dir


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    frame.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame under the shared root so that it is computed once and survives executor loss."""
    return write_table(
        frame, _new_staging_folder(_STAGING_SCOPE.get(), frame.sparkSession)
    )


def materialize_with_totals(
    frame: DataFrame, *exprs: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame and return it with the sum of each given integer expression."""
    materialized = materialize(frame)
    return materialized, [
        total or 0 for total in materialized.agg(*map(F.sum, exprs)).first()
    ]


def materialize_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized = materialize(frame)
    return materialized, materialized.count()


def materialize_bucketed(frame: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write a DataFrame bucketed and sorted by ``key``, so that repeated joins on that key avoid shuffling it."""
    spark = frame.sparkSession
    table_name = f"millrace_{uuid.uuid4().hex}"
    writer = (
        frame.repartition(n_buckets, key)
        .write.format("parquet")
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    writer.option("path", _new_staging_folder(_STAGING_SCOPE.get(), spark)).saveAsTable(
        table_name
    )
    # Bucketing requires a catalog table. The DataFrame retains the bucket spec, so the table can be dropped now.
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike :func:`materialize`, this preserves its partitions and their row order."""
    sc = frame.sparkSession.sparkContext
    root = shared_root(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    checkpointed = frame.checkpoint()
    if (scope := _STAGING_SCOPE.get()) is not None:
        scope.append(_checkpoint_folder(checkpointed))
    return checkpointed


class RollingCheckpoint:
    """Checkpoints successive states of an iterative job, retaining only the latest in shared storage."""

    def __init__(self):
        self._folder: str | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Save the next state with :func:`checkpoint` and delete the previous checkpoint."""
        checkpointed = checkpoint(frame)
        if self._folder is not None:
            _delete_folder(frame.sparkSession, self._folder)
        self._folder = _checkpoint_folder(checkpointed)
        return checkpointed


def _checkpoint_folder(checkpointed: DataFrame) -> str:
    return checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a completed file or folder to its final path so that readers never see a partial write."""
    fs, target = resolve_hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"cannot publish {temp_path} as {path}")


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON record atomically."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(record, indent=1).encode()))
    finally:
        stream.close()
    commit_path(spark, temp_path, path)


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON record at ``path``, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class AppendLog:
    """An append-only Parquet table with a declared schema. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by

    def append(self, rows: DataFrame | Sequence[tuple]) -> None:
        """Append a DataFrame containing the declared columns, or a small sequence of literal rows."""
        frame = (
            rows
            if isinstance(rows, DataFrame)
            else literal_table(self._spark, rows, self._schema).coalesce(1)
        )
        frame.select(*self._schema.names).write.mode("append").partitionBy(
            *self._partition_by
        ).parquet(self._path)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys are not already in the table, making the append idempotent."""
        self.append(rows.join(self.read(), list(keys), "left_anti"))

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not list_names(self._spark, self._path):
            return literal_table(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(*self._schema.names)
        )

    def latest(self, order_col: str) -> dict | None:
        """Return the row with the highest ``order_col`` value, or None if the table is empty."""
        row = self.read().orderBy(desc(order_col)).first()
        return row and row.asDict(recursive=True)
