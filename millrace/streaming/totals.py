"""Running aggregates over streams with duplicate and arbitrarily late records.

Unbounded lateness rules out a watermark, so all seen ids are kept in Spark's RocksDB state store, on disk and
backed by the checkpoint. Aggregations run in update mode and emit updated totals rather than deltas. Writes are
keyed by micro-batch id, so replaying a micro-batch is idempotent.

``n_expected`` is the estimated record count over the stream's lifetime. The first run uses it to set the number
of state partitions, falling back to the session's shuffle partition count if it is omitted.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.frames import get_python_parallelism
from millrace.operators import metrics
from millrace.operators.tabular.target_encoding import (
    Key,
    TargetEncodings,
    label_counts,
)
from millrace.session import session_settings
from millrace.settings import ROWS_PER_TASK
from millrace.sources.partitioned_table import PartitionedTable
from millrace.sources.storage import materialize, materialize_bucketed, scratch_folder
from millrace.streaming.inbox import start_draining

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, first dropping exact duplicates per Arrow batch to reduce shuffle volume."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def build_label_lookup(
    rows_df: DataFrame, keys: Sequence[Key], n_expected: int | None = None
) -> DataFrame:
    """Materialize the columns that :func:`update_encodings` needs, bucketed to match the state partitioning.

    Micro-batches can then join their labels to the lookup table without shuffling either side.
    """
    lookup_df = rows_df.select(
        "row_id", "batch_no", *dict.fromkeys(column for key in keys for column in key)
    )
    return materialize_bucketed(
        lookup_df, "row_id", _state_partitions(rows_df.sparkSession, n_expected)
    )


def update_encodings(
    labels_df: DataFrame,
    rows_df: DataFrame,
    keys: Sequence[Key],
    state_dir: str,
    n_expected: int | None = None,
) -> PartitionedTable:
    """Update the target encodings in ``state_dir`` from a stream of labels for the static ``rows_df``."""
    table = PartitionedTable(rows_df.sparkSession, f"{state_dir}/encodings")
    deduped_df = deduplicate_stream(
        labels_df.where(col("label").isNotNull()).select("row_id", "label"), ["row_id"]
    )

    def write_encodings(updates_df: DataFrame, write_id: str) -> None:
        # A new label changes its batch's prior, so every encoding in that batch must be recomputed.
        counts_df = materialize(
            table.merged_with(updates_df, ["batch_no", "feature", "raw_value"])
        )
        table.replace(TargetEncodings.from_counts(counts_df).table, write_id)

    _run_totals_query(
        label_counts(deduped_df.join(rows_df, "row_id"), keys),
        write_encodings,
        state_dir,
        n_expected,
    )
    return table


def update_metrics(
    predictions_df: DataFrame, state_dir: str, n_expected: int | None = None
) -> PartitionedTable:
    """Update the loss and accuracy per run, epoch and split in ``state_dir`` from a stream of predictions."""
    table = PartitionedTable(
        predictions_df.sparkSession, f"{state_dir}/metrics", "epoch_no"
    )
    keys = ["run_id", "epoch_no", "split_name"]
    scored_df = deduplicate_stream(
        metrics.compute_outcomes(predictions_df).drop("task", "score"),
        [*keys, "example_no"],
    )
    totals_df = metrics.loss_and_accuracy(scored_df, keys)
    _run_totals_query(
        totals_df,
        lambda df, write_id: table.upsert(df, keys, write_id),
        state_dir,
        n_expected,
    )
    return table


def _state_partitions(spark: SparkSession, n_expected: int | None) -> int:
    """Return the state partition count. Small streams get fewer, since each commits files on every micro-batch."""
    if n_expected is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(get_python_parallelism(spark), 2 + n_expected // ROWS_PER_TASK.of(spark))


def _run_totals_query(
    totals_df: DataFrame,
    write_updates: Callable[[DataFrame, str], None],
    state_dir: str,
    n_expected: int | None,
) -> None:
    spark = totals_df.sparkSession

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        # A stateful micro-batch can be evaluated only once, so stage it as Parquet to allow repeated reads.
        with scratch_folder(spark, "changes") as staging_dir:
            batch_df.write.parquet(staging_dir)
            write_updates(
                spark.read.schema(batch_df.schema).parquet(staging_dir), write_id
            )

    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_DEFAULTS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(_state_partitions(spark, n_expected))
    with session_settings(spark, settings):
        query = start_draining(
            totals_df, process_batch, f"{state_dir}/checkpoint", "update"
        )
    query.awaitTermination()
