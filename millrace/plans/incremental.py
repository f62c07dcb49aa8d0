"""Jobs that build persisted state incrementally by replaying the source tables as a series of deliveries.

Each stream stops after a delivery and resumes from its checkpoint for the next, as a scheduled job would.
To run on live data, use the classes in :mod:`millrace.streaming` with your own input.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from millrace.frames import distinct_values, repartition_if_needed
from millrace.operators.tabular.features import FeatureSet
from millrace.operators.tabular.target_encoding import single_column_keys
from millrace.plans.features import EVENT_TIME, RANKED_CATEGORIES
from millrace.sources import storage
from millrace.sources.batches import read_labels, read_rows
from millrace.sources.tables import SCHEMAS, read_table
from millrace.streaming import replay, totals
from millrace.streaming.history import FeatureHistory
from millrace.streaming.inbox import BatchInbox, Inbox


def attach_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = RANKED_CATEGORIES[0],
) -> DataFrame:
    """Write the featurised batches without labels, then merge in the labels one arrival date at a time.

    Labels are joined to their batch numbers once, so each daily merge reads and rewrites only the affected batches.
    """
    folder = storage.output_folder(spark, output_dir, "history")
    history = FeatureHistory(
        spark, folder, FeatureSet(counts=single_column_keys([column]))
    )
    history.add_batches(read_rows(spark, data_dir).select("row_id", "batch_no", column))

    non_null_labels = read_labels(spark, data_dir).where(col("label").isNotNull())
    labels = non_null_labels.select(
        "row_id", "label", to_date("arrived_at").alias("day")
    ).distinct()
    labels_with_batch = labels.join(
        history.rows.read().select("row_id", "batch_no"), "row_id"
    )
    with storage.scratch_folder(spark, "labels") as staging_dir:
        labels_with_batch = storage.write_table(labels_with_batch, staging_dir, ["day"])
        for day in distinct_values(labels_with_batch, "day"):
            history.merge_routed(labels_with_batch.where(col("day") == day))
    return history.rows.read().select("row_id", "batch_no", f"count_{column}", "label")


def stream_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = RANKED_CATEGORIES[:3],
    time: str = EVENT_TIME,
    n_deliveries: int = 2,
) -> DataFrame:
    """Generate features for each batch as it arrives, using the target encodings from the previous batch."""
    folder = storage.output_folder(spark, output_dir, "feature-stream")
    feature_set = FeatureSet(
        counts=single_column_keys(columns),
        recency=columns,
        targets=single_column_keys(columns),
        time_column=time,
    )
    history = FeatureHistory(spark, folder, feature_set)
    rows = repartition_if_needed(read_rows(spark, data_dir), "row_id").select(
        "row_id", "batch_no", time, *columns
    )
    inbox = BatchInbox(spark, f"{folder}/inbox", rows.schema)
    with storage.stage_scope(spark):
        for batches, labels in replay.batch_deliveries(
            rows, read_labels(spark, data_dir), n_deliveries
        ):
            inbox.deliver(batches, labels)
            inbox.drain(history.absorb, f"{folder}/checkpoint")
    return history.rows.read().drop("label", time, *columns)


def stream_history_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = RANKED_CATEGORIES[0],
    window_batches: int = 6,
    n_deliveries: int = 2,
) -> DataFrame:
    """Maintain a sliding window of the latest featurised batches and their labels as rows and labels stream in."""
    folder = storage.output_folder(spark, output_dir, "history-stream")
    history = FeatureHistory(
        spark, folder, FeatureSet(counts=single_column_keys([column]))
    )
    rows = read_rows(spark, data_dir).select("row_id", "batch_no", column)
    inbox = BatchInbox(spark, f"{folder}/inbox", rows.schema)
    with storage.stage_scope(spark):
        for batches, labels in replay.batch_deliveries(
            rows, read_labels(spark, data_dir), n_deliveries
        ):
            inbox.deliver(batches, labels)
            inbox.drain(
                partial(history.absorb, n_newest=window_batches), f"{folder}/checkpoint"
            )
    return history.read(window_batches).select(
        "row_id", "batch_no", f"count_{column}", "label"
    )


def stream_target_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = RANKED_CATEGORIES[:3],
    n_deliveries: int = 3,
) -> DataFrame:
    """Incrementally update each batch's target encodings from a stream with late and duplicate labels."""
    folder = storage.output_folder(spark, output_dir, "encoding-stream")
    rows = read_rows(spark, data_dir)
    n_rows = rows.count()
    inbox = Inbox(spark, f"{folder}/inbox", SCHEMAS["batch_labels"])
    with storage.stage_scope(spark):
        lookup = totals.build_label_lookup(rows, single_column_keys(columns), n_rows)
        for labels in replay.label_deliveries(
            read_labels(spark, data_dir), n_deliveries
        ):
            inbox.deliver(labels)
            encodings = totals.update_encodings(
                inbox.stream(), lookup, single_column_keys(columns), folder, n_rows
            )
    return encodings.read().drop("label_mean", "prior_mean")


def stream_eval_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Incrementally update each run's loss and accuracy from a stream of out-of-order predictions."""
    folder = storage.output_folder(spark, output_dir, "metric-stream")
    inbox = Inbox(spark, f"{folder}/inbox", SCHEMAS["eval_logits"])
    eval_logits = read_table(spark, data_dir, "eval_logits")
    n_predictions = eval_logits.count()
    for predictions in replay.unordered_deliveries(
        eval_logits, ["run_id", "epoch_no", "example_no"], n_deliveries
    ):
        inbox.deliver(predictions)
        metrics_table = totals.update_metrics(inbox.stream(), folder, n_predictions)
    return metrics_table.read()
