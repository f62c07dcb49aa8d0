"""Feature engineering jobs for tabular batches. No feature uses labels from its own or a later batch."""

from collections.abc import Sequence
from itertools import combinations, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from millrace.frames import literal_table, repartition_if_needed
from millrace.functions import values
from millrace.operators import metrics
from millrace.operators.tabular import crosses, profiling
from millrace.operators.tabular.assembly import merge_blocks, training_windows
from millrace.operators.tabular.features import (
    FeatureFamilies,
    FeatureSet,
    target_encode_label_counts,
    generate_features,
)
from millrace.operators.tabular.fitted_state import EncoderState
from millrace.operators.tabular.sampling import class_counts_by_batch
from millrace.operators.tabular.sizing import MAX_TARGET_PAIRS, fixed_features
from millrace.operators.tabular.target_encoding import (
    Key,
    Smoothing,
    TargetEncodings,
    with_jitter,
    single_column_keys,
    source_batch,
)
from millrace.sources import storage
from millrace.sources.batches import (
    CATEGORY_ROLES,
    batch_sizes,
    feature_columns,
    read_labels,
    read_rows,
    deduplicate_labels,
    with_labels,
)

# Defaults for jobs run without a column ranking. The learner computes its own ranking and event time column.
RANKED_CATEGORIES = ("cat_0", "cat_1", "cat_2", "cat_3", "mv_0", "cat_4")
RANKED_NUMBERS = ("num_0", "num_1", "num_2", "num_3", "num_4")
EVENT_TIME = "time_1"


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical column as the relative frequency of its value within the batch."""
    rows = _read_repartitioned_rows(spark, data_dir)
    return generate_features(rows, FeatureSet(counts=_category_keys(rows)))


def pair_frequency_encode(
    spark: SparkSession, data_dir: str, ranked: Sequence[str] = RANKED_CATEGORIES[:5]
) -> DataFrame:
    """Encode each pair of ranked columns as the relative frequency of its value pair within the batch."""
    return generate_features(
        _read_repartitioned_rows(spark, data_dir),
        FeatureSet(counts=tuple(combinations(ranked, 2))),
    )


def minute_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC minute of day from each time column."""
    rows = read_rows(spark, data_dir)
    time_columns = feature_columns(rows.columns, ["time"])
    return rows.select(
        "row_id",
        *[values.minute_of_day(col(c)).alias(f"minute_{c}") for c in time_columns],
    )


def time_frequency_encode(
    spark: SparkSession,
    data_dir: str,
    ranked: Sequence[str] = RANKED_CATEGORIES[:4],
    time: str = EVENT_TIME,
) -> DataFrame:
    """Encode categorical columns as the relative frequency of each (value, minute of day) pair within the batch."""
    rows = _read_repartitioned_rows(spark, data_dir)
    minutes = rows.select(
        "row_id", "batch_no", values.minute_of_day(col(time)).alias("minute_of_day")
    )
    return merge_blocks(
        minutes,
        generate_features(rows, FeatureSet(time_counts=ranked, time_column=time)).drop(
            "batch_no"
        ),
    )


def recency_rank(
    spark: SparkSession,
    data_dir: str,
    ranked: Sequence[str] = RANKED_CATEGORIES[:5],
    time: str = EVENT_TIME,
) -> DataFrame:
    """Rank events newest first within each batch and category value, using the average rank for ties."""
    features = generate_features(
        _read_repartitioned_rows(spark, data_dir),
        FeatureSet(recency=ranked, time_column=time),
    )
    return features.select(
        "row_id", "batch_no", *[f"ke_cnt_{column}" for column in ranked]
    )


def event_gap(
    spark: SparkSession,
    data_dir: str,
    ranked: Sequence[str] = RANKED_CATEGORIES[:5],
    time: str = EVENT_TIME,
) -> DataFrame:
    """Compute seconds since the previous event with the same batch and value, or null if either timestamp is tied."""
    features = generate_features(
        _read_repartitioned_rows(spark, data_dir),
        FeatureSet(recency=ranked, time_column=time),
    )
    return features.select(
        "row_id", "batch_no", *[f"ke_time_{column}" for column in ranked]
    )


def target_encode_fit(
    spark: SparkSession,
    data_dir: str,
    midpoint: float = Smoothing.midpoint,
    width: float = Smoothing.width,
) -> DataFrame:
    """Fit per-batch target encodings, smoothing rare category values toward the batch's mean label."""
    rows = _read_repartitioned_rows(spark, data_dir)
    return _fit_target_encodings(
        spark, data_dir, rows, _category_keys(rows), Smoothing(midpoint, width)
    ).table.drop("n_pos")


def jitter_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a small amount of deterministic noise to each fitted target encoding."""
    jittered = with_jitter(target_encode_fit(spark, data_dir))
    return jittered.select("batch_no", "feature", "raw_value", "encoded", "jittered")


def target_encode_apply(
    spark: SparkSession, data_dir: str, ranked: Sequence[str] = RANKED_CATEGORIES[:5]
) -> DataFrame:
    """Apply the previous labelled batch's target encodings, falling back to its mean label for unseen values."""
    rows = _read_repartitioned_rows(spark, data_dir)
    encodings = _fit_target_encodings(spark, data_dir, rows, single_column_keys(ranked))
    features = generate_features(
        rows, FeatureSet(targets=single_column_keys(ranked)), encodings
    )
    source_batches = [
        (batch_no, source_batch(encodings.priors, batch_no))
        for batch_no in batch_sizes(rows)
    ]
    source_lookup = broadcast(
        literal_table(spark, source_batches, "batch_no int, source_batch int")
    )
    encoded_columns = [f"target_{column}" for column in ranked]
    return features.join(source_lookup, "batch_no").select(
        "row_id", "batch_no", "source_batch", *encoded_columns
    )


def pair_target_encode(
    spark: SparkSession, data_dir: str, ranked: Sequence[str] = RANKED_CATEGORIES[:5]
) -> DataFrame:
    """Target-encode the first ``MAX_TARGET_PAIRS`` pairs of ranked columns using the previous labelled batch."""
    rows = _read_repartitioned_rows(spark, data_dir)
    pairs = tuple(islice(combinations(ranked, 2), MAX_TARGET_PAIRS))
    return generate_features(
        rows,
        FeatureSet(targets=pairs),
        _fit_target_encodings(spark, data_dir, rows, pairs),
    )


def target_encoding_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each column's target encodings against the next batch's labels.

    Rows with the same value share an encoding, so the job uses the fitted counts instead of row-level data.
    """
    rows = _read_repartitioned_rows(spark, data_dir)
    keys = _category_keys(rows)
    encoded_counts = target_encode_label_counts(
        _fit_target_encodings(spark, data_dir, rows, keys), keys
    )
    group_keys = ["batch_no", "feature"]
    score_counts = encoded_counts.groupBy(
        *group_keys, F.round("encoded", metrics.SCORE_DECIMALS).alias("score")
    ).agg(
        F.sum("n_pos").alias("positives"),
        F.sum(col("n_rows") - col("n_pos")).alias("negatives"),
        F.sum(when(col("seen"), 0).otherwise(col("n_rows"))).alias("unseen"),
    )
    score_counts, n_scores = storage.materialize_counted(score_counts)
    curve = metrics.roc_curve(score_counts, group_keys, n_scores)
    return curve.groupBy(*group_keys).agg(
        F.sum(col("positives") + col("negatives")).alias("n_rows"),
        F.sum("unseen").alias("n_unseen"),
        metrics.area_under_curve().alias("auc"),
    )


def numeric_crosses(
    spark: SparkSession, data_dir: str, ranked: Sequence[str] = RANKED_NUMBERS
) -> DataFrame:
    """Compute pairwise sums, differences and ratios of the top-ranked numeric columns."""
    return read_rows(spark, data_dir).select("row_id", *crosses.numeric_crosses(ranked))


def time_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in seconds between each pair of time columns."""
    rows = read_rows(spark, data_dir)
    return rows.select(
        "row_id", *crosses.time_differences(feature_columns(rows.columns, ["time"]))
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranked: Sequence[str] = RANKED_CATEGORIES,
    time: str = EVENT_TIME,
) -> DataFrame:
    """Write each batch with the default feature families and its encodings; return the label and the features.

    Labels are joined once, to only the columns the features need. The wide rows are shuffled once, at the end.
    """
    folder = storage.output_folder(spark, output_dir, "features")
    feature_set = FeatureFamilies().select(fixed_features(ranked, (), time))
    rows = _read_repartitioned_rows(spark, data_dir)
    with storage.stage_scope(spark):
        feature_inputs = with_labels(
            rows.select("row_id", "batch_no", time, *ranked),
            read_labels(spark, data_dir),
        )
        feature_inputs = storage.materialize(feature_inputs)
        encodings = TargetEncodings.fit(feature_inputs, feature_set.targets)
        storage.write_table(encodings.table, f"{folder}/encodings", ["batch_no"])
        features = generate_features(
            feature_inputs, feature_set, encodings, carried=["label"]
        ).drop("batch_no")
        table = storage.write_table(
            merge_blocks(rows, features), f"{folder}/rows", ["batch_no"]
        )
    return table.drop(*feature_columns(rows.columns))


def state_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the dropped column list and latest encodings, then use them to encode the latest batch."""
    folder = storage.output_folder(spark, output_dir, "state")
    rows = read_rows(spark, data_dir)
    labelled = with_labels(rows, read_labels(spark, data_dir))
    counts_by_batch = class_counts_by_batch(labelled)
    batch_no = col("batch_no")
    first_batch_no = min(counts_by_batch, default=None)
    latest_batch_no = max(counts_by_batch, default=None)
    source_batch_no = max(
        (
            batch
            for batch in counts_by_batch
            if counts_by_batch[batch] and batch < latest_batch_no
        ),
        default=None,
    )

    dropped_columns = profiling.dropped_columns(
        profiling.screen(rows.where(batch_no == first_batch_no))
    )
    encodings = TargetEncodings.fit(
        labelled.where(batch_no == source_batch_no),
        _category_keys(rows.drop(*dropped_columns)),
    )
    EncoderState(dropped_columns, encodings).save(folder)
    return EncoderState.load(spark, folder).encode(
        rows.where(batch_no == latest_batch_no)
    )


def sliding_batch_window(
    spark: SparkSession, data_dir: str, window_batches: int = 2
) -> DataFrame:
    """Backfill each batch's training set from a window of preceding labelled batches, with point-in-time features."""
    rows = read_rows(spark, data_dir)
    labels = read_labels(spark, data_dir)
    counts_by_batch = class_counts_by_batch(with_labels(rows, labels))
    features = generate_features(
        rows, FeatureSet(counts=single_column_keys(RANKED_CATEGORIES[:1]))
    )
    labelled = features.join(deduplicate_labels(labels), "row_id")
    labelled = labelled.select(
        "row_id", "batch_no", "label", *features.drop("row_id", "batch_no").columns
    )
    return training_windows(
        labelled,
        list(filter(counts_by_batch.get, counts_by_batch)),
        list(counts_by_batch),
        window_batches,
    )


def _read_repartitioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_rows(spark, data_dir), "row_id")


def _category_keys(rows: DataFrame) -> tuple[Key, ...]:
    return single_column_keys(feature_columns(rows.columns, CATEGORY_ROLES))


def _fit_target_encodings(
    spark: SparkSession,
    data_dir: str,
    rows: DataFrame,
    keys: Sequence[Key],
    smoothing: Smoothing = Smoothing(),
) -> TargetEncodings:
    return TargetEncodings.fit(
        with_labels(rows, read_labels(spark, data_dir)), keys, smoothing
    )
