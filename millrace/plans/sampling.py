"""Jobs that sample, split and assign folds to labelled rows. Sizes are exact and selection is deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from millrace.operators.tabular import sampling
from millrace.operators.tabular.sizing import Allowance, Timing
from millrace.settings import TABULAR_SEED
from millrace.sources import storage
from millrace.sources.batches import (
    batch_range,
    feature_columns,
    read_descriptor,
    read_labelled_rows,
    read_rows,
)


def balance_classes(
    spark: SparkSession, data_dir: str, seed: int = TABULAR_SEED
) -> DataFrame:
    """Downsample the majority class and upweight the positives in each highly imbalanced batch."""
    rows = _materialize_labelled_keys(spark, data_dir)
    counts_by_batch = sampling.class_counts_by_batch(rows)
    flagged_rows = sampling.mark_sample_by_batch(
        rows, counts_by_batch, sampling.balanced_quotas, "balance", seed
    )
    is_imbalanced = col("batch_no").isin(
        [
            batch
            for batch in counts_by_batch
            if sampling.positive_weight(counts_by_batch[batch]) > 1
        ]
    )
    weight = when(
        is_imbalanced & (col("label") == 1), sampling.IMBALANCED_POSITIVE_WEIGHT
    ).otherwise(1)
    return flagged_rows.select(*rows.columns, "quota", weight.alias("weight"), "kept")


def shrink_rows(
    spark: SparkSession, data_dir: str, cap: int | None = None, seed: int = TABULAR_SEED
) -> DataFrame:
    """Downsample each batch to ``cap`` rows (half the batch by default), prioritising the minority class."""

    def compute_quotas(class_counts: sampling.ClassCounts) -> sampling.ClassCounts:
        default_cap = min(sum(class_counts.values()) // 2, sampling.MAX_TRAINING_ROWS)
        return sampling.capped_quotas(class_counts, default_cap if cap is None else cap)

    rows = _materialize_labelled_keys(spark, data_dir)
    return sampling.mark_sample_by_batch(
        rows, sampling.class_counts_by_batch(rows), compute_quotas, "shrink", seed
    )


def budget_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_no: int = 5,
    seconds_spent: float = 260,
    last_round_seconds: float = 80,
    ranking: Sequence[str] | None = None,
    seed: int = TABULAR_SEED,
) -> DataFrame:
    """Downsample the labelled history before the latest batch to fit the remaining time budget.

    A budget overrun also truncates ``ranking`` (by default, the columns in table order). Selected features are saved.
    """
    folder = storage.output_folder(spark, output_dir, "budget")
    rows = read_rows(spark, data_dir)
    first_batch_no, latest_batch_no = batch_range(rows)
    history = _materialize_labelled_keys(spark, data_dir).where(
        col("batch_no") < latest_batch_no
    )
    counts_by_batch = sampling.class_counts_by_batch(history)

    timing = Timing(round_no, seconds_spent, last_round_seconds)
    first_batch_size = sum(counts_by_batch.get(first_batch_no, {}).values())
    limits = Allowance().advance(
        timing, read_descriptor(spark, data_dir).time_budget, first_batch_size
    )
    features = limits.cut(ranking or feature_columns(rows.columns))
    storage.write_json_record(
        spark,
        f"{folder}/allowance.json",
        {"row_cap": limits.row_cap, "features": features},
    )

    class_counts = sampling.sum_class_counts(counts_by_batch.values())
    quotas = sampling.capped_quotas(class_counts, limits.row_cap)
    flagged_rows = sampling.mark_sample_by_class(
        history, class_counts, quotas, "shrink", seed
    )
    return flagged_rows.select(
        "row_id",
        "label",
        lit(limits.row_cap).cast("bigint").alias("cap"),
        "quota",
        "kept",
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = TABULAR_SEED,
    holdout: float | int = sampling.HOLDOUT_SHARE,
) -> DataFrame:
    """Hold out a fraction or a fixed number of the labelled rows, stratified by label."""
    rows = _materialize_labelled_keys(spark, data_dir)
    class_counts = sampling.class_counts(rows)
    n_holdout = sampling.holdout_size(class_counts, holdout)
    split_rows = sampling.with_holdout(rows, class_counts, n_holdout, seed)
    return split_rows.select(
        "row_id", "label", lit(n_holdout).cast("bigint").alias("n_holdout"), "side"
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = sampling.N_FOLDS,
    seed: int = TABULAR_SEED,
) -> DataFrame:
    """Assign the labelled rows to shuffled folds, stratified by label."""
    return sampling.with_folds(
        _materialize_labelled_keys(spark, data_dir).drop("batch_no"), n_folds, seed
    )


def _materialize_labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the row keys joined to their labels, because sampling reads them several times."""
    return storage.materialize(
        read_labelled_rows(spark, data_dir).select("row_id", "batch_no", "label")
    )
