"""Jobs that aggregate logged predictions and losses into metrics per run, epoch and split.

Logged predictions are deduplicated, and predictions without logits or a label are skipped.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnan, lit, size, struct, when

from millrace.frames import distinct_values
from millrace.functions.statistics import confusion
from millrace.operators import metrics
from millrace.sources import storage
from millrace.sources.tables import read_table
from millrace.sources.task_files import TASKS

SPLIT_KEY = ("run_id", "epoch_no", "split_name")

_LOG = logging.getLogger(__name__)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of every classification run."""
    outcomes = _read_outcomes(spark, data_dir, size("logits") >= 2)
    return outcomes.groupBy(*SPLIT_KEY).agg(
        F.count("*").alias("n_examples"),
        F.sum(metrics.is_correct()).alias("n_correct"),
        metrics.accuracy().alias("accuracy"),
    )


def accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy, the F1 score and their mean for every binary run."""
    outcomes = _read_outcomes(spark, data_dir, size("logits") == 2)
    return outcomes.groupBy(*SPLIT_KEY).agg(
        F.count("*").alias("n_examples"),
        metrics.accuracy().alias("accuracy"),
        metrics.f1().alias("f1"),
        ((metrics.accuracy() + metrics.f1()) / 2).alias("acc_and_f1"),
    )


def matthews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix counts and the Matthews correlation of every binary run."""
    outcomes = _read_outcomes(spark, data_dir, size("logits") == 2)
    counts = [
        count.alias(name)
        for name, count in confusion(col("prediction"), col("label")).items()
    ]
    return outcomes.groupBy(*SPLIT_KEY).agg(*counts, metrics.matthews().alias("mcc"))


def prediction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean cross-entropy for classification runs and mean squared error for regression runs."""
    outcomes = _read_outcomes(spark, data_dir)
    return outcomes.groupBy(*SPLIT_KEY).agg(
        when(F.max("n_logits") == 1, "mse")
        .otherwise("cross_entropy")
        .alias("loss_kind"),
        F.count("*").alias("n_examples"),
        avg("loss").alias("loss"),
    )


def batched_evaluation(
    spark: SparkSession, data_dir: str, batch_size: int = metrics.EVAL_BATCH_SIZE
) -> DataFrame:
    """Average loss and Matthews correlation over consecutive batches, as a training script would log them."""
    outcomes = _read_outcomes(spark, data_dir, size("logits") >= 2)
    outcomes, n_rows = storage.materialize_counted(outcomes.drop("task", "score"))
    return metrics.batched_metrics(
        outcomes, SPLIT_KEY, "example_no", batch_size, n_rows
    ).drop("n_examples")


def pearson_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Pearson and Spearman correlations, and their mean, for every regression run."""
    outcomes = _read_outcomes(spark, data_dir, size("logits") == 1)
    outcomes, n_rows = storage.materialize_counted(
        outcomes.drop("task", "score", "loss")
    )
    return metrics.correlations(outcomes, SPLIT_KEY, "example_no", n_rows)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact area under the ROC curve of every binary run."""
    counts, n_rows = _materialize_score_counts(spark, data_dir)
    return metrics.roc_auc(counts, SPLIT_KEY, n_rows)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve of every binary run, with one point per distinct score."""
    counts, n_rows = _materialize_score_counts(spark, data_dir)
    curve = metrics.roc_curve(counts, SPLIT_KEY, n_rows)
    return curve.select(
        *SPLIT_KEY,
        "point_no",
        col("score").alias("threshold"),
        "tp",
        "fp",
        "tpr",
        "fpr",
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of every binary run to within 0.005, without sorting its scores."""
    return metrics.approximate_roc_auc(
        _read_outcomes(spark, data_dir, size("logits") == 2), SPLIT_KEY
    )


def task_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report the standard metrics for each run's task.

    Runs with an unknown task are written to ``errors`` and logged; with ``strict`` they fail the job.
    """
    output_path = storage.output_folder(spark, output_dir, "task-metrics")
    unknown_task_rows = read_table(spark, data_dir, "eval_logits").where(
        ~col("task").isin(list(TASKS))
    )
    errors = unknown_task_rows.select(
        "run_id", "task", lit("unknown task").alias("error")
    ).distinct()
    if n_errors := storage.write_table(errors, f"{output_path}/errors").count():
        message = f"{n_errors} runs have an unknown task; see {output_path}/errors"
        if strict:
            raise ValueError(message)
        _LOG.error(message)
    outcomes, n_rows = storage.materialize_counted(
        _read_outcomes(spark, data_dir).drop("score", "loss")
    )
    return metrics.task_metrics(outcomes, [*SPLIT_KEY, "task"], "example_no", n_rows)


def running_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each classification run's best dev score so far, the value reported to a hyperparameter tuner."""
    outcomes = _read_outcomes(
        spark, data_dir, (col("split_name") == "dev") & (size("logits") >= 2)
    )
    scores = outcomes.groupBy("run_id", "task", "epoch_no").agg(
        metrics.tuning_score().alias("score")
    )
    return metrics.with_running_best(scores.drop("task"), "run_id")


def metrics_log(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Append one record of training loss and dev and test metrics per run and epoch to a log; return the log.

    Steps logged again after a restart are deduplicated, keeping the latest valid loss. The log is plain Parquet
    partitioned by epoch. Appends are idempotent: a run and epoch already in ``log_dir`` keeps its existing record.
    """
    epoch_key = ["run_id", "epoch_no"]
    timestamped_loss = when(
        col("loss").isNotNull() & ~isnan("loss"), struct("logged_at", "loss")
    )
    steps = read_table(spark, data_dir, "train_steps").groupBy(*epoch_key, "step_no")
    latest_loss = steps.agg(F.max(timestamped_loss)["loss"].alias("loss"))
    train_df = latest_loss.groupBy(*epoch_key).agg(
        F.count("loss").alias("n_steps"), avg("loss").alias("train_loss")
    )

    split_means = [
        avg(when(col("split_name") == split, value)).alias(f"{split}_{name}")
        for split in ("dev", "test")
        for name, value in (("loss", col("loss")), ("accuracy", metrics.is_correct()))
    ]
    eval_df = _read_outcomes(spark, data_dir).groupBy(*epoch_key).agg(*split_means)
    eval_epochs = (
        read_table(spark, data_dir, "eval_logits").select(*epoch_key).distinct()
    )
    records = train_df.join(
        eval_epochs.join(eval_df, epoch_key, "left"), epoch_key, "full"
    ).fillna({"n_steps": 0})
    records = storage.materialize(records)

    log = storage.AppendLog(
        spark,
        log_dir or storage.new_folder(spark, "metrics-log"),
        records.schema,
        ["epoch_no"],
    )
    for epoch_no in distinct_values(records, "epoch_no"):
        log.append_new(records.where(col("epoch_no") == epoch_no), epoch_key)
    return log.read()


def _read_outcomes(
    spark: SparkSession, data_dir: str, wanted: Column | None = None
) -> DataFrame:
    predictions = read_table(spark, data_dir, "eval_logits")
    filtered = predictions if wanted is None else predictions.where(wanted)
    return metrics.compute_distinct_outcomes(
        filtered, [*SPLIT_KEY, "task", "example_no"]
    )


def _materialize_score_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    outcomes = _read_outcomes(spark, data_dir, size("logits") == 2)
    return storage.materialize_counted(metrics.score_counts(outcomes, SPLIT_KEY))
