"""Evaluation metrics over prediction DataFrames, for arbitrary grouping columns and group sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lead,
    lit,
    percentile_approx,
    posexplode,
    size,
    try_divide,
    when,
)

from millrace.frames import literal_lookup
from millrace.functions import statistics
from millrace.functions.logits import argmax, example_loss
from millrace.operators.ordering import (
    average_ranks,
    row_numbers,
    running_sums,
    with_range_ids,
)
from millrace.sources.task_files import TASKS

EVAL_BATCH_SIZE = 8
SCORE_DECIMALS = 9

# Each class's scores are summarized by this many quantiles, with a relative rank error of at most 1 / accuracy.
# The combined AUC error of the two sketches is at most 2 * (1 / (2 * 400) + 1 / 2000) = 0.0035.
_N_QUANTILES = 400
_QUANTILE_ACCURACY = 2000


def outcome_columns() -> dict[str, Column]:
    """Return the scalar columns that the metrics need, derived from ``logits`` and ``label``."""
    logits, label = col("logits"), col("label")
    return {
        "label": label,
        "n_logits": size(logits),
        "prediction": when(size(logits) == 1, get(logits, 0)).otherwise(argmax(logits)),
        "loss": example_loss(logits, label),
        "score": F.round(get(logits, 1) - get(logits, 0), SCORE_DECIMALS),
    }


def compute_outcomes(predictions: DataFrame) -> DataFrame:
    """Replace ``logits`` with :func:`outcome_columns`, dropping rows with null logits or a null label."""
    valid_df = predictions.where(col("logits").isNotNull() & col("label").isNotNull())
    return valid_df.withColumns(outcome_columns()).drop("logits")


def compute_distinct_outcomes(
    predictions: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate :func:`compute_outcomes` by ``id_cols``, shuffling only the keys and scalar metric inputs."""
    return (
        compute_outcomes(predictions)
        .groupBy(*id_cols)
        .agg(*[F.max(name).alias(name) for name in outcome_columns()])
    )


def is_correct() -> Column:
    """Return 1 if the predicted class is correct and 0 otherwise; null for regression."""
    return when(col("n_logits") > 1, (col("prediction") == col("label")).cast("int"))


def accuracy() -> Column:
    """Return the fraction of correct predictions; null for regression."""
    return avg(is_correct())


def f1() -> Column:
    """Return the F1 score of class 1, or 0 if it is undefined."""
    return coalesce(statistics.f1(col("prediction"), col("label")), lit(0.0))


def matthews() -> Column:
    """Return the Matthews correlation coefficient (MCC), or 0 if it is undefined."""
    return coalesce(statistics.matthews(col("prediction"), col("label")), lit(0.0))


def tuning_score() -> Column:
    """Return the task's tuning objective to maximize: MCC or accuracy. The grouping must include ``task``."""
    mcc_tasks = [name for name, task in TASKS.items() if "mcc" in task.metrics]
    return when(col("task").isin(mcc_tasks), matthews()).otherwise(accuracy())


def loss_and_accuracy(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_examples``, mean ``loss`` and ``accuracy`` per group. Also supports streaming DataFrames."""
    return outcomes.groupBy(*group_cols).agg(
        count("*").alias("n_examples"),
        avg("loss").alias("loss"),
        accuracy().alias("accuracy"),
    )


def batched_metrics(
    outcomes: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    batch_size: int = EVAL_BATCH_SIZE,
    n_rows: int | None = None,
) -> DataFrame:
    """Average loss and Matthews correlation over consecutive batches, as an evaluation loop does.

    The mean correlation is null if any batch's correlation is undefined. Accuracy is computed over all rows.
    """
    numbered_df = row_numbers(outcomes, group_cols, [order_col], "seq_no", n_rows)
    batch_stats = numbered_df.groupBy(
        *group_cols, floor(col("seq_no") / batch_size)
    ).agg(
        count("*").alias("n_examples"),
        avg("loss").alias("loss"),
        F.sum(is_correct()).alias("n_correct"),
        F.max("n_logits").alias("n_logits"),
        statistics.matthews(col("prediction"), col("label")).alias("mcc"),
    )
    n_undefined = when(F.max("n_logits") == 2, count_if(col("mcc").isNull()))
    return batch_stats.groupBy(*group_cols).agg(
        F.sum("n_examples").alias("n_examples"),
        count("*").alias("n_batches"),
        avg("loss").alias("eval_loss"),
        (F.sum("n_correct") / F.sum("n_examples")).alias("accuracy"),
        n_undefined.alias("n_undefined"),
        when(n_undefined == 0, avg("mcc")).alias("mean_mcc"),
    )


def correlations(
    outcomes: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute the Pearson and Spearman correlations between prediction and label, and their mean."""
    exploded = posexplode(array("prediction", "label")).alias("side", "value")
    long_df = outcomes.select(*group_cols, id_col, exploded)
    bucketed_df = with_range_ids(
        long_df, [*group_cols, "side"], ["value"], n_rows and 2 * n_rows
    )
    ranked_df = average_ranks(bucketed_df, [*group_cols, "side"], "value", id_col)
    paired_df = ranked_df.groupBy(*group_cols, id_col).agg(
        *[
            F.max(when(col("side") == side, col(column))).alias(f"{column}_{side}")
            for column in ("value", "value_rank")
            for side in (0, 1)
        ]
    )
    corr_df = paired_df.groupBy(*group_cols).agg(
        count("*").alias("n_examples"),
        statistics.pearson(col("value_0"), col("value_1")).alias("pearson"),
        statistics.pearson(col("value_rank_0"), col("value_rank_1")).alias("spearman"),
    )
    return corr_df.withColumn("mean_corr", (col("pearson") + col("spearman")) / 2)


def task_metrics(
    outcomes: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """One row per group and metric of its task. ``group`` includes ``task``; unknown tasks give no rows."""
    is_regression = col("task").isin(
        [name for name, task in TASKS.items() if task.is_regression]
    )
    class_aggs = {
        "acc": accuracy(),
        "f1": f1(),
        "acc_and_f1": (accuracy() + f1()) / 2,
        "mcc": matthews(),
    }
    class_df = (
        outcomes.where(~is_regression)
        .groupBy(*group_cols)
        .agg(*[v.alias(k) for k, v in class_aggs.items()])
    )
    regression_df = correlations(
        outcomes.where(is_regression), group_cols, id_col, n_rows
    ).select(
        *group_cols,
        "pearson",
        col("spearman").alias("spearmanr"),
        col("mean_corr").alias("corr"),
    )
    class_long_df, regression_long_df = (
        wide_df.unpivot(list(group_cols), None, "metric", "metric_value")
        for wide_df in (class_df, regression_df)
    )
    metric_names = literal_lookup(
        col("task"), {name: list(task.metrics) for name, task in TASKS.items()}
    )
    return class_long_df.unionByName(regression_long_df).where(
        array_contains(metric_names, col("metric"))
    )


def score_counts(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct ``score``."""
    return outcomes.groupBy(*group_cols, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def roc_curve(
    counts: DataFrame, group_cols: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Add each score's ROC point to the output of :func:`score_counts`, numbered by descending score."""
    sum_exprs = {"point_no": lit(1), "tp": col("positives"), "fp": col("negatives")}
    curve = running_sums(
        counts.withColumn("_falling", -col("score")),
        group_cols,
        ["_falling"],
        sum_exprs,
        n_rows,
    )
    rates = {"tpr": try_divide("tp", "tp_total"), "fpr": try_divide("fp", "fp_total")}
    return curve.withColumns(rates).drop("_falling")


def roc_auc(
    counts: DataFrame, group_cols: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Compute the exact area under :func:`roc_curve`, counting ties as half; null if either class is absent."""
    return (
        roc_curve(counts, group_cols, n_rows)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("n_pos"),
            F.sum("negatives").alias("n_neg"),
            area_under_curve().alias("auc"),
        )
    )


def approximate_roc_auc(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.005 from one mergeable quantile sketch per class, without sorting the input."""
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / _N_QUANTILES}D' for i in range(_N_QUANTILES))})"
    )
    sketches = outcomes.groupBy(*group_cols, "label").agg(
        count("*").alias("n"),
        percentile_approx("score", midpoints, _QUANTILE_ACCURACY).alias("scores"),
    )
    class_counts = {
        name: F.sum(when(col("label") == label, col("n")).otherwise(0)).over(
            Window.partitionBy(*group_cols)
        )
        for name, label in (("n_pos", 1), ("n_neg", 0))
    }
    quantiles = sketches.withColumns(class_counts).withColumn(
        "score", explode("scores")
    )
    # Each group now has at most 2 * _N_QUANTILES rows, so a regular window function is safe.
    true_positives = F.sum("positives").over(
        Window.partitionBy(*group_cols).orderBy(desc("score"))
    )
    curve = score_counts(quantiles, [*group_cols, *class_counts]).withColumn(
        "tp", true_positives
    )
    return curve.groupBy(*group_cols, *class_counts).agg(
        area_under_curve().alias("auc")
    )


def with_running_best(scores: DataFrame, run_col: str) -> DataFrame:
    """Given one ``score`` per run and epoch, add the running maximum (at least 0) and flag the final epoch."""
    epoch_window = Window.partitionBy(run_col).orderBy("epoch_no")
    return scores.withColumns(
        {
            "best_score": greatest(lit(0.0), F.max("score").over(epoch_window)),
            "is_final": lead("epoch_no").over(epoch_window).isNull(),
        }
    )


def area_under_curve() -> Column:
    """Aggregate a ROC curve to AUC: the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    concordant_pairs = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )
