"""Linear classifiers and regressors on the pooled vectors of a frozen encoder, fitted with MLlib."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, broadcast, col, zip_with

from millrace.frames import distinct_values, literal_table, run_concurrently
from millrace.sources.task_files import TASKS

RIDGE_PENALTY = 0.01
MAX_ITERATIONS = 1000

HEADS_SCHEMA = (
    "task string, weight array<array<double>>, bias array<double>, n_iterations int"
)

# Bias for classes absent from the training data, low enough that they are never predicted.
_UNSEEN_CLASS_BIAS = -1e4


def fit_heads(train_df: DataFrame, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Fit linear heads on ``pooled`` and ``label``, returning one row per ``task`` with its ``weight`` and ``bias``.

    Each fit runs until convergence or ``max_iterations``; ``n_iterations`` records the iteration count.
    """

    def fit_head(task: str) -> tuple:
        examples = train_df.where(col("task") == task).select(
            "label", array_to_vector("pooled").alias("features")
        )
        if TASKS[task].is_regression:
            model = LinearRegression(
                regParam=RIDGE_PENALTY, maxIter=max_iterations
            ).fit(examples)
            return (
                task,
                [model.coefficients.toArray().tolist()],
                [model.intercept],
                model.summary.totalIterations,
            )
        estimator = LogisticRegression(
            family="multinomial", regParam=RIDGE_PENALTY, maxIter=max_iterations
        )
        model = estimator.fit(examples)
        n_unseen = TASKS[task].n_outputs - model.coefficientMatrix.numRows
        weight = np.pad(model.coefficientMatrix.toArray(), ((0, n_unseen), (0, 0)))
        # MLlib returns an infinite intercept when the training data has only one class.
        bias = np.clip(
            model.interceptVector.toArray(), _UNSEEN_CLASS_BIAS, -_UNSEEN_CLASS_BIAS
        )
        return (
            task,
            weight.tolist(),
            [*bias.tolist(), *[_UNSEEN_CLASS_BIAS] * n_unseen],
            model.summary.totalIterations,
        )

    heads = run_concurrently(
        train_df.sparkSession, fit_head, distinct_values(train_df, "task")
    )
    return literal_table(train_df.sparkSession, heads, HEADS_SCHEMA)


def with_logits(examples: DataFrame, heads: DataFrame) -> DataFrame:
    """Replace ``pooled`` with the ``logits`` of the task's head. Examples whose task has no head are dropped."""

    def logit(weight: Column, bias: Column) -> Column:
        return aggregate(
            zip_with(weight, "pooled", lambda w, x: w * x), bias, lambda acc, x: acc + x
        )

    # Safe to broadcast: there is one head per task, and the list of tasks is fixed.
    joined = examples.join(broadcast(heads.drop("n_iterations")), "task")
    return joined.select(
        *examples.drop("pooled").columns,
        zip_with("weight", "bias", logit).alias("logits")
    )
