"""Jobs that factorise, prune and profile the dense checkpoints in ``weight_rows``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, sqrt

from millrace.frames import repartition_if_needed
from millrace.operators.compression import (
    budget,
    comparison,
    low_rank,
    matrices,
    pruning,
)
from millrace.operators.compression.matrices import MATRIX_KEY
from millrace.sources import storage
from millrace.sources.tables import read_table

COLUMN_PRUNE_RATIO = 0.7
GLOBAL_PRUNE_RATIO = 0.25


def low_rank_factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise every layer weight at its target rank and return the factors by component."""
    return low_rank.components(matrices.layer_weights(_weights(spark, data_dir)))


def factorize_embedding_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matrix: str = "embeddings.word",
) -> DataFrame:
    """Factorise embedding tables with any number of rows at rank ``n_cols // 4``, and write both factors.

    Returns the left factor as written: each row's ``factor``, its reconstruction, and its reconstruction
    error.
    """
    output_path = storage.output_folder(spark, output_dir, "embedding-factors")
    table = repartition_if_needed(
        _weights(spark, data_dir), "checkpoint_id", "row_no"
    ).where(col("matrix") == matrix)
    left, right = low_rank.factorize_tall(
        table, lambda _name, _n_rows, n_cols: n_cols // 4
    )
    storage.write_table(right, f"{output_path}/right")
    return storage.write_table(left, f"{output_path}/left").drop("matrix")


def rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and approximation error of each layer weight at every rank down to the target."""
    return low_rank.rank_steps(
        low_rank.spectra(matrices.layer_weights(_weights(spark, data_dir)))
    )


def export_compressed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the checkpoints with each layer weight replaced by its two factors, and return the reloaded rows."""
    output_path = storage.output_folder(spark, output_dir, "compressed")
    reloaded = _write_checkpoints(
        low_rank.replace_layer_weights(_weights(spark, data_dir)), output_path
    )
    low_rank.check_factor_shapes(reloaded)
    return reloaded.withColumns(
        {"n_cells": size("cells"), "row_norm": sqrt(matrices.squared_norm("cells"))}
    )


def prune_by_column(
    spark: SparkSession, data_dir: str, ratio: float = COLUMN_PRUNE_RATIO
) -> DataFrame:
    """Zero the fraction ``ratio`` of weights with the smallest magnitude in each matrix column."""
    weights = _weights(spark, data_dir).drop("trial_id")
    return pruning.prune_columns(weights.withColumn("prune_ratio", lit(ratio))).select(
        *weights.columns, "n_pruned"
    )


def prune_global(
    spark: SparkSession, data_dir: str, ratio: float = GLOBAL_PRUNE_RATIO
) -> DataFrame:
    """Build masks that prune the lowest ``ratio`` of each matrix, one by signed value and one by magnitude."""
    return pruning.global_masks(_weights(spark, data_dir), ratio)


def prune_threshold_approx(
    spark: SparkSession, data_dir: str, ratio: float = COLUMN_PRUNE_RATIO
) -> DataFrame:
    """Estimate the magnitude threshold for pruning each matrix column by ``ratio``."""
    return pruning.approximate_thresholds(_weights(spark, data_dir), ratio)


def balance_prune_plans(
    spark: SparkSession, data_dir: str, keep: float = budget.KEEP_BUDGET
) -> DataFrame:
    """Expand each trial into its 48 slots, rescaled so that all trials keep the same fraction of the weights."""
    return budget.balanced_slots(read_table(spark, data_dir, "prune_trials"), keep)


def prune_to_budget(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: float = budget.KEEP_BUDGET,
) -> DataFrame:
    """Prune every checkpoint using its trial's balanced plan, write the result, and return the reloaded rows."""
    output_path = storage.output_folder(spark, output_dir, "pruned")
    with_rates = budget.with_keep_rates(
        _weights(spark, data_dir), read_table(spark, data_dir, "prune_trials"), keep
    )
    pruned = budget.prune_to_rates(
        with_rates.select(*MATRIX_KEY, "row_no", "keep_rate", "cells")
    )
    return _write_checkpoints(pruned, output_path)


def parameter_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, parameter count and zero count of every matrix, with totals per checkpoint."""
    return matrices.census(_weights(spark, data_dir))


def compare_compression_error(
    spark: SparkSession, data_dir: str, ratio: float = COLUMN_PRUNE_RATIO
) -> DataFrame:
    """Compare factorisation and pruning of each layer weight by parameters retained and fraction of energy lost."""
    return comparison.compare_errors(
        matrices.layer_weights(_weights(spark, data_dir)), ratio
    )


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weight_rows")


def _write_checkpoints(df: DataFrame, output_path: str) -> DataFrame:
    """Write weights partitioned by checkpoint, rebalanced so small ones get one file and large ones span tasks."""
    return storage.write_table(
        df.hint("rebalance", "checkpoint_id"),
        f"{output_path}/weights",
        ["checkpoint_id"],
    )
