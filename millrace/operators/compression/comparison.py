"""Compare the reconstruction error of low-rank factorization and pruning, computing both together per matrix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, try_divide

from millrace.functions.arrays import to_matrix
from millrace.operators.compression import matrices
from millrace.operators.compression.low_rank import (
    SPECTRUM_SCHEMA,
    spectrum,
    squared_error,
    tall_spectra,
)
from millrace.operators.compression.matrices import MATRIX_KEY
from millrace.operators.compression.pruning import prune_tall, smallest_in_columns


def compare_errors(df: DataFrame, prune_ratio: float) -> DataFrame:
    """Return each matrix's retained parameters and relative squared error at its target rank and for column pruning."""

    def evaluate(group: pa.Table) -> pa.Table:
        weights = to_matrix(group["cells"])
        removed_weights = weights[smallest_in_columns(weights, prune_ratio)].astype(
            np.float64
        )
        stats = spectrum(group).append_column(
            "pruned_params", [[weights.size - removed_weights.size]]
        )
        return stats.append_column(
            "removed_energy", [[removed_weights @ removed_weights]]
        )

    def evaluate_tall(tall_df: DataFrame) -> DataFrame:
        pruned_df = prune_tall(tall_df.withColumn("prune_ratio", lit(prune_ratio)))
        pruning_stats = pruned_df.groupBy(*MATRIX_KEY).agg(
            F.sum(size("cells") - col("n_pruned")).alias("pruned_params"),
            F.sum("removed_energy").alias("removed_energy"),
        )
        return tall_spectra(tall_df).join(pruning_stats, MATRIX_KEY)

    schema = f"{SPECTRUM_SCHEMA}, pruned_params bigint, removed_energy double"
    df = df.select(*MATRIX_KEY, "row_no", "cells")
    total_energy = squared_error(lit(0))
    return matrices.by_size(
        df,
        lambda small_df: matrices.map_matrices(small_df, evaluate, schema),
        evaluate_tall,
    ).select(
        *MATRIX_KEY,
        (col("rank") * (col("n_rows") + col("n_cols"))).alias("low_rank_params"),
        "pruned_params",
        try_divide(squared_error(col("rank")), total_energy).alias("low_rank_error"),
        try_divide(col("removed_energy"), total_energy).alias("pruned_error"),
    )
