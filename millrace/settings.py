"""Size limits that control how work is partitioned. Each is a Spark setting, and none affects exact results.

The row limit for MLlib trees does, however, affect which random samples a model is trained on.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

TABULAR_SEED = 2016
TEXT_SEED = 42


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are range-partitioned before sorting.
ROWS_PER_TASK = Limit("spark.millrace.rowsPerTask", 200_000)

# Matrices with more elements than this are never collected into a single task.
CELLS_PER_TASK = Limit("spark.millrace.cellsPerTask", 1024 * 4096)

# Maximum bytes of per-key aggregates to broadcast in one join; the remaining keys use a shuffle join.
BROADCAST_BYTES = Limit("spark.millrace.broadcastBytes", 64 * 2**20)

# Above this row count, trees are trained from histograms of binned blocks instead of with MLlib. The algorithm and
# hyperparameters are the same, but the random row and column samples differ.
MLLIB_TREE_ROWS = Limit("spark.millrace.mllibTreeRows", 20_000)

# Maximum number of model parameters to broadcast at once; remaining models are deferred to the next group.
MODEL_CELLS = Limit("spark.millrace.modelCells", 400_000_000)
