"""Correlations between all numeric columns, using pairwise complete observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    get,
    lit,
    posexplode,
)

from millrace.functions.statistics import pearson


def column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair where it is defined. ``pair_no`` gives the pair order.

    Epoch seconds vary so little relative to their magnitude that even Spark's numerically stable aggregates lose
    precision. A first scan therefore computes the means used to centre each pair, over only the rows where both
    values are non-null. In both scans, each task shuffles one row per pair.
    """
    values = array(*columns).cast("array<double>")
    names = lit(list(columns)).cast("array<string>")
    left_values = df.select(
        values.alias("values"), posexplode(values).alias("i", "a")
    ).where("a IS NOT NULL")
    right_values = posexplode(F.slice("values", col("i") + 2, len(columns))).alias(
        "gap", "b"
    )
    pairs = (
        left_values.select("i", "a", right_values)
        .where("b IS NOT NULL")
        .withColumn("j", col("i") + col("gap") + 1)
    )
    means = pairs.groupBy("i", "j").agg(
        avg("a").alias("mean_a"), avg("b").alias("mean_b")
    )
    correlation = pearson(col("a") - col("mean_a"), col("b") - col("mean_b")).alias(
        "correlation"
    )
    by_pair = pairs.join(broadcast(means), ["i", "j"]).groupBy("i", "j")
    pair_stats = by_pair.agg(count("*").alias("n_rows"), correlation).dropna()
    return pair_stats.select(
        (col("i") * len(columns) + col("j")).alias("pair_no"),
        get(names, "i").alias("feature_a"),
        get(names, "j").alias("feature_b"),
        "n_rows",
        "correlation",
    )
