"""Stratified samples, splits and folds of exact size.

Rows are selected in the order of a seeded hash of ``row_id``, so samples are deterministic regardless of row
order, partitioning or task retries. Quotas are derived from class counts, which are only a few numbers per batch.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from millrace.frames import collect_bounded, literal_lookup, literal_table
from millrace.functions.hashing import draw
from millrace.operators.ordering import kth_smallest, row_numbers
from millrace.settings import ROWS_PER_TASK, TABULAR_SEED
from millrace.sources.storage import materialize

# Classes are imbalanced when the majority-to-minority ratio exceeds this value.
MAX_CLASS_RATIO = 100
IMBALANCED_POSITIVE_WEIGHT = 6
MAX_TRAINING_ROWS = 1_600_000
N_FOLDS = 5
HOLDOUT_SHARE = 0.2

# The number of rows per label.
ClassCounts = Mapping[int, int]

_DRAW_BUCKET_BITS = 12

# How far the candidate sample exceeds its quota, in standard deviations.
_OVERSAMPLING_MARGIN = 6


def class_counts(df: DataFrame, column: str = "label") -> ClassCounts:
    """Count the rows of each class."""
    return dict(collect_bounded(df.groupBy(column).count(), "classes"))


def class_counts_by_batch(df: DataFrame) -> dict[int, ClassCounts]:
    """Count the rows of each class in each batch. Unlabelled batches map to empty counts."""
    counts = defaultdict(dict)
    for batch_no, label, count in collect_bounded(
        df.groupBy("batch_no", "label").count(), "batch classes"
    ):
        counts[batch_no].update({} if label is None else {label: count})
    return dict(sorted(counts.items()))


def sum_class_counts(batch_counts: Iterable[ClassCounts]) -> ClassCounts:
    """Sum class counts across batches."""
    return dict(sum(map(Counter, batch_counts), Counter()))


def balanced_quotas(counts: ClassCounts) -> ClassCounts:
    """Return quotas that downsample the majority class to at most 100 times the minority (0 if a class is absent)."""
    return {
        label: min(count, MAX_CLASS_RATIO * _minority_class_count(counts))
        for label, count in counts.items()
    }


def positive_weight(counts: ClassCounts) -> int:
    """Return the training weight of the positive class (label 1)."""
    return 1 if balanced_quotas(counts) == counts else IMBALANCED_POSITIVE_WEIGHT


def capped_quotas(counts: ClassCounts, max_rows: int) -> ClassCounts:
    """Cap the quotas at ``max_rows`` in total, keeping the whole minority class if it is under half of that."""
    minority_count = _minority_class_count(counts)
    if sum(counts.values()) <= max_rows:
        return counts
    if 2 * minority_count < max_rows:
        return {
            label: min(count, max_rows - minority_count)
            for label, count in counts.items()
        }
    return dict.fromkeys(counts, max_rows // 2)


def proportional_quotas(counts: ClassCounts, size: int) -> ClassCounts:
    """Allocate exactly ``size`` rows across the classes, each within one row of its proportional share."""
    total = sum(counts.values())
    cumulative = 0
    quotas = {}
    for label, count in sorted(counts.items()):
        quotas[label] = (
            cumulative + count
        ) * size // total - cumulative * size // total
        cumulative += count
    return quotas


def mark_stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    quotas: Mapping[tuple, int],
    n_rows: int,
    salt: str,
    seed: int = TABULAR_SEED,
) -> DataFrame:
    """Add ``quota`` and a ``kept`` flag that is true for exactly ``quota`` random rows per stratum.

    Input that fits in one task is ranked with a window. Larger input avoids a full shuffle: each stratum's
    k-th smallest hash is used as a threshold, and every row's hash is compared against it.
    """
    spark = df.sparkSession
    schema = StructType([*df.select(*strata).schema, StructField("quota", LongType())])
    quotas_df = literal_table(
        spark, [(*stratum, quota) for stratum, quota in quotas.items()], schema
    )
    hashed = df.join(broadcast(quotas_df), list(strata)).withColumn(
        "_draw", draw(seed, salt, "row_id")
    )
    order_cols = ["_draw", "row_id"]
    if n_rows <= ROWS_PER_TASK.of(spark):
        row_number = F.row_number().over(
            Window.partitionBy(*strata).orderBy(*order_cols)
        )
        return hashed.select(
            *df.columns, "quota", (row_number <= col("quota")).alias("kept")
        )

    bucket = shiftright("_draw", 64 - _DRAW_BUCKET_BITS)
    thresholds = kth_smallest(
        hashed.where(col("quota") > 0), strata, order_cols, "quota", bucket
    )
    thresholds = thresholds.select(*strata, struct(*order_cols).alias("_last"))
    thresholds = literal_table(
        spark, collect_bounded(thresholds, "strata"), thresholds.schema
    )
    is_sampled = coalesce(struct(*order_cols) <= col("_last"), lit(False))
    return hashed.join(broadcast(thresholds), list(strata), "left").select(
        *df.columns, "quota", is_sampled.alias("kept")
    )


def mark_sample_by_class(
    df: DataFrame,
    counts: ClassCounts,
    quotas: ClassCounts,
    salt: str,
    seed: int = TABULAR_SEED,
) -> DataFrame:
    """Apply :func:`mark_stratified_sample` to the whole DataFrame, stratified by label."""
    stratum_quotas = {(label,): quota for label, quota in quotas.items()}
    return mark_stratified_sample(
        df, ["label"], stratum_quotas, sum(counts.values()), salt, seed
    )


def mark_sample_by_batch(
    df: DataFrame,
    counts: Mapping[int, ClassCounts],
    quota_fn: Callable[[ClassCounts], ClassCounts],
    salt: str,
    seed: int = TABULAR_SEED,
) -> DataFrame:
    """Apply :func:`mark_stratified_sample` per batch, using ``quota_fn`` to derive quotas from its class counts."""
    quotas = {
        (batch, label): quota
        for batch in counts
        for label, quota in quota_fn(counts[batch]).items()
    }
    n_rows = sum(sum(batch_counts.values()) for batch_counts in counts.values())
    return mark_stratified_sample(df, ["batch_no", "label"], quotas, n_rows, salt, seed)


def sample_by_class(
    df: DataFrame,
    counts: ClassCounts,
    quotas: ClassCounts,
    salt: str,
    stratum_col: str = "label",
) -> DataFrame:
    """Materialise the rows that :func:`mark_sample_by_class` selects, in a single pass over the input.

    Hashes are uniform, so those of the sampled rows fall below a known threshold plus a margin. Only rows
    below it are materialised and compared. Falls back to the full input if the margin is too small.
    """
    thresholds = {
        label: (quota + _OVERSAMPLING_MARGIN * (quota**0.5 + _OVERSAMPLING_MARGIN))
        / counts[label]
        for label, quota in quotas.items()
    }
    scaled_hash = draw(TABULAR_SEED, salt, "row_id") / 2.0**64 + 0.5
    candidates = materialize(
        df.where(scaled_hash <= literal_lookup(col(stratum_col), thresholds))
    )
    candidate_counts = class_counts(candidates, stratum_col)
    if any(candidate_counts.get(label, 0) < quota for label, quota in quotas.items()):
        candidates, candidate_counts = df, counts
    stratum_quotas = {(label,): quota for label, quota in quotas.items()}
    marked = mark_stratified_sample(
        candidates, [stratum_col], stratum_quotas, sum(candidate_counts.values()), salt
    )
    return materialize(marked.where("kept").select(*df.columns))


def sample_uniform(df: DataFrame, n_rows: int, size: int, salt: str) -> DataFrame:
    """Sample exactly ``min(size, n_rows)`` of the DataFrame's ``n_rows`` rows, regardless of class."""
    single_stratum = df.withColumn("_all", lit(0))
    return sample_by_class(
        single_stratum, {0: n_rows}, {0: min(size, n_rows)}, salt, "_all"
    ).drop("_all")


def with_holdout(
    df: DataFrame, counts: ClassCounts, n_holdout: int, seed: int = TABULAR_SEED
) -> DataFrame:
    """Add ``side``: ``holdout`` for a stratified sample of ``n_holdout`` rows, and ``train`` for the rest."""
    marked = mark_sample_by_class(
        df, counts, proportional_quotas(counts, n_holdout), "holdout", seed
    )
    return marked.select(
        *df.columns, when(col("kept"), "holdout").otherwise("train").alias("side")
    )


def holdout_size(counts: ClassCounts, holdout: float | int = HOLDOUT_SHARE) -> int:
    """Return the number of holdout rows. ``holdout`` is a fraction (rounded up) or an integer row count."""
    n_rows = sum(counts.values())
    if not 0 <= holdout <= (n_rows if isinstance(holdout, int) else 1):
        raise ValueError(f"cannot hold out {holdout} of {n_rows} rows")
    return (
        holdout
        if isinstance(holdout, int)
        else math.ceil(n_rows * Fraction(str(holdout)))
    )


def with_folds(
    df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = TABULAR_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a stratified ``fold`` by assigning each class's randomly ordered rows to folds round-robin."""
    hashed = df.withColumn("_draw", draw(seed, "fold", "row_id"))
    numbered = row_numbers(hashed, ["label"], ["_draw", "row_id"], "_place", n_rows)
    return numbered.select(
        *df.columns, (col("_place") % n_folds).cast("int").alias("fold")
    )


def _minority_class_count(counts: ClassCounts) -> int:
    return min(counts.get(0, 0), counts.get(1, 0))
