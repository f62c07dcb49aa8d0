"""Smoothed target encoding of categorical values (Micci-Barreca, 2001), fitted separately on each batch."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    get,
    lit,
    posexplode,
)

from millrace.frames import collect_bounded, literal_table
from millrace.functions.hashing import standard_normal
from millrace.functions.values import composite_key
from millrace.settings import TABULAR_SEED
from millrace.sources.storage import materialize

# The categorical columns that are counted or encoded together: a single column or a pair.
Key = tuple[str, ...]

JITTER_LEVEL = 0.0001

ENCODINGS_SCHEMA = (
    "batch_no int, feature string, raw_value string, n_rows bigint, n_pos bigint, "
    "label_mean double, prior_mean double, encoded double"
)


def key_name(key: Key) -> str:
    """Return the feature name under which a key's encodings are stored."""
    return "+".join(key)


def key_value(key: Key) -> Column:
    """Combine the key's columns into a single string column."""
    return composite_key(*map(col, key))


def single_column_keys(columns: Sequence[str]) -> tuple[Key, ...]:
    """Wrap each column in a single-column key."""
    return tuple((column,) for column in columns)


@dataclass(frozen=True)
class Smoothing:
    """Sigmoid smoothing: category mean and prior have equal weight at ``midpoint`` rows; ``width`` sets the scale."""

    midpoint: float = 20
    width: float = 10

    def __post_init__(self):
        if self.width <= 0:
            raise ValueError("the smoothing width must be positive")


@dataclass(frozen=True)
class TargetEncodings:
    """A table with ``ENCODINGS_SCHEMA``, and the prior (mean label) of each batch that it covers."""

    table: DataFrame
    priors: Mapping[int, float]

    @classmethod
    def empty(cls, spark: SparkSession) -> "TargetEncodings":
        """Return empty encodings, for use before any labels are available."""
        return cls(literal_table(spark, [], ENCODINGS_SCHEMA), {})

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[Key], smoothing: Smoothing = Smoothing()
    ) -> "TargetEncodings":
        """Fit all keys in one aggregation over the labelled rows."""
        if not keys:
            return cls.empty(df.sparkSession)
        return cls.from_counts(materialize(label_counts(df, keys)), smoothing)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, smoothing: Smoothing = Smoothing()
    ) -> "TargetEncodings":
        """Build smoothed encodings from the result of :func:`label_counts`, which is read twice."""
        # Every key counts each labelled row once, so the totals over all keys give the batch's mean.
        batch_means = counts.groupBy("batch_no").agg(F.sum("n_pos") / F.sum("n_rows"))
        priors = dict(collect_bounded(batch_means, "batches"))
        priors_df = literal_table(
            counts.sparkSession, priors.items(), "batch_no int, prior_mean double"
        )
        label_mean = col("n_pos") / col("n_rows")
        weight = 1 / (1 + exp((smoothing.midpoint - col("n_rows")) / smoothing.width))
        table = counts.join(broadcast(priors_df), "batch_no").select(
            *counts.columns,
            label_mean.alias("label_mean"),
            "prior_mean",
            (col("prior_mean") * (1 - weight) + label_mean * weight).alias("encoded"),
        )
        return cls(table, priors)

    @classmethod
    def from_table(cls, table: DataFrame) -> "TargetEncodings":
        """Restore encodings from their stored table."""
        priors = table.groupBy("batch_no").agg(F.max("prior_mean"))
        return cls(table, dict(collect_bounded(priors, "batches")))


def source_batch(labelled_batches: Iterable[int], batch_no: int) -> int | None:
    """Return the batch whose encodings apply to ``batch_no``: the latest labelled batch before it, if any."""
    return max(
        (labelled for labelled in labelled_batches if labelled < batch_no), default=None
    )


def label_counts(df: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Count labelled and positive rows per batch, key and value. Also supports streaming DataFrames."""
    values = posexplode(array(*map(key_value, keys))).alias("slot", "raw_value")
    cells = df.where(col("label").isNotNull()).select("batch_no", "label", values)
    counts = cells.groupBy("batch_no", "slot", "raw_value").agg(
        count("*").alias("n_rows"), F.sum("label").alias("n_pos")
    )
    feature = get(lit([key_name(key) for key in keys]), "slot")
    return counts.select(
        "batch_no", feature.alias("feature"), "raw_value", "n_rows", "n_pos"
    )


def with_jitter(
    encodings: DataFrame, noise_level: float = JITTER_LEVEL, seed: int = TABULAR_SEED
) -> DataFrame:
    """Add ``jittered``: the encoding with deterministic multiplicative noise to break ties."""
    noise = standard_normal(
        seed, "batch_no", "feature", col("raw_value").isNull(), "raw_value"
    )
    return encodings.withColumn("jittered", col("encoded") * (1 + noise_level * noise))
