"""Skew-aware joins that keep partitions balanced when the data has hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from millrace.settings import BROADCAST_BYTES
from millrace.sources.storage import materialize, materialize_with_totals

_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32

# Together these allow at most 250,000 hot keys and limit any other key to about 1e-5 of the rows.
_SAMPLE_ROWS = 2_000_000
_MIN_RECURRENCES = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on keys that have the same name on both sides."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame fits the broadcast limit, otherwise a sort-merge join."""
    n_bytes = df.agg(F.sum(_row_bytes(df))).first()[0] or 0
    return (
        broadcast(df)
        if n_bytes <= BROADCAST_BYTES.of(df.sparkSession)
        else df.hint("merge")
    )


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to its per-key summary without shuffling a hot key to a single task.

    ``summary`` must have one row for every key in ``df``, with that key's row count in ``n_rows``.
    The whole summary is broadcast if its estimated size fits the broadcast limit. Otherwise a key is broadcast
    only if its fraction of the rows is at least the fraction of the limit it would use. These fractions sum to
    at most 1, so the broadcast cannot exceed the limit and only rare keys go through the shuffle join.
    """
    broadcast_limit = BROADCAST_BYTES.of(df.sparkSession)
    row_bytes = _row_bytes(summary)
    summary, (total_rows, total_bytes) = materialize_with_totals(
        summary, col("n_rows"), row_bytes
    )
    if total_bytes <= broadcast_limit:
        return join_null_safe(df, broadcast(summary), keys)

    is_hot = col("n_rows") / total_rows >= row_bytes / broadcast_limit
    hot_summary = broadcast(summary.where(is_hot))
    rare_df = join_null_safe(df, hot_summary, keys, "left_anti")
    rare_joined_df = join_null_safe(rare_df, summary.where(~is_hot).hint("merge"), keys)
    return join_null_safe(df, hot_summary, keys).unionByName(rare_joined_df)


def sample_fraction(n_rows: int) -> float:
    """Return the sampling fraction required by :func:`split_hot_keys`."""
    return min(1.0, _SAMPLE_ROWS / n_rows)


def split_hot_keys(
    df: DataFrame, sample_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into hot-key rows, which aggregate well, and rare-key rows, which are safe to shuffle by key.

    A key is hot if it occurs at least ``_MIN_RECURRENCES`` times in the bounded sample. The sample only determines
    which output a key goes to, and all rows with the same key go to the same output.
    """
    key_counts = sample_df.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    hot_hashes = key_counts.where(col("count") >= _MIN_RECURRENCES).drop("count")
    hot_lookup = broadcast(materialize(hot_hashes))
    condition = xxhash64(*keys) == col("_key_hash")
    return df.join(hot_lookup, condition, "left_semi"), df.join(
        hot_lookup, condition, "left_anti"
    )


def _row_bytes(df: DataFrame) -> Column:
    return sum(map(_field_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES).cast("bigint"))


def _field_bytes(field: StructField) -> Column:
    """Estimate the size in Spark's row format of a scalar, string, numeric array or array of numeric structs."""
    if isinstance(field.dataType, StringType | BinaryType):
        return _WORD_BYTES + coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        element_words = (
            2 + len(element_type) if isinstance(element_type, StructType) else 1
        )
        return _WORD_BYTES * (
            2 + element_words * coalesce(array_size(field.name), lit(0))
        )
    return lit(_WORD_BYTES)
