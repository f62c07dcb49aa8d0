"""Exact row numbers, running sums, ranks and order statistics within groups of any size.

A window sorts each group in a single task. This module samples the input to detect groups that are too large
for that and to pick boundaries that split them into consecutive ranges. Each range is its own window partition,
and a summary table with one row per range supplies the cumulative offsets. Sampling affects only load balancing,
never the results. There are at most ``MAX_RANGE_BOUNDARIES`` boundaries, which bounds the summary table's size.

The input is scanned more than once, so materialise it first if it is expensive. Order columns must be non-null.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lead,
    lit,
    rank,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.operators.joins import join_null_safe, join_summary
from millrace.settings import ROWS_PER_TASK
from millrace.sources.storage import materialize_counted, materialize_with_totals

RANGE_COLUMN = "_range"
MAX_RANGE_BOUNDARIES = 32_768

_SAMPLES_PER_RANGE = 32


def with_range_ids(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n_rows: int | None = None,
    range_rows: int | None = None,
) -> DataFrame:
    """Add ``RANGE_COLUMN``, an ordered range id within each oversized group, if any group is oversized.

    The id is null for groups that are not split. Rows equal to a boundary get their own range with an odd
    id, so ties never span ranges and very frequent values can be identified. ``n_rows`` is an upper bound
    on the row count; passing it avoids a count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    range_rows = max(
        range_rows or ROWS_PER_TASK.of(df.sparkSession),
        math.ceil(n_rows / MAX_RANGE_BOUNDARIES),
    )
    if n_rows <= range_rows:
        return df

    stride = min(_SAMPLES_PER_RANGE, range_rows)
    sort_key = struct(*order_cols)
    sample = df.sample(stride / range_rows, seed=0).select(
        xxhash64(*group_cols).alias("_group"), sort_key.alias("point")
    )
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy("point"))
    boundaries = sample.withColumn("place", row_number).where(
        col("place") % stride == 0
    )
    group_boundaries = boundaries.groupBy("_group").agg(
        sort_array(collect_set("point")).alias("_cuts")
    )
    group_boundaries, (n_boundaries,) = materialize_with_totals(
        group_boundaries, size("_cuts")
    )
    if not n_boundaries:
        return df

    # Binary search for the number of boundaries below the row, unrolled so that Spark can compile it.
    n_below = col("_below")
    searched = df.join(
        broadcast(group_boundaries), xxhash64(*group_cols) == col("_group"), "left"
    )
    searched = searched.withColumn("_below", when(col("_group").isNotNull(), 0))
    for step in (2**power for power in reversed(range(n_boundaries.bit_length()))):
        is_above_boundary = get("_cuts", n_below + (step - 1)) < sort_key
        searched = searched.withColumn(
            "_below", when(is_above_boundary, n_below + step).otherwise(n_below)
        )
    range_id = 2 * n_below + get("_cuts", n_below).eqNullSafe(sort_key).cast("int")
    # The explode blocks predicate pushdown. A filter pushed into the search would triple in size at every step.
    return searched.select(*df.columns, explode(array(range_id)).alias(RANGE_COLUMN))


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
    n_rows: int | None = None,
) -> DataFrame:
    """For each entry in ``sums``, add the inclusive running sum as ``name`` and the group total as ``name_total``.

    ``order_cols`` must uniquely identify a row within its group.
    """
    ranged = with_range_ids(df, group_cols, order_cols, n_rows)
    has_ranges = RANGE_COLUMN in ranged.columns
    partition_keys = [*group_cols, RANGE_COLUMN] if has_ranges else list(group_cols)
    window = _window(partition_keys, order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = ranged.select(
        "*",
        *[
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ],
        *[
            F.sum(value).over(full_window).alias(f"{name}_total")
            for name, value in sums.items()
        ],
    )
    if not has_ranges:
        return local_sums

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = _aggregate_per_range(
        ranged, group_cols, *[F.sum(value).alias(name) for name, value in sums.items()]
    ).select(
        *partition_keys,
        *[F.sum(name).over(preceding_window).alias(f"_{name}_before") for name in sums],
        *[F.sum(name).over(group_window).alias(f"_{name}_total") for name in sums],
    )
    return join_null_safe(
        local_sums, broadcast(offsets), partition_keys, "left"
    ).select(
        *df.columns,
        *[
            (col(name) + coalesce(f"_{name}_before", lit(0))).alias(name)
            for name in sums
        ],
        *[
            coalesce(f"_{name}_total", f"{name}_total").alias(f"{name}_total")
            for name in sums
        ],
    )


def row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add the zero-based row number within each group as ``name``, and the group size as ``name_total``."""
    return running_sums(df, group_cols, order_cols, {name: lit(1)}, n_rows).withColumn(
        name, col(name) - 1
    )


def average_ranks(
    ranged: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Rank ``value_col`` in ascending order from 1 within each group, giving ties their average rank.

    Adds ``<value_col>_rank`` and ``<value_col>_next``. The latter is the next larger value, or null if that value
    or the row's own is tied. ``id_col`` is an integer column that is unique within a group. ``ranged`` should come
    from :func:`with_range_ids` unless all groups are known to be small.
    """
    rank_name = f"{value_col}_rank"
    next_name = f"{value_col}_next"
    all_tied = col(RANGE_COLUMN) % 2 == 1
    has_ranges = RANGE_COLUMN in ranged.columns
    # A range of equal values needs no sorting, so salt its partition key with the id to spread the rows.
    window = _window(
        (
            [*group_cols, RANGE_COLUMN, when(all_tied, col(id_col))]
            if has_ranges
            else group_cols
        ),
        [value_col],
    )
    min_rank = rank().over(window)
    max_rank = count("*").over(window)
    next_value = lead(value_col, 1).over(window)
    second_next_value = lead(value_col, 2).over(window)
    local_ranks = ranged.withColumns(
        {
            rank_name: (min_rank + max_rank) / 2,
            next_name: when(
                (min_rank == max_rank) & ~next_value.eqNullSafe(second_next_value),
                next_value,
            ),
            "_ends_range_alone": (min_rank == max_rank) & next_value.isNull(),
        }
    )
    if not has_ranges:
        return local_ranks.drop("_ends_range_alone")

    joined = join_null_safe(
        local_ranks,
        broadcast(_summarise_ranges(ranged, group_cols, value_col, id_col)),
        [*group_cols, RANGE_COLUMN],
        "left",
    )
    rank_in_range = when(all_tied, (col("_size") + 1) / 2).otherwise(col(rank_name))
    cross_range_next = when(all_tied & (col("_size") > 1), None).when(
        col("_ends_range_alone"), col("_next_start")
    )
    return joined.select(
        *ranged.drop(RANGE_COLUMN).columns,
        (coalesce("_before", lit(0)) + rank_in_range).alias(rank_name),
        cross_range_next.otherwise(col(next_name)).alias(next_name),
    )


def kth_smallest(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    k_col: str,
    bucket: Column,
) -> DataFrame:
    """Return each group's k-th row (one-based) and its size as ``n_rows``, without shuffling the full input.

    ``k_col`` must be constant within a group and between 1 and the group size. ``bucket`` must be
    non-decreasing in ``order_cols`` and have bounded cardinality. A histogram locates the bucket
    that contains the k-th row, and only that bucket is sorted.
    """
    bucketed = df.select(*group_cols, *order_cols, k_col, bucket.alias("_bucket"))
    histogram = bucketed.groupBy(*group_cols, k_col, "_bucket").count()
    group_window = Window.partitionBy(*group_cols)
    n_preceding = F.sum("count").over(group_window.orderBy("_bucket")) - col("count")
    target_buckets = histogram.select(
        *group_cols,
        "count",
        col("_bucket").alias("_wanted_bucket"),
        (col(k_col) - 1 - n_preceding).alias("_wanted_place"),
        F.sum("count").over(group_window).alias("n_rows"),
    ).where(col("_wanted_place").between(0, col("count") - 1))
    candidates = join_summary(bucketed, target_buckets, group_cols).where(
        col("_bucket") == col("_wanted_bucket")
    )
    candidates, n_rows = materialize_counted(
        candidates.select(*group_cols, *order_cols, "n_rows", "_wanted_place")
    )
    numbered = row_numbers(candidates, group_cols, order_cols, "_place", n_rows)
    return numbered.where(col("_place") == col("_wanted_place")).select(
        *group_cols, *order_cols, "n_rows"
    )


def _window(
    partition_keys: Sequence[str | Column], order_cols: Sequence[str]
) -> WindowSpec:
    """Build a window with a leading hash key, because Spark sorts faster when the first key has high cardinality."""
    return Window.partitionBy(F.hash(*partition_keys), *partition_keys).orderBy(
        *order_cols
    )


def _aggregate_per_range(
    ranged: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        ranged.where(col(RANGE_COLUMN).isNotNull())
        .groupBy(*group_cols, RANGE_COLUMN)
        .agg(*aggregates)
    )


def _summarise_ranges(
    ranged: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each range's size, its row offset, and the next range's first value if that value is not tied."""
    # The minimum value is unique if and only if its lowest and highest ids are equal.
    ranges = _aggregate_per_range(
        ranged,
        group_cols,
        count("*").alias("_size"),
        F.min(struct(value_col, col(id_col).alias("id"))).alias("low"),
        F.min(struct(value_col, bitwise_not(id_col).alias("id"))).alias("high"),
    )
    unique_min = when(col("low.id") == bitwise_not("high.id"), col("low")[value_col])
    window = Window.partitionBy(*group_cols).orderBy(RANGE_COLUMN)
    return ranges.select(
        *group_cols,
        RANGE_COLUMN,
        "_size",
        F.sum("_size")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
        lead(unique_min).over(window).alias("_next_start"),
    )
