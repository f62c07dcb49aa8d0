"""Frequency, recency and target features for categorical columns, computed per batch.

Joining one table per feature would shuffle the wide rows once per feature. Instead, rows are unpivoted into one
narrow record (a "cell") per row and feature, indexed by a slot number. Each feature family is computed together,
and a pivot restores the wide format, so the number of shuffles is independent of the number of features.

Rare values are counted with a window. Frequent values, which include all hot keys and entire low-cardinality
columns, are counted and pivoted map-side, so they shuffle only one row per input row.
Singleton cells that only carry a count are dropped before the pivot, and their frequency is filled in afterwards.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    posexplode,
    when,
)

from millrace.frames import literal_lookup, literal_table
from millrace.functions.values import composite_key, minute_of_day
from millrace.operators.joins import join_summary, sample_fraction, split_hot_keys
from millrace.operators.ordering import average_ranks, with_range_ids
from millrace.operators.tabular.crosses import numeric_crosses
from millrace.operators.tabular.target_encoding import (
    Key,
    Smoothing,
    TargetEncodings,
    with_jitter,
    key_name,
    key_value,
    source_batch,
)
from millrace.settings import ROWS_PER_TASK
from millrace.sources.batches import batch_sizes

_CELL_KEY = ["batch_no", "slot", "value"]

# Join key for encoding lookups. It starts with a hash because sorts are faster with a high-cardinality first key.
_SOURCE_JOIN_KEY = ["lead", "source_batch", "slot", "value"]

# Replaces null cell values so that plain equi-joins work. Non-null values are prefixed to avoid collisions.
_NULL_SENTINEL = ""

# Replaces a null share until after the pivot, to distinguish it from a dropped singleton cell.
_NULL_SHARE_SENTINEL = -1.0


@dataclass(frozen=True)
class FeatureSet:
    """The features to generate. Values are compared exactly, and null is treated as its own category.

    Attributes:
        counts: ``count_c`` or ``bicount_a_b``, the fraction of the batch's rows with the same value.
        time_counts: ``bicount_c_<time>``, the fraction with the same value and minute of the day.
        recency: ``ke_cnt_c``, the row's newest-first rank among events with the same value, and ``ke_time_c``,
            the seconds since the previous such event.
        targets: ``target_c`` or ``bi_target_a_b``, the value's label rate in the previous labelled batch.
        time_column: the event time column, required by ``time_counts`` and ``recency``.
        crosses: ``bicount_a_b_add``, ``_sub`` and ``_div``, arithmetic on pairs of numeric columns.
        smoothing: how the label rates of rare values are shrunk toward the batch mean.
        noise: whether to add a small deterministic jitter to the label rates.
    """

    counts: Sequence[Key] = ()
    time_counts: Sequence[str] = ()
    recency: Sequence[str] = ()
    targets: Sequence[Key] = ()
    time_column: str | None = None
    crosses: Sequence[Key] = ()
    smoothing: Smoothing = Smoothing()
    noise: bool = False

    def __post_init__(self):
        if (self.time_counts or self.recency) and self.time_column is None:
            raise ValueError("time and recency features need a time column")


@dataclass(frozen=True)
class FeatureFamilies:
    """Flags that enable or disable each feature family."""

    counts: bool = True
    pair_counts: bool = True
    time_counts: bool = True
    recency: bool = True
    targets: bool = True
    pair_targets: bool = False
    crosses: bool = False
    noise: bool = False

    def select(self, features: FeatureSet) -> FeatureSet:
        """Return ``features`` restricted to the enabled families."""

        def filter_keys(
            keys: Sequence[Key], include_singles: bool, include_pairs: bool
        ) -> tuple[Key, ...]:
            return tuple(
                key
                for key in keys
                if (include_singles if len(key) == 1 else include_pairs)
            )

        return replace(
            features,
            counts=filter_keys(features.counts, self.counts, self.pair_counts),
            time_counts=features.time_counts if self.time_counts else (),
            recency=features.recency if self.recency else (),
            targets=filter_keys(features.targets, self.targets, self.pair_targets),
            crosses=features.crosses if self.crosses else (),
            noise=self.noise,
        )


def is_target_feature(name: str) -> bool:
    """Return whether a generated column is derived from labels."""
    return name.startswith(("target_", "bi_target_"))


def with_cross_features(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Add the numeric cross features, which are computed row by row."""
    return df.select(
        "*", *[cross for pair in features.crosses for cross in numeric_crosses(pair)]
    )


def generate_features(
    df: DataFrame,
    features: FeatureSet,
    encodings: TargetEncodings | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_id``, ``batch_no``, ``carried`` columns and all non-cross features. Batches must be complete."""
    outputs = _output_slots(features)
    passthrough_cols = ["batch_no", *carried]
    if not outputs:
        return df.select("row_id", *passthrough_cols)
    if encodings and features.noise:
        jittered = with_jitter(encodings.table).withColumn("encoded", col("jittered"))
        encodings = replace(encodings, table=jittered)
    sizes = batch_sizes(df)
    may_have_hot_keys = max(sizes.values(), default=0) > ROWS_PER_TASK.of(
        df.sparkSession
    )
    cells_to_shuffle, map_side_cells = [], None

    if values := _values_to_count(features):
        rare = _explode_cells(df, values)
        if may_have_hot_keys:
            sample = df.sample(
                sample_fraction(sum(sizes.values()) * len(values)), seed=0
            )
            frequent, rare = split_hot_keys(
                rare, _explode_cells(sample, values), _CELL_KEY
            )
            summary = _with_cell_stats(
                _count_values(frequent), col("n_rows"), features, sizes, encodings
            )
            map_side_cells = join_summary(frequent, summary, _CELL_KEY)
        # Always keep the cells of the first slot so that no row is lost.
        required_slots = [0, *map(_distinct_keys(features).index, features.targets)]
        rare_stats = _with_cell_stats(rare, None, features, sizes, encodings)
        cells_to_shuffle.append(
            rare_stats.where(
                (col("n_rows") > 1)
                | col("slot").isin(required_slots)
                | _is_missing_time(features)
            )
        )
    if features.recency:
        cells_to_shuffle.append(
            _recency_cells(
                df, features, len(values), sum(sizes.values()), may_have_hot_keys
            )
        )
    if carried or not values:
        # This placeholder cell also preserves rows that have no other cell because their time is null.
        cells_to_shuffle.append(df.select("row_id", *passthrough_cols))

    # A row's cells are now spread across partitions, so repartition by row before the pivot widens them.
    cells = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), cells_to_shuffle
    ).repartition("row_id")
    pivoted = _pivot(cells, outputs, passthrough_cols)
    if map_side_cells is not None:
        combined = pivoted.unionByName(
            _pivot(map_side_cells, outputs, ["batch_no"]), allowMissingColumns=True
        )
        pivoted = combined.groupBy("row_id").agg(
            *[F.max(name).alias(name) for name in (*passthrough_cols, *outputs)]
        )
    return _fill_singleton_shares(
        pivoted,
        [name for name, (_, column) in outputs.items() if column == "share"],
        sizes,
    )


def target_encode_cells(
    df: DataFrame, keys: Sequence[Key], encodings: TargetEncodings
) -> DataFrame:
    """Return target features in long format: per row and key, ``encoded`` and whether the value was ``seen``."""
    cells = _explode_cells(df, [key_value(key) for key in keys])
    summary = _with_encodings(
        _count_values(cells), keys, encodings, list(batch_sizes(df))
    )
    feature = get(
        lit([key_name(key) for key in keys]).cast("array<string>"), "slot"
    ).alias("feature")
    return join_summary(cells, summary, _CELL_KEY).select(
        "row_id", feature, "seen", "encoded"
    )


def target_encode_label_counts(
    encodings: TargetEncodings, keys: Sequence[Key]
) -> DataFrame:
    """Return label counts per fitted batch after the first, with ``seen`` and ``encoded`` from the previous one."""
    counts = _encodings_to_cells(encodings.table, keys).select(
        *_CELL_KEY, "feature", "n_rows", "n_pos"
    )
    return _with_encodings(counts, keys, encodings, sorted(encodings.priors)[1:])


def _distinct_keys(features: FeatureSet) -> list[Key]:
    """Deduplicate the count and target keys, so that a key used for both takes a single slot."""
    return list(dict.fromkeys([*features.counts, *features.targets]))


def _output_slots(features: FeatureSet) -> dict[str, tuple[int, str]]:
    """Map each feature to its slot and cell column. Slots are assigned to keys, then time counts, then recency."""

    def feature_name(single_prefix: str, pair_prefix: str, key: Key) -> str:
        return "_".join([single_prefix if len(key) == 1 else pair_prefix, *key])

    keys = _distinct_keys(features)
    time_slots = list(enumerate(features.time_counts, len(keys)))
    recency_slots = list(enumerate(features.recency, len(keys) + len(time_slots)))
    return (
        {
            feature_name("count", "bicount", key): (keys.index(key), "share")
            for key in features.counts
        }
        | {
            f"bicount_{column}_{features.time_column}": (slot, "share")
            for slot, column in time_slots
        }
        | {f"ke_cnt_{column}": (slot, "rank") for slot, column in recency_slots}
        | {f"ke_time_{column}": (slot, "gap") for slot, column in recency_slots}
        | {
            feature_name("target", "bi_target", key): (keys.index(key), "encoded")
            for key in features.targets
        }
    )


def _values_to_count(features: FeatureSet) -> list[Column]:
    values = [key_value(key) for key in _distinct_keys(features)]
    for column in features.time_counts:
        minute = minute_of_day(col(features.time_column)).cast("string")
        values.append(
            when(
                col(features.time_column).isNotNull(),
                composite_key(col(column), minute),
            )
        )
    return values


def _cell_value() -> Column:
    return coalesce(concat(lit("="), "raw_value"), lit(_NULL_SENTINEL))


def _explode_cells(
    df: DataFrame, values: Sequence[Column], *extra_cols: Column
) -> DataFrame:
    """Unpivot ``values`` into one cell per row and value, with the value's index as ``slot``."""
    cells = posexplode(array(*values).cast("array<string>")).alias("slot", "raw_value")
    return (
        df.select("row_id", "batch_no", *extra_cols, cells)
        .withColumn("value", _cell_value())
        .drop("raw_value")
    )


def _encodings_to_cells(table: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Filter the encodings to ``keys`` and add the ``slot`` and ``value`` columns used to join them to cells."""
    slots = {key_name(key): slot for slot, key in enumerate(keys)}
    slot = literal_lookup(col("feature"), slots).cast("int")
    return table.where(col("feature").isin(list(slots))).withColumns(
        {"slot": slot, "value": _cell_value()}
    )


def _with_key_hash(cells: DataFrame) -> DataFrame:
    return cells.withColumn("lead", F.hash(*_SOURCE_JOIN_KEY[1:]))


def _count_values(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_CELL_KEY).agg(F.count("*").alias("n_rows"))


def _with_encodings(
    cells: DataFrame,
    keys: Sequence[Key],
    encodings: TargetEncodings,
    batches: Sequence[int],
    repartition: bool = False,
) -> DataFrame:
    """Add ``source_batch``, ``seen`` and ``encoded`` to the cells of ``batches``. The cells must have no hot keys.

    With ``repartition``, cells are shuffled by join key before adding the ``lead`` hash, which compresses poorly.
    """
    source_batches = {batch: source_batch(encodings.priors, batch) for batch in batches}
    batch_lookup = literal_table(
        cells.sparkSession,
        [
            (batch, source, encodings.priors.get(source))
            for batch, source in source_batches.items()
        ],
        "batch_no int, source_batch int, prior double",
    )
    source_encodings = encodings.table.where(
        col("batch_no").isin(sorted(set(source_batches.values()) - {None}))
    )
    fitted = _encodings_to_cells(source_encodings, keys).select(
        col("batch_no").alias("source_batch"), "slot", "value", "encoded"
    )
    cells = cells.join(broadcast(batch_lookup), "batch_no")
    if repartition:
        cells = cells.repartition(F.hash(*_SOURCE_JOIN_KEY[1:]), *_SOURCE_JOIN_KEY[1:])
    joined = _with_key_hash(cells).join(
        _with_key_hash(fitted), _SOURCE_JOIN_KEY, "left"
    )
    encoding_cols = {
        "seen": col("encoded").isNotNull(),
        "encoded": coalesce("encoded", "prior"),
    }
    return joined.withColumns(encoding_cols).drop("prior")


def _with_cell_stats(
    cells: DataFrame,
    count: Column | None,
    features: FeatureSet,
    sizes: Mapping[int, int],
    encodings: TargetEncodings | None,
) -> DataFrame:
    """Add ``n_rows``, ``share`` and, for targets, ``encoded``. If ``count`` is None, count cells with a window."""
    spark = cells.sparkSession
    keys = _distinct_keys(features)
    partition_keys = [F.hash(*_CELL_KEY), *_CELL_KEY]
    if features.targets:
        cells = _with_encodings(
            cells,
            keys,
            encodings or TargetEncodings.empty(spark),
            list(sizes),
            count is None,
        )
        # Start with the join keys so that the window reuses the join's shuffle.
        partition_keys = [*_SOURCE_JOIN_KEY, "batch_no"]
    count = (
        F.count("*").over(Window.partitionBy(*partition_keys))
        if count is None
        else count
    )
    share = when(_is_missing_time(features), _NULL_SHARE_SENTINEL).otherwise(
        col("n_rows") / col("batch_size")
    )
    return (
        _with_batch_size(cells.withColumn("n_rows", count), sizes)
        .withColumn("share", share)
        .drop("batch_size")
    )


def _is_missing_time(features: FeatureSet) -> Column:
    return (col("slot") >= len(_distinct_keys(features))) & (
        col("value") == _NULL_SENTINEL
    )


def _with_batch_size(
    df: DataFrame, sizes: Mapping[int, int], how: str = "inner"
) -> DataFrame:
    sizes_df = literal_table(
        df.sparkSession, sizes.items(), "batch_no int, batch_size bigint"
    )
    return df.join(broadcast(sizes_df), "batch_no", how)


def _fill_singleton_shares(
    pivoted: DataFrame, names: Sequence[str], sizes: Mapping[int, int]
) -> DataFrame:
    """Fill the shares of dropped singleton cells with ``1 / batch_size``, and convert the sentinel back to null."""
    shares = {
        name: nullif(coalesce(name, 1 / col("batch_size")), lit(_NULL_SHARE_SENTINEL))
        for name in names
    }
    return (
        _with_batch_size(pivoted, sizes, "left")
        .withColumns(shares)
        .select(*pivoted.columns)
        if names
        else pivoted
    )


def _recency_cells(
    df: DataFrame,
    features: FeatureSet,
    first_slot: int,
    n_rows: int,
    may_have_hot_keys: bool,
) -> DataFrame:
    """Build recency cells with ``rank`` and ``gap``. Rows with a null time are not ranked and produce no cells."""
    time = col(features.time_column)
    values = [col(column) for column in features.recency]
    events = _explode_cells(df.where(time.isNotNull()), values, (-time).alias("age"))
    if may_have_hot_keys:
        events = with_range_ids(events, _CELL_KEY, ["age"], n_rows * len(values))
    return average_ranks(events, _CELL_KEY, "age", "row_id").select(
        "row_id",
        "batch_no",
        (col("slot") + first_slot).alias("slot"),
        col("age_rank").alias("rank"),
        (col("age_next") - col("age")).alias("gap"),
    )


def _pivot(
    cells: DataFrame, outputs: Mapping[str, tuple[int, str]], own: Sequence[str]
) -> DataFrame:
    def aggregate_slot(slot: int, column: str) -> Column:
        return (
            F.max(when(col("slot") == slot, col(column)))
            if column in cells.columns
            else lit(None)
        )

    feature_cols = [
        aggregate_slot(*source).alias(name) for name, source in outputs.items()
    ]
    return cells.groupBy("row_id").agg(
        *[F.max(name).alias(name) for name in own], *feature_cols
    )
