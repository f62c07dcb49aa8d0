"""Jobs that ingest tabular batches, profile their columns and select which columns to keep."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
)

from millrace.frames import collect_bounded, literal_table, repartition_if_needed
from millrace.functions.hashing import category_code
from millrace.operators.tabular import profiling, sizing
from millrace.operators.tabular.assembly import split_sides
from millrace.operators.tabular.correlation import column_correlations
from millrace.operators.tabular.sampling import class_counts_by_batch
from millrace.sources import storage
from millrace.sources.batches import (
    feature_columns,
    first_batch,
    read_descriptor,
    read_labels,
    read_rows,
    with_labels,
)
from millrace.sources.partitioned_table import PartitionedTable


def ingest_batch(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Validate raw batches against their descriptor and write them with labels, partitioned by batch.

    If ``table_dir`` already contains batches, reloaded partitions are overwritten and the rest are preserved.
    """
    rows = read_rows(spark, data_dir, read_descriptor(spark, data_dir))
    table = PartitionedTable(spark, table_dir or storage.new_folder(spark, "batches"))
    table.recover()
    # Skip staging on the initial load, since there is no existing data to protect.
    write = table.replace if table.partitions() else table.add
    write(
        with_labels(repartition_if_needed(rows, "row_id"), read_labels(spark, data_dir))
    )
    return table.read()


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's distinct count, missing percentage and most frequent value's percentage per batch."""
    profiles = profiling.profile(
        repartition_if_needed(read_rows(spark, data_dir), "row_id")
    )
    return profiles.select(
        "batch_no", "feature", "n_rows", "n_unique", "pct_missing", "pct_top", "dtype"
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate column profiles across all batches in a single pass, using sketches."""
    return profiling.approximate_profile(
        repartition_if_needed(read_rows(spark, data_dir), "row_id")
    )


def screen_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each batch's uninformative columns, and write the rows without the columns flagged in the first batch."""
    folder = storage.output_folder(spark, output_dir, "screened")
    rows = repartition_if_needed(read_rows(spark, data_dir), "row_id")
    screening_results = storage.write_table(
        profiling.screen(rows), f"{folder}/verdicts"
    )
    storage.write_table(
        rows.drop(*profiling.dropped_columns(first_batch(screening_results))),
        f"{folder}/rows",
    )
    return screening_results


def drop_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the time, numeric and categorical columns that are empty or constant in the first batch."""
    rows = read_rows(spark, data_dir)
    screening_results = profiling.screen(
        first_batch(rows).drop(*feature_columns(rows.columns, ["mv"]))
    )
    return rows.drop(
        *profiling.dropped_columns(
            screening_results.where(col("reason").isin("empty", "constant"))
        )
    )


def drop_low_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that are almost entirely missing or near-constant in the first batch."""
    rows = read_rows(spark, data_dir)
    return rows.drop(*profiling.dropped_columns(profiling.screen(first_batch(rows))))


def detect_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each batch's event time: the first time column with no nulls and a nonzero span of at most two days."""
    return profiling.time_candidates(read_rows(spark, data_dir))


def downcast_numeric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows with each numeric column downcast to the narrowest type that fits its range; return the types."""
    folder = storage.output_folder(spark, output_dir, "narrowed")
    rows = read_rows(spark, data_dir)
    types = profiling.narrow_types(rows, feature_columns(rows.columns, ["num"]))
    types = storage.write_table(types, f"{folder}/types")
    casts = {
        row.feature: col(row.feature).cast(row.narrow_type)
        for row in collect_bounded(types, "columns")
    }
    storage.write_table(
        repartition_if_needed(rows, "row_id").withColumns(casts), f"{folder}/rows"
    )
    return types


def split_labelled(
    spark: SparkSession,
    data_dir: str,
    dropped: Sequence[str] = ("time_3", "num_6", "num_7", "cat_7"),
    drifting: Sequence[str] = ("num_4", "cat_6"),
) -> DataFrame:
    """Split the rows into training and scoring sets, excluding dropped and drifting columns."""
    rows = with_labels(read_rows(spark, data_dir), read_labels(spark, data_dir))
    return split_sides(rows, [*dropped, *drifting])


def top_correlations(spark: SparkSession, data_dir: str, n_pairs: int = 5) -> DataFrame:
    """Return the most strongly correlated pairs of time and numeric columns, which are likely redundant."""
    rows = repartition_if_needed(read_rows(spark, data_dir), "row_id")
    pairs = column_correlations(rows, feature_columns(rows.columns, ["time", "num"]))
    # Treat correlations that differ only by floating-point error as ties, and break ties by pair order.
    sort_key = -F.round(F.abs("correlation"), 10)
    pair_structs = pairs.select(
        F.struct(sort_key.alias("weakness"), *pairs.columns).alias("pair")
    )
    top_pairs = (
        pair_structs.orderBy("pair")
        .limit(n_pairs)
        .agg(sort_array(collect_list("pair")).alias("pairs"))
    )
    return top_pairs.select(posexplode("pairs").alias("index", "pair")).select(
        (col("index") + 1).alias("place"),
        "pair.feature_a",
        "pair.feature_b",
        "pair.n_rows",
        "pair.correlation",
    )


def size_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size tier, history window and feature rates each batch would get if it were the first batch."""
    descriptor = read_descriptor(spark, data_dir)
    rows = with_labels(read_rows(spark, data_dir), read_labels(spark, data_dir))
    report = []
    for batch_no, class_counts in class_counts_by_batch(rows).items():
        score = sizing.size_score(class_counts, descriptor)
        tier = sizing.tier_for(score)
        report.append(
            (
                batch_no,
                sizing.balanced_size(class_counts),
                score,
                tier.tier,
                tier.window_batches,
            )
            + (
                tier.count_rate,
                tier.recency_rate,
                tier.target_rate,
                tier.skip_rate,
                tier.use_folds,
            )
        )
    return literal_table(
        spark,
        report,
        "batch_no int, n_balanced bigint, size_score double, tier int, window_batches int, "
        "count_rate double, recency_rate double, target_rate double, skip_rate double, use_folds boolean",
    )


def hash_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode categorical values with a stable hash. Bucket counts are derived from the first batch and saved."""
    return _hash_encode_columns(spark, data_dir, "cat", output_dir)


def hash_multivalue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hash-encode multi-value columns like :func:`hash_categories`, treating each whole string as one value."""
    return _hash_encode_columns(spark, data_dir, "mv", output_dir)


def _hash_encode_columns(
    spark: SparkSession, data_dir: str, role: str, output_dir: str | None
) -> DataFrame:
    folder = storage.output_folder(spark, output_dir, "codes")
    rows = read_rows(spark, data_dir)
    moduli = profiling.code_moduli(
        first_batch(rows).select("batch_no", *feature_columns(rows.columns, [role]))
    )
    storage.write_json_record(spark, f"{folder}/moduli.json", moduli)
    structs = [
        F.struct(
            lit(column),
            col(column),
            lit(modulus).cast("int"),
            category_code(column, modulus),
        )
        for column, modulus in moduli.items()
    ]
    struct_type = (
        "struct<feature: string, raw_value: string, modulus: int, code: bigint>"
    )
    encoded_array = array(*[struct.cast(struct_type) for struct in structs]).cast(
        f"array<{struct_type}>"
    )
    return rows.select("row_id", inline(encoded_array))
