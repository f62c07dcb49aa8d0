"""Readers for batched tabular data, its dataset descriptor and its late-arriving labels.

Feature columns are named by role and index: ``time_0``, ``num_3``, ``cat_1`` or ``mv_0`` (a
multi-value column). ``row_id`` identifies a row and ``batch_no`` orders the batches.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from millrace.frames import collect_bounded
from millrace.functions.values import as_category, as_number
from millrace.sources.tables import read_table, table_path

NUMBER_ROLES = ("time", "num")
CATEGORY_ROLES = ("cat", "mv")
ROLES = NUMBER_ROLES + CATEGORY_ROLES


def role_of(column: str) -> str | None:
    """Return the role of a raw feature column, or None for keys, labels and generated features."""
    role, _, suffix = column.partition("_")
    return role if role in ROLES and suffix.isdigit() else None


def feature_columns(columns: Iterable[str], roles: Iterable[str] = ROLES) -> list[str]:
    """Return the columns whose role is in ``roles``, preserving their order."""
    return [column for column in columns if role_of(column) in roles]


@dataclass(frozen=True)
class DatasetDescriptor:
    """Dataset metadata: column counts per role and the training time budget in seconds."""

    name: str
    role_counts: Mapping[str, int]
    n_features: int
    time_budget: int

    @property
    def schema(self) -> StructType:
        """The declared schema of the dataset."""
        features = [
            f"{role}_{index} {'double' if role in NUMBER_ROLES else 'string'}"
            for role in ROLES
            for index in range(self.role_counts[role])
        ]
        return StructType.fromDDL(
            ", ".join(["row_id bigint", "batch_no int", *features])
        )

    def validate(self, columns: Iterable[str]) -> None:
        """Raise ``ValueError`` unless the feature columns match the declared schema and total feature count."""
        features = feature_columns(columns)
        if len(features) != self.n_features or set(features) != set(
            feature_columns(self.schema.names)
        ):
            raise ValueError(
                f"data set {self.name} declares {self.n_features} feature columns, {dict(self.role_counts)}, "
                f"but its rows have {len(features)}, {dict(Counter(map(role_of, features)))}"
            )


def read_descriptor(spark: SparkSession, data_dir: str) -> DatasetDescriptor:
    """Read the descriptor from the single-row ``dataset_info`` table."""
    (info,) = collect_bounded(
        read_table(spark, data_dir, "dataset_info"), "descriptor", max_rows=1
    )
    role_counts = {role: info[f"n_{role}"] for role in ROLES}
    return DatasetDescriptor(
        info.dataset_name, role_counts, info.n_features, info.time_budget
    )


def normalize(df: DataFrame) -> DataFrame:
    """Cast numeric and time features to double, replacing NaN with null, and categorical features to string."""
    converters = dict.fromkeys(NUMBER_ROLES, as_number) | dict.fromkeys(
        CATEGORY_ROLES, as_category
    )
    fields = [field for field in df.schema if role_of(field.name)]
    return df.withColumns(
        {
            field.name: converters[role_of(field.name)](col(field.name), field.dataType)
            for field in fields
        }
    )


def read_rows(
    spark: SparkSession, data_dir: str, descriptor: DatasetDescriptor | None = None
) -> DataFrame:
    """Read and normalize all batches. If a descriptor is given, validate the columns and apply its schema."""
    path = table_path(data_dir, "batch_rows")
    df = spark.read.parquet(path)
    if descriptor is not None:
        descriptor.validate(df.columns)
        df = spark.read.schema(descriptor.schema).parquet(path)
    return normalize(df)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labels, including duplicates, nulls and labels with no matching row."""
    return read_table(spark, data_dir, "batch_labels")


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Keep the maximum non-null label per ``row_id``. Partial aggregation combines duplicates before the shuffle."""
    return (
        labels.where(col("label").isNotNull())
        .groupBy("row_id")
        .agg(F.max("label").alias("label"))
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the deduplicated labels on ``row_id``. Unmatched rows keep their existing label, or get null."""
    existing_label = col("label") if "label" in df.columns else lit(None)
    joined = df.join(
        deduplicate_labels(labels).withColumnRenamed("label", "delivered"),
        "row_id",
        "left",
    )
    return joined.withColumn("label", coalesce("delivered", existing_label)).drop(
        "delivered"
    )


def read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows joined to their deduplicated labels, dropping unlabelled rows."""
    return read_rows(spark, data_dir).join(
        deduplicate_labels(read_labels(spark, data_dir)), "row_id"
    )


def batch_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each batch, ordered by batch number."""
    return dict(sorted(collect_bounded(df.groupBy("batch_no").count(), "batches")))


def batch_range(df: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum batch numbers."""
    return tuple(df.agg(F.min("batch_no"), F.max("batch_no")).first())


def first_batch(df: DataFrame) -> DataFrame:
    """Return the rows with the minimum batch number."""
    return df.where(col("batch_no") == batch_range(df)[0])
