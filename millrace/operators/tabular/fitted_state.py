"""The fitted state needed to encode a dataset's next batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.tabular.features import target_encode_cells
from millrace.operators.tabular.target_encoding import (
    ENCODINGS_SCHEMA,
    TargetEncodings,
    single_column_keys,
)
from millrace.sources import storage
from millrace.sources.batches import CATEGORY_ROLES, feature_columns


@dataclass(frozen=True)
class EncoderState:
    """Dropped columns and target encodings, which can be saved and restored without the training data."""

    dropped: Sequence[str]
    encodings: TargetEncodings
    is_fitted: bool = True

    def save(self, directory: str) -> None:
        """Write the state. ``state.json`` is written last as a commit marker, so an interrupted save is ignored."""
        table = self.encodings.table
        storage.write_table(table, f"{directory}/encodings")
        record = {
            "dropped": list(self.dropped),
            "priors": list(self.encodings.priors.items()),
        }
        storage.write_json_record(table.sparkSession, f"{directory}/state.json", record)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "EncoderState":
        """Load the state from ``directory``, or return an unfitted state if none was saved."""
        record = storage.read_json_record(spark, f"{directory}/state.json")
        if record is None:
            return cls([], TargetEncodings.empty(spark), is_fitted=False)
        table = spark.read.schema(ENCODINGS_SCHEMA).parquet(f"{directory}/encodings")
        return cls(record["dropped"], TargetEncodings(table, dict(record["priors"])))

    def encode(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and retained categorical column, with its encoding and ``seen`` flag."""
        columns = feature_columns(df.drop(*self.dropped).columns, CATEGORY_ROLES)
        return target_encode_cells(df, single_column_keys(columns), self.encodings)
