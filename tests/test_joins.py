"""Tests that join_summary joins aggregates to every row and shuffles only low-frequency keys."""

import pytest
from pyspark.sql.functions import col, count, floor, spark_partition_id, when

from millrace.operators.joins import join_summary
from millrace.session import session_settings
from millrace.settings import BROADCAST_BYTES
from tests.helpers import get_physical_plan


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have a null key and each non-null key occurs twice."""
    return spark.range(6000).select(
        "id", when(col("id") % 3 > 0, floor(col("id") / 3)).alias("key")
    )


@pytest.mark.parametrize(
    ("limit", "shuffles"), [(10**8, False), (1000, True), (1, True)]
)
def test_joins_summary_to_every_row(spark, rows, limit, shuffles):
    with session_settings(spark, {BROADCAST_BYTES.key: str(limit)}):
        joined_df = join_summary(
            rows, rows.groupBy("key").agg(count("*").alias("n_rows")), ["key"]
        )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == shuffles
    assert sorted((row.id, row.n_rows) for row in joined_df.collect()) == [
        (i, 2 if i % 3 else 2000) for i in range(6000)
    ]


def test_hot_key_stays_distributed_across_partitions(spark, rows):
    repartitioned_df = rows.repartition(6, "id")
    with session_settings(spark, {BROADCAST_BYTES.key: "1000"}):
        joined_df = join_summary(
            repartitioned_df,
            rows.groupBy("key").agg(count("*").alias("n_rows")),
            ["key"],
        )
    key_partitions = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key is None}) == 6
