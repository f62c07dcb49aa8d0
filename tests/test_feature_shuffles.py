"""Tests that singleton keys are excluded from the shuffle that pivots features back to rows."""

import pytest

from millrace.frames import literal_table
from millrace.operators.tabular import features
from millrace.operators.tabular.features import FeatureSet, generate_features
from millrace.session import session_settings
from millrace.settings import ROWS_PER_TASK


@pytest.mark.parametrize("rows_per_task", ["100", "2"])
def test_singleton_keys_skip_pivot_and_get_correct_frequencies(
    spark, monkeypatch, rows_per_task
):
    events = [
        (0, 1, "a", "x", 0.0),
        (1, 1, "a", "y", 1.0),
        (2, 1, "b", "y", 60.0),
        (3, 1, None, None, None),
    ]
    schema = "row_id bigint, batch_no int, cat_0 string, cat_1 string, time_0 double"
    df = literal_table(spark, [*events, (4, 2, "a", "x", 0.0)], schema)
    feature_set = FeatureSet(
        [("cat_0",), ("cat_1",), ("cat_0", "cat_1")],
        time_counts=["cat_0"],
        time_column="time_0",
    )
    pivot_inputs, original_pivot = [], features._pivot
    monkeypatch.setattr(
        features,
        "_pivot",
        lambda long_df, *args: pivot_inputs.append(long_df)
        or original_pivot(long_df, *args),
    )
    with session_settings(spark, {ROWS_PER_TASK.key: rows_per_task}):
        result = generate_features(df, feature_set).orderBy("row_id").collect()
    assert [tuple(row)[2:] for row in result] == [
        (0.5, 0.25, 0.25, 0.5),
        (0.5, 0.5, 0.25, 0.5),
        (0.25, 0.5, 0.25, 0.25),
        (0.25, 0.25, 0.25, None),
        (1, 1, 1, 1),
    ]
    assert pivot_inputs[0].count() == 10
