"""Tests for tabular features, covering worked examples and invariants."""

from statistics import fmean, pstdev

import pytest

from millrace.frames import literal_table
from millrace.operators.tabular.features import FeatureSet, generate_features
from millrace.operators.tabular.fitted_state import EncoderState
from millrace.operators.tabular.target_encoding import TargetEncodings, with_jitter
from millrace.plans import features
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    create_data_dir_with_overrides,
)


def test_tied_timestamps_get_average_rank_and_null_gap(spark):
    events = [
        (i, 1, "key", time)
        for i, time in enumerate([50.0, 40.0, 40.0, 20.0, 10.0, None])
    ]
    df = literal_table(
        spark, events, "row_id bigint, batch_no int, cat_0 string, time_0 double"
    )
    result = (
        generate_features(df, FeatureSet(recency=["cat_0"], time_column="time_0"))
        .orderBy("row_id")
        .collect()
    )
    assert [row.ke_cnt_cat_0 for row in result] == [1, 2.5, 2.5, 4, 5, None]
    assert [row.ke_time_cat_0 for row in result] == [None, None, None, 10, None, None]


def test_rare_categories_shrink_toward_prior(spark):
    label_counts = {"a": (1, 1), "b": (10, 20), "c": (9, 79)}
    train_rows = [
        (1, value, int(i < n_pos))
        for value, (n_pos, n) in label_counts.items()
        for i in range(n)
    ]
    rows = [
        (i, *row)
        for i, row in enumerate(train_rows + [(2, value, None) for value in "abcd"])
    ]
    rows = literal_table(
        spark, rows, "row_id bigint, batch_no int, cat_0 string, label int"
    )
    keys = [("cat_0",)]
    result_df = generate_features(
        rows, FeatureSet(targets=keys), TargetEncodings.fit(rows, keys)
    ).where("batch_no = 2")
    encoded = [row.target_cat_0 for row in result_df.orderBy("row_id").collect()]
    assert encoded == pytest.approx([0.304087, 0.35, 0.114159, 0.2], abs=1e-6)


def test_labels_only_affect_features_of_later_batches(spark, small_dir, tmp_path):
    relabelled_ids = {
        row["row_id"]
        for row in read_table_rows(small_dir, "batch_rows")
        if row["batch_no"] == 5
    }
    labels = [
        row | {"label": 1} if row["row_id"] in relabelled_ids else row
        for row in read_table_rows(small_dir, "batch_labels")
    ]
    before_df = features.build_feature_table(spark, small_dir).drop("label")
    after_df = features.build_feature_table(
        spark, create_data_dir_with_overrides(small_dir, tmp_path, batch_labels=labels)
    ).drop("label")
    assert {row.batch_no for row in before_df.exceptAll(after_df).collect()} == {6}


def test_jitter_is_small_gaussian_and_deterministic_per_key(spark, small_dir):
    jittered_df = features.jitter_encodings(spark, small_dir)
    rows = collect_rows(jittered_df)
    z_scores = [
        (row["jittered"] / row["encoded"] - 1) / 0.0001
        for row in rows
        if row["encoded"] > 0
    ]
    assert (
        abs(fmean(z_scores)) < 5 / len(z_scores) ** 0.5
        and 0.9 < pstdev(z_scores) < 1.1
        and max(map(abs, z_scores)) < 8
    )
    subset_df = with_jitter(
        jittered_df.where("feature = 'cat_1'").drop("jittered").repartition(3)
    )
    assert_same_rows(
        collect_rows(subset_df), [row for row in rows if row["feature"] == "cat_1"]
    )


def test_loading_empty_directory_returns_unfitted_state(spark, tmp_path):
    state = EncoderState.load(spark, str(tmp_path))
    df = literal_table(
        spark, [(1, 1, "a")], "row_id bigint, batch_no int, cat_0 string"
    )
    assert not state.is_fitted
    assert [tuple(row) for row in state.encode(df).collect()] == [
        (1, "cat_0", False, None)
    ]
