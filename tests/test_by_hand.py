"""Tests against hand-computed expected values on small tables. All rows are synthetic."""

import json
import math
from datetime import datetime

import numpy as np
import pytest

from millrace.operators.tabular.features import FeatureSet, generate_features
from millrace.operators.tabular.target_encoding import (
    TargetEncodings,
    single_column_keys,
)
from millrace.plans import (
    compression,
    evaluation,
    features,
    incremental,
    preparation,
    sampling,
    text_data,
)
from millrace.sources.batches import read_labelled_rows, read_rows
from tests.helpers import collect_rows, read_table_rows, create_data_dir_with_overrides

ROW_COLUMNS = (
    "row_id",
    "batch_no",
    "cat_0",
    "cat_1",
    "time_0",
    "time_1",
    "num_0",
    "num_1",
    "num_2",
    "num_3",
)
ROWS = [
    (1, 1, "a", "x", 10.0, 0.0, 0.0, 127.0, 0.5, 7.0),
    (2, 1, "a", "x", 10.0, 86_459.0, -0.0, 1.0, 1.5, 7.0),
    (3, 1, "A", "x", None, -1.0, math.nan, 1.0, 1.5, 7.0),
    (4, 1, None, "y", 10.0, math.nan, None, 1.0, 1.5, 7.0),
    (5, 2, "a", "x", 10.0, 60.0, 126.0, 1.0, 1.5, 1e39),
    (6, 4, "a", "x", 10.0, 60.0, 1.0, 1.0, 1.5, 7.0),
    (7, 4, "A", "y", 10.0, 60.0, 1.0, 1.0, 1.5, 7.0),
    (8, 4, "new", "y", 10.0, 60.0, 1.0, 1.0, 1.5, 7.0),
    (9, 4, "new", "x", 10.0, 120.0, 1.0, 1.0, 1.5, 7.0),
]
LABELS = [
    (1, 1),
    (1, 1),
    (2, 1),
    (3, 0),
    (5, None),
    (6, 1),
    (7, 0),
    (8, 1),
    (9, 0),
    (99, 1),
]

# Maps each epoch to a (second logit, label) pair per example. The first logit is always 0.
PREDICTIONS = {
    0: [(2.0, 1), (1.0, 0), (1.0, 1), (-1.0, 0)],
    1: [(0.0, 1), (0.0, 0), (-1.0, 1), (-1.0, 1)],
}


@pytest.fixture(scope="module")
def folder(small_dir, tmp_path_factory):
    predictions = [
        {
            "run_id": 1,
            "task": "rte",
            "epoch_no": epoch,
            "split_name": "dev",
            "example_no": example_no,
        }
        | {"logits": [0.0, logit], "label": label}
        for epoch, examples in PREDICTIONS.items()
        for example_no, (logit, label) in enumerate(examples)
    ]
    lines = ["sentence\tlabel", *["fine\t1"] * 4, "no label", *["poor\t0"] * 6]
    weights = [
        (1, "w", 0, [0.0, 1.0, -0.0]),
        (1, "w", 7, [2.0, 3.0, 4.0]),
        (1, "W", 0, [0.0]),
        (2, "w", 0, [5.0]),
    ]
    return create_data_dir_with_overrides(
        small_dir,
        tmp_path_factory.mktemp("by_hand"),
        batch_rows=[dict(zip(ROW_COLUMNS, row)) for row in ROWS],
        batch_labels=[{"row_id": row_id, "label": label} for row_id, label in LABELS],
        eval_logits=[
            *predictions,
            predictions[0],
            predictions[1] | {"example_no": 9, "label": None},
        ],
        task_lines=[
            {
                "line_id": line_no,
                "file_id": 1,
                "task": "sst-2",
                "file_name": "dev.tsv",
                "line_no": line_no,
            }
            | {"raw_line": line}
            for line_no, line in enumerate(lines)
        ],
        weight_rows=[
            dict(zip(("checkpoint_id", "matrix", "row_no", "cells"), row))
            for row in weights
        ],
        prune_trials=[
            {
                "trial_id": 1,
                "task": "rte",
                "params": json.dumps({"pr1": 72.5, "pt2": "svd"}),
            }
        ],
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples sorted by the selected columns, with floats rounded."""
    columns = columns or df.columns
    rows = df.select(*columns).orderBy(*columns).collect()
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def collect_column_values(df, column):
    return [value for _, value in collect_sorted_rows(df, "row_id", column)]


def test_profile_columns(spark, folder):
    profile = preparation.profile_columns(spark, folder).where(
        "batch_no = 1 AND feature IN ('cat_0', 'num_0', 'mv_0')"
    )
    assert collect_sorted_rows(
        profile, "feature", "n_rows", "n_unique", "pct_missing", "pct_top", "dtype"
    ) == [
        ("cat_0", 4, 2, 25, 50, "string"),
        ("mv_0", 4, 0, 100, 100, "string"),
        ("num_0", 4, 1, 50, 50, "double"),
    ]


def test_downcast_numeric_writes_narrowed_types(spark, folder, tmp_path):
    report = preparation.downcast_numeric(spark, folder, str(tmp_path))
    types = [
        dtype for _, dtype in collect_sorted_rows(report, "feature", "narrow_type")
    ]
    output_df = spark.read.parquet(f"{tmp_path}/rows")
    assert types == ["tinyint", "smallint", "float", *["double"] * 5]
    assert [
        dtype for name, dtype in output_df.dtypes if name.startswith("num_")
    ] == types
    assert collect_column_values(output_df, "num_0") == [
        0,
        0,
        None,
        None,
        126,
        1,
        1,
        1,
        1,
    ]


def test_screen_columns_drops_columns_uninformative_in_first_batch(
    spark, folder, tmp_path
):
    preparation.screen_columns(spark, folder, str(tmp_path))
    output_df = spark.read.parquet(f"{tmp_path}/rows")
    assert (
        set(output_df.columns) == set(ROW_COLUMNS) - {"num_3"}
        and output_df.count() == 9
    )


def test_split_labelled(spark, folder):
    split_df = preparation.split_labelled(spark, folder)
    assert (
        collect_column_values(split_df, "side")
        == ["train"] * 3 + ["score"] * 2 + ["train"] * 4
    )
    assert (
        collect_column_values(split_df, "label") == [1, 1, 0, None, None, 1, 0, 1, 0]
        and "num_4" not in split_df.columns
    )


def test_frequency_encoding(spark, folder):
    single_df = features.frequency_encode(spark, folder)
    pair_df = features.pair_frequency_encode(spark, folder)
    assert collect_column_values(single_df, "count_cat_0") == [
        0.5,
        0.5,
        0.25,
        0.25,
        1,
        0.25,
        0.25,
        0.5,
        0.5,
    ]
    assert collect_column_values(pair_df, "bicount_cat_0_cat_1") == [
        0.5,
        0.5,
        0.25,
        0.25,
        1,
        0.25,
        0.25,
        0.25,
        0.25,
    ]


def test_time_features(spark, folder):
    assert collect_column_values(
        features.minute_of_day(spark, folder), "minute_time_1"
    ) == [0, 0, 1439, None, 1, 1, 1, 1, 2]
    frequencies = collect_column_values(
        features.time_frequency_encode(spark, folder), "bicount_cat_1_time_1"
    )
    assert frequencies == [0.5, 0.5, 0.25, None, 1, 0.25, 0.5, 0.5, 0.25]
    differences = collect_column_values(
        features.time_differences(spark, folder), "cross_time_0_time_1"
    )
    assert differences == [10, -86_449, None, None, -50, -50, -50, -50, -110]


def test_pair_target_encode(spark, folder):
    # The mean of two positives is blended with a prior of 2/3, with weight 1 / (1 + e^1.8) = 0.141851 on the mean.
    encoded = collect_column_values(
        features.pair_target_encode(spark, folder), "bi_target_cat_0_cat_1"
    )
    assert encoded == [None] * 4 + [0.71395] * 2 + [0.666667] * 3


def test_target_encoding_smoothing_is_configurable(spark, folder):
    encodings_df = features.target_encode_fit(spark, folder, midpoint=2, width=1).where(
        "batch_no = 1 AND feature = 'cat_0'"
    )
    assert collect_sorted_rows(encodings_df, "raw_value", "encoded") == [
        ("A", 0.487372),
        ("a", 0.833333),
    ]


def test_noisy_features_use_jittered_encodings(spark, folder):
    keys = single_column_keys(["cat_0"])
    encodings = TargetEncodings.fit(read_labelled_rows(spark, folder), keys)
    noisy_df = generate_features(
        read_rows(spark, folder), FeatureSet(targets=keys, noise=True), encodings
    )
    jittered_df = features.jitter_encodings(spark, folder).where(
        "batch_no = 1 AND feature = 'cat_0' AND raw_value = 'a'"
    )
    assert (
        noisy_df.where("row_id = 5").first().target_cat_0
        == jittered_df.first().jittered
        != jittered_df.first().encoded
    )


def test_target_encoding_backtest(spark, folder):
    # Three of the four positive-negative pairs are ranked correctly; the two rows with an unseen category tie.
    backtest = features.target_encoding_backtest(spark, folder).where(
        "feature = 'cat_0'"
    )
    assert collect_sorted_rows(backtest, "batch_no", "n_rows", "n_unseen", "auc") == [
        (4, 4, 2, 0.875)
    ]


@pytest.mark.parametrize(("holdout", "n_held"), [(0.2, 2), (0.5, 4), (3, 3)])
def test_holdout_accepts_fraction_or_row_count(spark, folder, holdout, n_held):
    assert (
        collect_column_values(
            sampling.stratified_split(spark, folder, holdout=holdout), "side"
        ).count("holdout")
        == n_held
    )


def test_correlation_ignores_outlier_paired_with_null(spark, small_dir, tmp_path):
    rng = np.random.default_rng(0)
    times = 1.7e9 + rng.uniform(0, 1000, 50)
    values = times / 100 + rng.normal(size=50)
    rows = [
        {"row_id": n, "batch_no": 1, "time_1": t, "num_4": v}
        for n, (t, v) in enumerate(zip(times, values))
    ]
    data_dir = create_data_dir_with_overrides(
        small_dir,
        tmp_path,
        batch_rows=[*rows, {"row_id": 50, "batch_no": 1, "num_4": 1e15}],
    )
    (pair,) = collect_rows(preparation.top_correlations(spark, data_dir))
    assert (pair["feature_a"], pair["feature_b"], pair["n_rows"]) == (
        "time_1",
        "num_4",
        50,
    )
    assert pair["correlation"] == pytest.approx(
        np.corrcoef(times, values)[0, 1], abs=1e-8
    )


def test_roc_points(spark, folder):
    points = evaluation.roc_points(spark, folder).where("epoch_no = 0")
    expected = [(1, 2, 1, 0, 0.5, 0), (2, 1, 2, 1, 1, 0.5), (3, -1, 2, 2, 1, 1)]
    assert (
        collect_sorted_rows(points, "point_no", "threshold", "tp", "fp", "tpr", "fpr")
        == expected
    )


def test_running_best(spark, folder):
    epochs = collect_sorted_rows(
        evaluation.running_best(spark, folder),
        "epoch_no",
        "score",
        "best_score",
        "is_final",
    )
    assert epochs == [(0, 0.75, 0.75, False), (1, 0.25, 0.75, True)]


def test_assign_minibatches(spark, folder):
    assignments = collect_sorted_rows(
        text_data.assign_minibatches(spark, folder),
        "line_id",
        "seq_no",
        "step_no",
        "batch_size",
    )
    full_batch = [
        (line_id, seq_no, 0, 8)
        for seq_no, line_id in enumerate([1, 2, 3, 4, 6, 7, 8, 9])
    ]
    assert assignments == [*full_batch, (10, 8, 1, 2), (11, 9, 1, 2)]


def test_balance_prune_plans(spark, folder):
    # Slot weights sum to 144, so adding 72 to the rate of a slot with weight 1 doubles the weighted mean rate to 1.
    slots = compression.balance_prune_plans(spark, folder).where("slot < 3")
    expected = [
        (0, "vanilla", 0.15, 0.15),
        (1, "vanilla", 21.75, 1),
        (2, "svd", 0.15, 0.15),
    ]
    assert (
        collect_sorted_rows(slots, "slot", "method", "scaled_rate", "keep_rate")
        == expected
    )


def test_parameter_census(spark, folder):
    counts_df = compression.parameter_census(spark, folder)
    expected = [
        (1, "W", 1, 1, 1, 1, 7, 3),
        (1, "w", 2, 3, 6, 2, 7, 3),
        (2, "w", 1, 1, 1, 0, 1, 0),
    ]
    assert collect_sorted_rows(counts_df, *counts_df.columns) == expected


def test_detect_time_column(spark, folder):
    result_df = preparation.detect_time_column(spark, folder).where(
        "batch_no != 2 AND feature < 'time_3'"
    )
    assert collect_sorted_rows(result_df) == [
        (1, "time_0", 1, 0.0, False, False),
        (1, "time_1", 1, 86_460.0, False, False),
        (1, "time_2", 4, None, False, False),
        (4, "time_0", 0, 0.0, False, False),
        (4, "time_1", 0, 60.0, True, True),
        (4, "time_2", 4, None, False, False),
    ]


def test_size_tiers(spark, folder, tmp_path):
    (info,) = read_table_rows(folder, "dataset_info")
    tiers = preparation.size_tiers(
        spark,
        create_data_dir_with_overrides(
            folder, tmp_path, dataset_info=[info | {"time_budget": 6}]
        ),
    )
    assert collect_sorted_rows(tiers, "batch_no", "n_balanced", "size_score") == [
        (1, 3, 0.0024),
        (2, 0, 0.0),
        (4, 4, 0.0032),
    ]
    assert set(
        collect_sorted_rows(tiers.drop("batch_no", "n_balanced", "size_score"))
    ) == {(1, 10, 0.6, 0.5, 0.5, 0.0, True)}


def smoothed_mean(prior, mean, n_rows):
    return prior + (mean - prior) / (1 + math.exp((20 - n_rows) / 10))


def test_state_roundtrip_skips_unlabelled_batch(spark, folder):
    rows = (
        features.state_roundtrip(spark, folder)
        .where("feature = 'cat_0'")
        .orderBy("row_id")
        .collect()
    )
    assert [(row.row_id, row.seen) for row in rows] == [
        (6, True),
        (7, True),
        (8, False),
        (9, False),
    ]
    assert [row.encoded for row in rows] == pytest.approx(
        [smoothed_mean(2 / 3, 1, 2), smoothed_mean(2 / 3, 0, 1), 2 / 3, 2 / 3]
    )


def test_stream_target_state_deduplicates_redelivered_labels(spark, folder, tmp_path):
    labels = [
        {"row_id": row_id, "label": label, "arrived_at": datetime(2024, 1, 1 + i % 2)}
        for i, (row_id, label) in enumerate(LABELS)
    ]
    data_dir = create_data_dir_with_overrides(folder, tmp_path, batch_labels=labels)
    rows = sorted(
        incremental.stream_target_state(spark, data_dir, columns=["cat_1"])
        .drop("feature")
        .collect()
    )
    assert [row[:4] for row in rows] == [(1, "x", 3, 2), (4, "x", 2, 1), (4, "y", 2, 1)]
    assert [row.encoded for row in rows] == pytest.approx([2 / 3, 0.5, 0.5])


# The mean cross-entropy of each epoch: (0.126928 + 1.313262 + 2 * 0.313262) / 4 and (0.693147 + 1.313262) / 2.
EXPECTED_LOSSES = pytest.approx([0.516678, 1.003204], abs=1e-6)


def test_stream_eval_metrics(spark, folder):
    rows = sorted(
        incremental.stream_eval_metrics(spark, folder, n_deliveries=2).collect()
    )
    assert [(row.n_examples, row.accuracy) for row in rows] == [(4, 0.75), (4, 0.25)]
    assert [row.loss for row in rows] == EXPECTED_LOSSES


def test_batched_evaluation(spark, folder):
    rows = sorted(evaluation.batched_evaluation(spark, folder).collect())
    assert [(row.n_batches, row.accuracy, row.n_undefined) for row in rows] == [
        (1, 0.75, 0),
        (1, 0.25, 1),
    ]
    assert [row.mean_mcc for row in rows] == [pytest.approx(1 / math.sqrt(3)), None]
    assert [row.eval_loss for row in rows] == EXPECTED_LOSSES


def test_task_metrics(spark, folder, tmp_path):
    first_epoch = [
        row for row in read_table_rows(folder, "eval_logits") if row["epoch_no"] == 0
    ]
    predictions = [
        row | {"run_id": n, "task": task}
        for n, task in enumerate(["cola", "qqp", "rte"])
        for row in first_epoch
    ]
    metrics = evaluation.task_metrics(
        spark, create_data_dir_with_overrides(folder, tmp_path, eval_logits=predictions)
    ).collect()
    expected = {
        "cola mcc": 1 / math.sqrt(3),
        "qqp acc": 0.75,
        "qqp f1": 0.8,
        "qqp acc_and_f1": 0.775,
        "rte acc": 0.75,
    }
    assert {
        f"{row.task} {row.metric}": row.metric_value for row in metrics
    } == pytest.approx(expected)


def test_metrics_log_uses_latest_valid_loss_per_step(spark, folder, tmp_path):
    attempts = [
        (0, 0, 9.0, 1),
        (0, 0, 1.0, 2),
        (0, 0, math.nan, 3),
        (0, 1, 2.0, 1),
        (0, 1, 4.0, 1),
        (2, 0, None, 1),
    ]
    steps = [
        {
            "run_id": 1,
            "epoch_no": epoch,
            "step_no": step,
            "loss": loss,
            "logged_at": datetime(2024, 1, day),
        }
        for epoch, step, loss, day in attempts
    ]
    rows = sorted(
        evaluation.metrics_log(
            spark, create_data_dir_with_overrides(folder, tmp_path, train_steps=steps)
        ).collect()
    )
    actual = [
        (row.n_steps, row.train_loss, row.dev_accuracy, row.test_loss) for row in rows
    ]
    assert actual == [
        (2, 2.5, 0.75, None),
        (0, None, 0.25, None),
        (0, None, None, None),
    ]
    assert [row.dev_loss for row in rows[:2]] == EXPECTED_LOSSES


def test_prune_to_budget(spark, folder, tmp_path):
    values = [3.0, -1.0, 0.0, -3.0, 2.0, 1.0]
    weights = [
        {
            "checkpoint_id": 1,
            "trial_id": 1,
            "matrix": f"layer.0.{sublayer}.weight",
            "row_no": row_no,
            "cells": [value],
        }
        for sublayer in ("attn_out", "intermediate", "query")
        for row_no, value in enumerate(values)
    ]
    pruned_df = compression.prune_to_budget(
        spark, create_data_dir_with_overrides(folder, tmp_path, weight_rows=weights)
    )
    rows = pruned_df.orderBy("matrix", "row_no").collect()
    assert [row.keep_rate for row in rows[::6]] == [1.0, None, pytest.approx(0.15)]
    assert [row.cells[0] for row in rows] == [
        *values,
        *values,
        0.0,
        0.0,
        0.0,
        -3.0,
        0.0,
        0.0,
    ]
    assert [row.n_pruned for row in rows] == [0] * 12 + [1, 1, 1, 0, 1, 1]
