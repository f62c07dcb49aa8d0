"""Tests that table writes are safe to rerun and never delete files this application did not write."""

import json
import shutil
from types import SimpleNamespace

import pytest

from millrace.frames import collect_bounded, run_concurrently
from millrace.plans import evaluation, preparation
from millrace.sources import storage
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    list_checkpoint_files,
    read_table_rows,
    create_data_dir_with_overrides,
)

SCHEMA = "batch_no int, key string, value int"


def test_batch_overwrite_is_visible_to_plain_parquet_reader(spark, small_dir, tmp_path):
    initial_rows = collect_rows(
        preparation.ingest_batch(spark, small_dir, f"{tmp_path}/table")
    )
    replacement_rows = [
        row for row in read_table_rows(small_dir, "batch_rows") if row["batch_no"] == 4
    ][:5]
    preparation.ingest_batch(
        spark,
        create_data_dir_with_overrides(
            small_dir, tmp_path / "again", batch_rows=replacement_rows
        ),
        f"{tmp_path}/table",
    )
    expected = [
        row
        for row in initial_rows
        if row["batch_no"] != 4
        or row["row_id"] in {r["row_id"] for r in replacement_rows}
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/table").drop("load_no")), expected
    )


def test_metrics_log_rerun_appends_without_duplicating_epochs(
    spark, small_dir, tmp_path
):
    tables = {
        name: read_table_rows(small_dir, name)
        for name in ("train_steps", "eval_logits")
    }
    subset_tables = {
        name: [row for row in rows if row["run_id"] % 2]
        for name, rows in tables.items()
    }
    subset_dir = create_data_dir_with_overrides(
        small_dir, tmp_path / "part", **subset_tables
    )
    initial_count = evaluation.metrics_log(spark, subset_dir, f"{tmp_path}/log").count()
    initial_files = set(tmp_path.glob("log/*/*.parquet"))
    records = collect_rows(evaluation.metrics_log(spark, small_dir, f"{tmp_path}/log"))
    epochs = {
        (row["run_id"], row["epoch_no"]) for rows in tables.values() for row in rows
    }
    assert 0 < initial_count < len(records) == len(epochs) and initial_files < set(
        tmp_path.glob("log/*/*.parquet")
    )
    assert_same_rows(collect_rows(spark.read.parquet(f"{tmp_path}/log")), records)


def test_stage_scope_cleans_up_checkpoints_across_threads_unless_retained(spark):
    initial_files = list_checkpoint_files(spark)
    with storage.stage_scope(spark):
        with storage.stage_scope(spark) as retain:
            persist_fns = [storage.materialize, storage.checkpoint]
            materialized_df, checkpointed_df = run_concurrently(
                spark, lambda persist: persist(spark.range(3)), persist_fns
            )
            retained_df = retain(materialized_df.union(checkpointed_df))
        assert (
            retained_df.count() == 6
            and len(
                {path.parent for path in list_checkpoint_files(spark) - initial_files}
            )
            == 1
        )
    assert list_checkpoint_files(spark) <= initial_files


def test_output_folder_must_be_empty(spark, tmp_path):
    assert storage.output_folder(spark, str(tmp_path), "test") == str(tmp_path)
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        storage.output_folder(spark, str(tmp_path), "test")


def test_json_record_cannot_be_overwritten(spark, tmp_path):
    path = tmp_path / "record.json"
    storage.write_json_record(spark, str(path), {"third": 1 / 3})
    with pytest.raises(FileExistsError):
        storage.write_json_record(spark, str(path), {})
    assert (
        storage.read_json_record(spark, str(path))
        == json.loads(path.read_text())
        == {"third": 1 / 3}
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_root(cluster_session)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2"):
        collect_bounded(spark.range(3), "rows", max_rows=2)
