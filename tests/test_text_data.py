"""Tests for text file I/O, tokenization, sequence packing and sharding against naive reference implementations."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.frames import literal_table
from millrace.functions import sequences
from millrace.functions.wordpiece import Tokenizer
from millrace.plans import text_data
from millrace.session import session_settings
from millrace.sources import text_files
from millrace.sources.tables import read_table
from millrace.sources.task_files import parse_examples
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, read_table_rows

PIECES = {
    piece: 5 + i
    for i, piece in enumerate(
        ["a", "ab", "e", "##a", "##b", "##bb", "##e", ".", "#", "\u4e2d"]
    )
}


@given(
    st.text("abAB\u00e9\u0301.#$ \t\n\r\x00\x1f\u200b\u00a0\u4e2d\u6587", max_size=30)
)
def test_tokenizer_matches_reference(text):
    assert list(Tokenizer(PIECES).token_ids(text)) == brute_force.tokenize(text, PIECES)


def test_cased_tokenizer_preserves_case_and_accents():
    assert list(
        Tokenizer(PIECES | {"A": 99}, lower_case=False).token_ids("Ab a \u00e9")
    ) == [99, 9, 5, 1]


def test_tokenize_corpus(spark, data_dir):
    vocab = brute_force.vocabulary(data_dir)
    tokens = {
        row["doc_id"]: brute_force.tokenize(row["text"], vocab)
        for row in read_table_rows(data_dir, "documents")
    }
    expected = [
        {"doc_id": doc_id, "token_ids": ids, "n_tokens": len(ids)}
        for doc_id, ids in tokens.items()
    ]
    assert_same_rows(collect_rows(text_data.tokenize_corpus(spark, data_dir)), expected)


def test_prepare_task_dataset(spark, data_dir):
    assert_same_rows(
        collect_rows(text_data.prepare_task_dataset(spark, data_dir)),
        brute_force.packed_examples(data_dir),
    )


def test_prepare_task_dataset_with_task_filter_and_custom_length(
    spark, awkward_dir, tmp_path
):
    rows = collect_rows(
        text_data.prepare_task_dataset(
            spark, awkward_dir, str(tmp_path), ["RTE"], length=16
        )
    )
    assert {(row["task"], len(row["input_ids"])) for row in rows} == {("rte", 16)}
    assert {
        row.task for row in spark.read.parquet(f"{tmp_path}/rejected").collect()
    } == {"rte"}
    with pytest.raises(FileExistsError):
        text_data.prepare_task_dataset(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="unknown tasks"):
        text_data.prepare_task_dataset(spark, awkward_dir, tasks=["other"])


@pytest.mark.parametrize("length", [3, 8, 9])
def test_packing_matches_reference_for_all_short_pairs(spark, length):
    segments = [list(range(10, 10 + n)) for n in range(9)]
    pairs_df = literal_table(
        spark,
        [(a, b) for a in segments for b in [None, *segments]],
        "a array<int>, b array<int>",
    )
    packed_df = pairs_df.withColumns(
        sequences.build_model_inputs(
            *sequences.truncate_pair(col("a"), col("b"), length), length
        )
    )
    for row in collect_rows(packed_df):
        assert brute_force.pack(row.pop("a"), row.pop("b"), length) == row


def test_truncation_and_masks_match_packed_examples(spark, awkward_dir):
    packed_by_id = {
        row["line_id"]: row for row in brute_force.packed_examples(awkward_dir)
    }
    truncated_rows = collect_rows(text_data.truncate_sequences(spark, awkward_dir))
    assert len(truncated_rows) == len(packed_by_id) and any(
        row["n_cut"] for row in truncated_rows
    )
    for row in truncated_rows:
        assert (
            brute_force.pack(row["kept_a"], row["kept_b"])["input_ids"]
            == packed_by_id[row["line_id"]]["input_ids"]
        )
    masks = {
        row["line_id"]: row["aug_mask"]
        for row in collect_rows(text_data.augmentation_mask(spark, awkward_dir))
    }
    assert masks == {
        line_id: [int(token not in (0, 2, 3)) for token in row["input_ids"]]
        for line_id, row in packed_by_id.items()
        if row["split_name"] == "train"
    }
    assert not any(
        any(row["aug_mask"])
        for row in collect_rows(text_data.augmentation_mask(spark, awkward_dir, 1.0))
    )


def test_strict_validation_fails_after_quarantining(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="malformed"):
        text_data.filter_malformed(spark, awkward_dir, str(tmp_path), strict=True)
    assert "raw_line" in spark.read.parquet(f"{tmp_path}/rejected").columns


def test_shards_contain_all_examples_reshuffled_each_epoch(spark, data_dir, tmp_path):
    train_by_id = {
        row["line_id"]: row
        for row in brute_force.packed_examples(data_dir)
        if row["split_name"] == "train"
    }
    rows = collect_rows(
        text_data.export_training_shards(
            spark, data_dir, str(tmp_path), 2, 2, 4
        ).orderBy("seq_no")
    )
    orderings = defaultdict(list)
    for row in rows:
        position = len(orderings[row["task"], row["epoch_no"]])
        assert (row["seq_no"], row["shard"], row["step_no"]) == (
            position,
            position % 2,
            position // 8,
        )
        assert row["n_tokens"] == sum(train_by_id[row["line_id"]]["input_mask"])
        orderings[row["task"], row["epoch_no"]].append(row["line_id"])
    assert sorted((row["epoch_no"], row["line_id"]) for row in rows) == [
        (e, i) for e in (0, 1) for i in sorted(train_by_id)
    ]
    assert orderings["mnli", 0] != orderings["mnli", 1]
    files = sorted(
        Path(tmp_path, "shards/task=mnli/epoch_no=1/shard=1").rglob("*.parquet")
    )
    assert [
        i for path in files for i in pq.ParquetFile(path).read()["line_id"].to_pylist()
    ] == orderings["mnli", 1][1::2]


@pytest.mark.parametrize("lines_per_part", [text_files.LINES_PER_PART, 20])
def test_text_files_round_trip_across_input_splits(
    spark, awkward_dir, tmp_path, lines_per_part
):
    output_dir = tmp_path / "files"
    expected = defaultdict(list)
    for line in sorted(
        read_table_rows(awkward_dir, "task_lines"), key=lambda line: line["line_no"]
    ):
        expected[line["file_id"]].append(line["raw_line"])
    text_files.write_text_files(
        read_table(spark, awkward_dir, "task_lines"), str(output_dir), lines_per_part
    )
    assert (len(list(output_dir.rglob("*.txt"))) > len(expected)) == (
        lines_per_part == 20
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = text_files.read_text_files(spark, str(output_dir))
    assert [
        (row.file_id, row.line_no, row.raw_line)
        for row in lines.orderBy("line_id").collect()
    ] == sorted(
        (file_id, line_no, line)
        for file_id in expected
        for line_no, line in enumerate(expected[file_id])
    )


def test_reads_task_folder_as_lines(spark, small_dir, tmp_path):
    (tmp_path / "SST-2").mkdir()
    # These sentences are synthetic test data.
    (tmp_path / "SST-2" / "dev.tsv").write_bytes(
        b'sentence\tlabel\r\n"good\t1\r\n\r\nbad\t0'
    )
    examples = parse_examples(text_files.read_task_folder(spark, str(tmp_path)))
    assert sorted(
        (row.guid, row.text_a, row.label_id) for row in examples.collect()
    ) == [
        ("dev-1", '"good', 1),
        ("dev-3", "bad", 0),
    ]
    packed_df = text_data.prepare_task_dataset(spark, small_dir, task_dir=str(tmp_path))
    assert sorted((row.task, row.guid) for row in packed_df.collect()) == [
        ("sst-2", "dev-1"),
        ("sst-2", "dev-3"),
    ]
