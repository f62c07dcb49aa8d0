"""Tests for ingestion, screening, hashing and sketch cases that SQL cannot express or the sample data lacks."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from millrace.frames import literal_table
from millrace.plans import preparation, preparation_sql
from millrace.session import session_settings
from millrace.sources.batches import normalize
from tests.helpers import (
    collect_rows,
    run_sql,
    read_table_rows,
    create_data_dir_with_overrides,
)


@pytest.mark.parametrize("change", [{"n_features": 21}, {"n_num": 7, "n_cat": 9}])
def test_ingest_rejects_mismatched_dataset_info(spark, small_dir, tmp_path, change):
    data_dir = create_data_dir_with_overrides(
        small_dir,
        tmp_path,
        dataset_info=[read_table_rows(small_dir, "dataset_info")[0] | change],
    )
    with pytest.raises(ValueError, match="declares"):
        preparation.ingest_batch(spark, data_dir)


def test_reingesting_batch_overwrites_only_that_batch(spark, small_dir, tmp_path):
    rows = read_table_rows(small_dir, "batch_rows")
    table_dir = str(tmp_path / "table")
    preparation.ingest_batch(spark, small_dir, table_dir)
    reingested_df = preparation.ingest_batch(
        spark,
        create_data_dir_with_overrides(
            small_dir, tmp_path / "again", batch_rows=rows[:1]
        ),
        table_dir,
    )
    expected = {**Counter(row["batch_no"] for row in rows), rows[0]["batch_no"]: 1}
    assert dict(reingested_df.groupBy("batch_no").count().collect()) == expected


def test_normalize_accepts_timestamps_lists_and_integers(spark):
    event_time = datetime(2024, 3, 31, 2, 30, 0, 250_000, tzinfo=UTC)
    schema = "time_0 timestamp_ntz, time_1 timestamp, num_0 int, cat_0 int, mv_0 array<string>"
    raw_df = literal_table(
        spark, [(event_time.replace(tzinfo=None), event_time, 3, 4, ["b", "a"])], schema
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert tuple(normalize(raw_df).first()) == (
            event_time.timestamp(),
            event_time.timestamp(),
            3.0,
            "4",
            "b,a",
        )


def test_top_correlations_breaks_ties_by_column_order(spark, awkward_dir, tmp_path):
    rows = [
        row
        | {
            "num_0": 0.1 * row["num_3"] + 1e4,
            "num_1": -7.3 * row["num_3"],
            "num_2": row["num_3"] / 3,
        }
        for row in read_table_rows(awkward_dir, "batch_rows")
    ]
    top_pairs = preparation.top_correlations(
        spark, create_data_dir_with_overrides(awkward_dir, tmp_path, batch_rows=rows)
    ).collect()
    assert [row.feature_a[-1] + row.feature_b[-1] for row in top_pairs] == [
        "01",
        "02",
        "03",
        "12",
        "13",
    ]
    assert all(0.999999 < abs(row.correlation) <= 1 for row in top_pairs)


def test_dropping_columns_keeps_all_rows(spark, awkward_dir):
    rows = read_table_rows(awkward_dir, "batch_rows")
    constant_columns = {"time_3", "num_6", "num_7", "cat_4", "cat_6"}
    dropped_by_job = {
        preparation.drop_constant: constant_columns,
        preparation.drop_low_information: constant_columns | {"mv_1"},
    }
    for job, dropped_columns in dropped_by_job.items():
        result_df = job(spark, awkward_dir)
        assert (set(rows[0]) - set(result_df.columns), result_df.count()) == (
            dropped_columns,
            len(rows),
        )


@pytest.mark.parametrize(
    ("job", "role"),
    [(preparation.hash_categories, "cat"), (preparation.hash_multivalue, "mv")],
)
def test_hash_codes_are_deterministic_well_distributed_and_in_range(
    spark, data_dir, job, role
):
    rows = read_table_rows(data_dir, "batch_rows")
    first_batch_no = min(row["batch_no"] for row in rows)
    records_by_feature = defaultdict(list)
    for record in collect_rows(job(spark, data_dir)):
        records_by_feature[record["feature"]].append(record)

    for column in (name for name in rows[0] if name.startswith(role)):
        values = {row[column] for row in rows if row["batch_no"] == first_batch_no} - (
            {None} if role == "mv" else set()
        )
        if role == "cat" and len(values) == 1:
            assert column not in records_by_feature
            continue
        modulus = 255 if len(values) < 8 else 65535 if len(values) < 256 else None
        assert {
            record["row_id"]: (record["raw_value"], record["modulus"])
            for record in records_by_feature[column]
        } == {row["row_id"]: (row[column], modulus) for row in rows}
        value_code_pairs = {
            (record["raw_value"], record["code"])
            for record in records_by_feature[column]
        }
        codes = {code for _, code in value_code_pairs}
        assert (
            len(value_code_pairs) == len({row[column] for row in rows})
            and None not in codes
        )
        assert len(codes) >= (
            min(len(value_code_pairs), modulus) / 2
            if modulus
            else len(value_code_pairs)
        )
        assert modulus is None or codes <= set(range(modulus))


def test_approximate_profile_is_within_error_bounds(spark, medium_dir, awkward_dir):
    for data_dir in (medium_dir, awkward_dir):
        columns = run_sql(data_dir, preparation_sql.INGEST_BATCH).to_pydict()
        profiles = collect_rows(preparation.profile_columns_approx(spark, data_dir))
        assert len(profiles) == 22
        for row in profiles:
            value_counts = Counter(columns[row["feature"]])
            assert (row["n_rows"], row["n_missing"]) == (
                value_counts.total(),
                value_counts[None],
            )
            assert row["n_unique"] == pytest.approx(
                len(set(value_counts) - {None}), rel=0.02
            )
            assert row["pct_top"] == pytest.approx(
                100 * max(value_counts.values()) / value_counts.total(), abs=0.2
            )
