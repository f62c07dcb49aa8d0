"""Test grid-cell search and product quantisation against brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit, when

from millrace.frames import literal_table
from millrace.llm import grid_cells, jobs
from millrace.llm.grid_cells import CellSearch
from millrace.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    load_codebooks,
    save_codebooks,
)
from tests.helpers import (
    get_physical_plan,
    read_table_rows,
    create_data_dir_with_overrides,
)
from tests.llm.corpora import sort_rows, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<float>"


def squared_distances(points, centroids):
    return ((points[..., :, None, :] - centroids[..., None, :, :]) ** 2).sum(axis=-1)


def reference_report(rows):
    valid_rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    valid_rows.sort(
        key=lambda row: (row["vec_id"] is None, row["vec_id"], row["embedding"])
    )
    subvectors = np.array(
        [[math.floor(256 * x) for x in row["embedding"]] for row in valid_rows]
    ).reshape(len(valid_rows), 16, -1)
    subvectors = subvectors.swapaxes(0, 1)
    codebooks = subvectors[:, :64].copy()
    for _ in range(2):
        for codebook, points, assignments in zip(
            codebooks,
            subvectors,
            squared_distances(subvectors, codebooks).argmin(axis=2),
        ):
            for centroid_id in set(assignments):
                codebook[centroid_id] = (
                    points[assignments == centroid_id].sum(axis=0)
                    // (assignments == centroid_id).sum()
                )
    distances = squared_distances(subvectors, codebooks)
    label_errors = Counter()
    errors = distances.min(axis=2).sum(axis=0).tolist()
    for row, error in zip(valid_rows, errors):
        label_errors[row["label"]] += error
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    codes = [bytes(code).hex() for code in distances.argmin(axis=2).T.tolist()]
    return [
        (row["vec_id"], code, error, label_errors[row["label"]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    ]


@settings(deadline=None, max_examples=300)
@given(
    arrays(np.int64, (30, 2), elements=st.integers(-9, 9)),
    st.integers(1, 12),
    st.sampled_from([None, 1, 3, 50]),
)
def test_finds_lowest_index_nearest_centroid_for_any_cell_width(
    points, n_centroids, cell_width
):
    search = CellSearch(points[:n_centroids], cell_width)
    distances = squared_distances(points, points[:n_centroids])
    for rows in (slice(10, 20), slice(None), slice(None)):
        assignments, min_distances = search.nearest(points[rows])
        assert (assignments == distances[rows].argmin(axis=1)).all() and (
            min_distances == distances[rows].min(axis=1)
        ).all()


def test_cell_search_prunes_most_centroids_and_is_exact_with_full_cache(monkeypatch):
    monkeypatch.setattr(grid_cells, "_CACHED_CELLS", 50)
    points = np.random.default_rng(0).normal(0, 32, (3000, 4)).astype(np.int64)
    search = CellSearch(points[:64])
    assert search.contenders(points).sizes.mean() < 16
    assert (
        search.nearest(points[::-1])[0]
        == squared_distances(points[::-1], points[:64]).argmin(axis=1)
    ).all()


@pytest.mark.parametrize("n_rows", [3, 400])
def test_report_matches_reference_lloyd_iterations_on_edge_case_rows(
    spark, small_dir, tmp_path, any_limits, n_rows
):
    rows = read_table_rows(small_dir, "embeddings")[:n_rows]
    vector = rows[0]["embedding"]
    invalid_embeddings = [
        None,
        [],
        *(
            [invalid_value, *vector[1:]]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows += [
        {"vec_id": -1 - n, "embedding": embedding, "label": 1}
        for n, embedding in enumerate(invalid_embeddings)
    ]
    rows += [
        rows[1],
        rows[1],
        rows[2] | {"vec_id": -99, "label": None},
        rows[0] | {"vec_id": None, "label": None},
    ]
    report = jobs.compress_embeddings(
        spark,
        create_data_dir_with_overrides(small_dir, tmp_path, embeddings=rows[::-1]),
    )
    assert report.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert collect_sorted_tuples(report) == sort_rows(reference_report(rows))


def test_saved_codebooks_decode_with_reported_reconstruction_error(
    spark, small_dir, tmp_path
):
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet").withColumns(
        {"code": lit(1), "row": lit(2)}
    )
    save_codebooks(
        spark,
        fit_codebooks(vectors, n_parts=8, n_entries=256, n_rounds=1),
        f"{tmp_path}/codebooks.json",
    )
    codebooks = load_codebooks(spark, f"{tmp_path}/codebooks.json")
    encoded_df = encode_vectors(vectors, codebooks, ["vec_id", "embedding"])
    assert "Exchange" not in get_physical_plan(encoded_df)
    nullable_code = when(col("vec_id") % 3 > 0, col("code"))
    for row in encoded_df.withColumn(
        "decoded", decode_vectors(nullable_code, codebooks)
    ).collect():
        assert len(row.code) == 8 and (row.decoded is None) == (row.vec_id % 3 == 0)
        reconstructed, original = np.floor(
            256 * np.array([row.decoded or row.embedding, row.embedding])
        )
        assert not row.decoded or ((reconstructed - original) ** 2).sum() == row.error


def test_mismatched_dimensions_are_dropped_and_large_components_do_not_overflow(spark):
    rows = [(1, [3e38, 0.5]), (2, [-3e38, 0.5]), (3, [1.0]), (4, [1.0] * 4)]
    vectors = literal_table(spark, rows, SCHEMA)
    encoded_rows = collect_sorted_tuples(
        encode_vectors(vectors, fit_codebooks(vectors, n_parts=2, n_entries=1))
    )
    assert encoded_rows == [(1, b"\0\0", 2**58), (2, b"\0\0", 2**58)]


@pytest.mark.parametrize("rows", [[], [{"vec_id": 1}]], ids=["no rows", "no vectors"])
def test_input_without_vectors_returns_empty_report(spark, small_dir, tmp_path, rows):
    assert (
        jobs.compress_embeddings(
            spark, create_data_dir_with_overrides(small_dir, tmp_path, embeddings=rows)
        ).collect()
        == []
    )
