"""Test the corpus pipeline stages, end to end and individually."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.helpers import collect_rows, run_concurrently, create_data_dir_with_overrides
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_words,
)

BANNER = "Subscribe to the newsletter for more of this"


def test_documents_are_dropped_at_the_expected_stage(
    spark, small_dir, tmp_path, ids_of
):
    texts = {n: f"{generate_text(n, 120, 30)}\n{BANNER}" for n in range(100, 160)}
    texts |= {
        200: "too short",
        201: texts[100].upper(),
        202: texts[101],
        203: generate_text(102, 120, 17),
    }
    texts[204] = f"{texts[103]}\n{generate_text('stub', 49)}"
    rows = [
        {"doc_id": n, "text": text, "source": "web" if n % 6 else "books"}
        for n, text in texts.items()
    ]
    data_dir = create_data_dir_with_overrides(
        small_dir, tmp_path / "in", documents=[*rows, rows[5], {"doc_id": 300}]
    )
    packed = collect_rows(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    quality_filtered, line_deduped, near_deduped, mixed = (
        collect_sorted_tuples(df, "doc_id", "text", "n_chars") for df in stage_dfs
    )
    assert [row[0] for row in quality_filtered] == sorted(
        [*range(100, 160), 105, 202, 203, 204]
    )
    assert [row[0] for row in line_deduped] == sorted([*range(100, 160), 105, 203])
    assert [row[0] for row in line_deduped if BANNER in row[1]] == [100]
    assert all(len(text) == n_chars for _, text, n_chars in line_deduped)
    assert [row[0] for row in near_deduped] == list(range(100, 160))
    assert (
        {row for row in near_deduped if row[0] % 6 == 0}
        < set(mixed)
        < set(near_deduped)
    )
    assert sorted((p["doc_id"], p["length"]) for p in packed) == [
        (n, len(ids_of(text))) for n, text, _ in mixed
    ]


def collect_stage_results(spark, rows):
    def run_stage(stage):
        session = spark.newSession()
        result = stage(session, documents(session, rows), "")
        return result.columns, result.collect()

    futures = run_concurrently(
        {name: partial(run_stage, stage) for name, stage in corpus_pipeline.STAGES}
    )
    return {name: future.result() for name, future in futures.items()}


@pytest.fixture(scope="module")
def odd_results(spark):
    return collect_stage_results(spark, EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (
            "quality_rules",
            [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50],
        ),
        ("line_dedup", EDGE_CASE_ROWS),
        ("near_dedup", list(set(EDGE_CASE_ROWS))),
    ],
    ids=["rules", "lines", "copies"],
)
def test_filtering_stages_preserve_expected_edge_case_rows(
    spark, odd_results, stage, expected
):
    columns, rows = odd_results[stage]
    expected_df = documents(spark, expected)
    assert columns == expected_df.columns and sort_rows(
        map(tuple, rows)
    ) == collect_sorted_tuples(expected_df)


def test_mixing_does_not_downsample_small_sources_or_truncate_long_texts(
    spark, odd_results
):
    assert sort_rows(map(tuple, odd_results["mixing"][1])) == collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_packing_preserves_token_counts_of_edge_case_rows(odd_results, ids_of):
    packed, expected = Counter(), Counter()
    for segment in odd_results["packing"][1]:
        packed[segment.doc_id] += segment.length
    for doc_id, text, _ in EDGE_CASE_ROWS:
        expected[doc_id] += len(ids_of(text))
    assert packed == expected


def test_every_stage_returns_empty_result_for_empty_input(spark):
    for name, (columns, rows) in collect_stage_results(spark, []).items():
        assert not rows and (
            name == "packing" or columns == documents(spark, []).columns
        )
