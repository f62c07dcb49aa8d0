"""Test HyperMinHash, SpotSigs and connected components against brute-force pairwise comparisons."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from millrace.frames import literal_table
from millrace.llm.components import connected_components
from millrace.llm.hyperminhash import (
    drop_near_duplicates,
    estimate_jaccard,
    find_near_duplicates,
    compute_sketches,
)
from millrace.llm.ragged import Ragged, mix64
from millrace.llm.spot_signatures import (
    ANCHORS,
    find_spot_groups,
    fingerprint_documents,
    fingerprint_similarity,
    compute_signatures,
)
from millrace.llm.words import STOP_WORDS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    brute_force_components,
    brute_force_duplicate_groups,
    make_duplicate_corpus,
    documents,
    apply_word_edits,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_words,
)


def shingles(text, length):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def reference_spot_signatures(text):
    words = text.split()
    return {
        (
            word,
            *[
                next_word
                for next_word in words[pos + 1 :]
                if next_word not in STOP_WORDS
            ][:3],
        )
        for pos, word in enumerate(words)
        if word in ANCHORS or not ANCHORS & set(words[max(pos - 32, 0) : pos])
    }


def test_contraction_finds_components_of_chains_stars_and_pairs(spark, tiny_limits):
    rng = random.Random(1)
    edges = {(n, n + 1) for n in range(40)} | {(50, n) for n in range(51, 90)}
    edges |= {tuple(sorted(rng.sample(range(90, 130), 2))) for _ in range(20)}
    actual = dict(
        collect_sorted_tuples(
            connected_components(literal_table(spark, edges, "a bigint, b bigint"))
        )
    )
    expected = brute_force_components(130, lambda a, b: (a, b) in edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert all(
        (actual[a] == actual[b]) == (expected[a] == expected[b])
        for a in actual
        for b in actual
    )


def test_duplicate_groups_match_brute_force(spark, any_limits):
    boundary_rows = [(20, "a b c d e"), (21, "A b c d e f"), (22, "a b c d")]
    rows = (
        EDGE_CASE_ROWS
        + boundary_rows
        + [(23, "WORD"), (24, "école"), (25, "École")]
        + make_duplicate_corpus()
    )
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], 2) for row in rows]
    expected = [
        (i, len(shingle_set), group, i == group)
        for i, shingle_set, group in zip(
            ids, shingle_sets, brute_force_duplicate_groups(ids, shingle_sets)
        )
    ]
    assert (21, 5, 20, False) in expected and (22, 3, 22, True) in expected
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows), shingle_words=2)
    ) == sort_rows(expected)


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    rows = EDGE_CASE_ROWS + make_duplicate_corpus()
    ids = [row[0] for row in rows]
    canonical_ids = {
        i
        for i, group in zip(
            ids,
            brute_force_duplicate_groups(ids, [shingles(row[1], 5) for row in rows]),
        )
        if i == group
    }
    docs = documents(spark, rows)
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == sort_rows(
        {row for row in collect_sorted_tuples(docs) if row[0] in canonical_ids}
    )


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    assert find_spot_groups(docs).isEmpty()
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.isEmpty() and deduped_df.columns == docs.columns


@pytest.mark.parametrize(
    ("size", "shared"), [(30, 20), (3000, 2000), (3000, 0), (3000, 3000)]
)
def test_jaccard_estimates_are_unbiased(size, shared):
    estimates = []
    for trial in range(300):
        values = mix64(
            np.arange(2 * size - shared, dtype=np.uint64) + np.uint64(trial << 32)
        )
        first, second = compute_sketches(
            Ragged.of_sizes(
                np.concatenate([values[:size], values[-size:]]), [size, size]
            )
        )
        estimates.append(
            estimate_jaccard(first, size, second[None], np.array([size]))[0][0]
        )
    assert np.mean(estimates) == pytest.approx(
        shared / (2 * size - shared), abs=0.01 if shared else 1.5e-4
    )


def test_spot_groups_match_brute_force(spark, any_limits):
    rows = make_duplicate_corpus() + [
        (n, generate_text("growing", 40 + 6 * n)) for n in range(30)
    ]
    ids = [row[0] for row in rows]
    signature_sets = [reference_spot_signatures(row[1]) for row in rows]
    actual = collect_sorted_tuples(
        find_spot_groups(documents(spark, rows)), "doc_id", "n_signatures", "group_id"
    )
    assert actual == sort_rows(
        zip(
            ids,
            map(len, signature_sets),
            brute_force_duplicate_groups(ids, signature_sets),
        )
    )


def test_edge_case_rows_form_their_own_spot_groups(spark):
    actual = collect_sorted_tuples(
        find_spot_groups(documents(spark, EDGE_CASE_ROWS)), "doc_id", "group_id"
    )
    assert actual == sort_rows((row[0], row[0]) for row in EDGE_CASE_ROWS)


def test_edge_case_fingerprints_match_iff_words_match(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("fingerprint", lit(1))
    actual = collect_sorted_tuples(fingerprint_documents(docs))
    assert [row[0] for row in actual] == [row[0] for row in sort_rows(EDGE_CASE_ROWS)]
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {tuple(split_words(row[1])) for row in EDGE_CASE_ROWS}
    )
    assert (1, "") in actual and fingerprint_documents(docs.limit(0)).isEmpty()


def test_signatures_do_not_cross_document_boundaries():
    texts = ["so the cat", "", "sat on the", "mat is red", "the"]
    batched = [row.tolist() for row in compute_signatures(pa.array(texts))]
    assert batched == [
        compute_signatures(pa.array([text])).values.tolist() for text in texts
    ]
    assert list(map(len, batched)) == [
        len(reference_spot_signatures(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "opening",
    ["parts list for spring sale", "the parts list spring sale", "here is parts list"],
)
def test_signatures_cover_entire_text_with_few_anchors(opening):
    base_words, other_words = (
        [word for word in generate_text(seed, 300).split() if word not in STOP_WORDS]
        for seed in "ab"
    )
    texts = [
        " ".join([opening, *words])
        for words in (
            base_words,
            base_words[:3] + other_words,
            [*base_words[:-5], "changed", *base_words[-4:]],
        )
    ]
    original, different, similar = (
        set(row.tolist()) for row in compute_signatures(pa.array(texts))
    )
    assert len(original & different) / len(original | different) < 0.05
    assert 0.9 < len(original & similar) / len(original | similar) < 1


def test_appending_prose_to_anchorless_text_preserves_prefix_signatures():
    words = [
        word for word in generate_text("list", 900).split() if word not in STOP_WORDS
    ]
    prefix = words[: 3 * len(words) // 4]
    texts = [
        " ".join(prefix),
        " ".join(words),
        " ".join([*prefix, generate_text("ending", 200)]),
    ]
    prefix_sigs, original_sigs, edited_sigs = (
        set(row.tolist()) for row in compute_signatures(pa.array(texts))
    )
    assert (
        prefix_sigs & original_sigs == prefix_sigs & edited_sigs
        and len(prefix_sigs - edited_sigs) <= 3
        and len(prefix_sigs) == len(prefix)
    )
    assert [len(prefix_sigs), len(original_sigs), len(edited_sigs)] == [
        len(reference_spot_signatures(text)) for text in texts
    ]


def test_fingerprint_similarity_equals_jaccard_of_spot_signatures(spark):
    text = generate_text("page", 300)
    near_duplicate = apply_word_edits(text, 0, 20)
    pairs = [
        (0, text, text.upper() + "!"),
        (1, text, near_duplicate),
        (2, text, generate_text(1, 300)),
        (3, None, ""),
        (4, "", "the"),
    ]
    pairs_df = literal_table(spark, pairs, "doc_id int, text string, old string")
    high, low = (
        len(reference_spot_signatures(a) & reference_spot_signatures(b))
        / len(reference_spot_signatures(a) | reference_spot_signatures(b))
        for _, a, b in pairs[1:3]
    )
    assert low < 0.02 and 0.3 < high < 0.9
    pruned = fingerprint_similarity(
        col("fingerprint"), col("old_fingerprint"), threshold=0.9
    ).alias("pruned")
    result = fingerprint_documents(pairs_df, ["old"]).select(
        "doc_id", "near_old", pruned
    )
    assert collect_sorted_tuples(result) == [
        (0, 1.0, 1.0),
        (1, high, 0.0),
        (2, low, 0.0),
        (3, 1.0, 1.0),
        (4, 0.0, 0.0),
    ]
