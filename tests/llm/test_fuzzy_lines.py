"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import edit_distance
from millrace.llm.edit_distance import edit_distances, within_distance
from millrace.llm.fuzzy_lines import dedup_lines, normalize_lines, remove_repeated_lines
from millrace.llm.simhash import SimHash
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    apply_word_edits,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

HIGH_RECALL_SIMHASH = SimHash(n_blocks=40, n_voters=3)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typos(line, seed, percent):
    """Apply random substitutions, insertions and deletions to the given percentage of characters."""
    rng, chars = random.Random(str(seed)), list(line)
    for pos in rng.sample(range(len(line)), percent * len(line) // 100):
        typo = rng.choice("qwxyzjh")
        chars[pos] = rng.choice([typo, line[pos] + typo, ""])
    return "".join(chars)


def normal_form(line):
    return " ".join(re.findall("[0-9a-z\x80-\U0010ffff]+", line.lower()))


def are_candidates(left_lines, right_lines, simhash=SimHash()):
    left = simhash.of(pa.array(left_lines))
    right = simhash.of(pa.array(right_lines))
    return (left == right).any(axis=1) & (
        np.bitwise_count(left ^ right).sum(axis=-1) <= simhash.max_distance
    )


@settings(deadline=None, max_examples=400)
@given(st.text("ab é", max_size=24), st.text("ab é", max_size=24))
def test_edit_distance_is_exact(first, second):
    distance = levenshtein(first, second)
    assert within_distance(first, second, distance) and not within_distance(
        first, second, distance - 1
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab é", "ab" * 17]), max_size=8).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_batched_edit_distances_are_exact(lines):
    assert edit_distances(lines[0], lines).tolist() == [
        levenshtein(lines[0], line) for line in lines
    ]


@pytest.mark.parametrize("cuts", [(20, 24, 90), (0, 60, 61), (100, 150, 200)], ids=str)
def test_edit_distance_is_exact_for_long_lines_with_moved_words(cuts):
    words, (start, middle, end) = generate_text(cuts, 200).split(), cuts
    first = " ".join(words)
    second = apply_word_edits(
        " ".join(words[:start] + words[middle:end] + words[start:middle] + words[end:]),
        cuts,
        5,
    )
    distance = levenshtein(first, second)
    assert within_distance(first, second, distance) and not within_distance(
        first, second, distance - 1
    )


def test_long_near_duplicates_are_aligned_only_in_short_segments(monkeypatch):
    lengths, align = [], edit_distance._align
    monkeypatch.setattr(
        edit_distance,
        "_align",
        lambda a, b, band: lengths.append(len(a)) or align(a, b, band),
    )
    parts = generate_text("very long", 100_000, 500).split("\n")
    assert within_distance(
        " ".join(parts), " with some new words ".join(parts), 20 * len(parts)
    )
    assert within_distance(
        " and ".join(parts), " with some new words ".join(parts), 20 * len(parts)
    )
    assert max(lengths) < 200


@given(st.lists(st.text("aZ7 ,-\té", max_size=12), min_size=1, max_size=5))
def test_normalization_keeps_letters_and_digits(lines):
    assert normalize_lines(pa.array(lines)).to_pylist() == list(map(normal_form, lines))


@pytest.mark.parametrize("n_words", [20, 60, 200, 1000])
def test_recall_does_not_degrade_with_line_length(n_words):
    lines = [generate_text(n, n_words) for n in range(200)]
    assert (
        are_candidates(
            lines,
            [apply_word_edits(line, n, n_words // 20) for n, line in enumerate(lines)],
        ).mean()
        >= 0.98
    )
    assert (
        are_candidates(
            lines, [add_typos(line, n, 2) for n, line in enumerate(lines)]
        ).mean()
        >= 0.96
    )
    assert not are_candidates(lines[1:], lines[:-1]).any()


def test_high_recall_simhash_tolerates_higher_typo_rate():
    lines = [generate_text(n, 60) for n in range(200)]
    noisy_lines = [add_typos(line, n, 5) for n, line in enumerate(lines)]
    assert are_candidates(lines, noisy_lines, HIGH_RECALL_SIMHASH).mean() >= 0.95


def test_signature_is_independent_of_other_lines_in_batch():
    lines = [generate_text(n, 1 + n % 40) for n in range(600)] + [
        generate_text("long", 30_000),
        "a",
    ]
    batched = SimHash().of(pa.array(lines))
    assert all(
        (SimHash().of(pa.array([lines[n]])) == batched[n]).all()
        for n in (0, 7, 511, 512, 600, 601)
    )


def test_candidate_recall_on_sample_documents(medium_dir):
    texts = [row["text"] or "" for row in read_table_rows(medium_dir, "documents")]
    normalized = sorted(
        {normal_form(line) for text in texts for line in text.split("\n")}
    )
    trigram_index = defaultdict(list)
    for line_id, words in enumerate(map(str.split, normalized)):
        for trigram in set(zip(words, words[1:], words[2:])):
            trigram_index[trigram].append(line_id)
    shared_counts = Counter(
        pair
        for line_ids in trigram_index.values()
        for pair in combinations(line_ids, 2)
    )
    pairs = [
        (normalized[a], normalized[b])
        for (a, b), count in shared_counts.items()
        if 5 * count >= normalized[a].count(" ")
    ]
    matches = [
        (a, b)
        for a, b in pairs
        if within_distance(a, b, 15 * max(len(a), len(b)) // 100)
    ]
    assert len(matches) > 100 and are_candidates(*zip(*matches)).mean() >= 0.95


@pytest.fixture(scope="module")
def families():
    """Return documents with lines on both sides of the threshold, and each one's lines after brute-force deduplication."""

    def make_lines(n):
        variant = apply_word_edits(generate_text(("family", n % 2), 22), n, n % 5)
        return [
            generate_text(n, 12),
            f"Copyright {1990 + n}, {'ALL' if n % 2 else 'all'} rights reserved.",
            "---",
            variant,
            "",
        ]

    doc_lines = [(n, line) for n in range(60) for line in make_lines(n)]
    normalized = [normal_form(line) for _, line in doc_lines]

    def is_match(a, b):
        return normalized[a] != "" and within_distance(
            normalized[a],
            normalized[b],
            15 * max(len(normalized[a]), len(normalized[b])) // 100,
        )

    labels = brute_force_components(len(doc_lines), is_match)
    assert (
        sum(
            label != i and normalized[label] != normalized[i]
            for i, label in enumerate(labels)
        )
        > 20
    )
    expected_lines = [
        [
            line
            for i, (doc_id, line) in enumerate(doc_lines)
            if doc_id == n and labels[i] == i
        ]
        for n in range(60)
    ]
    return [(n, "\n".join(make_lines(n))) for n in range(60)], expected_lines


def test_high_recall_dedup_matches_brute_force(spark, any_limits, families):
    rows, expected_lines = families
    result = dedup_lines(documents(spark, rows), simhash=HIGH_RECALL_SIMHASH)
    assert collect_sorted_tuples(result) == sort_rows(
        (n, "\n".join(lines), 5, 5 - len(lines))
        for n, lines in enumerate(expected_lines)
    )


def test_default_simhash_removes_most_duplicates_without_false_positives(
    spark, families
):
    rows, expected_lines = families
    result = dedup_lines(documents(spark, rows)).collect()
    assert all(
        set(expected_lines[row.doc_id]) <= set(row.text.split("\n")) for row in result
    )
    assert sum(row.n_removed for row in result) >= 0.95 * sum(
        5 - len(lines) for lines in expected_lines
    )


def test_deduplicates_lines_with_few_long_words(spark):
    cjk_line = "".join(map(chr, random.Random(0).sample(range(0x4E00, 0x9000), 60)))
    lines = [
        "read more here",
        "it is up to us to do it",
        cjk_line,
        "buy now " * 200 + "today",
    ]
    docs = documents(
        spark, [(n, f"{line}\n{line[:6]}q{line[7:]}") for n, line in enumerate(lines)]
    )
    assert collect_sorted_tuples(dedup_lines(docs), "doc_id", "text") == list(
        enumerate(lines)
    )


def test_keeps_lines_with_different_numbers(spark):
    table = "1 | 23 | 456\n7 | 89 | 123\nRevenue 2021: 1,204\nRevenue 2022: 9,877"
    assert collect_sorted_tuples(
        dedup_lines(documents(spark, [(1, table), (2, "1, 23, 456")]))
    ) == [(1, table, 4, 0), (2, "", 1, 1)]


def test_min_words_applies_only_to_documents_with_removed_lines(spark):
    rows = [
        (1, "a shared line\nx"),
        (2, "a shared line\ntwo words"),
        (3, "a shared line\nthese are three"),
        (4, "one"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_lines(documents(spark, rows), min_words=3), "doc_id"
    ) == [(1,), (3,), (4,)]


def test_preserves_edge_case_rows_and_drops_emptied_duplicate(spark):
    duplicate_row = (9, "WORD!\n\n")
    repeated_line_row = (10, "once more\nOnce, more")
    result = remove_repeated_lines(
        documents(spark, [*EDGE_CASE_ROWS, duplicate_row, repeated_line_row])
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        documents(spark, [*EDGE_CASE_ROWS, (10, "once more")])
    )


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
