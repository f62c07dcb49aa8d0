"""Test validated PII spans against reference regexes, and identifier bootstrapping. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.frames import literal_table
from millrace.llm import jobs, personal_data
from millrace.llm.identifiers import find_validated_spans
from millrace.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact,
    score_values,
)
from tests.helpers import create_data_dir_with_overrides
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_tuples,
)

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@@..-_+ (é",
    "a",
    "b.c",
    "a@b.c",
    "1",
    "1.2.",
    "256",
    "007",
    "+1 555",
    CARD_NUMBER,
]


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_identifiers(spans_df):
    return {
        row.text[s.start : s.end]
        for row in spans_df.collect()
        for s in row.spans
        if s.kind == "identifier"
    }


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_validated_spans_match_reference_regexes(parts):
    assert find_validated_spans("".join(parts)) == reference_pii_spans("".join(parts))


@pytest.mark.parametrize("unit", ["a", "7", "a@", "1.", "+1", " @b.c"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert {span.kind for span in find_validated_spans(unit * 300_000)} <= {"ip"}


def test_bootstrapping_discovers_more_identifiers_in_later_rounds(spark, any_limits):
    handles = [f"user{n:04d}" for n in range(12)]
    texts = [f"Please reach me at person{n}@example.com" for n in range(80)]
    texts += [f"Please reach me at {handle}" for handle in handles] + [
        f"My login: {handle}" for handle in handles
    ]
    texts += [
        "My login: zx-99812",
        "Seen again, zx-99812",
        "Part number 555123 is sold out",
        "Served from 10.0.0.1",
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert collect_identifiers(find_personal_data(docs)) == {*handles, "zx-99812"}
    assert collect_identifiers(
        find_personal_data(docs, settings=BootstrapConfig(max_rounds=1))
    ) == set(handles)


def test_seeds_bootstrap_new_identifier_type_and_repeated_values_add_no_support(spark):
    texts = (
        [f"badge no. B-{n}0000" for n in range(7)]
        + ["ping 10.0.0.1"] * 30
        + ["ping host4711"]
    )
    seeds = literal_table(spark, [(f"B-{n}0000",) for n in range(6)], "value string")
    assert collect_identifiers(
        find_personal_data(documents(spark, list(enumerate(texts))), seeds)
    ) == {f"B-{n}0000" for n in range(7)}


def test_detects_digit_groups_delimited_names_and_free_form_seeds(spark):
    # These names and numbers are synthetic test data.
    values = ["555 010 0199", "XX00 1234 5678 90", "jane.doe", "jane_doe"]
    seed_values = ["Jo Bloggs", "zed"]
    texts = [
        f"Please reach me at {value}"
        for value in [*values, *(f"p{n}@example.com" for n in range(30)), "home"]
    ]
    texts += ["Ask Jo Bloggs or zed, who dozed", "Sizes 10 12 14 are in notes.txt"]
    seeds = literal_table(spark, [(value,) for value in seed_values], "value string")
    assert collect_identifiers(
        find_personal_data(documents(spark, list(enumerate(texts))), seeds)
    ) == {*values, *seed_values}


def test_graph_scores_match_iterative_reference(spark):
    rng = random.Random(2)
    graph = {
        f"pattern {n}": {str(v) for v in rng.sample(range(3 * n, 3 * n + 20), 14)}
        for n in range(15)
    }
    scores = {
        value: float(int(value) < 18) for values in graph.values() for value in values
    }
    rows = [
        ("email" if scores[value] else "identifier", value, [pattern])
        for pattern in graph
        for value in graph[pattern]
    ]
    for _ in range(3):
        supports = {
            pattern: sum(map(scores.get, values)) / (len(values) + 1)
            for pattern, values in graph.items()
        }
        for pattern, support in supports.items():
            scores |= {
                value: max(scores[value], support)
                for value in graph[pattern]
                if support >= 0.57
            }
    mentions = literal_table(
        spark, rows, "kind string, value string, patterns array<string>"
    )
    actual = dict(
        collect_sorted_tuples(
            score_values(mentions, None, BootstrapConfig(0.57, max_rounds=3)),
            "value",
            "confidence",
        )
    )
    assert actual == pytest.approx(scores) and len(set(scores.values())) > 4


def test_context_distinguishes_private_identifiers_from_similar_public_ones(spark):
    private_ids = [f"cu-{n:05d}" for n in range(10)]
    public_ids = [f"cu-{n:05d}" for n in range(50, 90)]
    texts = [
        f"You can write to {value} today"
        for value in [*private_ids, *(f"p{n}@example.com" for n in range(40))]
    ]
    texts += [
        f"The spare part {value} is in stock"
        for value in [*public_ids, "10.0.0.1", "10.0.0.2"]
    ]
    assert collect_identifiers(
        find_personal_data(documents(spark, list(enumerate(texts))))
    ) == set(private_ids)


def test_raises_when_searched_seeds_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "MAX_SEARCHED_SEEDS", 1)
    with pytest.raises(ValueError, match="at most 1 seeds"):
        find_personal_data(
            documents(spark, []),
            literal_table(spark, [("ann",), ("bob",)], "value string"),
        )


def test_edge_case_rows_are_redacted_independently(spark):
    pii_rows = [
        (None, "🙂 ann@example.org!"),
        (30, f"pay {CARD_NUMBER} or 1.2.3.4@example.com"),
        (30, "+1 (555) 010-0199"),
    ] * 2
    redacted_rows = [
        (None, "🙂 <email>!"),
        (30, "pay <card> or <email>"),
        (30, "<phone>"),
    ] * 2
    result = redact(find_personal_data(documents(spark, EDGE_CASE_ROWS + pii_rows)))
    assert collect_sorted_tuples(result) == sort_rows(
        [(row[0], row[1] or "") for row in EDGE_CASE_ROWS] + redacted_rows
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_report_breaks_span_order_ties_by_kind(spark, small_dir, tmp_path):
    rows = [{"doc_id": 1, "text": "é 1.2.3.4@example.com"}, {"doc_id": 2}]
    data_dir = create_data_dir_with_overrides(small_dir, tmp_path, documents=rows)
    spans = "email:2:21,ip:2:9"
    assert collect_sorted_tuples(jobs.report_personal_data(spark, data_dir)) == [
        (1, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
