"""Test linking within buckets against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from millrace.frames import literal_table
from millrace.llm.linking import _spanning_links, link_buckets


def make_comparer(links, compared_pairs):
    class FakeComparer:
        def __init__(self, payloads):
            self._nodes = list(map(int, payloads))

        def shortlist(self, item, others):
            return np.asarray(others)

        def confirm(self, item, other):
            compared_pairs.append(
                tuple(sorted((self._nodes[item], self._nodes[other])))
            )
            return compared_pairs[-1] in links

    return FakeComparer


def test_finds_all_sparse_links_in_overlapping_buckets(spark, any_limits):
    rng = random.Random(0)
    buckets = [rng.sample(range(12), 2) for _ in range(60)]
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if set(buckets[a]) & set(buckets[b])
    ]
    links = set(rng.sample(candidate_pairs, 14))
    expected_groups = {}
    for a, b in links:
        merged = frozenset({a, b}).union(
            expected_groups.get(a, ()), expected_groups.get(b, ())
        )
        expected_groups |= dict.fromkeys(merged, merged)

    items_df = literal_table(
        spark, enumerate(buckets), "node bigint, buckets array<bigint>"
    ).selectExpr("*", "1 n_bytes")
    linked_df = link_buckets(
        items_df,
        lambda nodes_df: nodes_df.selectExpr("node", "binary(string(node)) payload"),
        make_comparer(links, []),
    )
    labels = dict(linked_df.collect())
    assert {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    } == expected_groups


def test_skips_previously_compared_pairs():
    nodes = [0, 1, 2, 3, 4]
    pivots = [9, 0, 0, 0, 8]
    comparison_groups = [50, 51, 51, 52, 53]
    compared_pairs = []
    assert not list(
        _spanning_links(
            make_comparer(set(), compared_pairs),
            nodes,
            nodes,
            nodes,
            pivots,
            comparison_groups,
        )
    )
    assert sorted(compared_pairs) == [(0, 4), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]
