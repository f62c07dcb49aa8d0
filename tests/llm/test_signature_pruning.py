"""Test that the bounds used to skip signature set intersections keep every match and prune similar non-matches."""

from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.spot_signatures import SetComparer

# Signatures that differ by a multiple of 2**62 collide on the same bit, where they cancel out.
SIGNATURES = st.builds(
    lambda low, high: low + high * 2**62, st.integers(0, 5), st.integers(0, 3)
)


def make_set_comparer(sets, threshold):
    return SetComparer(
        [np.array(sorted(signatures), np.uint64).tobytes() for signatures in sets],
        threshold,
    )


def random_signatures(rng, count):
    return set(rng.integers(0, 2**64, count, np.uint64).tolist())


@settings(deadline=None)
@given(
    st.lists(st.sets(SIGNATURES, min_size=1), min_size=2, max_size=8),
    st.integers(1, 10),
)
def test_pairs_are_linked_iff_jaccard_meets_threshold(sets, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    others = np.arange(1, len(sets))
    comparer = make_set_comparer(sets, threshold)
    linked = {
        other for other in comparer.shortlist(0, others) if comparer.confirm(0, other)
    }
    assert linked == {
        n
        for n in others
        if Fraction(len(sets[0] & sets[n]), len(sets[0] | sets[n])) >= threshold
    }


def test_pair_at_threshold_is_not_pruned_when_set_size_exceeds_bitmap_width():
    rng = np.random.default_rng(0)
    for n_unique in (1, 10, 5000):
        shared = random_signatures(rng, 8 * n_unique)
        comparer = make_set_comparer(
            [shared | random_signatures(rng, n_unique) for _ in range(2)],
            Fraction(4, 5),
        )
        assert comparer.shortlist(0, np.array([1])).tolist() == [1]
        assert comparer.confirm(0, 1)


def test_pages_sharing_only_a_template_are_pruned_before_intersection():
    rng = np.random.default_rng(1)
    template = random_signatures(rng, 100)
    pages = [template | random_signatures(rng, 18) for _ in range(300)]
    near_duplicate = pages[0] | random_signatures(rng, 3)
    comparer = make_set_comparer([*pages, near_duplicate], Fraction(4, 5))
    assert comparer.shortlist(0, np.arange(1, 301)).tolist() == [300]
