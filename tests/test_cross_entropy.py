"""Tests that cross-entropy over a full vocabulary computes the maximum logit only once."""

import numpy as np

from millrace.functions.network import cross_entropy, softmax


def test_computes_max_once_and_matches_reference_exactly():
    max_calls = []

    class MaxSpyArray(np.ndarray):
        def max(self, *args, **kwargs):
            max_calls.append(self.shape)
            return super().max(*args, **kwargs)

    rng = np.random.default_rng(0)
    row_indices = np.arange(50)
    logits = rng.normal(0, 30, (50, 300)).astype(np.float32)
    labels = rng.integers(0, 300, 50)
    losses, gradient = cross_entropy(logits.view(MaxSpyArray), labels)
    probs = softmax(logits)
    assert len(max_calls) == 1
    assert (
        losses
        == logits.max(axis=1) - logits[row_indices, labels] - np.log(probs.max(axis=1))
    ).all()
    assert (gradient == probs - np.eye(300, dtype=np.float32)[labels]).all()
