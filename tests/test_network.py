"""Numerical accuracy tests and helpers for the neural network."""

import math

import numpy as np
import pytest

from millrace.functions.network import gelu
from millrace.operators.text import pretraining


def make_batch(task):
    return {
        "input_ids": np.array(
            [[2, 40, 40, 3, 77, 3], [2, 900, 3, 0, 0, 0], [2, 3, 0, 0, 0, 0]]
        ),
        "segment_ids": np.array([[0, 0, 0, 0, 1, 1], [0] * 6, [0] * 6]),
        "input_mask": np.array([[1] * 6, [1, 1, 1, 0, 0, 0], [1, 1, 0, 0, 0, 0]]),
        "aug_mask": np.array([[0, 1, 1, 0, 1, 0], [0, 1, 0, 0, 0, 0], [0] * 6]),
        "task": np.array([task] * 3),
        "label": np.array([2.0, 0.0, 1.0]),
        "condition": np.array([2, 0, 1]),
    }


def pretraining_loss(network, batch):
    token_labels = np.array([[7, 40, -1, -1, 8, -1], [-1] * 5 + [9], [-1] * 6])
    labels = {"token_labels": token_labels, "label": np.array([1, -1, 0])}
    return pretraining.pretraining_loss(
        network, batch | labels, token_weight=0.4, pair_weight=1.5
    )


def test_gelu_matches_erf_formula():
    x = np.concatenate([np.linspace(-12, 12, 9973), [-1e6, 1e6]])
    assert gelu(x)[0] == pytest.approx(
        [v * (1 + math.erf(v / math.sqrt(2))) / 2 for v in x], abs=1e-12, rel=1e-12
    )
