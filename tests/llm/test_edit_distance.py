"""Test banded edit distance against a full dynamic programming reference implementation."""

import random

import pytest

from millrace.llm import edit_distance
from millrace.llm.edit_distance import within_distance


def reference_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def apply_random_edits(rng, text, alphabet, n_edits):
    for _ in range(n_edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + "".join(rng.choices(alphabet, k=rng.randrange(6)))
            + text[index + rng.randrange(6) :]
        )
    return text


@pytest.mark.parametrize("first_band", [1, 2, 5, 1024])
def test_within_distance_matches_reference_at_boundary(monkeypatch, first_band):
    monkeypatch.setattr(edit_distance, "_FIRST_BAND", first_band)
    monkeypatch.setattr(edit_distance, "_LONG_CHARS", 20)
    rng = random.Random(first_band)
    for _ in range(600):
        alphabet = rng.choice(["ab", "abc ", "語文字🙂abcdef"])
        source = "".join(rng.choices(alphabet, k=rng.randrange(70)))
        target = apply_random_edits(rng, source, alphabet, rng.randrange(8))
        distance = reference_edit_distance(source, target)
        for limit in {
            0,
            distance // 2,
            max(0, distance - 1),
            distance,
            distance + 1,
            200,
        }:
            assert within_distance(source, target, limit) == (distance <= limit), (
                source,
                target,
                limit,
            )


def test_long_lines_without_spaces_use_narrow_band(monkeypatch):
    rng = random.Random(0)
    band_heights = []
    original_last_column = edit_distance._last_column
    source = "".join(rng.choices("abcdefgh", k=100_000))

    def spy_last_column(char_masks, row_mask, start_mask, text, *args):
        band_heights.extend([row_mask.bit_length()] * len(text))
        return original_last_column(char_masks, row_mask, start_mask, text, *args)

    monkeypatch.setattr(edit_distance, "_last_column", spy_last_column)
    assert within_distance(source, apply_random_edits(rng, source, "xyz", 100), 15_000)
    assert max(band_heights) <= 2048 and len(band_heights) <= 100 * 1024
