"""Tests for the verification cost of near-duplicate search on synthetic lines, some with edits."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import segment_search
from marketlens.llm.batches import sizes_to_offsets
from marketlens.llm.edit_distance import (
    code_points,
    pairs_within_distance,
    within_distance,
)
from marketlens.llm.line_dedup import LineMatchConfig


@pytest.fixture
def verified(monkeypatch) -> list[tuple[int, int]]:
    pairs = []

    def distance_spy(text, offsets, left_indices, right_indices, limits):
        pairs.extend(zip(left_indices.tolist(), right_indices.tolist()))
        return pairs_within_distance(text, offsets, left_indices, right_indices, limits)

    monkeypatch.setattr(segment_search, "pairs_within_distance", distance_spy)
    return pairs


def find_duplicate_lines(lines: list[str]) -> list[int]:
    matching = LineMatchConfig()
    line_indices = np.arange(len(lines))
    search = segment_search.SegmentSearch(
        pa.array(lines), line_indices, matching.limit, matching.reach
    )
    return sorted(search.with_an_earlier_match(line_indices))


def test_lines_with_shared_prefix_and_permuted_suffix_skip_verification(verified):
    rng = Random(0)
    prefix, suffix = ("".join(rng.choices(ascii_lowercase, k=200)) for _ in range(2))
    lines = [prefix + "".join(rng.sample(suffix, len(suffix))) for _ in range(30)]
    assert find_duplicate_lines([*lines, f"#{lines[7]}#"]) == [30]
    assert verified == [(30, 7)]


def test_line_with_multiple_matches_is_verified_once(verified):
    prefix = "".join(Random(0).choices(ascii_lowercase, k=300))
    assert find_duplicate_lines([f"{prefix}{n}" for n in range(10)]) == list(
        range(1, 10)
    )
    assert len(verified) == 9


def test_adjacent_lines_do_not_affect_batched_distance_check():
    rng = Random(0)
    lines = [code_points("".join(rng.choices("aab", k=n % 13))) for n in range(60)]
    left_indices, right_indices = np.divmod(np.arange(len(lines) ** 2), len(lines))
    text = np.concatenate(lines)
    offsets = sizes_to_offsets(list(map(len, lines)))
    limits = [rng.randrange(7) for _ in left_indices]
    expected = [
        within_distance(lines[i], lines[j], limit)
        for i, j, limit in zip(left_indices, right_indices, limits)
    ]
    assert (
        pairs_within_distance(
            text, offsets, left_indices, right_indices, np.array(limits)
        ).tolist()
        == expected
    )
