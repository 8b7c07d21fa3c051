"""Tests for near-duplicate candidate grouping, using synthetic lines with injected edits."""

from collections import defaultdict
from random import Random
from string import ascii_lowercase

import pytest

from marketlens.llm.line_dedup import LineMatchConfig
from marketlens.llm.segment_groups import SegmentationConfig, build_segment_groups


def random_letters(count: int, rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=count))


def groups_by_line(
    spark, lines: list[str], matching: LineMatchConfig, parts: int
) -> dict[int, set]:
    lines_df = spark.createDataFrame(
        list(enumerate(lines, 1)), "line_hash long, line string"
    )
    segmentation = SegmentationConfig(matching.limit, matching.reach, matching.width)
    groups = defaultdict(set)
    for row in build_segment_groups(lines_df, segmentation, parts).collect():
        groups[row.line_hash - 1].add(row.group)
    return groups


@pytest.mark.parametrize("before", [0, 150, 370])
def test_common_phrase_does_not_group_unrelated_lines(spark, before):
    rng = Random(before)
    phrase = "as is well known in this field"
    lines = [
        random_letters(before, rng) + phrase + random_letters(370 - before, rng)
        for _ in range(200)
    ]
    groups = groups_by_line(spark, [*lines, f"#{lines[7]}#"], LineMatchConfig(), 4)
    assert set(groups) == {7, 200}


@pytest.mark.parametrize("percent", [2, 5, 10])
def test_near_duplicates_with_one_intact_segment_are_grouped_with_originals(
    spark, percent
):
    rng, matching, lines = (
        Random(percent),
        LineMatchConfig(max_edit_percent=percent),
        [],
    )
    for length in range(matching.long_chars, matching.long_chars + 600):
        line = random_letters(length, rng)
        n_segments = int(matching.reach(length)) + 1
        edited_chars, edit_templates = list(line), rng.choice(
            [[""], ["#"], ["#{}"], ["", "#", "#{}"]]
        )
        for segment_index in rng.sample(range(n_segments), int(matching.limit(length))):
            pos = segment_index * length // n_segments + rng.randrange(
                1, matching.width(length)
            )
            edited_chars[pos] = rng.choice(edit_templates).format(line[pos])
        lines += [line, "".join(edited_chars)]
    groups = groups_by_line(
        spark, lines, matching, 5 * spark.sparkContext.defaultParallelism
    )
    assert all(groups[i] & groups[i + 1] for i in range(0, len(lines), 2))


def test_cluster_too_large_for_pairwise_checks_forms_one_group(spark):
    prefix = random_letters(120, Random(0))
    lines = [(n, f"{prefix}{n:04}") for n in range(1, 1_201)]
    # Use enough partitions that no single task sees the shared prefix as a hot key.
    lines_df = spark.createDataFrame(lines, "line_hash long, line string").repartition(
        30
    )
    matching = LineMatchConfig()
    groups_df = build_segment_groups(
        lines_df, SegmentationConfig(matching.limit, matching.reach, matching.width), 4
    )
    assert {row.line_hash for row in groups_df.filter("group = 1").collect()} == set(
        range(1, 1_201)
    )
