"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from itertools import product
from random import Random

import numpy as np
import pytest

from marketlens.llm import jobs, line_dedup
from marketlens.llm.batches import sizes_to_offsets
from marketlens.llm.edit_distance import (
    code_points,
    pairs_within_distance,
    within_distance,
)
from marketlens.llm.line_dedup import LineMatchConfig, deduplicate_lines
from marketlens.llm.tiles import map_tiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    split_words,
)
from tests.support import assert_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_exact_lines", "n_near_lines")


def reference_edit_distance(left: str, right: str) -> int:
    prev_row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def apply_random_edits(
    text: str, n_edits: int, rng: Random, alphabet: str = "ab😀é"
) -> str:
    """Return the text with random insertions, deletions and substitutions applied."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_result(rows: list[tuple], matching: LineMatchConfig) -> list[tuple]:
    def is_near_duplicate(left: str, right: str) -> bool:
        min_length, max_length = sorted([len(left), len(right)])
        limit = max(
            matching.max_distance, max_length * matching.max_edit_percent // 100
        )
        is_comparable = min_length >= max(matching.min_chars, max_length - limit)
        return is_comparable and reference_edit_distance(left, right) <= limit

    seen, result = set(), []
    for doc_id, text, _ in sorted(rows):
        retained_lines = []
        n_nonblank = 0
        n_exact = 0
        n_near = 0
        for line in text.split("\n"):
            if line in seen:
                n_exact += 1
            elif split_words(line) and any(
                is_near_duplicate(line, seen_line) for seen_line in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            if split_words(line):
                n_nonblank += 1
                seen.add(line)
        result.append((doc_id, "\n".join(retained_lines), n_nonblank, n_exact, n_near))
    return result


def test_banded_edit_distance_matches_reference():
    rng = Random(0)
    for _ in range(3_000):
        left = "".join(rng.choices("ab😀", k=rng.randint(0, 14)))
        right = apply_random_edits(left, rng.randint(0, 6), rng)
        distance = reference_edit_distance(left, right)
        encoded_pair = (code_points(left), code_points(right))
        for limit in range(5):
            assert within_distance(*encoded_pair, limit) == (distance <= limit)


@pytest.mark.parametrize(
    "matching", [LineMatchConfig(block_size=4), LineMatchConfig(3, 7, 16)]
)
def test_near_duplicate_removal_matches_brute_force(spark, either_size, matching):
    rng = Random(matching.max_distance)
    lengths = [matching.min_chars + delta for delta in (-1, 0, 1, 2, 5, 13)]
    base_lines = [
        "a" * lengths[-1],
        *("".join(rng.choices("ab é", k=n)) for n in lengths),
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 6), rng)
        for _ in range(240)
    ]
    rows = [
        (n, "\n".join(rng.choices(lines + [""] * 20, k=6)), "a")
        for n in range(50, 0, -1)
    ]
    expected = reference_result(rows, matching)
    assert sum(row[-1] for row in expected) > 20
    assert_rows(
        deduplicate_lines(documents(spark, rows), matching).select(*RESULT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize(
    ("matching", "lengths"),
    [
        (LineMatchConfig(), (57, 60, 79, 100)),
        (LineMatchConfig(max_edit_percent=20, block_chars=200), (20, 26, 33, 41)),
        (LineMatchConfig(max_edit_percent=0), (22, 61)),
    ],
)
def test_long_line_deduplication_matches_brute_force(
    spark, either_size, matching, lengths
):
    rng = Random(1)
    base_lines = [
        "a" * lengths[0],
        *("".join(rng.choices("ab é😀", k=n)) for n in lengths),
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 8), rng)
        for _ in range(100)
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=5)), "a") for n in range(25, 0, -1)]
    expected = reference_result(rows, matching)
    assert sum(row[-1] for row in expected) > 5
    assert_rows(
        deduplicate_lines(documents(spark, rows), matching).select(*RESULT_COLUMNS),
        expected,
    )


def test_edit_distance_limit_is_five_percent_of_longer_line(spark):
    # Space the edits evenly across each synthetic line to leave as few segments intact as possible.
    cases = product((60, 99, 100, 355, 4_000), ("", "#"), (0, 1), (1, -1))
    rows, expected = [], []
    for doc_id, (length, replacement, extra_edits, order) in enumerate(cases):
        line, n_edits = random_text(length, doc_id)[:length], length // 20 + extra_edits
        edit_positions = {(n + 1) * length // (n_edits + 1) for n in range(n_edits)}
        edited_line = "".join(
            replacement if pos in edit_positions else char
            for pos, char in enumerate(line)
        )
        rows.append((doc_id, "\n".join([line, edited_line][::order]), "a"))
        expected.append((doc_id, 1 - extra_edits))
    deduped_df = deduplicate_lines(documents(spark, rows))
    assert_rows(deduped_df.select("doc_id", "n_near_lines"), expected)


@pytest.mark.parametrize("limit", [0, 3, 8, 63, 64, 130])
def test_batched_distance_check_matches_single_pair_check(limit):
    rng, lines = Random(limit), []
    for _ in range(60):
        line = "".join(
            rng.choices("abcdefg😀", k=rng.randint(limit + 1, 4 * limit + 9))
        )
        shift = limit // 2 + rng.randint(0, 1)
        lines += [line, apply_random_edits(line, rng.randint(0, 2 * limit + 1), rng)]
        lines += [line, "x" * shift + line[: len(line) - shift]]
    encoded_lines = list(map(code_points, lines))
    expected = [
        within_distance(*pair, limit)
        for pair in zip(encoded_lines[::2], encoded_lines[1::2])
    ]
    left_indices = np.arange(0, len(lines), 2)
    offsets = sizes_to_offsets(list(map(len, lines)))
    limits = np.full(len(left_indices), limit)
    actual = pairs_within_distance(
        np.concatenate(encoded_lines), offsets, left_indices, left_indices + 1, limits
    )
    assert actual.tolist() == expected and len(set(expected)) == 2


def test_only_lines_sharing_a_segment_become_candidates(spark, monkeypatch):
    candidate_lines = set()

    def map_tiles_spy(entries_df, *args):
        candidate_lines.update(row.line for row in entries_df.select("line").collect())
        return map_tiles(entries_df, *args)

    monkeypatch.setattr(line_dedup, "map_tiles", map_tiles_spy)
    unrelated = [random_text(20 + n % 60, n) for n in range(300)]
    originals = [
        random_text(15, 1_000),
        random_text(70, 1_001),
        random_text(12_000, 1_002),
        "ab " * 900,
    ]
    near_duplicates = [f"#{line}##" for line in originals]
    rows = [
        (n, line, "a")
        for n, line in enumerate([*near_duplicates, *unrelated, *originals])
    ]
    deduped_df = deduplicate_lines(
        documents(spark, rows), LineMatchConfig(block_chars=5_000)
    )
    assert {row.text for row in deduped_df.collect()} == {
        *near_duplicates,
        *unrelated,
        "",
    }
    assert candidate_lines == {*originals, *near_duplicates}


def test_exact_duplicates_require_no_extra_input_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    line = random_text(40, 0)
    docs_df = documents(spark, [(1, f"{line}\n{line}\n#{line}", "a")]).select(
        "doc_id", "text"
    )
    deduped_df = deduplicate_lines(docs_df.mapInArrow(count_rows_read, docs_df.schema))
    # Expect three scans: hash the lines, hash their segments, and fetch the candidates.
    assert rows_read.value == 3
    assert_rows(deduped_df.select(*RESULT_COLUMNS), [(1, line, 3, 1, 1)])


def test_deduplication_handles_edge_case_rows(spark):
    long_line = random_text(30_000, 906)
    null_id_text = random_text(60, -1)
    rows = [*EDGE_CASE_ROWS, (1, f"#{long_line}#\n\n{null_id_text}\nOne\none", "a")]
    unchanged = [
        (
            doc_id,
            text,
            sum(bool(split_words(line)) for line in (text or "").split("\n")),
            0,
            0,
        )
        for doc_id, text, _ in EDGE_CASE_ROWS[:-1]
    ]
    deduped_df = deduplicate_lines(documents(spark, rows))
    assert deduped_df.first()["line"] == "line"
    expected = [*unchanged, (1, "\nOne\none", 4, 1, 1), (2**63 - 1, "", 1, 1, 0)]
    assert_rows(deduped_df.select(*RESULT_COLUMNS), expected)


def test_job_removes_duplicate_lines_from_sample(spark, sample_dir):
    deduped_rows = jobs.deduplicated_lines(spark, sample_dir).collect()
    before = {
        line for _, text, _ in sample_rows(sample_dir) for line in text.split("\n")
    }
    after = [line for row in deduped_rows for line in row.text.split("\n") if line]
    assert (
        len(after)
        == len(set(after))
        == len(before) - sum(row.n_near_lines for row in deduped_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_config_rejects_min_chars_too_small_for_segmentation():
    with pytest.raises(ValueError):
        LineMatchConfig(max_distance=3, min_chars=6)
