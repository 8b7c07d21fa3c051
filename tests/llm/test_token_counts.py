"""Tests for the token length histogram against aggregates of per-document token counts."""

from marketlens.llm import jobs
from marketlens.llm.recipe import STORAGE_VOCABULARY
from marketlens.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from marketlens.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, reference_token_ids, sample_rows
from tests.support import assert_rows


def sorted_token_counts(rows: list[tuple]) -> list[int]:
    return sorted(
        len(reference_token_ids(text, STORAGE_VOCABULARY)) for _, text, _ in rows
    )


def reference_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in set(lengths)
    ]


def test_job_histogram_quantiles_and_truncation_totals_match_reference(
    spark, small_sample_dir
):
    lengths = sorted_token_counts(sample_rows(small_sample_dir))
    histogram_df = jobs.token_length_histogram(spark, small_sample_dir)
    assert_rows(histogram_df, reference_histogram(lengths))

    median = lengths[(len(lengths) - 1) // 2]
    expected_quantiles = [(0.0, lengths[0]), (0.5, median), (1.0, lengths[-1])]
    assert_rows(compute_length_quantiles(histogram_df, [0, 0.5, 1]), expected_quantiles)

    limits = [0, 1, median, median + 1, 2048, 10**6]
    expected_totals = [
        (n, sum(x > n for x in lengths), sum(min(x, n) for x in lengths))
        for n in limits
    ]
    assert_rows(compute_truncation_totals(histogram_df, limits), expected_totals)


def test_histogram_includes_all_edge_case_rows(spark):
    histogram_df = compute_length_histogram(
        documents(spark, EDGE_CASE_ROWS), resolve_vocabulary_path(STORAGE_VOCABULARY), 0
    )
    assert_rows(
        histogram_df,
        reference_histogram(
            [length + 1 for length in sorted_token_counts(EDGE_CASE_ROWS)]
        ),
    )


def test_empty_input_returns_empty_histogram_and_totals(spark):
    histogram_df = compute_length_histogram(
        documents(spark, []), resolve_vocabulary_path(STORAGE_VOCABULARY)
    )
    assert (
        histogram_df.count()
        == compute_truncation_totals(histogram_df, [8]).count()
        == 0
    )
