"""Tests that compare the approximate aggregation jobs with exact results."""

import math

import pytest

from marketlens.plans.engagement import jobs as engagement
from marketlens.plans.segments import jobs as segments
from tests.support import reference_rows, collect_tuples


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates: dict, exact_counts: dict) -> None:
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, min(count, 3)) for error, count in errors)
    assert sum(error <= max(0.05 * count, 1) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_job_volume_is_estimated_from_compact_persisted_sketches(
    spark, data_dir, tmp_path
):
    exact_counts = reference_rows(
        data_dir,
        """SELECT week_start, country, occupation, count(DISTINCT job_key) FROM segment_charges
           WHERE job_key IS NOT NULL GROUP BY week_start, country, ROLLUP (occupation)""",
    )
    volume_df = segments.approx_job_volume(spark, data_dir, str(tmp_path))
    assert_close_counts(
        {r[:3]: r[3] for r in collect_tuples(volume_df)},
        {r[:3]: r[3] for r in exact_counts},
    )
    assert all("daily_job_sketches" in path for path in volume_df.inputFiles())
    sketches_df = spark.read.parquet(f"{tmp_path}/daily_job_sketches")
    assert sketches_df.selectExpr("max(length(jobs))").first()[0] < 10_000


def test_title_reach_is_within_tolerance(spark, data_dir):
    exact_counts = reference_rows(
        data_dir,
        """SELECT title_id, count(*), count(DISTINCT account_id),
                  count(DISTINCT account_id) FILTER (clicked > 0)
           FROM seeker_views WHERE title_id IS NOT NULL GROUP BY title_id""",
    )
    reach = collect_tuples(engagement.approx_title_reach(spark, data_dir))
    assert sorted(row[:2] for row in reach) == sorted(row[:2] for row in exact_counts)
    for column in (2, 3):
        assert_close_counts(
            {r[0]: r[column] for r in reach}, {r[0]: r[column] for r in exact_counts}
        )


def test_revenue_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = reference_rows(
        data_dir,
        """SELECT week_start, country, list(cents ORDER BY cents) FROM (
               SELECT week_start, country, CAST(sum(revenue_cents) AS BIGINT) AS cents FROM charges
               WHERE job_key IS NOT NULL AND revenue_cents IS NOT NULL AND country <> ''
               GROUP BY week_start, country, job_key
           ) GROUP BY week_start, country""",
    )
    actual = {
        r[:2]: r[2:]
        for r in collect_tuples(segments.approx_job_revenue_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for week, country, totals in groups:
        job_count, *quantiles = actual[week, country]
        assert job_count == len(totals)
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * job_count)
            max_rank = math.ceil((q + 0.005) * job_count)
            assert value in totals[max(min_rank, 1) - 1 : max_rank]


def test_most_clicked_titles_includes_heavy_hitters_and_excludes_rare_titles(
    spark, data_dir
):
    exact_counts = reference_rows(
        data_dir,
        """SELECT country, title_id, count(*),
                  CAST(sum(count(*)) OVER (PARTITION BY country) AS BIGINT)
           FROM seeker_views WHERE clicked > 0 AND title_id IS NOT NULL AND country IS NOT NULL
           GROUP BY country, title_id""",
    )
    actual = {
        r[:2]: r[2:]
        for r in collect_tuples(engagement.approx_most_clicked_titles(spark, data_dir))
    }
    assert actual.keys() <= {
        row[:2] for row in exact_counts if row[2] >= 0.008 * row[3]
    }
    assert actual.keys() >= {row[:2] for row in exact_counts if row[2] >= 0.01 * row[3]}
    for country, title_id, title_clicks, country_clicks in exact_counts:
        if (country, title_id) in actual:
            expected_clicks = pytest.approx(title_clicks, abs=0.002 * country_clicks)
            assert actual[country, title_id] == (country_clicks, expected_clicks)
