"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from marketlens.catalog import get_all_jobs
from marketlens.operators import joins
from marketlens.plans.visibility.timeline import visibility_spells
from marketlens.sources.tables import read_table
from tests.support import LARGE_INPUT_SETTINGS, physical_plan, settings


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: physical_plan(get_all_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name, table",
    [
        ("cohort_title_engagement", "impressions"),
        ("partner_hidden_jobs_report", "job_snapshots"),
        ("weekly_revenue_per_job", "job_revenue_daily"),
        ("attach_rate_summary", "job_snapshots"),
        ("title_group_matches", "job_snapshots"),
        ("approx_most_clicked_titles", "impressions"),
    ],
)
def test_large_table_is_scanned_once(plan, name, table):
    assert plan(name).count(f"/{table}.parquet") == 1


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("cohort_title_engagement", "GreaterThanOrEqual(event_date,2024-10-23)"),
        ("weekly_revenue_per_job", "GreaterThanOrEqual(revenue_day,2023-08-21)"),
        ("job_attach_rate", "StringStartsWith(snapshot_hour,2023-08-21)"),
        ("latest_job_visibility", "GreaterThanOrEqual(epoch,1742688000)"),
        ("occupation_engagement_metrics", "GreaterThanOrEqual(month_start,2023-05-01)"),
    ],
)
def test_time_filters_are_pushed_down(plan, name, pushed):
    assert any(
        pushed in filters for filters in re.findall("PushedFilters: .*", plan(name))
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    "name", ["job_volume_parity", "partner_hidden_jobs_report", "title_phrase_matches"]
)
def test_unused_description_column_is_pruned(plan, name):
    assert "description" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "stage_order_items",
        "spelling_replacement",
        "spelling_change_log",
        "title_rule_validation",
    ],
)
def test_map_only_jobs_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_visibility_intervals_scan_updates_once(spark, sample_dir):
    intervals = visibility_spells(read_table(spark, sample_dir, "visibility_updates"))
    intervals.collect()
    final_plan = physical_plan(intervals).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("cohort_title_engagement")
    assert re.search(r"row_number\(\), 10, Partial", plan("top_titles_per_degree"))


@pytest.mark.parametrize("folder", ["small_sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["category_monthly_sales", "facet_sales"])
def test_hot_key_sampling_does_not_execute_joins(
    spark, request, monkeypatch, name, folder
):
    sampled_plans = []
    original_hot_keys = joins.hot_keys

    def spy_on_hot_keys(rows, on):
        sampled_plans.append(physical_plan(rows))
        return original_hot_keys(rows, on)

    monkeypatch.setattr(joins, "hot_keys", spy_on_hot_keys)
    with settings(spark, LARGE_INPUT_SETTINGS):
        get_all_jobs()[name](spark, request.getfixturevalue(folder))
    assert sampled_plans and not any("Join" in plan for plan in sampled_plans)


def test_quality_report_scans_source_once_per_dependent_model(plan):
    assert plan("retail_quality_report").count("/raw_customers.parquet") == 2
