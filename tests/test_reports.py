"""Tests for report sort order and report parameters."""

import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from marketlens.functions.dates import Period
from marketlens.plans.engagement import clicks
from marketlens.plans.engagement import jobs as engagement
from marketlens.plans.engagement.cohort import CohortCriteria, select_cohort
from marketlens.plans.segments import attach_rate
from marketlens.plans.segments import jobs as segments
from marketlens.plans.visibility import jobs as visibility
from marketlens.plans.visibility import partners
from marketlens.plans.visibility.scope import VisibilityScope
from tests.odd_tables import to_epoch
from tests.support import assert_rows, table, collect_tuples, write_tables


def test_titles_are_sorted_by_rank(spark, sample_dir):
    rows = collect_tuples(engagement.cohort_title_engagement(spark, sample_dir))
    assert [row[0] for row in rows] == list(range(1, 101))


def test_subtotals_follow_detail_rows(spark, odd_dir):
    rows = collect_tuples(visibility.partner_hidden_jobs_report(spark, odd_dir))
    assert any(row[1] is None for row in rows)
    assert rows == sorted(
        rows, key=lambda row: (row[0], row[2], row[1] is None, row[1])
    )


def test_revenue_is_sorted_by_occupation_desc_then_country(spark, sample_dir):
    rows = collect_tuples(segments.weekly_revenue_per_job(spark, sample_dir))
    by_country = sorted(rows, key=lambda row: row[2])
    assert rows == sorted(by_country, key=lambda row: row[1], reverse=True)


def test_attach_rates_are_sorted_by_key(spark, sample_dir):
    rows = collect_tuples(segments.job_attach_rate(spark, sample_dir))
    assert rows == sorted(rows)


def test_custom_cohort_with_two_logs_and_month_end_lookback(spark):
    criteria = CohortCriteria("fr", date(2020, 1, 1), "^B", "nurse|midwife")
    profile_defaults = {
        "country": "fr",
        "searchable": "yes",
        "profile_date": date(2020, 1, 1),
    }
    accounts = [{"account_id": 1, "degree": "BSc"}, {"account_id": 2, "degree": "MBA"}]
    profiles = table(
        spark, "profiles", 2 * accounts, last_title="nurse", **profile_defaults
    )
    impression_defaults = {
        "country": "fr",
        "traffic_group": "regular",
        "event_date": date(2024, 2, 29),
    }
    click = {"account_id": 1, "title_id": 5, "clicked": 1}
    desktop = [
        click,
        click | {"event_date": date(2024, 2, 28)},
        click | {"title_id": 6},
    ]
    mobile = 31 * [click | {"clicked": 0}] + 8 * [click | {"account_id": 2}]
    logs = [
        table(spark, "impressions", rows, **impression_defaults)
        for rows in (desktop, mobile)
    ]
    report = clicks.compare_cohort(
        logs,
        select_cohort(profiles, criteria),
        "fr",
        date(2024, 3, 31),
        months=1,
        length=1,
    )
    assert_rows(report, [(1, 5, 1, "0.0313", 9, "0.2250")])


def test_custom_visibility_scope(spark):
    scope = VisibilityScope.looking_back(date(2020, 1, 2), since=date(2020, 1, 1))
    scope = replace(
        scope, excluded_feed=9, excluded_tags=("legal",), partner_label="gold"
    )
    epoch = to_epoch("2020-01-02")
    rule = {"kind": "rule", "state": "nowhere", "tag_ids": ["1"]}
    config = [
        rule | {"rule_id": 1, "tags": ["cat_risk"]},
        rule | {"rule_id": 2, "tags": ["legal"]},
        {"kind": "partner", "feed_ids": [8, 9], "partner_labels": ["gold"]},
    ]
    jobs = [
        {"job_id": 1, "feed_id": 8},
        {"job_id": 2, "feed_id": 8},
        {"job_id": 3, "feed_id": 9},
    ]
    updates = [job | {"rule_ids": [rule_id]} for job, rule_id in zip(jobs, "121")]
    snapshots = [
        job | {"feed_type": feed_type} for job in jobs for feed_type in ("xml", "api")
    ]
    report = partners.hidden_jobs_report(
        table(spark, "job_snapshots", snapshots, epoch=epoch),
        table(spark, "visibility_updates", updates, epoch=epoch, state=0),
        table(spark, "config_snapshots", config, epoch=epoch),
        scope,
    )
    assert collect_tuples(report) == [
        ("RoW", "api", False, 1),
        ("RoW", "xml", False, 1),
        ("RoW", "SUBTOTAL", True, 1),
    ]


def test_custom_attach_rate_scope_sums_hourly_rates_per_job(spark):
    scope = attach_rate.NewJobScope(
        Period.of_days(date(2020, 1, 2)), feed_id=8, countries=["ZA"]
    )
    job = {"job_id": 1, "feed_id": 8, "country": "ZA", "occupations": ["a_b", "a_b_c"]}
    job |= {"visibility": "organic", "duplicate_status": 0, "age_days": 0}
    hours = ["2020-01-02 00:00:00", "2020-01-02 23:59:59", "2020-01-03 00:00:00"]
    rows = [
        {"snapshot_hour": hour, "classes_attached": 2, "classes_defined": 3}
        for hour in hours
    ]
    segment_rates = attach_rate.segment_rows(
        table(spark, "job_snapshots", rows, **job), scope
    )
    assert_rows(
        attach_rate.job_rates(segment_rates),
        [(date(2020, 1, 2), "ZA", "a_b", 1, 1.3333)],
    )


def test_multiple_logs_are_unioned(spark, sample_dir, tmp_path):
    impressions = pq.read_table(f"{sample_dir}/impressions.parquet")
    pq.write_table(impressions[::2], tmp_path / "desktop.parquet")
    pq.write_table(impressions[1::2], tmp_path / "mobile.parquet")
    shutil.copy(f"{sample_dir}/profiles.parquet", tmp_path)
    actual = engagement.cohort_title_engagement(
        spark, str(tmp_path), logs=["desktop", "mobile"]
    )
    assert collect_tuples(actual) == collect_tuples(
        engagement.cohort_title_engagement(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "options, rates",
    [
        ({}, {("a", 1): 0.5, ("a", 2): 0.25}),
        ({"floor_divisor": True}, {("a", 1): 3.5, ("a", 2): 0.25}),
        ({"single_occupation": True}, {("a", 1): 0.5, ("a_b_c", 3): 0.2}),
    ],
)
def test_attach_rate_formula_options(spark, tmp_path, options, rates):
    columns = ("job_id", "occupations", "classes_attached", "classes_defined")
    rows = [
        (1, ["a"], 1, 2),
        (1, ["a"], 3, 0),
        (2, ["a", "a_b_c"], 1, 4),
        (3, ["a_b_c"], 1, 5),
    ]
    defaults = {
        "snapshot_hour": "2023-08-21 09:00:00",
        "feed_id": 1,
        "visibility": "organic",
    }
    defaults |= {"age_days": 0, "duplicate_status": 0, "country": "US"}
    data_dir = write_tables(
        tmp_path, {"job_snapshots": [dict(zip(columns, r)) | defaults for r in rows]}
    )
    scope = attach_rate.NewJobScope(feed_id=1)
    formula = attach_rate.RateFormula(**options)
    actual = segments.job_attach_rate(spark, data_dir, scope, formula).collect()
    assert {(row.occupation, row.job_id): row.attach_rate for row in actual} == rates
