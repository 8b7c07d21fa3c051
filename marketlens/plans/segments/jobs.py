"""Entry points for the segmentation dashboard jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from marketlens.functions.dates import Period
from marketlens.plans.segments import attach_rate, dashboard, revenue
from marketlens.plans.segments.attach_rate import (
    DAILY_SEGMENT_KEYS,
    NewJobScope,
    RateFormula,
)
from marketlens.plans.segments.landing import SnapshotLanding
from marketlens.plans.segments.revenue_table import RevenuePerJobTable
from marketlens.plans.site import HOSTED_FEED
from marketlens.sources.loads import apply_new_files
from marketlens.sources.stored import replace_table
from marketlens.sources.tables import (
    read_with_inferred_schema,
    read_table,
    stream_table,
)
from marketlens.sources.workspace import output_folder

# Default week and day for the dashboard's standard reports.
STANDARD_WEEK = Period.of_days(date(2023, 8, 21), date(2023, 8, 27))
STANDARD_DAY = NewJobScope(Period.of_days(date(2023, 8, 21)))
ALL_DAYS = NewJobScope()


def _read_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_revenue_daily")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_snapshots")


def weekly_revenue_per_job(
    spark: SparkSession, data_dir: str, period: Period | None = STANDARD_WEEK
) -> DataFrame:
    """Report weekly revenue per distinct job, by occupation and country."""
    weekly_metrics = revenue.weekly_per_job(
        revenue.dated_charges(_read_charges(spark, data_dir), period)
    )
    return weekly_metrics.orderBy(desc("occupation"), "country", "week_start")


def occupation_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly revenue and distinct job counts through the occupation hierarchy."""
    return revenue.tree_rollup(revenue.dated_charges(_read_charges(spark, data_dir)))


def approx_job_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of weekly revenue per job."""
    return revenue.weekly_quantiles(
        revenue.dated_charges(_read_charges(spark, data_dir))
    )


def approx_job_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches of billed jobs and estimate weekly job volume from them."""
    sketches = revenue.daily_job_sketches(
        revenue.dated_charges(_read_charges(spark, data_dir))
    )
    base_dir = output_folder(spark, output_dir, "job-volume")
    sketch_table = replace_table(
        sketches, f"{base_dir}/daily_job_sketches", ["week_start"]
    )
    return revenue.weekly_job_volume(sketch_table)


def revenue_per_job_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally load new charge files into the weekly revenue-per-job table."""
    base_dir = output_folder(spark, output_dir, "revenue-per-job")
    table = RevenuePerJobTable(spark, base_dir)
    charges = stream_table(spark, data_dir, "job_revenue_daily")
    apply_new_files(
        charges, f"{base_dir}/checkpoints/RevenuePerJobTable", table.apply, loads
    )
    return table.result()


def job_attach_rate(
    spark: SparkSession,
    data_dir: str,
    scope: NewJobScope = STANDARD_DAY,
    formula: RateFormula = RateFormula(),
) -> DataFrame:
    """Report each new, visible, hosted job's attach rate per day, country and occupation."""
    df = attach_rate.segment_rows(_read_snapshots(spark, data_dir), scope, formula)
    return attach_rate.job_rates(df).orderBy(*DAILY_SEGMENT_KEYS, "job_id")


def attach_rate_summary(
    spark: SparkSession,
    data_dir: str,
    scope: NewJobScope = STANDARD_DAY,
    formula: RateFormula = RateFormula(),
) -> DataFrame:
    """Report the mean attach rate and the job volume per day, country and occupation."""
    df = attach_rate.segment_rows(_read_snapshots(spark, data_dir), scope, formula)
    return attach_rate.segment_means(attach_rate.job_rates(df))


def attach_rate_reconciliation(
    spark: SparkSession, data_dir: str, scope: NewJobScope = ALL_DAYS
) -> DataFrame:
    """Compare each job's attach rate under the dashboard formula and the original formula."""
    return attach_rate.reconcile(_read_snapshots(spark, data_dir), scope)


def single_occupation_attach_rate(
    spark: SparkSession, data_dir: str, scope: NewJobScope = ALL_DAYS
) -> DataFrame:
    """Report the attach rate of single-occupation jobs, averaging snapshots instead of summing."""
    rates = attach_rate.single_occupation_rates(_read_snapshots(spark, data_dir), scope)
    return attach_rate.segment_means(rates)


def segment_attribute_count(
    spark: SparkSession, data_dir: str, scope: NewJobScope = ALL_DAYS
) -> DataFrame:
    """Count the attribute classes populated on new jobs, per day, country and occupation."""
    df = attach_rate.segment_rows(_read_snapshots(spark, data_dir), scope)
    return attach_rate.attribute_counts(df)


def segment_dashboard_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_id: int = HOSTED_FEED,
) -> DataFrame:
    """Write revenue per job, attach rate and new job volume to a table partitioned by week."""
    weekly_metrics = dashboard.weekly_segments(
        _read_charges(spark, data_dir), _read_snapshots(spark, data_dir), feed_id
    )
    base_dir = output_folder(spark, output_dir, "segment-dashboard")
    return replace_table(
        weekly_metrics, f"{base_dir}/segment_dashboard", ["week_start"]
    )


def job_volume_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile job volume between the search index and billing, per week and country."""
    return dashboard.volume_parity(
        _read_snapshots(spark, data_dir), _read_charges(spark, data_dir)
    )


def snapshot_daily_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the hourly snapshots, write them partitioned by day and return daily counts."""
    landing = SnapshotLanding(
        spark, output_folder(spark, output_dir, "snapshot-landing")
    )
    landing.land(read_with_inferred_schema(spark, data_dir, "job_snapshots"))
    return landing.daily_counts()
