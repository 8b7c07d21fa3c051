"""Entry points for the streaming jobs.

Each processes all available files and returns the stored result. Rerun it with the same
``output_dir`` to process only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.engagement.cohort import ATTORNEYS, CohortCriteria, select_cohort
from marketlens.plans.segments.attach_rate import NewJobScope
from marketlens.plans.site import HOSTED_FEED
from marketlens.sources.tables import read_table, stream_table
from marketlens.sources.workspace import output_folder
from marketlens.streaming import job_site, shop


def stream_hidden_jobs_per_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_feed: int = HOSTED_FEED,
) -> DataFrame:
    """Incrementally update hidden job counts per feed from the visibility change log."""
    folder = output_folder(spark, output_dir, "hidden-jobs-stream")
    job = job_site.HiddenJobsPerFeed(spark, folder, excluded_feed)
    return job.catch_up(stream_table(spark, data_dir, "visibility_updates"))


def stream_cohort_clicks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    criteria: CohortCriteria = ATTORNEYS,
) -> DataFrame:
    """Incrementally update weekly cohort and overall click counts per title."""
    folder = output_folder(spark, output_dir, "cohort-clicks-stream")
    cohort = select_cohort(read_table(spark, data_dir, "profiles"), criteria)
    job = job_site.CohortClicks(spark, folder, cohort, criteria.country)
    return job.catch_up(stream_table(spark, data_dir, "impressions"))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily revenue by occupation and country, deduplicating charges."""
    job = job_site.DailyRevenue(
        spark, output_folder(spark, output_dir, "revenue-stream")
    )
    return job.catch_up(stream_table(spark, data_dir, "job_revenue_daily"))


def stream_attach_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: NewJobScope = NewJobScope(),
) -> DataFrame:
    """Incrementally update the daily attach rate and job volume from hourly snapshots."""
    job = job_site.AttachRate(
        spark, output_folder(spark, output_dir, "attach-rate-stream"), scope
    )
    return job.catch_up(stream_table(spark, data_dir, "job_snapshots"))


def stream_title_tagging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign occupations to incoming jobs by keyword rules, deduplicating the assignments."""
    folder = output_folder(spark, output_dir, "title-tagging-stream")
    job = job_site.TitleTagging(
        spark, folder, read_table(spark, data_dir, "title_rules")
    )
    return job.catch_up(stream_table(spark, data_dir, "job_snapshots"))


def stream_order_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order and order line streams to incrementally update daily gross and net revenue."""
    job = shop.OrderRevenue(
        spark, output_folder(spark, output_dir, "order-revenue-stream")
    )
    return job.catch_up(
        stream_table(spark, data_dir, "raw_orders"),
        stream_table(spark, data_dir, "raw_order_items"),
    )


def stream_order_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming orders, accepting valid rows and quarantining the rest with reasons."""
    folder = output_folder(spark, output_dir, "order-validation-stream")
    job = shop.OrderValidation(
        spark, folder, read_table(spark, data_dir, "raw_customers")
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_orders"))
