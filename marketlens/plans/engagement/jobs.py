"""Entry points for the engagement jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.plans.engagement import (
    affinity,
    click_model,
    clicks,
    forecasting,
    monthly,
    reach,
    recommender,
)
from marketlens.plans.engagement.cohort import ATTORNEYS, CohortCriteria, select_cohort
from marketlens.plans.site import REPORT_DAY
from marketlens.sources.tables import read_table

# The click models train on impressions before this date; the rest are held out for evaluation.
TRAINING_CUTOFF = date(2025, 3, 24)


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles")


def _read_occupation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occupation_monthly")


def qualified_cohort_accounts(
    spark: SparkSession, data_dir: str, criteria: CohortCriteria = ATTORNEYS
) -> DataFrame:
    """Select the job seekers with a resume that meets the criteria."""
    return select_cohort(_read_profiles(spark, data_dir), criteria)


def cohort_title_engagement(
    spark: SparkSession,
    data_dir: str,
    criteria: CohortCriteria = ATTORNEYS,
    run_date: date = REPORT_DAY,
    months: int = 6,
    length: int = 100,
    logs: Sequence[str] = ("impressions",),
) -> DataFrame:
    """Rank a cohort's most clicked titles and compare its click rate with the overall rate."""
    cohort = qualified_cohort_accounts(spark, data_dir, criteria)
    log_dfs = [
        read_table(spark, data_dir, table_name, like="impressions")
        for table_name in logs
    ]
    return clicks.compare_cohort(
        log_dfs, cohort, criteria.country, run_date, months, length
    )


def point_in_time_cohort_clicks(
    spark: SparkSession, data_dir: str, criteria: CohortCriteria = ATTORNEYS
) -> DataFrame:
    """Report monthly click rates by device and audience, using resumes as of the event date."""
    return clicks.click_rates_by_audience(
        _read_impressions(spark, data_dir), _read_profiles(spark, data_dir), criteria
    )


def top_titles_per_degree(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 10, 23),
    length: int = 10,
) -> DataFrame:
    """Rank the titles most clicked by holders of each degree, with their lift."""
    return clicks.top_titles_by_degree(
        _read_impressions(spark, data_dir),
        _read_profiles(spark, data_dir),
        since,
        length,
    )


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct job seekers who saw and clicked each title."""
    return reach.title_reach(_read_impressions(spark, data_dir))


def approx_most_clicked_titles(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the titles that account for a large share of each country's clicks."""
    return reach.most_clicked_titles(_read_impressions(spark, data_dir), share)


def cohort_title_affinity(
    spark: SparkSession,
    data_dir: str,
    criteria: CohortCriteria = ATTORNEYS,
    steps: int = 10,
) -> DataFrame:
    """Score title affinity for a cohort using a random walk with restart on the click graph."""
    cohort = qualified_cohort_accounts(spark, data_dir, criteria)
    return affinity.compute_title_affinity(
        _read_impressions(spark, data_dir), cohort, steps
    )


def click_rate_model(
    spark: SparkSession,
    data_dir: str,
    criteria: CohortCriteria = ATTORNEYS,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict click probability by title, device and cohort membership."""
    cohort = qualified_cohort_accounts(spark, data_dir, criteria)
    return click_model.predict_click_rates(
        _read_impressions(spark, data_dir), cohort, cutoff
    )


def title_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    length: int = 10,
    tastes: int = 32,
    features: int = 1 << 14,
) -> DataFrame:
    """Recommend new titles to each job seeker based on the clicks of similar users."""
    train_df = _read_impressions(spark, data_dir).filter(col("event_date") < cutoff)
    return recommender.recommend_titles(train_df, length, tastes, features)


def occupation_engagement_metrics(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2023, 5, 1),
    occupation: str = "Executive & Personal Assistants",
    countries: Sequence[str] = ("NL",),
) -> DataFrame:
    """Report one occupation's monthly engagement as long-format metric rows."""
    return monthly.unpivot_metrics(
        _read_occupation_monthly(spark, data_dir), since, occupation, countries
    )


def occupation_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every occupation's monthly engagement and its year-over-year growth."""
    return monthly.year_over_year_trend(_read_occupation_monthly(spark, data_dir))


def engagement_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 2, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast engaged job seekers for every sector and country."""
    return forecasting.forecast(
        _read_occupation_monthly(spark, data_dir), first_month, months
    )
