"""Clicks and click-through rates of job titles, by cohort and overall."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)

from marketlens.functions.dates import month_start
from marketlens.functions.numbers import rounded_ratio, sum_or_zero
from marketlens.functions.text import is_filled
from marketlens.operators.history import as_of_join
from marketlens.operators.joins import skew_join
from marketlens.operators.reports import union_all, sum_by, top_n_per_group, top_n
from marketlens.plans.engagement.cohort import CohortCriteria, flag_cohort_members

# The traffic groups that aren't job seekers: staff and crawlers.
EXCLUDED_TRAFFIC = ("privileged", "spider")


def filter_job_seeker_traffic(
    impressions: DataFrame, country: str | None = None
) -> DataFrame:
    """Keep impressions known to come from job seekers, optionally for a single country."""
    filtered = impressions.filter(~col("traffic_group").isin(*EXCLUDED_TRAFFIC))
    return filtered if country is None else filtered.filter(col("country") == country)


def is_click() -> Column:
    """Return whether an impression was clicked at least once."""
    return col("clicked") > 0


def compare_cohort(
    logs: Sequence[DataFrame],
    cohort: DataFrame,
    country: str,
    run_date: date,
    months: int = 6,
    length: int = 100,
) -> DataFrame:
    """Return a cohort's most clicked titles in the last ``months`` months, with overall metrics.

    ``logs`` are impression logs with the same schema, such as desktop and mobile. Overall metrics
    include the cohort and signed-out viewers. Click rates are strings with four decimal places.
    """
    recent_impressions = filter_job_seeker_traffic(union_all(logs), country).filter(
        col("event_date") >= add_months(lit(run_date), -months)
    )
    title_counts = (
        recent_impressions.transform(flag_cohort_members(cohort))
        .groupBy("title_id")
        .agg(
            F.sum(when(col("in_cohort"), col("clicked")).otherwise(0)).alias("ours"),
            count_if("in_cohort").alias("our_rows"),
            F.sum("clicked").alias("all_clicks"),
            count("*").alias("all_rows"),
        )
    )
    order_by = [desc_nulls_last("ours"), asc_nulls_last("title_id")]
    return top_n(title_counts, order_by, length, "title_rank").select(
        "title_rank",
        "title_id",
        col("ours").alias("qualified_clicks"),
        rounded_ratio(col("ours"), col("our_rows"))
        .cast("string")
        .alias("qualified_ctr"),
        "all_clicks",
        rounded_ratio(col("all_clicks"), col("all_rows"))
        .cast("string")
        .alias("all_ctr"),
    )


def click_rates_by_audience(
    impressions: DataFrame, profiles: DataFrame, criteria: CohortCriteria
) -> DataFrame:
    """Compute monthly click rates by device and audience, using resumes as of the event date.

    The audience is ``anonymous``, ``no_profile``, ``qualified`` or ``other``. If a viewer saved
    several resumes on the same day, they qualify if any one of them meets the criteria.
    """
    profile_versions = profiles.groupBy(
        "account_id", col("profile_date").alias("event_date")
    ).agg(F.max(criteria.are_met().eqNullSafe(True)).alias("qualifies"))
    accounts = profile_versions.groupBy("account_id").agg(
        F.min("event_date").alias("first_saved"),
        F.max("qualifies").alias("ever_qualifies"),
    )
    default_audience = (
        when(col("account_id").isNull(), "anonymous")
        .when(col("event_date") >= col("first_saved"), "other")
        .otherwise("no_profile")
    )
    # Accounts that never qualify need no history lookup, so null their IDs and aggregate them together.
    qualified_id = when(col("ever_qualifies"), col("account_id"))
    daily_counts = (
        skew_join(
            filter_job_seeker_traffic(impressions, criteria.country),
            accounts,
            ["account_id"],
            "left",
        )
        .withColumns({"audience": default_audience, "account_id": qualified_id})
        .groupBy("account_id", "event_date", "device", "audience")
        .agg(count("*").alias("impressions"), F.sum("clicked").alias("clicks"))
    )
    audience = when(col("qualifies"), "qualified").otherwise(col("audience"))
    return (
        as_of_join(
            daily_counts, profile_versions, "account_id", "event_date", "qualifies"
        )
        .withColumns({"month_start": month_start("event_date"), "audience": audience})
        .groupBy("month_start", "device", "audience")
        .agg(
            F.sum("impressions").alias("impression_count"),
            sum_or_zero("clicks").alias("click_count"),
        )
        .withColumn("click_rate", col("click_count") / col("impression_count"))
    )


def top_titles_by_degree(
    impressions: DataFrame, profiles: DataFrame, since: date, length: int = 10
) -> DataFrame:
    """Return the titles most clicked by holders of each degree, with lift over the overall CTR."""
    degree_holders = (
        profiles.filter((col("searchable") == "yes") & is_filled("degree"))
        .select("account_id", "degree")
        .distinct()
    )
    recent_impressions = filter_job_seeker_traffic(impressions).filter(
        (col("event_date") >= since) & col("title_id").isNotNull()
    )
    # Pre-aggregate so the join doesn't fan out the raw impressions of a bot with many degrees.
    viewer_counts = recent_impressions.groupBy("account_id", "title_id").agg(
        count("*").alias("cohort_impressions"),
        sum_or_zero("clicked").alias("cohort_clicks"),
    )
    degree_counts = (
        skew_join(
            viewer_counts, degree_holders, ["account_id"], keys_from=recent_impressions
        )
        .drop("account_id")
        .transform(sum_by("degree", "title_id"))
        .filter(col("cohort_clicks") > 0)
    )
    order_by = [desc("cohort_clicks"), asc("title_id")]
    top_titles = top_n_per_group(
        degree_counts, ["degree"], order_by, length, "title_rank"
    )
    overall_rates = recent_impressions.groupBy("title_id").agg(
        (sum_or_zero("clicked") / count("*")).alias("all_ctr")
    )
    cohort_ctr = col("cohort_clicks") / col("cohort_impressions")
    return top_titles.join(overall_rates, "title_id").select(
        "degree",
        "title_rank",
        "title_id",
        "cohort_impressions",
        "cohort_clicks",
        cohort_ctr.alias("cohort_ctr"),
        "all_ctr",
        try_divide(cohort_ctr, "all_ctr").alias("lift"),
    )
