"""Weekly metrics that combine and reconcile billing and search index data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from marketlens.functions.dates import utc_day, week_start
from marketlens.plans.segments import attach_rate, revenue
from marketlens.plans.segments.attach_rate import NewJobScope
from marketlens.plans.segments.revenue import WEEKLY_SEGMENT_KEYS


def weekly_segments(
    charges: DataFrame, snapshots: DataFrame, feed_id: int
) -> DataFrame:
    """Compute revenue per job, new job count and attach rate for every segment in either source."""
    billed = revenue.weekly_per_job(revenue.dated_charges(charges))
    new_jobs = attach_rate.new_jobs(
        snapshots, NewJobScope(feed_id=feed_id, countries=None)
    )
    rates = revenue.explode_segments(attach_rate.with_row_rates(new_jobs))
    rates = rates.withColumn("week_start", week_start("snapshot_day"))
    posted = attach_rate.segment_means(
        attach_rate.job_rates(rates, WEEKLY_SEGMENT_KEYS), WEEKLY_SEGMENT_KEYS
    )
    return (
        billed.withColumnRenamed("job_count", "billed_jobs")
        .join(
            posted.withColumnRenamed("job_count", "new_jobs"),
            list(WEEKLY_SEGMENT_KEYS),
            "full",
        )
        .fillna({"billed_jobs": 0, "new_jobs": 0})
    )


def volume_parity(snapshots: DataFrame, charges: DataFrame) -> DataFrame:
    """Count indexed and billed jobs per week and country, and compute their match rate.

    Uses a union and aggregation instead of a join, so each side is shuffled once and null
    countries match each other.
    """
    job_keys = ["week_start", "country", "job_id"]
    indexed = snapshots.withColumn("week_start", week_start(utc_day(col("epoch"))))
    billed = revenue.dated_charges(charges).filter(col("job_id").isNotNull())
    combined = indexed.select(*job_keys, lit(True).alias("in_index")).unionByName(
        billed.select(*job_keys, lit(False).alias("in_index"))
    )
    jobs = combined.groupBy(*job_keys).agg(
        F.max("in_index").alias("indexed"), F.max(~col("in_index")).alias("billed")
    )
    matched_count = count_if(col("indexed") & col("billed"))
    return jobs.groupBy("week_start", "country").agg(
        count_if("indexed").alias("indexed_jobs"),
        count_if("billed").alias("billed_jobs"),
        matched_count.alias("shared_jobs"),
        (matched_count / count("*")).alias("match_rate"),
    )
