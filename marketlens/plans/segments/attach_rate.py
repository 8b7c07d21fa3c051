"""Attach rate: the fraction of an occupation's attribute classes populated on a new job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from marketlens.functions.dates import Period
from marketlens.functions.text import is_filled, underscore_count
from marketlens.functions.typed_text import parse_timestamp
from marketlens.plans.site import HOSTED_FEED

DAILY_SEGMENT_KEYS = ("snapshot_day", "country", "occupation")

# The countries that the dashboard covers.
DASHBOARD_COUNTRIES = (
    "US",
    "CA",
    "DE",
    "FR",
    "GB",
    "NL",
    "AU",
    "MX",
    "ES",
    "BR",
    "IT",
    "IE",
    "BE",
    "CH",
    "SE",
    "PL",
    "SG",
    "IN",
    "JP",
)


@dataclass(frozen=True)
class NewJobScope:
    """Snapshot filters. Setting ``period`` or ``countries`` to None disables that filter."""

    period: Period | None = None
    feed_id: int = HOSTED_FEED
    countries: Sequence[str] | None = DASHBOARD_COUNTRIES


@dataclass(frozen=True)
class RateFormula:
    """The attach rate formula for a snapshot and occupation. Defaults match the dashboard.

    With ``floor_divisor``, an occupation with no classes divides by 1 instead of yielding null.
    With ``single_occupation``, only snapshots with exactly one occupation are eligible, at any
    depth of the hierarchy; otherwise all occupations in the top two levels are eligible.
    """

    floor_divisor: bool = False
    single_occupation: bool = False

    def rate(self) -> Column:
        """Return the ratio of attached to defined classes, or null if the row is ineligible."""
        if self.single_occupation:
            is_eligible = (array_size("occupations") == 1) & is_filled("occupation")
        else:
            is_eligible = underscore_count("occupation") <= 1
        divisor = greatest("classes_defined", lit(int(self.floor_divisor)))
        return when(is_eligible, try_divide("classes_attached", divisor))


# Classes are defined per occupation, so only this formula's divisor is unambiguous.
ORIGINAL_FORMULA = RateFormula(floor_divisor=True, single_occupation=True)

# Tolerance for comparing rates at the dashboard's precision of four decimal places.
_RATE_TOLERANCE = 0.00005


def new_jobs(snapshots: DataFrame, scope: NewJobScope) -> DataFrame:
    """Filter snapshots to visible, non-duplicate jobs on the day they were posted.

    Parses ``snapshot_hour`` and adds ``snapshot_day``. Nulls do not satisfy the filter conditions.
    """
    visibility = col("visibility")
    hour = col("snapshot_hour")
    is_sponsored = (visibility == "sponsored") & (col("sponsorship") == "spon_active")
    df = snapshots.filter(
        (col("feed_id") == scope.feed_id)
        & (col("age_days") == 0)
        & (col("duplicate_status") != 1)
        & (visibility.isin("organic", "jobalert") | is_sponsored)
        & (col("classes_defined") >= 0)
        & col("classes_attached").isNotNull()
    )
    if scope.countries is not None:
        df = df.filter(col("country").isin(*scope.countries))
    if scope.period:
        df = df.filter(scope.period.may_hold_text(hour))
    df = df.withColumn("snapshot_hour", parse_timestamp(hour))
    df = df.filter(
        scope.period.holds_moment(hour) if scope.period else hour.isNotNull()
    )
    return df.withColumn("snapshot_day", hour.cast("date"))


def with_row_rates(jobs: DataFrame) -> DataFrame:
    """Filter ``new_jobs`` output to rows with defined classes and add their attach ``rate``."""
    eligible_jobs = jobs.filter(col("classes_defined") > 0)
    return eligible_jobs.withColumn(
        "rate", col("classes_attached") / col("classes_defined")
    )


def _new_jobs_by_occupation(snapshots: DataFrame, scope: NewJobScope) -> DataFrame:
    return new_jobs(snapshots, scope).withColumn("occupation", explode("occupations"))


def segment_rows(
    snapshots: DataFrame, scope: NewJobScope, formula: RateFormula = RateFormula()
) -> DataFrame:
    """Explode ``new_jobs`` by occupation, add ``rate`` and drop rows where it is null."""
    return (
        _new_jobs_by_occupation(snapshots, scope)
        .withColumn("rate", formula.rate())
        .dropna(subset="rate")
    )


def _job_rate() -> Column:
    return F.round(F.sum("rate"), 4).alias("attach_rate")


def job_rates(
    df: DataFrame, segment_keys: Sequence[str] = DAILY_SEGMENT_KEYS
) -> DataFrame:
    """Sum ``rate`` per segment and job into ``attach_rate``, rounded to four decimal places.

    The dashboard defines the metric as a sum, so it can exceed 1 for a job with several snapshots.
    """
    return df.groupBy(*segment_keys, "job_id").agg(_job_rate())


def segment_means(
    rates: DataFrame, segment_keys: Sequence[str] = DAILY_SEGMENT_KEYS
) -> DataFrame:
    """Compute each segment's job count and mean rate. Expects one row per segment and job."""
    return rates.groupBy(*segment_keys).agg(
        count("*").alias("job_count"), avg("attach_rate").alias("avg_attach_rate")
    )


def single_occupation_rates(snapshots: DataFrame, scope: NewJobScope) -> DataFrame:
    """Compute a stricter ``job_rates``: each job's unrounded mean rate using the original formula."""
    df = segment_rows(snapshots, scope, ORIGINAL_FORMULA)
    return df.groupBy(*DAILY_SEGMENT_KEYS, "job_id").agg(
        avg("rate").alias("attach_rate")
    )


def reconcile(snapshots: DataFrame, scope: NewJobScope) -> DataFrame:
    """Compare each job's unrounded dashboard rate (a sum) with its original rate (a mean)."""
    rates = (
        _new_jobs_by_occupation(snapshots, scope)
        .groupBy(*DAILY_SEGMENT_KEYS, "job_id")
        .agg(
            F.sum(RateFormula().rate()).alias("ported_rate"),
            avg(ORIGINAL_FORMULA.rate()).alias("original_rate"),
        )
        .dropna(how="all", subset=["ported_rate", "original_rate"])
    )
    ported = col("ported_rate")
    original = col("original_rate")
    outcome = (
        when(original.isNull(), "ported_only")
        .when(ported.isNull(), "original_only")
        .when(F.abs(ported - original) < _RATE_TOLERANCE, "equal")
        .otherwise("different")
    )
    return rates.withColumn("outcome", outcome)


def attribute_counts(df: DataFrame) -> DataFrame:
    """Count populated attribute classes per daily segment from ``segment_rows`` output.

    Counts use each job's latest snapshot of the day, so frequent indexing doesn't inflate them.
    The result also includes the dashboard's job volume and attach rate.
    """
    latest_snapshot = F.max(
        struct("snapshot_hour", "classes_attached", "classes_defined")
    )
    jobs = df.groupBy(*DAILY_SEGMENT_KEYS, "job_id").agg(
        latest_snapshot.alias("last"), _job_rate()
    )
    return jobs.groupBy(*DAILY_SEGMENT_KEYS).agg(
        count("*").alias("job_count"),
        F.sum("last.classes_attached").alias("attribute_count"),
        avg("last.classes_attached").alias("avg_attribute_count"),
        F.sum("last.classes_defined").alias("defined_attribute_count"),
        avg("attach_rate").alias("avg_attach_rate"),
    )
