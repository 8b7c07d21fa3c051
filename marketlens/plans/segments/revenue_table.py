"""Incrementally maintained weekly revenue-per-job table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.typed_text import parse_date
from marketlens.plans.segments.revenue import dated_charges, weekly_per_job
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.stored import StoredTable


class RevenuePerJobTable:
    """A weekly revenue-per-job table where each load recomputes only the affected weeks.

    Distinct job counts are not additive across loads, so each load appends its totals per job and
    week to a log, and the affected weeks are recomputed from their log partitions.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._quarantine = StoredTable(
            spark, f"{base_dir}/undated_charges", SCHEMAS["job_revenue_daily"]
        )
        self._job_totals = StoredTable(
            spark,
            f"{base_dir}/job_totals",
            "week_start date, country string, job_key string, occupations array<string>, "
            "revenue_cents bigint, load_date date",
            ["week_start"],
        )
        self._weeks = StoredTable(
            spark,
            f"{base_dir}/revenue_per_job",
            "week_start date, occupation string, country string, revenue_cents bigint, "
            "job_count bigint, revenue_per_job double, last_load_date date",
            ["week_start"],
        )

    def apply(self, charges: DataFrame, load_id: str) -> None:
        """Apply one load of charges idempotently: reapplying a ``load_id`` is a no-op."""
        self._quarantine.append(
            charges.filter(parse_date("revenue_day").isNull()), load_id
        )
        job_totals = (
            dated_charges(charges)
            .groupBy("week_start", "country", "job_key", "occupations")
            .agg(
                F.sum("revenue_cents").alias("revenue_cents"),
                F.max("load_date").alias("load_date"),
            )
        )
        self._job_totals.append(job_totals, load_id)
        self._weeks.follow(self._job_totals, _weekly_metrics, load_id)

    def result(self) -> DataFrame:
        """Return the persisted metrics for all weeks."""
        return self._weeks.read()

    def quarantined_rows(self) -> DataFrame:
        """Return the original charge records whose ``revenue_day`` is null or invalid."""
        return self._quarantine.read()


def _weekly_metrics(job_totals: DataFrame) -> DataFrame:
    return weekly_per_job(job_totals, last_load_date=F.max("load_date"))
