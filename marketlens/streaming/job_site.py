"""Job site streaming jobs: hidden jobs, clicks, revenue, attach rate and title tagging."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, exists, explode, lit

from marketlens.functions.dates import week_start
from marketlens.functions.numbers import zero_if_null
from marketlens.functions.text import is_filled, token_text
from marketlens.functions.typed_text import parse_date
from marketlens.operators.matching import match_in_any_order
from marketlens.operators.reports import sum_by
from marketlens.plans.engagement.clicks import filter_job_seeker_traffic
from marketlens.plans.engagement.cohort import flag_cohort_members
from marketlens.plans.segments import attach_rate, revenue
from marketlens.plans.segments.attach_rate import DAILY_SEGMENT_KEYS, NewJobScope
from marketlens.plans.visibility.current import is_hidden
from marketlens.sources.stored import StoredTable
from marketlens.sources.workspace import materialize
from marketlens.streaming.base import DistinctRowsJob, StatefulJob, StreamJob
from marketlens.streaming.differences import JobFeeds, stream_deltas


class HiddenJobsPerFeed(StatefulJob):
    """Total and currently hidden job counts per feed, from the visibility change log.

    A job is assigned the minimum feed ID among its latest rows, and is hidden if any of them is.
    Each batch looks up state only for the jobs it contains and applies deltas to the feed counts.
    """

    def __init__(self, spark: SparkSession, folder: str, excluded_feed: int) -> None:
        super().__init__(spark, folder)
        self._excluded_feed = excluded_feed
        self._feeds = StoredTable(
            spark,
            f"{folder}/hidden_jobs_per_feed",
            "feed_id bigint, job_count bigint, hidden_jobs bigint",
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        visibility_df = updates.filter(col("feed_id") != self._excluded_feed).select(
            "job_id", "epoch", "feed_id", is_hidden().alias("is_hidden")
        )
        return stream_deltas(visibility_df.dropna(), JobFeeds(), self._feeds.schema)

    def apply_new(self, batch_df: DataFrame, load_id: str) -> None:
        def sum_feed_counts(df: DataFrame) -> DataFrame:
            return df.transform(sum_by("feed_id")).filter(col("job_count") > 0)

        self._feeds.merge(batch_df, sum_feed_counts, load_id)

    def result(self) -> DataFrame:
        return self._feeds.read()


class CohortClicks(StreamJob):
    """Weekly impressions and clicks per title, overall and for a fixed cohort."""

    def __init__(
        self, spark: SparkSession, folder: str, cohort: DataFrame, country: str
    ) -> None:
        super().__init__(spark, folder)
        self._flag_members = flag_cohort_members(materialize(cohort, "cohort"))
        self._country = country
        self._weeks = StoredTable(
            spark,
            f"{folder}/cohort_clicks",
            "week_start date, title_id bigint, all_impressions bigint, all_clicks bigint, "
            "qualified_impressions bigint, qualified_clicks bigint",
            ["week_start"],
        )

    def prepare(self, impressions: DataFrame) -> DataFrame:
        return filter_job_seeker_traffic(impressions, self._country).select(
            week_start("event_date").alias("week_start"),
            "title_id",
            "account_id",
            "clicked",
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        clicks = zero_if_null("clicked")
        in_cohort = col("in_cohort").cast("int")
        counts = self._flag_members(batch_df).select(
            "week_start",
            "title_id",
            lit(1).alias("all_impressions"),
            clicks.alias("all_clicks"),
            in_cohort.alias("qualified_impressions"),
            (clicks * in_cohort).alias("qualified_clicks"),
        )
        self._weeks.merge(counts, sum_by("week_start", "title_id"), load_id)

    def result(self) -> DataFrame:
        return self._weeks.read()


class AttachRate(StreamJob):
    """Daily attach rate and volume of new jobs, from the hourly snapshots.

    A job's rate is rounded only after all its rows are summed, so the unrounded sums are also
    stored and used to recompute the daily partitions affected by each batch.
    """

    def __init__(self, spark: SparkSession, folder: str, scope: NewJobScope) -> None:
        super().__init__(spark, folder)
        self._scope = scope
        key_ddl = "snapshot_day date, country string, occupation string"
        self._jobs = StoredTable(
            spark,
            f"{folder}/job_rates",
            f"{key_ddl}, job_id bigint, rate double",
            ["snapshot_day"],
        )
        self._days = StoredTable(
            spark,
            f"{folder}/attach_rate",
            f"{key_ddl}, job_count bigint, avg_attach_rate double",
            ["snapshot_day"],
        )

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        segments_df = attach_rate.segment_rows(snapshots, self._scope)
        return segments_df.select(*DAILY_SEGMENT_KEYS, "job_id", "rate")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self._jobs.merge(batch_df, sum_by(*DAILY_SEGMENT_KEYS, "job_id"), load_id)
        self._days.follow(
            self._jobs,
            lambda sums: attach_rate.segment_means(attach_rate.job_rates(sums)),
            load_id,
        )

    def result(self) -> DataFrame:
        return self._days.read()


class DailyRevenue(DistinctRowsJob):
    """Daily revenue by occupation and country, with redelivered charges deduplicated."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._days = StoredTable(
            spark,
            f"{folder}/daily_revenue",
            "week_start date, revenue_day date, occupation string, country string, "
            "charge_count bigint, revenue_cents bigint",
            ["week_start"],
        )

    def rows(self, charges: DataFrame) -> DataFrame:
        # Keep invalid charges out of the state store; the rest are deduplicated on raw values.
        is_valid = parse_date("revenue_day").isNotNull() & exists(
            "occupations", is_filled
        )
        return charges.filter(is_filled("country") & is_valid).drop("load_date")

    def apply_new(self, batch_df: DataFrame, load_id: str) -> None:
        charges = batch_df.withColumn("occupations", array_distinct("occupations"))
        dated_df = revenue.dated_charges(charges)
        keys = ("week_start", "revenue_day", "occupation", "country")
        amounts = revenue.explode_segments(dated_df).select(
            *keys,
            lit(1).alias("charge_count"),
            zero_if_null("revenue_cents").alias("revenue_cents"),
        )
        self._days.merge(amounts, sum_by(*keys), load_id)

    def result(self) -> DataFrame:
        return self._days.read().drop("week_start")


class TitleTagging(DistinctRowsJob):
    """Distinct job-to-occupation assignments, from matching titles against static keyword rules."""

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame) -> None:
        super().__init__(spark, folder)
        self._rules = rules.select("rule_id", "occupation", "word_groups").dropna()
        self._assignments = StoredTable(
            spark, f"{folder}/job_occupations", "job_id bigint, occupation string"
        )

    def rows(self, snapshots: DataFrame) -> DataFrame:
        # A streaming groupBy requires state, so group by title within each Arrow batch instead.
        def group_by_title(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grouped = (
                    pa.table(batch)
                    .group_by("title")
                    .aggregate([("job_id", "distinct")])
                )
                yield from grouped.rename_columns(["title", "job_ids"]).to_batches()

        job_titles = snapshots.select("title", "job_id").dropna()
        titles = job_titles.mapInArrow(
            group_by_title, "title string, job_ids array<bigint>"
        )
        titles = titles.select("job_ids", token_text("title").alias("title_text"))
        matches = match_in_any_order(titles, "title_text", self._rules)
        return matches.select(explode("job_ids").alias("job_id"), "occupation")

    def apply_new(self, batch_df: DataFrame, load_id: str) -> None:
        self._assignments.append(batch_df, load_id)

    def result(self) -> DataFrame:
        return self._assignments.read()
