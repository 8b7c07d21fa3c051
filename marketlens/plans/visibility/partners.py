"""Reports on partners, their feeds, and the visibility of the jobs in those feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    nullif,
    sort_array,
    try_divide,
    when,
)

from marketlens.operators.components import connected_components
from marketlens.operators.joins import LookupTable, skew_join
from marketlens.operators.reports import with_subtotals
from marketlens.plans.visibility.current import (
    is_hidden_at_latest,
    hidden_by_rules,
    updates_in_scope,
)
from marketlens.plans.visibility.scope import VisibilityScope
from marketlens.sources.workspace import materialize

# Countries reported individually, and the label for the rest of the world.
NAMED_COUNTRIES = ("US", "JP")
OTHER_COUNTRIES = "RoW"


def _partner_rows(config: DataFrame) -> DataFrame:
    return config.filter(col("kind") == "partner")


def _partner_feeds(partner_rows: DataFrame, excluded_feed: int) -> DataFrame:
    """Return distinct partner-feed pairs. Partners with no eligible feed get a null feed id."""
    exploded = partner_rows.filter(col("partner_id").isNotNull()).select(
        "partner_id", explode_outer("feed_ids").alias("feed_id")
    )
    return exploded.withColumn(
        "feed_id", nullif("feed_id", lit(excluded_feed))
    ).distinct()


def labelled_feeds(config: DataFrame, scope: VisibilityScope) -> DataFrame:
    """Count distinct partners per feed, using the records that have the scope's partner label."""
    labelled_partners = _partner_rows(config).filter(
        scope.partners.holds_epoch(col("epoch"))
        & array_contains("partner_labels", scope.partner_label)
    )
    return (
        labelled_partners.select("partner_id", explode("feed_ids").alias("feed_id"))
        .filter(col("feed_id").isNotNull())
        .groupBy("feed_id")
        .agg(count_distinct("partner_id").alias("partner_count"))
    )


def hidden_jobs_report(
    snapshots: DataFrame, updates: DataFrame, config: DataFrame, scope: VisibilityScope
) -> DataFrame:
    """Count partner-fed jobs hidden by a non-risk rule, by country group and feed type.

    The result is sorted, and each country group ends with a subtotal. Subtotals are distinct
    counts, so a job with multiple feed types is counted once.
    """
    indexed_jobs = snapshots.filter(
        scope.snapshots.holds_epoch(col("epoch"))
        & (col("feed_id") != scope.excluded_feed)
    )
    feed_ids = labelled_feeds(config, scope).select("feed_id")
    hidden_job_ids = hidden_by_rules(updates, config, scope).select("job_id")
    partner_jobs = skew_join(indexed_jobs, feed_ids, ["feed_id"], "left_semi")
    jobs = skew_join(
        partner_jobs, hidden_job_ids, ["job_id"], "left_semi", keys_from=indexed_jobs
    )
    country = col("country")
    country_group = when(country.isin(*NAMED_COUNTRIES), country).otherwise(
        OTHER_COUNTRIES
    )
    report = with_subtotals(
        jobs.withColumn("country_group", country_group),
        "country_group",
        "feed_type",
        count_distinct("job_id").alias("job_count"),
    )
    return report.orderBy("country_group", "is_subtotal", asc_nulls_last("feed_type"))


def hidden_share(
    snapshots: DataFrame, updates: DataFrame, config: DataFrame, scope: VisibilityScope
) -> DataFrame:
    """Return feed count, job count and current hidden share per partner in the snapshot period.

    A feed shared by several partners is fully attributed to each of them.
    """
    in_period = scope.snapshots.holds_epoch(col("epoch"))
    feeds = _partner_feeds(_partner_rows(config).filter(in_period), scope.excluded_feed)
    states = (
        updates_in_scope(updates, scope)
        .groupBy("job_id")
        .agg(is_hidden_at_latest().alias("hidden"))
    )
    indexed_jobs = snapshots.filter(in_period).select("job_id", "feed_id")
    jobs = skew_join(
        indexed_jobs.distinct(), states, ["job_id"], "left", keys_from=indexed_jobs
    )
    job_counts = (
        LookupTable(feeds)
        .join_to(jobs, ["feed_id"])
        .select("partner_id", "job_id", "hidden")
        .distinct()
        .groupBy("partner_id")
        .agg(count("*").alias("job_count"), count_if("hidden").alias("hidden_jobs"))
    )
    feed_counts = feeds.groupBy("partner_id").agg(count("feed_id").alias("feed_count"))
    scorecard = feed_counts.join(job_counts, "partner_id", "left").fillna(0)
    return scorecard.withColumn("hidden_share", try_divide("hidden_jobs", "job_count"))


def feed_networks(
    snapshots: DataFrame, config: DataFrame, excluded_feed: int
) -> DataFrame:
    """Return networks of partners connected by shared feeds, with distinct feed and job counts."""
    feeds = materialize(
        _partner_feeds(_partner_rows(config), excluded_feed), "partner-feeds"
    )
    members = connected_components(feeds, "partner_id", "feed_id").toDF(
        "partner_id", "network_id"
    )
    # All partners of a feed are in the same component, so any one of them gives its network id.
    network_feeds = skew_join(
        feeds.dropna().groupBy("feed_id").agg(F.min("partner_id").alias("partner_id")),
        members,
        ["partner_id"],
        keys_from=feeds,
    ).select("feed_id", "network_id")
    job_counts = (
        LookupTable(network_feeds)
        .join_to(snapshots, ["feed_id"])
        .groupBy("network_id")
        .agg(count_distinct("job_id").alias("job_count"))
    )
    feed_counts = network_feeds.groupBy("network_id").agg(
        count("*").alias("feed_count")
    )
    networks = members.groupBy("network_id").agg(
        sort_array(collect_list("partner_id")).alias("partner_ids")
    )
    return (
        networks.join(feed_counts, "network_id", "left")
        .join(job_counts, "network_id", "left")
        .fillna(0)
    )
