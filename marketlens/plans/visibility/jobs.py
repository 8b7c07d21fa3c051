"""Entry points for the visibility jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.dates import Period
from marketlens.plans.site import HOSTED_FEED, REPORT_DAY
from marketlens.plans.visibility import current, partners, rules, timeline
from marketlens.plans.visibility.scope import STANDARD_SCOPE, VisibilityScope
from marketlens.plans.visibility.state_table import VisibilityState
from marketlens.sources.loads import apply_new_files
from marketlens.sources.stored import replace_table
from marketlens.sources.tables import read_table, stream_table
from marketlens.sources.workspace import output_folder


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visibility_updates")


def _read_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "config_snapshots")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_snapshots")


def partner_hidden_jobs_report(
    spark: SparkSession, data_dir: str, scope: VisibilityScope = STANDARD_SCOPE
) -> DataFrame:
    """Count partner-fed jobs hidden by a non-risk rule, by country group and feed type."""
    return partners.hidden_jobs_report(
        _read_snapshots(spark, data_dir),
        _read_updates(spark, data_dir),
        _read_config(spark, data_dir),
        scope,
    )


def latest_job_visibility(
    spark: SparkSession, data_dir: str, scope: VisibilityScope = STANDARD_SCOPE
) -> DataFrame:
    """Return the latest change log records for each job, keeping ties."""
    return current.latest_updates(_read_updates(spark, data_dir), scope)


def active_hiding_rules(
    spark: SparkSession, data_dir: str, scope: VisibilityScope = STANDARD_SCOPE
) -> DataFrame:
    """List the active rules that hide jobs for reasons other than risk, with their tag ids."""
    return rules.rule_tags(rules.non_risk_rules(_read_config(spark, data_dir), scope))


def jobs_hidden_by_rules(
    spark: SparkSession, data_dir: str, scope: VisibilityScope = STANDARD_SCOPE
) -> DataFrame:
    """List the jobs currently hidden by an active non-risk rule, and the rules responsible."""
    return current.hidden_by_rules(
        _read_updates(spark, data_dir), _read_config(spark, data_dir), scope
    )


def partner_feed_members(
    spark: SparkSession, data_dir: str, scope: VisibilityScope = STANDARD_SCOPE
) -> DataFrame:
    """List the feeds of partners that had the scope's label during its partner period."""
    return partners.labelled_feeds(_read_config(spark, data_dir), scope)


def partner_hidden_share(
    spark: SparkSession, data_dir: str, scope: VisibilityScope = STANDARD_SCOPE
) -> DataFrame:
    """Compute the share of each partner's indexed jobs that are currently hidden."""
    return partners.hidden_share(
        _read_snapshots(spark, data_dir),
        _read_updates(spark, data_dir),
        _read_config(spark, data_dir),
        scope,
    )


def partner_feed_networks(
    spark: SparkSession, data_dir: str, excluded_feed: int = HOSTED_FEED
) -> DataFrame:
    """Group partners that share feeds into networks, and count distinct jobs per network."""
    return partners.feed_networks(
        _read_snapshots(spark, data_dir), _read_config(spark, data_dir), excluded_feed
    )


def hidden_jobs_per_rule(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count the jobs each rule hides at the end of a day, in total and as the sole cause."""
    return current.rule_reach(
        _read_updates(spark, data_dir),
        _read_config(spark, data_dir),
        Period.of_days(day),
    )


def rule_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of changes to each rule's hiding status and tags."""
    return rules.rule_changes(_read_config(spark, data_dir))


def daily_hidden_job_trend(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_SCOPE.updates
) -> DataFrame:
    """Count known, hidden, newly hidden and restored jobs at the end of each day."""
    return timeline.daily_trend(_read_updates(spark, data_dir), period)


def visibility_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a history table of the intervals during which each job was hidden or visible."""
    folder = output_folder(spark, output_dir, "visibility-history")
    history = timeline.visibility_spells(_read_updates(spark, data_dir))
    return replace_table(history, f"{folder}/visibility_spells")


def revenue_while_hidden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue charged for jobs that were hidden at the start of the billing day."""
    charges = read_table(spark, data_dir, "job_revenue_daily")
    return timeline.revenue_while_hidden(charges, _read_updates(spark, data_dir))


def visibility_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally upsert new change log files into a table with one row per job."""
    folder = output_folder(spark, output_dir, "visibility-state")
    state = VisibilityState(spark, folder)
    updates = stream_table(spark, data_dir, "visibility_updates")
    apply_new_files(
        updates, f"{folder}/checkpoints/VisibilityState", state.apply, loads
    )
    return state.result()
