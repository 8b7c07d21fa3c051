"""Current job visibility, derived from the latest records in the change log.

Records with the same job and epoch can conflict. All tied records count as the latest, and the
hidden state takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
)

from marketlens.functions.dates import Period
from marketlens.functions.typed_text import parse_id
from marketlens.operators.history import get_latest_records
from marketlens.operators.joins import LookupTable
from marketlens.plans.visibility.rules import live_hiding_rules, non_risk_rules
from marketlens.plans.visibility.scope import VisibilityScope

HIDDEN_STATE = 0


def is_hidden() -> Column:
    """Return whether an update hides its job. A null state is treated as not hidden."""
    return col("state").eqNullSafe(HIDDEN_STATE)


def is_hidden_at_latest() -> Column:
    """Return an aggregate that is true if any of a group's latest updates hides the job."""
    return F.max(struct("epoch", is_hidden().alias("is_hidden")))["is_hidden"]


def updates_in_scope(updates: DataFrame, scope: VisibilityScope) -> DataFrame:
    """Filter updates to the scope's period, dropping null feed ids and the excluded feed."""
    in_period = scope.updates.holds_epoch(col("epoch"))
    return updates.filter(in_period & (col("feed_id") != scope.excluded_feed))


def latest_updates(updates: DataFrame, scope: VisibilityScope) -> DataFrame:
    """Return each job's latest in-scope records, ignoring any newer out-of-scope records."""
    scoped_updates = updates_in_scope(updates, scope).drop("load_date")
    return get_latest_records(scoped_updates, ["job_id"], "epoch")


def _hiding_rule_ids(updates: DataFrame) -> DataFrame:
    """Return the distinct valid rule ids from hidden records at each job's latest epoch.

    Deduplicating before the join limits each (job_id, epoch) key to one row per rule.
    """
    exploded = updates.filter(is_hidden()).withColumn("text", explode("rule_ids"))
    job_rules = (
        exploded.select("job_id", "epoch", parse_id("text").alias("rule_id"))
        .dropna()
        .distinct()
    )
    latest_epochs = updates.groupBy("job_id").agg(F.max("epoch").alias("epoch"))
    return job_rules.join(latest_epochs, ["job_id", "epoch"], "left_semi")


def hidden_by_rules(
    updates: DataFrame, config: DataFrame, scope: VisibilityScope
) -> DataFrame:
    """Return jobs currently hidden by at least one active non-risk rule, with those rule ids."""
    rule_ids = non_risk_rules(config, scope).select("rule_id").distinct()
    job_rules = _hiding_rule_ids(updates_in_scope(updates, scope))
    job_rules = LookupTable(rule_ids, expands=False).join_to(job_rules, ["rule_id"])
    return job_rules.groupBy("job_id").agg(
        F.max("epoch").alias("hidden_epoch"),
        sort_array(collect_set("rule_id")).alias("hiding_rule_ids"),
    )


def rule_reach(updates: DataFrame, config: DataFrame, day: Period) -> DataFrame:
    """Count the jobs each rule hides at the end of ``day``, in total and as the sole cause."""
    updates_to_date = updates.filter(day.reaches_epoch(col("epoch")))
    job_rules = _hiding_rule_ids(updates_to_date).select("job_id", "rule_id")
    hidden_counts = job_rules.groupBy("rule_id").agg(count("*").alias("hidden_jobs"))
    sole_cause_counts = (
        job_rules.groupBy("job_id")
        .agg(F.min("rule_id").alias("rule_id"), count("*").alias("causes"))
        .groupBy("rule_id")
        .agg(count_if(col("causes") == 1).alias("sole_cause_jobs"))
    )
    active_rules = (
        live_hiding_rules(config, day)
        .select("rule_id", lit(True).alias("is_live"))
        .distinct()
    )
    return (
        hidden_counts.join(sole_cause_counts, "rule_id", "left")
        .join(active_rules, "rule_id", "left")
        .fillna({"sole_cause_jobs": 0, "is_live": False})
    )
