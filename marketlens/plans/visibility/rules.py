"""Visibility rules extracted from the daily configuration snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_set,
    explode,
    explode_outer,
    forall,
    lag,
    sort_array,
)

from marketlens.functions.dates import Period, utc_day
from marketlens.functions.typed_text import parse_id
from marketlens.plans.visibility.scope import VisibilityScope


def _rule_rows(config: DataFrame) -> DataFrame:
    return config.filter((col("kind") == "rule") & col("rule_id").isNotNull())


def _is_hiding() -> Column:
    return col("state").eqNullSafe("nowhere") & col("deleted_at").isNull()


def _has_no_excluded_tags(tags_col: str, excluded_tags: Sequence[str]) -> Column:
    """Check that no tag is excluded. Null arrays and elements are unknown, so they never pass."""
    return forall(tags_col, lambda tag: tag.isNotNull() & ~tag.isin(*excluded_tags))


def live_hiding_rules(config: DataFrame, period: Period) -> DataFrame:
    """Return the period's snapshot rows for rules that hide jobs and are not deleted."""
    return _rule_rows(config).filter(period.holds_epoch(col("epoch")) & _is_hiding())


def non_risk_rules(config: DataFrame, scope: VisibilityScope) -> DataFrame:
    """Return the ``live_hiding_rules`` that have tag ids and none of the scope's excluded tags."""
    return live_hiding_rules(config, scope.rules).filter(
        (array_size("tag_ids") > 0)
        & _has_no_excluded_tags("tag_ids", scope.excluded_tag_ids)
        & _has_no_excluded_tags("tags", scope.excluded_tags)
    )


def rule_tags(rules: DataFrame) -> DataFrame:
    """Return the distinct tag ids of each rule. Invalid ids become null."""
    exploded = rules.select("rule_id", explode("tag_ids").alias("tag_id"))
    return exploded.withColumn("tag_id", parse_id("tag_id")).distinct()


def rule_changes(config: DataFrame) -> DataFrame:
    """Return the days on which a rule's hiding status or tags differ from its previous snapshot."""
    exploded = _rule_rows(config).withColumn("tag", explode_outer("tags"))
    daily_states = exploded.groupBy(
        "rule_id", utc_day(col("epoch")).alias("change_day")
    ).agg(
        F.max(_is_hiding()).alias("is_hiding"),
        sort_array(collect_set("tag")).alias("tags"),
    )
    window = Window.partitionBy("rule_id").orderBy("change_day")
    with_previous = daily_states.withColumns(
        {
            "was_hiding": lag("is_hiding").over(window),
            "old_tags": lag("tags").over(window),
        }
    )
    has_changed = (col("was_hiding") != col("is_hiding")) | (
        col("old_tags") != col("tags")
    )
    return with_previous.filter(has_changed).select(
        "rule_id",
        "change_day",
        "was_hiding",
        "is_hiding",
        array_except("tags", "old_tags").alias("added_tags"),
        array_except("old_tags", "tags").alias("removed_tags"),
    )
