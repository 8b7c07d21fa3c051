"""Reclassify jobs by matching rules against their current titles, and report the changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    lit,
    sort_array,
)

from marketlens.functions.numbers import sum_or_zero
from marketlens.functions.text import is_filled, token_text
from marketlens.operators.history import get_latest_records
from marketlens.operators.joins import LookupTable, skew_join
from marketlens.operators.matching import match_in_any_order
from marketlens.plans.taxonomy.templates import Macros, match_templates
from marketlens.sources.workspace import materialize


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each job's distinct latest-epoch titles (as ``title_text`` tokens) and occupations."""
    projected = snapshots.select("job_id", "epoch", "title", "occupations")
    latest = get_latest_records(projected, ["job_id"], "epoch").distinct()
    current = latest.select(
        "job_id", token_text("title").alias("title_text"), "occupations"
    )
    return materialize(current, "current-snapshots")


def _most_specific(codes: Column) -> Column:
    """Drop codes that are an ancestor of another code in the array, and sort the rest."""

    def has_descendant(code: Column) -> Column:
        return exists(codes, lambda other: other.startswith(concat(code, lit("_"))))

    return sort_array(F.filter(codes, lambda code: ~has_descendant(code)))


def reclassify_jobs(current: DataFrame, rules: DataFrame, macros: Macros) -> DataFrame:
    """Return one row per job with the most specific ``occupations`` of the rules its titles match.

    A rule matches by its keyword groups or by its template. Each distinct title is matched once.
    """
    rules = rules.filter(is_filled("occupation"))
    titles = current.select("title_text").dropna().distinct()
    matches = match_in_any_order(
        titles, "title_text", rules.select("rule_id", "word_groups")
    )
    matches = matches.unionByName(match_templates(titles, "title_text", rules, macros))
    occupation_lookup = LookupTable(
        rules.select("rule_id", "occupation"), expands=False
    )
    title_occupations = (
        occupation_lookup.join_to(matches, ["rule_id"]).drop("rule_id").distinct()
    )
    return (
        skew_join(
            current.drop("occupations"), title_occupations, ["title_text"], "left"
        )
        .groupBy("job_id")
        .agg(_most_specific(collect_set("occupation")).alias("occupations"))
    )


def occupation_transitions(
    current: DataFrame, reclassified: DataFrame, charges: DataFrame
) -> DataFrame:
    """Aggregate job count and revenue per (old, new) occupation pair; null means no occupation."""
    old_occupations = (
        current.select("job_id", explode("occupations").alias("old_occupation"))
        .filter(is_filled("old_occupation"))
        .distinct()
    )
    revenue = charges.groupBy("job_id").agg(F.sum("revenue_cents").alias("cents"))
    return (
        reclassified.join(revenue, "job_id", "left")
        .join(old_occupations, "job_id", "left")
        .withColumn("new_occupation", explode_outer("occupations"))
        .groupBy("old_occupation", "new_occupation")
        .agg(count("*").alias("job_count"), sum_or_zero("cents").alias("revenue_cents"))
    )
