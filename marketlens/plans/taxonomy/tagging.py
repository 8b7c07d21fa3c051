"""Tag jobs with the rules that their titles and descriptions match."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array

from marketlens.functions.text import has_tokens, token_text
from marketlens.operators.joins import is_large, skew_join
from marketlens.operators.matching import find_phrases
from marketlens.plans.taxonomy.templates import (
    Macros,
    match_templates,
    template_phrases,
)
from marketlens.sources.workspace import materialize

Matcher = Callable[[DataFrame, str, DataFrame], DataFrame]


def job_titles(snapshots: DataFrame) -> DataFrame:
    """Return each job's distinct titles, tokenized as ``title_text``, with their first epoch.

    A job's title repeats across many snapshots, so titles are deduplicated before tokenizing.
    """
    return (
        snapshots.filter(col("title").isNotNull())
        .groupBy("job_id", "title")
        .agg(F.min("epoch").alias("first_epoch"))
        .select("job_id", token_text("title").alias("title_text"), "first_epoch")
    )


def description_tokens(snapshots: DataFrame) -> DataFrame:
    """Tokenize the full text of each description as ``description_text``."""
    with_description = snapshots.filter(has_tokens(col("description")))
    return with_description.select(
        "job_id", token_text("description").alias("description_text")
    )


def _tagged_jobs(
    snapshots: DataFrame, matcher: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Match job titles, deduplicating them first for large inputs where many jobs share a title."""
    titles = job_titles(snapshots)
    if is_large(snapshots):
        titles = materialize(titles, "job-titles")
        matched_titles = matcher(titles.select("title_text").distinct()).distinct()
        matches = skew_join(titles, matched_titles, ["title_text"])
    else:
        matches = matcher(titles)
    return matches.groupBy("job_id", "rule_id").agg(
        F.min("first_epoch").alias("first_epoch")
    )


def title_matches(
    snapshots: DataFrame, rules: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return (job, keyword rule) pairs that match on a title, with the first matching epoch."""
    keyword_rules = rules.select("rule_id", "word_groups")
    return _tagged_jobs(
        snapshots, lambda titles: matcher(titles, "title_text", keyword_rules)
    )


def title_template_matches(
    snapshots: DataFrame, rules: DataFrame, macros: Macros
) -> DataFrame:
    """Match job titles against templates of any size, returning the first epoch of each match."""
    return _tagged_jobs(
        snapshots, lambda titles: match_templates(titles, "title_text", rules, macros)
    )


def description_matches(
    snapshots: DataFrame, rules: DataFrame, macros: Macros
) -> DataFrame:
    """Return (job, template rule) pairs that match on a description, with the matched phrases."""
    phrases = template_phrases(rules, macros)
    return (
        find_phrases(description_tokens(snapshots), "description_text", phrases)
        .groupBy("job_id", "rule_id")
        .agg(sort_array(collect_set("phrase")).alias("found_phrases"))
    )
