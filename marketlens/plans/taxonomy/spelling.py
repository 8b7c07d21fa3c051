"""Discover spelling variants in job titles and normalize them using dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from marketlens.functions.text import is_filled, pieces, stem_text
from marketlens.operators.joins import LookupTable
from marketlens.operators.respelling import Spellings, replace_words
from marketlens.plans.taxonomy.tagging import job_titles
from marketlens.sources.workspace import materialize

# Maps British spellings to their American equivalents.
AMERICAN_SPELLINGS = {"flavour": "flavor", "humour": "humor", "labour": "labor"}


def standard_spellings(rules: DataFrame) -> DataFrame:
    """Build a lookup table that maps each term in a keyword group to the group's first term.

    For a term in several groups, use the lowest rule id, then the lowest group index.
    """
    groups = rules.select("rule_id", posexplode("word_groups").alias("place", "terms"))
    terms = groups.select(
        "rule_id",
        "place",
        get("terms", 0).alias("first"),
        explode("terms").alias("word"),
    )
    return (
        terms.filter(is_filled("first") & is_filled("word"))
        .groupBy("word")
        .agg(min_by("first", struct("rule_id", "place")).alias("replacement"))
    )


def normalize_titles(snapshots: DataFrame, spellings: Spellings) -> DataFrame:
    """Return each distinct title with its normalized spelling and job count."""
    titles = (
        snapshots.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(count_distinct("job_id").alias("job_count"))
    )
    normalized = replace_words(
        materialize(titles, "titles"), "title", spellings, "normalized_title"
    )
    return normalized.select("title", "normalized_title", "changed_count", "job_count")


def title_variants(snapshots: DataFrame) -> DataFrame:
    """Return stems that have multiple spellings in titles, with their variants and job counts.

    Only distinct tokens are stemmed, and jobs are counted only for stems with multiple variants.
    """
    titles = materialize(job_titles(snapshots).drop("first_epoch"), "job-titles")
    tokens = titles.select("job_id", explode(pieces("title_text")).alias("token"))
    stems = materialize(
        tokens.select("token")
        .distinct()
        .withColumn("stem", stem_text("token"))
        .groupBy("stem")
        .agg(sort_array(collect_list("token")).alias("variants"))
        .filter((array_size("variants") > 1) & (col("stem") != "")),
        "stems",
    )
    job_counts = (
        LookupTable(stems.select("stem", explode("variants").alias("token")))
        .join_to(tokens, ["token"])
        .groupBy("stem")
        .agg(count_distinct("job_id").alias("job_count"))
    )
    return stems.join(job_counts, "stem")
