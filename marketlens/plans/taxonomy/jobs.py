"""Entry points for the taxonomy jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.operators.matching import match_as_phrase, match_in_any_order
from marketlens.operators.respelling import Spellings, find_changed_words, replace_words
from marketlens.plans.taxonomy import (
    classifier,
    reclassification,
    rule_audit,
    rule_text,
    spelling,
    suggestions,
    tagging,
    templates,
)
from marketlens.plans.taxonomy.spelling import AMERICAN_SPELLINGS
from marketlens.plans.taxonomy.templates import FRENCH_MACROS, Macros
from marketlens.sources.stored import replace_table
from marketlens.sources.tables import read_table
from marketlens.sources.workspace import output_folder


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_rules")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_snapshots")


def _read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    with_description = _read_snapshots(spark, data_dir).filter(
        col("description").isNotNull()
    )
    return with_description.select("job_id", "epoch", "description")


def phrase_rule_generation(
    spark: SparkSession, data_dir: str, field: str = "title"
) -> DataFrame:
    """Convert each keyword set to a search rule that lists every term combination as a phrase."""
    return rule_text.phrase_rules(_rules(spark, data_dir), field)


def group_rule_generation(
    spark: SparkSession, data_dir: str, field: str = "title"
) -> DataFrame:
    """Convert each keyword set to a compact search rule with one OR clause per group."""
    return rule_text.group_rules(_rules(spark, data_dir), field)


def stem_template_expansion(
    spark: SparkSession,
    data_dir: str,
    macros: Macros = FRENCH_MACROS,
    field: str = "title",
) -> DataFrame:
    """Expand stem templates into search rules that cover every accent, elision and suffix."""
    return templates.template_rules(_rules(spark, data_dir), macros, field)


def title_rule_validation(
    spark: SparkSession, data_dir: str, macros: Macros = FRENCH_MACROS
) -> DataFrame:
    """Validate keyword sets and stem templates before their rules are published."""
    return rule_audit.definition_problems(_rules(spark, data_dir), macros)


def title_phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every job with the keyword rules whose exact phrases occur in its title."""
    snapshots = _read_snapshots(spark, data_dir)
    rules = _rules(spark, data_dir)
    return tagging.title_matches(snapshots, rules, match_as_phrase)


def title_group_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every job with the keyword rules for which its title contains a term from each group."""
    snapshots = _read_snapshots(spark, data_dir)
    rules = _rules(spark, data_dir)
    return tagging.title_matches(snapshots, rules, match_in_any_order)


def title_template_matches(
    spark: SparkSession, data_dir: str, macros: Macros = FRENCH_MACROS
) -> DataFrame:
    """Tag every job with the stem templates that have a variant in its title."""
    snapshots = _read_snapshots(spark, data_dir)
    rules = _rules(spark, data_dir)
    return tagging.title_template_matches(snapshots, rules, macros)


def description_template_matches(
    spark: SparkSession, data_dir: str, macros: Macros = FRENCH_MACROS
) -> DataFrame:
    """Search all job descriptions for every variant of every stem template."""
    return tagging.description_matches(
        _read_snapshots(spark, data_dir), _rules(spark, data_dir), macros
    )


def occupation_reclassification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    macros: Macros = FRENCH_MACROS,
) -> DataFrame:
    """Reclassify jobs by all rules, save the result, and report jobs and revenue per transition."""
    current = reclassification.current_snapshots(_read_snapshots(spark, data_dir))
    reclassified = reclassification.reclassify_jobs(
        current, _rules(spark, data_dir), macros
    )
    folder = output_folder(spark, output_dir, "reclassification")
    stored = replace_table(reclassified, f"{folder}/reclassified_jobs")
    charges = read_table(spark, data_dir, "job_revenue_daily")
    return reclassification.occupation_transitions(current, stored, charges)


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword rule's precision and recall against existing occupation labels."""
    return rule_audit.precision_and_recall(
        _read_snapshots(spark, data_dir), _rules(spark, data_dir)
    )


def rule_conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keyword rules for different occupations that match the same jobs."""
    return rule_audit.conflicts(
        _read_snapshots(spark, data_dir), _rules(spark, data_dir)
    )


def unused_rule_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keyword terms found in no job title, and flag those that stop their rule matching."""
    return rule_audit.unused_terms(
        _read_snapshots(spark, data_dir), _rules(spark, data_dir)
    )


def unmatched_title_ranking(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Rank the most frequent titles per country that match no keyword rule."""
    return rule_audit.unmatched_titles(
        _read_snapshots(spark, data_dir), _rules(spark, data_dir), length
    )


def spelling_replacement(
    spark: SparkSession, data_dir: str, spellings: Spellings = AMERICAN_SPELLINGS
) -> DataFrame:
    """Convert job descriptions from British to American spelling."""
    rewritten = replace_words(
        _read_descriptions(spark, data_dir), "description", spellings, "us_text"
    )
    return rewritten.drop("description")


def spelling_change_log(
    spark: SparkSession, data_dir: str, spellings: Spellings = AMERICAN_SPELLINGS
) -> DataFrame:
    """Report each word that spelling replacement changes, with its position in the description."""
    return find_changed_words(
        _read_descriptions(spark, data_dir), "description", spellings
    )


def title_variant_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize job titles to the canonical spellings derived from the keyword sets."""
    spellings = spelling.standard_spellings(_rules(spark, data_dir))
    return spelling.normalize_titles(_read_snapshots(spark, data_dir), spellings)


def keyword_variant_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the accent, elision and plural variants of each word seen in job titles."""
    return spelling.title_variants(_read_snapshots(spark, data_dir))


def title_occupation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an occupation for every job title; every fifth job id is held out for evaluation."""
    return classifier.propose_occupations(
        _read_snapshots(spark, data_dir), col("job_id") % 5 == 0
    )


def rule_keyword_suggestions(
    spark: SparkSession, data_dir: str, min_jobs: int = 2, min_precision: float = 0.5
) -> DataFrame:
    """Suggest variants, misspellings and synonyms missing from each keyword group."""
    snapshots = _read_snapshots(spark, data_dir)
    rules = _rules(spark, data_dir)
    return suggestions.suggest_keywords(snapshots, rules, min_jobs, min_precision)
