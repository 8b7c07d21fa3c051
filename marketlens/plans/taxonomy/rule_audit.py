"""Checking rules: faults in their definitions, and how they fare on real jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    asc,
    col,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    lit,
    posexplode,
    trim,
    try_divide,
)

from marketlens.functions.numbers import zero_if_null
from marketlens.functions.text import has_tokens, is_filled, token_text
from marketlens.operators.cooccurrence import count_co_occurrences
from marketlens.operators.matching import find_phrases, match_in_any_order
from marketlens.operators.quality import matching_condition_names
from marketlens.operators.reports import top_n_per_group
from marketlens.plans.taxonomy.tagging import job_titles
from marketlens.plans.taxonomy.templates import (
    TOO_LARGE,
    UNKNOWN_MACRO,
    Macros,
    has_stray_brace,
)
from marketlens.sources.workspace import materialize


def _any_term(is_faulty: Callable[[Column], Column]) -> Column:
    return exists("word_groups", lambda group: exists(group, is_faulty))


def _has_duplicate_terms(group: Column) -> Column:
    terms = array_compact(group)
    return array_size(terms) > array_size(array_distinct(terms))


def definition_problems(rules: DataFrame, macros: Macros) -> DataFrame:
    """One row per rule and ``problem`` in its definition; sound rules give none."""
    template = col("stem_template")
    problems = {
        "no_definition": (zero_if_null(array_size("word_groups")) == 0)
        & ~is_filled(template),
        "no_occupation": ~is_filled("occupation"),
        "empty_group": exists(
            "word_groups", lambda group: zero_if_null(array_size(group)) == 0
        ),
        "blank_term": _any_term(lambda term: ~is_filled(trim(term))),
        "repeated_term": exists("word_groups", _has_duplicate_terms),
        "quote_in_term": _any_term(lambda term: term.contains('"')),
        UNKNOWN_MACRO: macros.status(template) == UNKNOWN_MACRO,
        "stray_brace": has_stray_brace(template),
        TOO_LARGE: macros.status(template) == TOO_LARGE,
    }
    return rules.select(
        "rule_id", explode(matching_condition_names(problems)).alias("problem")
    )


def _job_labels(snapshots: DataFrame) -> DataFrame:
    """Each job with every occupation that any of its snapshots carries."""
    labels = snapshots.select("job_id", explode("occupations").alias("occupation"))
    # Spelled as a join would infer them, these filters let two uses share one scan and shuffle.
    return labels.filter(
        col("job_id").isNotNull() & col("occupation").isNotNull()
    ).distinct()


def _occupation_rules(rules: DataFrame) -> DataFrame:
    return rules.select("rule_id", "occupation", "word_groups").dropna()


def _matched_jobs(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    matches = match_in_any_order(
        job_titles(snapshots), "title_text", _occupation_rules(rules)
    )
    return matches.select("job_id", "rule_id", "occupation").distinct()


def precision_and_recall(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """How the jobs that each keyword rule matches agree with the jobs that carry its occupation."""
    labels = _job_labels(snapshots)
    matched = (
        _matched_jobs(snapshots, rules)
        .join(labels.withColumn("agrees", lit(True)), ["job_id", "occupation"], "left")
        .groupBy("rule_id")
        .agg(count("*").alias("matched_jobs"), count("agrees").alias("agreed_jobs"))
    )
    labelled = labels.groupBy("occupation").agg(count("*").alias("labelled_jobs"))
    scored = _occupation_rules(rules).join(matched, "rule_id", "left")
    return (
        scored.join(labelled, "occupation", "left")
        .fillna(0)
        .select(
            "rule_id",
            "occupation",
            "matched_jobs",
            "labelled_jobs",
            "agreed_jobs",
            try_divide("agreed_jobs", "matched_jobs").alias("precision_rate"),
            try_divide("agreed_jobs", "labelled_jobs").alias("recall_rate"),
        )
    )


def conflicts(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """The pairs of keyword rules for different occupations that match the same jobs."""
    claims = materialize(_matched_jobs(snapshots, rules), "claimed-jobs")
    reach = claims.groupBy("rule_id", "occupation").count()
    pairs = count_co_occurrences(claims, "job_id", "rule_id").toDF(
        "rule_a", "rule_b", "shared_jobs"
    )
    for side in "ab":
        key = f"rule_{side}"
        pairs = pairs.join(reach.toDF(key, f"occupation_{side}", f"jobs_{side}"), key)
    of_either = col("jobs_a") + col("jobs_b") - col("shared_jobs")
    return pairs.filter(col("occupation_a") != col("occupation_b")).select(
        "rule_a",
        "rule_b",
        "shared_jobs",
        (col("shared_jobs") / of_either).alias("overlap_rate"),
    )


def unused_terms(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """The keyword terms that occur in no title, each with its rule and the number of its group.

    Such a term is mistyped or obsolete. If its whole group is unused, the rule can never match in
    its group form, and ``blocks_group_rule`` is true. The same goes for its phrase form and
    ``blocks_phrase_rule``, unless a term without words makes the group optional there.
    """
    groups = rules.select(
        "rule_id", posexplode("word_groups").alias("group_index", "terms")
    )
    terms = groups.select("rule_id", "group_index", explode("terms").alias("term"))
    terms = terms.dropna().distinct().withColumn("phrase", token_text("term"))
    titles = (
        snapshots.select("title")
        .distinct()
        .select(token_text("title").alias("title_text"))
    )
    found = find_phrases(
        titles, "title_text", terms.select("phrase").distinct()
    ).distinct()
    checked = terms.join(found.withColumn("is_used", lit(True)), "phrase", "left")
    group = Window.partitionBy("rule_id", "group_index")
    is_unused = count("is_used").over(group) == 0
    is_optional = F.max(col("phrase") == "").over(group)
    blocks = {
        "blocks_group_rule": is_unused,
        "blocks_phrase_rule": is_unused & ~is_optional,
    }
    return (
        checked.withColumns(blocks)
        .filter(col("is_used").isNull())
        .select("rule_id", "group_index", "term", *blocks)
    )


def unmatched_titles(
    snapshots: DataFrame, rules: DataFrame, length: int = 50
) -> DataFrame:
    """Each country's commonest titles that no keyword rule matches, compared by their tokens."""
    titles = materialize(
        snapshots.select("country", "title", "job_id")
        .distinct()
        .filter(has_tokens(col("title")))
        .groupBy("country", token_text("title").alias("title_text"))
        .agg(count_distinct("job_id").alias("job_count")),
        "title-counts",
    )
    matched = match_in_any_order(
        titles.select("title_text").distinct(),
        "title_text",
        rules.select("rule_id", "word_groups"),
    )
    unmatched = titles.join(
        matched.select("title_text").distinct(), "title_text", "left_anti"
    )
    order = [desc("job_count"), asc("title_text")]
    best = top_n_per_group(unmatched, ["country"], order, length, "title_rank")
    return best.select("country", "title_rank", "title_text", "job_count")
