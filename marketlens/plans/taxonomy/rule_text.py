"""Search rules written out from keyword sets.

A keyword set is an ordered list of groups of alternative terms. Terms are written exactly as they
were entered: nothing is sorted, trimmed, escaped or deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    flatten,
    forall,
    lit,
    transform,
    when,
)

from marketlens.functions.text import combinations


def are_complete(groups: Column | str) -> Column:
    """Whether there is at least one group, and none is null or empty."""
    return (array_size(groups) > 0) & forall(
        groups, lambda group: array_size(group) > 0
    )


def quoted_alternatives(phrases: Column | str, field: str) -> Column:
    """The rule that finds any of at least one phrase: ``title:("a x" OR "a y")``."""
    return concat(lit(f'{field}:("'), array_join(phrases, '" OR "'), lit('")'))


def _parenthesised(texts: Column, separator: str) -> Column:
    return concat(lit("("), array_join(texts, separator), lit(")"))


def _keyword_sets(rules: DataFrame) -> DataFrame:
    """The rules that, without their null terms, have a term in each of their ``groups``."""
    groups = transform("word_groups", lambda group: array_compact(group))
    return rules.select("rule_id", groups.alias("groups")).filter(
        are_complete("groups")
    )


def phrase_rules(rules: DataFrame, field: str = "title") -> DataFrame:
    """Rules that list every combination of terms as a phrase, the last group varying fastest."""
    # Keyword sets are tiny until expanded, so their file size would put them all in one task.
    tasks = rules.sparkSession.sparkContext.defaultParallelism
    spread = _keyword_sets(rules).repartition(tasks, "rule_id")
    listed = spread.withColumn("phrases", combinations(col("groups"), " "))
    return listed.select(
        "rule_id",
        array_size("phrases").cast("bigint").alias("phrase_count"),
        quoted_alternatives("phrases", field).alias("rule_text"),
    )


def group_rules(rules: DataFrame, field: str = "title") -> DataFrame:
    """Compact rules: ``title:((a OR b) (x OR y))``, or ``title:(a OR b)`` for a single group."""
    written = transform("groups", lambda group: _parenthesised(group, " OR "))
    body = when(array_size("groups") == 1, written[0]).otherwise(
        _parenthesised(written, " ")
    )
    return _keyword_sets(rules).select(
        "rule_id",
        array_size(flatten("groups")).cast("bigint").alias("term_count"),
        concat(lit(f"{field}:"), body).alias("rule_text"),
    )
