"""Match keyword rules against texts using an inverted index instead of a cross join.

Texts are given as ``token_text``: lower-case tokens joined by single spaces. Rules are indexed by
tokens that any match must contain, so an equi-join on tokens yields a small set of candidate rules.
The texts are never aggregated, so streaming input is supported, and they aren't shuffled as long as
the index is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    flatten,
    forall,
    least,
    lit,
    ltrim,
    min_by,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    when,
)

from marketlens.functions.text import append_each, pieces, token_text
from marketlens.operators.joins import LookupTable, skew_join


def padded(tokens: Column | str) -> Column:
    """Pad token text with a space at each end so substring checks match whole tokens only."""
    return concat(lit(" "), tokens, lit(" "))


def pad_terms(term_groups: Column | str) -> Column:
    """Apply ``padded`` to every term in each group."""
    return transform(term_groups, lambda group: transform(group, padded))


def _tokenize_terms(word_groups: Column | str) -> Column:
    return transform(
        word_groups,
        lambda group: array_distinct(array_compact(transform(group, token_text))),
    )


def searchable_terms(word_groups: Column | str) -> Column:
    """Tokenize and deduplicate the terms in each group, dropping terms that have no tokens."""
    return transform(
        _tokenize_terms(word_groups), lambda group: array_remove(group, "")
    )


def match_in_any_order(rows: DataFrame, tokens: str, rules: DataFrame) -> DataFrame:
    """Join each row to the rules for which its text contains a term from every group.

    ``rules`` has a unique ``rule_id`` and ``word_groups``; other columns are passed through. A rule
    with no groups, or with a null or empty group, matches nothing. Pairs are not deduplicated.
    """
    rules = rules.withColumn("word_groups", searchable_terms("word_groups"))
    search_groups = pad_terms("word_groups")
    matches = _match_all_term_groups(
        rows, tokens, rules, col("word_groups"), search_groups
    )
    return matches.drop("_text", "_searched")


def match_as_phrase(rows: DataFrame, tokens: str, rules: DataFrame) -> DataFrame:
    """Like ``match_in_any_order``, but the terms must be consecutive and in group order.

    A rule's phrases are never enumerated, as their number is exponential in the number of groups.
    Instead, prefixes are extended one group at a time and pruned if the text doesn't contain them.
    """
    rules = rules.withColumn("word_groups", _tokenize_terms("word_groups"))
    # An empty term makes its group optional. If all groups are optional, index every non-empty term.
    required_groups = F.filter("word_groups", lambda group: ~array_contains(group, ""))
    any_term = array(array_remove(flatten("word_groups"), ""))
    required_groups = when(array_size(required_groups) > 0, required_groups).otherwise(
        any_term
    )
    search_groups = transform(
        "word_groups", lambda group: transform(group, lambda term: ltrim(padded(term)))
    )

    def extend_prefixes(prefixes: Column, group: Column) -> Column:
        extended = append_each(prefixes, F.filter(group, _text_contains))
        return array_distinct(F.filter(extended, _text_contains))

    phrases = aggregate(
        "_searched", array(lit(" ")).cast("array<string>"), extend_prefixes
    )
    candidates = _match_all_term_groups(
        rows, tokens, rules, required_groups, search_groups
    )
    return candidates.filter(exists(phrases, lambda text: text != " ")).drop(
        "_text", "_searched"
    )


def _text_contains(part: Column) -> Column:
    return col("_text").contains(part)


def _match_all_term_groups(
    rows: DataFrame,
    tokens: str,
    rules: DataFrame,
    required_groups: Column,
    search_groups: Column,
) -> DataFrame:
    """Join rows to rules where the padded text contains a term from each of ``search_groups``.

    A match needs a term from each of ``required_groups``, so indexing only one misses no matches.
    The most selective group, shared with the fewest other rules, is indexed to minimize candidates.
    """
    last_tokens = transform("_group", lambda term: substring_index(term, " ", -1))
    groups = rules.select(
        "rule_id", posexplode_outer(required_groups).alias("_place", "_group")
    )
    anchors = groups.select(
        "rule_id", "_place", explode(array_distinct(last_tokens)).alias("_anchor")
    )
    anchor_counts = anchors.groupBy("_anchor").agg(count("*").alias("_uses"))
    rarest_anchors = (
        skew_join(anchors, anchor_counts, ["_anchor"])
        .groupBy("rule_id", "_place")
        .agg(F.max("_uses").alias("_uses"), collect_list("_anchor").alias("_anchors"))
        .groupBy("rule_id")
        .agg(min_by("_anchors", struct("_uses", "_place")).alias("_anchors"))
    )
    rule_index = (
        rules.withColumn("_searched", search_groups)
        .join(rarest_anchors, "rule_id")
        .withColumn("_anchor", explode("_anchors"))
        .drop("word_groups", "_anchors")
    )
    token_rows = rows.withColumn("_text", padded(tokens)).withColumn(
        "_anchor", explode(array_distinct(pieces(tokens)))
    )
    candidates = (
        LookupTable(rule_index).join_to(token_rows, ["_anchor"]).drop("_anchor")
    )
    return candidates.filter(
        forall("_searched", lambda group: exists(group, _text_contains))
    )


def find_phrases(
    rows: DataFrame, tokens: str, phrases: DataFrame, context: int = 0
) -> DataFrame:
    """Return one row per occurrence of a ``phrase``, also given as token text, in each text.

    The text column is replaced by the columns of ``phrases``. An n-gram is only extracted if some
    phrase has the same first token and length, so the cost is linear in the length of the text.
    If ``context`` is set, up to that many tokens on each side are added as ``before`` and ``after``.
    """
    phrase_lookup = LookupTable(phrases.filter(col("phrase") != ""))
    phrase_keys = phrase_lookup.entries.select(
        substring_index("phrase", " ", 1).alias("_first"),
        array_size(pieces("phrase")).alias("_length"),
    )
    first_token_lookup = LookupTable(phrase_keys.distinct(), expands=False)
    max_length = phrase_keys.select(F.max("_length")).first()[0] or 1
    other_cols = [name for name in rows.columns if name != tokens]
    position, context_cols = col("_place"), {}
    slices = [F.slice("_tokens", position + 1, max_length + context).alias("_ahead")]
    if context:
        lookback = least(position, lit(context))
        slices.append(
            F.slice("_tokens", position - lookback + 1, lookback).alias("_behind")
        )
        after = F.slice("_ahead", col("_length") + 1, context)
        context_cols = {"before": col("_behind"), "after": after}
    token_positions = (
        rows.select(*other_cols, pieces(tokens).alias("_tokens"))
        .select(
            *other_cols,
            "_tokens",
            posexplode_outer("_tokens").alias("_place", "_first")
        )
        .select(*other_cols, "_first", *slices)
    )
    ngrams = (
        first_token_lookup.join_to(token_positions, ["_first"])
        .withColumns({**context_cols, "_run": F.slice("_ahead", 1, "_length")})
        .filter(array_size("_run") == col("_length"))
    )
    ngrams = ngrams.select(
        *other_cols, *context_cols, array_join("_run", " ").alias("phrase")
    )
    return phrase_lookup.join_to(ngrams, ["phrase"])
