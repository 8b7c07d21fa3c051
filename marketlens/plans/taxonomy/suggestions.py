"""Suggest terms that are missing from keyword groups.

A near miss is a job labelled with a rule's occupation whose title matches all but one of the rule's
groups, so one of its title words probably belongs in that group. Words that are frequent in a
group's near misses but rare in the rule's full matches are likely synonyms of the group's terms,
whereas generic words like "senior" appear in both.

Descriptions of jobs with the rule's occupation provide more candidates: words that appear in the
group's position, next to a term from an adjacent group, and rarely anywhere else. Two words that
almost always occur together (a collocation) form a single candidate. Each candidate is then
evaluated against all jobs as if it had been added to the rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    length,
    levenshtein,
    lit,
    nvl,
    overlay,
    posexplode,
    reverse,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketlens.functions.numbers import zero_if_null, sum_or_zero
from marketlens.functions.text import has_tokens, pieces, stem_text, token_text
from marketlens.operators.joins import LookupTable
from marketlens.operators.matching import (
    find_phrases,
    searchable_terms,
    match_in_any_order,
    padded,
    pad_terms,
)
from marketlens.plans.taxonomy.rule_text import are_complete
from marketlens.sources.workspace import materialize

_SUGGESTION_KEYS = ("rule_id", "group_index", "suggested_term")
_FULL_MATCH_INDEX = -1

# Minimum ratio of a synonym's frequency in near misses to its frequency in full matches.
_MIN_CONTRAST = 8.0
# Minimum fraction of the descriptions containing a synonym that use it in the group's position.
_MIN_ATTACHMENT = 0.5
# A bigram is a collocation if it occurs in at least this fraction of each word's jobs. The
# denominator is smoothed by adding one, so a bigram seen only two or three times doesn't qualify.
_MIN_COHESION = 0.8


def suggest_keywords(
    snapshots: DataFrame,
    rules: DataFrame,
    min_jobs: int = 2,
    min_precision: float = 0.5,
) -> DataFrame:
    """Return suggested terms for each group of each keyword rule, with supporting metrics.

    ``kind`` is ``variant`` for an accent, elision or plural variant of an existing term,
    ``misspelling`` for a word one or two edits from one (a transposition counts as one edit), and
    otherwise ``synonym``, which includes translations. ``gained_jobs`` counts the jobs the term
    would newly match, once per title. ``description_jobs`` counts the jobs whose description has it
    next to a term from an adjacent group. For a synonym, the two counts must total at least
    ``min_jobs``. ``precision_rate`` is the fraction of gained jobs labelled with the rule's
    occupation, falling back to the description jobs if none are gained.
    """
    titles = materialize(_title_counts(snapshots), "title-counts")
    descriptions = materialize(_tokenize_descriptions(snapshots), "descriptions")
    valid_rules = rules.select(
        "rule_id", "occupation", searchable_terms("word_groups").alias("groups")
    )
    valid_rules = valid_rules.dropna().filter(are_complete("groups"))
    rule_lookup = LookupTable(valid_rules.withColumn("padded", pad_terms("groups")))
    candidate_terms = (
        _near_miss_words(titles, rule_lookup)
        .unionByName(_description_words(descriptions, rule_lookup.entries, min_jobs))
        .groupBy(*_SUGGESTION_KEYS)
        .agg(F.max("stands_out").alias("stands_out"))
    )
    classified_terms = _classify_words(candidate_terms, rule_lookup.entries)
    candidates = materialize(
        rule_lookup.join_to(classified_terms, ["rule_id"]), "candidates"
    )
    metrics = (
        candidates.join(
            _evaluate_candidates(candidates, titles), list(_SUGGESTION_KEYS), "left"
        )
        .join(
            _count_description_jobs(candidates, descriptions),
            list(_SUGGESTION_KEYS),
            "left",
        )
        .fillna({"gained_jobs": 0, "description_jobs": 0})
        .withColumn(
            "precision_rate", coalesce("precision_rate", "description_precision")
        )
    )
    has_min_support = col("gained_jobs") + col("description_jobs") >= min_jobs
    return metrics.filter(
        (col("precision_rate") >= min_precision)
        & ((col("kind") != "synonym") | has_min_support)
    ).select(
        *_SUGGESTION_KEYS, "kind", "gained_jobs", "precision_rate", "description_jobs"
    )


def _tokenize_descriptions(snapshots: DataFrame) -> DataFrame:
    with_description = snapshots.filter(has_tokens(col("description")))
    return with_description.select(
        "job_id", "occupations", token_text("description").alias("text")
    )


def _unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the distinct unigrams and bigrams, skipping any that include a null token."""
    next_tokens = F.slice(tokens, 2, array_size(tokens))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat(left, lit(" "), right)
    )
    return array_compact(array_union(tokens, bigrams))


def _mask_listed_terms(tokens: Column) -> Column:
    """Replace tokens that are already terms in the rule's ``groups`` with null."""
    rule_terms = flatten("groups")
    return transform(
        tokens, lambda token: when(~array_contains(rule_terms, token), token)
    )


def _resolve_collocations(counts: DataFrame) -> DataFrame:
    """Keep the bigrams that are collocations and the unigrams that are not part of one."""
    term = col("suggested_term")
    unigrams = counts.filter(~term.contains(" "))
    bigrams = counts.filter(term.contains(" ")).withColumnsRenamed(
        {"suggested_term": "pair", "jobs": "together"}
    )
    collocations = (
        bigrams.withColumn("suggested_term", explode(pieces("pair")))
        .join(unigrams, list(_SUGGESTION_KEYS))
        .groupBy("rule_id", "group_index", "pair", "together")
        .agg(F.max("jobs").alias("apart"))
        .filter(col("together") >= _MIN_COHESION * (col("apart") + 1))
        .drop("apart")
        .toDF(*_SUGGESTION_KEYS, "jobs")
    )
    collocation_words = collocations.withColumn("suggested_term", explode(pieces(term)))
    return unigrams.join(
        collocation_words, list(_SUGGESTION_KEYS), "left_anti"
    ).unionByName(collocations)


def _title_counts(snapshots: DataFrame) -> DataFrame:
    """Count jobs per title and occupation; the null-occupation row holds the title's total."""
    with_title = snapshots.filter(has_tokens(col("title"))).select(
        "job_id", "title", "occupations"
    )
    total_marker = array(lit(None).cast("string"))
    return (
        with_title.distinct()
        .withColumn("title_text", token_text("title"))
        .withColumn(
            "occupation",
            explode(concat(total_marker, nvl("occupations", total_marker))),
        )
        .groupBy("title_text", "occupation")
        .agg(count_distinct("job_id").alias("jobs"))
        .withColumn("padded_title", padded("title_text"))
    )


def _hits(padded_group: Column) -> Column:
    return exists(padded_group, lambda term: col("padded_title").contains(term))


def _title_totals(titles: DataFrame) -> DataFrame:
    return titles.filter(col("occupation").isNull()).drop("occupation")


def _word_counts(titles: DataFrame, rule_lookup: LookupTable) -> DataFrame:
    """Count jobs per term not yet in the rule, for each group's near misses and for full matches.

    An empty term is added to every title so that totals are computed in the same pass.
    """
    missed_groups = array_compact(
        transform("padded", lambda group, i: when(~_hits(group), i))
    )
    ngrams = array_union(
        _unigrams_and_bigrams(_mask_listed_terms(pieces("title_text"))), lit([""])
    )
    return (
        rule_lookup.join_to(titles, ["occupation"])
        .withColumn("missed", missed_groups)
        .filter(array_size("missed") <= 1)
        .withColumn("group_index", coalesce(get("missed", 0), lit(_FULL_MATCH_INDEX)))
        .withColumn("suggested_term", explode(ngrams))
        .groupBy(*_SUGGESTION_KEYS)
        .agg(F.sum("jobs").alias("jobs"))
    )


def _near_miss_words(titles: DataFrame, rule_lookup: LookupTable) -> DataFrame:
    """Extract new terms from each group's near misses; ``stands_out`` flags distinctive ones."""
    counts = materialize(_word_counts(titles, rule_lookup), "word-counts")
    is_total = col("suggested_term") == ""
    is_full_match = col("group_index") == _FULL_MATCH_INDEX
    job_count = col("jobs")
    near_miss_totals = counts.filter(is_total & ~is_full_match).select(
        "rule_id", "group_index", job_count.alias("near")
    )
    full_match_totals = counts.filter(is_total & is_full_match).select(
        "rule_id", job_count.alias("full")
    )
    full_match_terms = counts.filter(is_full_match).select(
        "rule_id", "suggested_term", job_count.alias("beside")
    )
    baseline_rates = (
        _title_totals(titles)
        .withColumn(
            "suggested_term", explode(_unigrams_and_bigrams(pieces("title_text")))
        )
        .groupBy("suggested_term")
        .agg(
            (
                F.sum(job_count)
                / _title_totals(titles).select(F.sum(job_count)).scalar()
            ).alias("in_all")
        )
    )
    near_miss_rate = job_count / (col("near") + 1)
    full_match_rate = (zero_if_null("beside") + 0.5) / (zero_if_null("full") + 5)
    # Mislabelled jobs are also near misses, but their terms are rarer here than across all titles.
    meets_baseline = job_count / (col("near") + zero_if_null("full")) >= col("in_all")
    is_distinctive = meets_baseline & (
        near_miss_rate >= _MIN_CONTRAST * full_match_rate
    )
    near_miss_terms = counts.filter(~is_total & ~is_full_match)
    resolved_terms = _resolve_collocations(near_miss_terms).select(
        *_SUGGESTION_KEYS, lit(True).alias("is_whole")
    )
    return (
        near_miss_terms.join(resolved_terms, list(_SUGGESTION_KEYS), "left")
        .join(near_miss_totals, ["rule_id", "group_index"])
        .join(full_match_totals, "rule_id", "left")
        .join(full_match_terms, ["rule_id", "suggested_term"], "left")
        .join(baseline_rates, "suggested_term")
        .select(
            *_SUGGESTION_KEYS, (is_distinctive & col("is_whole")).alias("stands_out")
        )
    )


def _description_words(
    descriptions: DataFrame, rules: DataFrame, min_texts: int
) -> DataFrame:
    """Extract description terms in a group's position; ``stands_out`` flags distinctive ones.

    Counts use distinct texts so that reposted descriptions don't inflate a term's support.
    """
    texts = descriptions.select(
        "occupations", "text", xxhash64("text").alias("text_hash")
    )
    terms = rules.select("*", posexplode("groups").alias("place", "terms")).select(
        "rule_id", "occupation", "groups", "place", explode("terms").alias("phrase")
    )
    mentions = find_phrases(texts, "text", terms.select("phrase").distinct(), context=2)
    occupation_mentions = mentions.withColumn("occupation", explode("occupations"))
    context_ngrams = [
        struct(
            (col("place") + offset).alias("group_index"),
            _mask_listed_terms(ngram).alias("words"),
        )
        for offset, context in ((-1, col("before")), (1, col("after")))
        for ngram in (F.slice(context, offset, 1), context)
    ]
    is_valid = col("group_index").between(0, array_size("groups") - 1) & (
        (array_size("words") > 0) & forall("words", isnotnull)
    )
    counts = materialize(
        LookupTable(terms)
        .join_to(occupation_mentions, ["occupation", "phrase"])
        .select("rule_id", "groups", "text_hash", inline(array(*context_ngrams)))
        .filter(is_valid)
        .groupBy(
            "rule_id", "group_index", array_join("words", " ").alias("suggested_term")
        )
        .agg(count_distinct("text_hash").alias("jobs"))
        .filter(col("jobs") >= min_texts),
        "description-words",
    )
    candidate_phrases = counts.select(col("suggested_term").alias("phrase")).distinct()
    doc_frequencies = (
        find_phrases(texts.drop("occupations"), "text", candidate_phrases)
        .groupBy(col("phrase").alias("suggested_term"))
        .agg(count_distinct("text_hash").alias("anywhere"))
    )
    is_distinctive = (col("jobs") >= _MIN_ATTACHMENT * col("anywhere")).alias(
        "stands_out"
    )
    return (
        _resolve_collocations(counts)
        .join(doc_frequencies, "suggested_term")
        .select(*_SUGGESTION_KEYS, is_distinctive)
    )


def _is_misspelling(stem: Column, rule_stem: Column) -> Column:
    """Check if a stem is within one edit of ``rule_stem`` (two if long), transpositions included."""
    max_edits = when(length(stem) >= 8, 2).when(length(stem) >= 4, 1)

    def matches_after_transposition(pos: Column) -> Column:
        transposed = overlay(stem, reverse(substring(stem, pos, 2)), pos)
        return levenshtein(transposed, rule_stem) < max_edits

    distance = levenshtein(stem, rule_stem)
    has_transposition = exists(
        sequence(lit(1), length(stem) - 1), matches_after_transposition
    )
    return when(distance == max_edits + 1, has_transposition).otherwise(
        distance <= max_edits
    )


def _classify_words(candidate_terms: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify terms as variants, misspellings or synonyms; only synonyms need ``stands_out``."""
    groups = rules.select("rule_id", posexplode("groups").alias("group_index", "terms"))
    single_words = array_join(F.filter("terms", lambda term: ~term.contains(" ")), " ")
    stems = array_distinct(pieces(stem_text(single_words))).alias("stems")
    stem_lookup = LookupTable(groups.select("rule_id", "group_index", stems))
    kind = (
        when(array_contains("stems", col("stem")), "variant")
        .when(
            exists("stems", lambda stem: _is_misspelling(col("stem"), stem)),
            "misspelling",
        )
        .when(col("stands_out"), "synonym")
    )
    stemmed = candidate_terms.withColumn("stem", stem_text("suggested_term"))
    with_rule_stems = stem_lookup.join_to(stemmed, ["rule_id", "group_index"])
    return with_rule_stems.select(*_SUGGESTION_KEYS, kind.alias("kind")).dropna()


def _evaluate_candidates(candidates: DataFrame, titles: DataFrame) -> DataFrame:
    """Substitute each candidate for its group and score the rule on titles the group misses."""
    candidate_group = array("suggested_term")
    group_index = col("group_index")
    groups = transform(
        "groups",
        lambda group, i: when(i == group_index, candidate_group).otherwise(group),
    )
    candidate_rules = candidates.select(
        struct(*_SUGGESTION_KEYS).alias("rule_id"),
        "occupation",
        get("padded", group_index).alias("listed"),
        groups.alias("word_groups"),
    )
    return (
        match_in_any_order(_title_totals(titles), "title_text", candidate_rules)
        .filter(~_hits(col("listed")))
        .select("rule_id.*", "occupation", "title_text", "jobs")
        .distinct()
        .join(
            titles.withColumnRenamed("jobs", "agreeing"),
            ["title_text", "occupation"],
            "left",
        )
        .groupBy(*_SUGGESTION_KEYS)
        .agg(
            F.sum("jobs").alias("gained_jobs"),
            (sum_or_zero("agreeing") / F.sum("jobs")).alias("precision_rate"),
        )
    )


def _count_description_jobs(
    candidates: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Count jobs whose description has the candidate next to an adjacent group's term, in order."""
    candidate = col("suggested_term")
    group_index = col("group_index")
    terms = candidates.select("*", posexplode("groups").alias("other", "terms"))
    terms = terms.filter(F.abs(col("other") - group_index) == 1).withColumn(
        "term", explode("terms")
    )
    phrase = when(
        col("other") < group_index, concat_ws(" ", "term", candidate)
    ).otherwise(concat_ws(" ", candidate, "term"))
    phrases = terms.select(*_SUGGESTION_KEYS, "occupation", phrase.alias("phrase"))
    has_rule_occupation = array_contains("occupations", col("occupation")).eqNullSafe(
        True
    )
    return (
        find_phrases(descriptions, "text", phrases)
        .groupBy(*_SUGGESTION_KEYS, "job_id")
        .agg(F.max(has_rule_occupation).cast("int").alias("agrees"))
        .groupBy(*_SUGGESTION_KEYS)
        .agg(
            count("*").alias("description_jobs"),
            avg("agrees").alias("description_precision"),
        )
    )
