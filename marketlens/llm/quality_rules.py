"""Quality rules based on per-document statistics and per-host boilerplate line detection.

Uses only built-in Spark expressions. Lines are shuffled as hashes, never as text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlens.functions.numbers import zero_if_null
from marketlens.llm.columns import (
    WORD_PATTERN,
    bind,
    indices,
    wrap_with_join_key,
    lines,
    unwrap_with_results,
    text_or_empty,
    remove_lines,
    words,
)
from marketlens.operators.joins import LookupTable, skew_join
from marketlens.sources.workspace import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document-level checks, boilerplate detection and the share of words removed.

    A line is boilerplate if it appears in more than ``max_line_documents`` documents on a host.
    A document that would lose over ``max_removed_percent`` of its words may belong to a cluster of
    near-duplicates, which must not be dropped entirely. In that case, only lines that appear in
    more than ``max_line_share`` of the host's documents are removed.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.02
    max_removed_percent: int = 50


def _repeated_word_count(word_array: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low
    bits, so a numeric sort groups equal trigrams. Only candidates with a matching hash are then
    sorted by text, which rules out hash collisions and makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            get(word_array, start + offset if offset else start)
            for offset in range(_NGRAM_SIZE)
        ]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    codes = transform(indices(size(word_array) - (_NGRAM_SIZE - 1)), encode_ngram)
    candidates = array_distinct(
        _filter_duplicate_prefixes(codes, lambda code: shiftright(code, 32))
    )
    repeated = _filter_duplicate_prefixes(
        transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    word_positions = transform(
        repeated["start"], lambda start: sequence(start, start + _NGRAM_SIZE - 1)
    )
    return size(array_distinct(flatten(word_positions)))


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values that share a prefix with another value. Some may be returned twice."""

    def collect_adjacent_matches(sorted_values: Column) -> Column:
        def matches_next(i: Column) -> Column:
            return get_prefix(get(sorted_values, i)) == get_prefix(
                get(sorted_values, i + 1)
            )

        match_indices = F.filter(indices(size(sorted_values) - 1), matches_next)
        pairs = transform(
            match_indices,
            lambda i: array(get(sorted_values, i), get(sorted_values, i + 1)),
        )
        return flatten(pairs)

    return bind(sort_array(values), collect_adjacent_matches)


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS`` fields for a non-null text column."""
    lines_with_words = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(word_array: Column) -> Column:
        values = (
            size(word_array),
            length(concat_ws("", word_array)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            bind(
                lines_with_words,
                lambda line_array: size(line_array) - size(array_distinct(line_array)),
            ),
            _repeated_word_count(word_array),
        )
        return struct(
            *(v.cast("long").alias(name) for name, v in zip(STATISTICS, values))
        )

    return bind(words(text), compute_statistics)


def _hash_normalized_lines(keyed_docs: DataFrame, host_col: str) -> DataFrame:
    """Hash each line that contains a word, after normalizing case, whitespace and numbers."""
    exploded_lines = keyed_docs.select(
        "key",
        xxhash64(col("document")[host_col]).alias("host"),
        posexplode(lines(text_or_empty("document.text"))).alias("position", "line"),
    )
    line_words = words(regexp_replace(lower("line"), "[0-9]+", "0"))

    def summarize_line(word_array: Column) -> Column:
        return struct(
            xxhash64(word_array).alias("line"), size(word_array).alias("line_words")
        )

    summaries = inline(transform(array(line_words), summarize_line))
    return exploded_lines.select("key", "host", "position", summaries).filter(
        col("line_words") > 0
    )


def _find_boilerplate_lines(
    line_hashes: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return each host's frequent lines with an ``is_widespread`` flag. Duplicate texts count once."""
    distinct_text_count = count_distinct("key.text_hash")
    host_counts = line_hashes.groupBy("host").agg(
        distinct_text_count.alias("host_documents")
    )
    line_counts = line_hashes.groupBy("host", "line").agg(
        distinct_text_count.alias("documents")
    )
    frequent_lines = line_counts.filter(col("documents") > limits.max_line_documents)
    joined = skew_join(frequent_lines, host_counts, ["host"], keys_from=line_hashes)
    exceeds_max_share = col("documents") > limits.max_line_share * col("host_documents")
    return joined.select("host", "line", exceeds_max_share.alias("is_widespread"))


def _aggregate_removed_lines(should_remove: Column) -> Column:
    """Aggregate the lines to remove into a struct of sorted ``positions`` and total ``words``."""
    return struct(
        sort_array(collect_list(when(should_remove, col("position")))).alias(
            "positions"
        ),
        F.sum(when(should_remove, col("line_words"))).alias("words"),
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row with boilerplate lines removed from ``text`` and quality columns added.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: counts, in the
      original text, of words, code points in words, characters in ``#*$%&|<>``, lines that contain
      a word and duplicate an earlier line, and words covered by repeated trigrams.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``n_removed_lines``, ``n_removed_words``: the amount of boilerplate removed.
    - ``kept``: the document passed the base checks and did not lose too many of its words.

    Values exactly at a threshold pass. Null text is treated as empty, stays null and fails. Null
    hosts form their own group, rows without an id are evaluated normally, and duplicate rows get
    identical results. Empty input returns no rows. Other columns pass through unless their names
    collide with a result column.
    """
    keyed_docs = wrap_with_join_key(docs)
    line_hashes = materialize(
        _hash_normalized_lines(keyed_docs, host_col), "line-hashes"
    )
    boilerplate = LookupTable(_find_boilerplate_lines(line_hashes, limits)).join_to(
        line_hashes, ["host", "line"]
    )
    removals = (
        boilerplate.distinct()
        .groupBy("key", "host")
        .agg(
            _aggregate_removed_lines(lit(True)).alias("common"),
            _aggregate_removed_lines(col("is_widespread")).alias("widespread"),
        )
    )
    # Emit the statistics through a generator so that downstream filters don't recompute them.
    docs_with_stats = keyed_docs.select(
        "*",
        xxhash64(col("document")[host_col]).alias("host"),
        inline(array(text_statistics(text_or_empty("document.text")))),
    )
    n_words = col("n_words")

    def exceeds_removal_limit(removal: Column) -> Column:
        return (
            100 * zero_if_null(removal["words"]) > limits.max_removed_percent * n_words
        )

    removal = when(exceeds_removal_limit(col("common")), col("widespread")).otherwise(
        col("common")
    )
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    return unwrap_with_results(
        LookupTable(removals).join_to(docs_with_stats, ["key", "host"], "left"),
        {
            "text": remove_lines(col("document.text"), removal["positions"]),
            **{name: col(name) for name in STATISTICS},
            "base_failed": base_failed,
            "n_removed_lines": zero_if_null(array_size(removal["positions"])).cast(
                "long"
            ),
            "n_removed_words": zero_if_null(removal["words"]),
            "kept": ~base_failed & ~exceeds_removal_limit(removal),
        },
    )
