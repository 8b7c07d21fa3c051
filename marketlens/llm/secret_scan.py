"""Detect secrets and distinguish widely copied examples from single-owner credentials.

Matches of the three base patterns are always reported. A broader pattern matches runs of key
characters, which are reported as ``owned`` spans only if the value has a single owner in the corpus
and looks randomly generated. Spans of different kinds may overlap. Only built-in Spark expressions
are used, and candidate values are hashed before they leave the scan task.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from marketlens.functions.numbers import zero_if_null
from marketlens.llm.columns import bind, text_or_empty
from marketlens.operators.joins import skew_join
from marketlens.sources.workspace import materialize


class _Pattern(NamedTuple):
    """A detection pattern whose full match is the span and whose capture ``group`` is the value.

    Matches with a value shorter than ``min_length`` are dropped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_BASE_PATTERNS = (
    _Pattern(
        "assign", _ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)", group=2, min_length=6
    ),
    _Pattern("access", "AKIA[A-Z0-9]{16,}"),
    _Pattern("hex", "[0-9a-f]{24,}"),
)
# Match runs of key characters that contain a digit, as in vendor tokens, signed tokens and key files.
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_PATTERNS = (
    *_BASE_PATTERNS,
    _Pattern(
        "owned",
        rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{20}}){_KEY_CHARACTER}*\d{_KEY_CHARACTER}*=*",
    ),
)

# Keywords and filler sequences that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|x{5}|0{8}|12345678"
)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Owner and repository count thresholds for classifying a value as a credential or an example."""

    max_owners: int = 1
    min_example_owners: int = 3
    min_example_repositories: int = 20


def _looks_random(value: Column) -> Column:
    """Check whether a value looks random, based on its length and character class transitions."""
    n_transitions = regexp_count(
        value, lit(r"[a-z](?=[A-Z\d])|[A-Z](?=\d)|\d(?=[A-Za-z])")
    )
    return (length(value) >= 8) & (6 * n_transitions >= length(value))


def _extract_matches(text: Column, pattern_idx: int, pattern: _Pattern) -> Column:
    """Extract a pattern's matches in order.

    ``advance`` is the number of code points from the end of the previous match to the end of this one.
    """

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return struct(
            lit(pattern_idx).alias("pattern"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("length"),
            length(value).alias("value_length"),
            unhex(sha2(value, 256)).alias("value_hash"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
            _looks_random(value).alias("looks_live"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        return zip_with(
            matches,
            when(size(matches) > 0, gaps).otherwise(matches),
            build_match_struct,
        )

    return bind(regexp_extract_all(text, lit(pattern.regex), 0), zip_with_gaps)


def _scan_documents(docs: DataFrame, repository_col: str, owner_col: str) -> DataFrame:
    """Scan the documents in one pass and materialize the result to keep ``row`` ids stable."""
    match_arrays = [
        _extract_matches(text_or_empty(), i, pattern)
        for i, pattern in enumerate(_PATTERNS)
    ]
    scanned = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        xxhash64(owner_col).alias("owner"),
        xxhash64(repository_col).alias("repository"),
        concat(*match_arrays).alias("matches"),
    )
    return materialize(scanned, "secret-candidates")


def _candidates(scanned: DataFrame, thresholds: OwnershipThresholds) -> DataFrame:
    """Return matches meeting ``min_length``, with offsets, owner and repository counts, and a ``verdict``."""
    matches = scanned.select("*", posexplode("matches").alias("order", "match"))
    matches = matches.select("row", "doc_id", "owner", "repository", "order", "match.*")
    min_length = lit([pattern.min_length for pattern in _PATTERNS])[col("pattern")]
    is_long_enough = col("value_length") >= min_length

    value_sources = (
        matches.filter(is_long_enough)
        .select("value_hash", "owner", "repository")
        .distinct()
    )
    source_counts = value_sources.groupBy("value_hash").agg(
        count_distinct("owner").alias("n_owners"), count("*").alias("n_repositories")
    )
    cumulative_window = Window.partitionBy("row", "pattern").orderBy("order")
    with_offsets = matches.withColumn(
        "end", F.sum("advance").over(cumulative_window)
    ).filter(is_long_enough)

    is_owned = col("n_owners") <= thresholds.max_owners
    is_widespread = (col("n_owners") >= thresholds.min_example_owners) | (
        col("n_repositories") >= thresholds.min_example_repositories
    )
    verdict = (
        when(col("is_placeholder") | (~is_owned & is_widespread), "example")
        .when(is_owned & col("looks_live"), "live")
        .otherwise("unsure")
    )
    return skew_join(
        with_offsets, source_counts, ["value_hash"], keys_from=matches
    ).withColumns(
        {
            "kind": lit([pattern.kind for pattern in _PATTERNS])[col("pattern")],
            "start": col("end") - col("length"),
            "verdict": verdict,
        }
    )


def _select_secret_spans(
    scanned: DataFrame, thresholds: OwnershipThresholds
) -> DataFrame:
    """Return all base pattern matches, plus any other candidates classified as ``live``."""
    return _candidates(scanned, thresholds).filter(
        _is_base_pattern() | (col("verdict") == "live")
    )


def _is_base_pattern() -> Column:
    return col("pattern") < len(_BASE_PATTERNS)


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return one row per span, with its ``kind`` and its ``start`` and ``end`` offsets in code points.

    An assignment's span runs from its keyword to the end of its value; only the value is classified.
    ``n_owners`` and ``n_repositories`` count the distinct owners and repositories with the same value
    across the corpus. The ``verdict`` is ``example`` for placeholders and widely copied values,
    ``live`` for random-looking values with a single owner, and ``unsure`` otherwise. Nulls and
    duplicate rows are handled as in ``summarize_secrets``.
    """
    spans = _select_secret_spans(
        _scan_documents(docs, repository_col, owner_col), thresholds
    )
    return spans.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "value_hash",
        "n_owners",
        "n_repositories",
        "verdict",
    )


def summarize_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return one row per input row, with span counts by kind, an example count and two span lists.

    ``base_spans`` and ``spans`` are comma-separated ``kind:start:end`` entries, sorted by start and
    then by kind in the order assign, access, hex, owned.

    Null text is treated as empty and has no spans. A null owner or repository counts as a regular
    value. Rows without an id and duplicate rows each get their own result, and duplicates don't
    increase the owner or repository counts. Empty input returns no rows. Other columns are ignored.
    """
    scanned = _scan_documents(docs, repository_col, owner_col)
    span = struct(
        "start", "pattern", concat_ws(":", "kind", "start", "end").alias("text")
    )
    count_conditions = {
        f"n_{pattern.kind}": col("kind") == pattern.kind for pattern in _PATTERNS
    }
    count_conditions["n_example"] = col("verdict") == "example"
    span_exprs = {"base_spans": when(_is_base_pattern(), span), "spans": span}
    summaries = (
        _select_secret_spans(scanned, thresholds)
        .groupBy("row")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            *(
                sort_array(collect_list(expr))["text"].alias(name)
                for name, expr in span_exprs.items()
            ),
        )
    )
    return scanned.join(summaries, "row", "left").select(
        "doc_id",
        *(zero_if_null(name).alias(name) for name in count_conditions),
        *(concat_ws(",", name).alias(name) for name in span_exprs),
    )
