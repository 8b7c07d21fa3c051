"""Exact corpus token statistics, computed from a histogram of tokenized document lengths.

The corpus is tokenized once and all later statistics are derived from the histogram. The distinct
lengths sum to at most the total token count, so it has at most sqrt(2 * total_tokens) rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, when

from marketlens.llm.tokenizing import token_count, tokenize
from marketlens.operators.running_totals import with_running_totals
from marketlens.sources.workspace import materialize

_LENGTHS_PER_BAND = 256


def compute_length_histogram(
    docs: DataFrame, vocabulary_path: str, end_id: int | None = None
) -> DataFrame:
    """Return one row per distinct tokenized ``length``, with the following columns.

    - ``documents``: the number of documents with exactly this length.
    - ``documents_at_least``, ``tokens_at_least``: suffix sums over this length and longer.
    - ``total_documents``, ``total_tokens``: corpus-wide totals.
    - ``share_at_most``: the fraction of documents that fit in a context of this length.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.

    All rows are counted, including duplicates and null ids. A null or empty text has length 0, or 1
    with an ``end_id``. Empty input returns no rows. Other columns are ignored.
    """
    length = col("length")
    documents = col("documents")
    lengths = tokenize(docs, vocabulary_path, end_id).select(
        token_count("ids").alias("length")
    )
    counts = lengths.groupBy("length").agg(count("*").alias("documents"))
    running_totals = with_running_totals(
        materialize(counts, "lengths"),
        {"documents_at_least": documents, "tokens_at_least": documents * length},
        band=-floor(length / _LENGTHS_PER_BAND),
        order=length.desc(),
    ).withColumnsRenamed(
        {
            "total_documents_at_least": "total_documents",
            "total_tokens_at_least": "total_tokens",
        }
    )
    documents_at_most = col("total_documents") - col("documents_at_least") + documents
    dropped_tokens = col("tokens_at_least") - length * col("documents_at_least")
    return running_totals.select(
        "length",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        "total_documents",
        "total_tokens",
        (documents_at_most / col("total_documents")).alias("share_at_most"),
        (col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the minimum ``length`` that fits at least each requested ``share`` of documents."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    candidates = exploded.filter(col("share_at_most") >= col("share"))
    return candidates.groupBy("share").agg(F.min("length").alias("length"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents truncated and the tokens retained at each context limit."""
    limit = col("context_limit")
    exploded = histogram.withColumn("context_limit", explode(lit(list(limits))))

    def total_over_limit(suffix_sum_col: str) -> Column:
        return F.max(when(col("length") > limit, col(suffix_sum_col)).otherwise(0))

    dropped_tokens = total_over_limit("tokens_at_least") - limit * total_over_limit(
        "documents_at_least"
    )
    return exploded.groupBy("context_limit").agg(
        total_over_limit("documents_at_least").alias("truncated_documents"),
        (F.max("total_tokens") - dropped_tokens).alias("truncated_tokens"),
    )
