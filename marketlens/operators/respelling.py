"""Dictionary-based whole-word replacement.

Text is split on single spaces and words are matched exactly: ``Labour`` and ``labour,`` don't match
``labour``. All other text is preserved, and replacements aren't applied recursively.

A dictionary is a mapping, or a DataFrame of any size with a unique ``word`` and its
``replacement``. A small mapping is inlined in the query plan; any other dictionary is joined.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sha2,
    struct,
    transform,
    try_element_at,
)

from marketlens.functions.text import pieces
from marketlens.operators.joins import LookupTable, skew_join

Spellings = Mapping[str, str] | DataFrame

# Spark map lookups are linear scans, so a join is faster above this size.
_MAX_INLINE_MAP_SIZE = 32


def replace_words(
    df: DataFrame, text_col: str, spellings: Spellings, output_col: str
) -> DataFrame:
    """Add the respelled text as ``output_col`` and the number of changes as ``changed_count``."""
    if _can_inline(spellings):
        with_replacements = df.withColumn("_changes", _to_map_column(spellings))
    else:
        with_replacements = _with_replacement_map(
            df, text_col, _to_lookup_table(df.sparkSession, spellings)
        )

    def get_replacement(word: Column) -> Column:
        return try_element_at("_changes", word)

    output_words = transform(
        pieces(text_col), lambda word: coalesce(get_replacement(word), word)
    )
    changed_words = F.filter(
        pieces(text_col), lambda word: get_replacement(word).isNotNull()
    )
    return with_replacements.select(
        *df.columns,
        array_join(output_words, " ").alias(output_col),
        array_size(changed_words).alias("changed_count"),
    )


def find_changed_words(df: DataFrame, text_col: str, spellings: Spellings) -> DataFrame:
    """Return one row per changed word, with ``word_index``, ``word`` and ``replacement``.

    The text column is dropped. The index is zero-based and counts the empty strings between
    consecutive spaces.
    """
    other_cols = [name for name in df.columns if name != text_col]
    words = df.select(
        *other_cols, posexplode(pieces(text_col)).alias("word_index", "word")
    )
    if _can_inline(spellings):
        replaced = words.withColumn(
            "replacement", try_element_at(_to_map_column(spellings), "word")
        )
        return replaced.filter(col("replacement").isNotNull())
    replaced = _to_lookup_table(df.sparkSession, spellings).join_to(words, ["word"])
    return replaced.select(*words.columns, "replacement")


def _can_inline(spellings: Spellings) -> bool:
    return isinstance(spellings, Mapping) and len(spellings) <= _MAX_INLINE_MAP_SIZE


def _to_map_column(spellings: Mapping[str, str]) -> Column:
    literals = [
        lit(text) for pair in spellings.items() if pair[0] != pair[1] for text in pair
    ]
    return create_map(*literals).cast("map<string,string>")


def _to_lookup_table(spark: SparkSession, spellings: Spellings) -> LookupTable:
    if isinstance(spellings, Mapping):
        columns = {"word": list(spellings), "replacement": list(spellings.values())}
        spellings = spark.createDataFrame(pa.table(columns))
    replacements = spellings.filter(col("word") != col("replacement"))
    return LookupTable(replacements.select("word", "replacement"))


def _with_replacement_map(
    df: DataFrame, text_col: str, dictionary: LookupTable
) -> DataFrame:
    """Add a ``_changes`` map of the dictionary entries that occur in each row's text.

    Exploded words are keyed by a hash of their text to avoid copying a long text once per word.
    """
    hashed = df.withColumn("_digest", sha2(text_col, 256))
    words = hashed.select("_digest", text_col).select(
        "_digest", explode(array_distinct(pieces(text_col))).alias("word")
    )
    entries = collect_set(struct("word", "replacement"))
    replacement_maps = (
        dictionary.join_to(words, ["word"])
        .groupBy("_digest")
        .agg(map_from_entries(entries).alias("_changes"))
    )
    return skew_join(hashed, replacement_maps, ["_digest"], "left")
