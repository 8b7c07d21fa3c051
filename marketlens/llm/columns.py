"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

HASH128_COLUMNS = ["hash_high", "hash_low"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, as defined by ``words``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func`` to the result.

    An expensive expression used directly in an array function's lambda is recomputed per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def remove_lines(
    text: Column, positions: Column, split_lines: Column | None = None
) -> Column:
    """Remove the lines at the given zero-based positions, which must be ascending and distinct.

    The text is unchanged if ``positions`` is null. Pass ``split_lines`` to reuse a precomputed
    ``lines`` result.
    """

    def join_remaining_lines(all_lines: Column) -> Column:
        def slice_between(position: Column, next_position: Column) -> Column:
            return F.slice(all_lines, position + 2, next_position - position - 1)

        ends = array_append(positions, size(all_lines))
        return array_join(
            flatten(zip_with(array_prepend(positions, -1), ends, slice_between)), "\n"
        )

    filtered_text = bind(
        lines(text) if split_lines is None else split_lines, join_remaining_lines
    )
    return when(positions.isNull(), text).otherwise(filtered_text)


def wrap_with_join_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and add a ``key`` column for joining results back.

    The struct prevents name collisions with intermediate columns. The key is never null, sorts by
    ``doc_id`` with nulls first, and distinguishes different texts that share an id.
    """
    key = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
    return docs.select(key.alias("key"), struct("*").alias("document"))


def unwrap_with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Unwrap the documents from ``wrap_with_join_key``, adding or overwriting result columns."""
    document = col("document")
    for name, value in results.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")


def wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the id, text and ``extra_columns``, preserving the full row in a ``row`` struct."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("row"))


def unwrap_rows(df: DataFrame) -> DataFrame:
    """Restore the columns saved by ``wrap_rows``, updating ``text`` and any ``n_chars`` column."""
    row = col("row").withField("text", col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    return df.select(row.alias("row")).select("row.*")


def hash128(value: Column | str) -> list[Column]:
    """Hash a value into the two ``HASH128_COLUMNS``. At 128 bits, collisions are negligible."""
    return [
        xxhash64(lit(seed), value).alias(name)
        for seed, name in enumerate(HASH128_COLUMNS)
    ]
