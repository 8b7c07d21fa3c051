"""Column expressions for tokenization, stemming and phrase expansion."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    arrow_udf,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
)

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_APOSTROPHE = "['‘’]"
# Possessive quantifiers keep the matcher from recursing once per apostrophe of a long token.
_TOKEN_PATTERN = f"{_WORD_CHARACTER}++(?:{_APOSTROPHE}{_WORD_CHARACTER}++)*+"


def is_filled(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty."""
    column = col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def underscore_count(text: Column | str) -> Column:
    """Count the underscores in a string."""
    return length(text) - length(replace(text, lit("_")))


def has_tokens(text: Column) -> Column:
    """Check whether text contains at least one token. Much cheaper than tokenizing it."""
    return text.rlike(_WORD_CHARACTER)


def token_text(text: Column | str) -> Column:
    """Tokenize text and return the lowercase tokens joined by single spaces.

    A token is a run of letters, marks and numbers with single internal apostrophes. Accents and
    apostrophe variants are preserved because search rules list each variant explicitly.
    """
    return lower(array_join(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), " "))


def open_token_text(beginning: Column) -> Column:
    """Normalize a text prefix to space-separated, case-preserved tokens that can be appended to.

    The result ends with a space if the last token is complete. A trailing apostrophe is kept if
    appended text could make it part of the token.
    """
    tokens = regexp_extract_all(concat(beginning, lit("x")), lit(_TOKEN_PATTERN), 0)
    return regexp_replace(array_join(tokens, " "), r"x\z", "")


def pieces(text: Column | str) -> Column:
    """Split text on single spaces, keeping empty strings."""
    return split(text, " ")


def stem_text(tokens: Column | str) -> Column:
    """Stem each token of a ``token_text`` result, preserving the spaces between tokens.

    Stemming removes a leading elided article (``d'``, ``l'``), all accents and one trailing ``s``.
    """

    # Spark has no Unicode normalization. The UDF is nested so it is pickled by value for executors.
    @arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    without_articles = regexp_replace(tokens, f"(?<![^ ])[dl]{_APOSTROPHE}", "")
    without_accents = regexp_replace(decompose(without_articles), r"\p{M}", "")
    return regexp_replace(without_accents, "s(?![^ ])", "")


def append_each(prefixes: Column, endings: Column) -> Column:
    """Concatenate every prefix with every ending, with the endings varying fastest."""
    return flatten(
        transform(
            prefixes, lambda prefix: transform(endings, lambda e: concat(prefix, e))
        )
    )


def combinations(groups: Column, separator: str) -> Column:
    """Return the Cartesian product of string arrays, joining each combination with ``separator``.

    Requires at least one group. The last group varies fastest.
    """

    def append_group(acc: Column, group: Column) -> Column:
        return append_each(acc, transform(group, lambda x: concat(lit(separator), x)))

    return aggregate(
        F.slice(groups, 2, array_size(groups)), get(groups, 0), append_group
    )
