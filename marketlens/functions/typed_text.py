"""Strict parsers for dates, numbers and booleans that are exported as strings.

Spark's casts are lenient: they accept ``2024-5``, ``1e3`` or a trailing newline. These parsers trim
surrounding spaces, require an exact format and return null for anything else, regardless of the
session's ANSI mode and time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    lower,
    transform,
    trim,
    when,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_QUANTITY_PATTERN = "[+-]?[0-9]{1,9}"
_ID_PATTERN = "[0-9]{1,18}"
_PRICE_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def _match_or_null(text: Column | str, pattern: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed)


def parse_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` as a valid calendar date in the years 0001 to 9999."""
    return _match_or_null(text, _DATE_PATTERN).try_cast("date")


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without a time zone."""
    return _match_or_null(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_quantity(text: Column | str) -> Column:
    """Parse an optionally signed integer of one to nine digits."""
    return _match_or_null(text, _QUANTITY_PATTERN).try_cast("int")


def parse_id(text: Column | str) -> Column:
    """Parse an id of one to eighteen digits as a bigint, dropping leading zeros."""
    return _match_or_null(text, _ID_PATTERN).try_cast("bigint")


def parse_ids(raw_ids: Column | str) -> Column:
    """Parse an array of id strings, dropping invalid values and duplicates."""
    return array_distinct(array_compact(transform(raw_ids, parse_id)))


def parse_price(text: Column | str) -> Column:
    """Parse a decimal number to two decimal places, rounding half away from zero."""
    return _match_or_null(text, _PRICE_PATTERN).try_cast("decimal(10,2)")


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean from ``TRUE_VALUES`` or ``FALSE_VALUES``, ignoring case."""
    value = lower(trim(text))
    return when(value.isin(*TRUE_VALUES), True).when(value.isin(*FALSE_VALUES), False)
