"""Exact sums and ratios that are safe against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_TYPE = "decimal(38,2)"
_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum exact amounts with ``sum_or_zero`` and cast to the money type used by all reports."""
    return sum_or_zero(amount).cast(MONEY_TYPE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 4) -> Column:
    """Divide two integers using decimal arithmetic, rounding half away from zero.

    Dividing doubles would put 57/800 just below 0.07125 and round it the wrong way. The result is
    null when the denominator is 0.
    """
    quotient = try_divide(
        numerator.cast(_INTEGER_DECIMAL_TYPE), denominator.cast(_INTEGER_DECIMAL_TYPE)
    )
    return F.round(quotient, scale)
