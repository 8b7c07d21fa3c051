"""Monthly engagement per occupation: long-format metrics and year-over-year growth."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, try_divide, year

from marketlens.functions.dates import month_start
from marketlens.functions.numbers import sum_or_zero

_OCCUPATION_KEYS = ("top_label", "occupation_label", "country")
_METRICS = ("engaged", "engaged_connected", "connected_rate")


def _aggregate_engagement(monthly: DataFrame) -> DataFrame:
    return (
        monthly.filter(col("top_label").isNotNull())
        .groupBy("month_start", *_OCCUPATION_KEYS)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("engaged", "engaged_connected")
            )
        )
        .withColumn("connected_rate", try_divide("engaged_connected", "engaged"))
    )


def unpivot_metrics(
    monthly: DataFrame, since: date, occupation: str, countries: Sequence[str]
) -> DataFrame:
    """Unpivot one occupation's engagement into three metric rows per month and country.

    ``connected_rate`` is a ratio of sums. Its row is kept, with a null value, when ``engaged`` is 0.
    """
    filtered = monthly.filter(
        (col("month_start") >= since)
        & (col("occupation_label") == occupation)
        & col("country").isin(*countries)
    )
    return _aggregate_engagement(filtered).unpivot(
        ["month_start", *_OCCUPATION_KEYS],
        list(_METRICS),
        "metric_name",
        "metric_value",
    )


def year_over_year_trend(monthly: DataFrame) -> DataFrame:
    """Compare each occupation's monthly engagement with the same month of the prior year."""
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy(*_OCCUPATION_KEYS)
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    prior_engaged = col("engaged_year_ago")
    return (
        _aggregate_engagement(
            monthly.withColumn("month_start", month_start("month_start"))
        )
        .withColumn("engaged_year_ago", F.max("engaged").over(prior_year_window))
        .withColumn(
            "yearly_growth", try_divide(col("engaged") - prior_engaged, prior_engaged)
        )
    )
