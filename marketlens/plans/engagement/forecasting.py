"""Monthly engagement forecasts per sector and country."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    max_by,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    tanh,
    try_divide,
    variance,
    when,
)

from marketlens.functions.dates import calendar_months_between
from marketlens.functions.numbers import zero_if_null, sum_or_zero
from marketlens.sources.workspace import materialize

_SERIES_KEYS = ("top_label", "country")
_MID_QUANTILES = (0.35, 0.65)

# Weights in the level estimate decay exponentially with a half-life of six months.
_MONTHLY_DECAY = 0.5 ** (1 / 6)
# Soft cap on log growth over any time span, to prevent overflow.
_GROWTH_SCALE = 100.0


def forecast(monthly: DataFrame, first_month: date, months: int = 3) -> DataFrame:
    """Forecast engaged job seekers per sector and country from the months before ``first_month``.

    The model is level * growth * seasonality. Growth and seasonality are pooled across a sector's
    countries, so short series benefit from longer ones. All three use median-like estimates, which
    are robust to one month of missing or duplicate rows. Actuals are returned with the forecasts.
    """
    start_month = lit(first_month.replace(day=1))
    actuals = materialize(
        monthly.dropna(subset=list(_SERIES_KEYS))
        .groupBy(
            *_SERIES_KEYS,
            calendar_months_between(start_month, "month_start").alias("offset"),
        )
        .agg(sum_or_zero("engaged").alias("engaged")),
        "monthly-series",
    )
    offset = col("offset")
    history = _detrend(actuals.filter(offset < 0))
    seasonal_factors = _seasonal_factors(history)
    future = _levels(_with_seasonal_factor(history, seasonal_factors)).withColumn(
        "offset", explode(sequence(lit(0), lit(months - 1)))
    )
    prediction = col("level") * _growth_factor(offset) * col("season")
    return (
        _with_seasonal_factor(future, seasonal_factors)
        .join(actuals, [*_SERIES_KEYS, "offset"], "left")
        .select(
            *_SERIES_KEYS,
            add_months(start_month, "offset").alias("month_start"),
            "last_engaged",
            col("engaged").alias("actual_engaged"),
            greatest(prediction, lit(0.0)).alias("forecast_engaged"),
        )
    )


def _approx_median(value: Column | str) -> Column:
    """Approximate the median in bounded memory by averaging two central quantiles."""
    quantiles = percentile_approx(value, list(_MID_QUANTILES))
    return (quantiles[0] + quantiles[1]) / 2


def _yearly_growth(history: DataFrame) -> DataFrame:
    """Estimate each sector's growth as its approximate median year-over-year log ratio.

    The estimate is shrunk towards zero by the share that sampling variance could explain.
    """
    prior_year_window = (
        Window.partitionBy(*_SERIES_KEYS).orderBy("offset").rangeBetween(-12, -12)
    )
    log_ratios = history.withColumn(
        "ratio", log("engaged") - F.max(log("engaged")).over(prior_year_window)
    )
    median = _approx_median("ratio")
    sampling_variance = try_divide(
        coalesce(variance("ratio"), lit(1.0)), count("ratio")
    )
    shrunk_growth = try_divide(median**3, median**2 + sampling_variance)
    return log_ratios.groupBy("top_label").agg(
        zero_if_null(shrunk_growth).alias("growth")
    )


def _growth_factor(months: Column) -> Column:
    return exp(_GROWTH_SCALE * tanh(col("growth") * months / 12 / _GROWTH_SCALE))


def _detrend(history: DataFrame) -> DataFrame:
    """Add the sector's ``growth`` and ``flat``, the value detrended to the first forecast month."""
    detrended = col("engaged") * _growth_factor(-col("offset"))
    return history.join(_yearly_growth(history), "top_label").withColumn(
        "flat", detrended
    )


def _seasonal_factors(history: DataFrame) -> DataFrame:
    """Estimate seasonal factors per sector and month of year, relative to each series' mean.

    Only series with at least 12 months of positive values contribute.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    geometric_mean = exp(avg(log("flat")).over(series_window))
    ratio = when(count("*").over(series_window) >= 12, col("flat") / geometric_mean)
    return (
        history.filter(col("flat") > 0)
        .withColumn("ratio", ratio)
        .groupBy("top_label", _month_of_year())
        .agg(_approx_median("ratio").alias("season"))
    )


def _month_of_year() -> Column:
    return pmod("offset", 12).alias("month_of_year")


def _with_seasonal_factor(df: DataFrame, seasonal_factors: DataFrame) -> DataFrame:
    with_month = df.select("*", _month_of_year())
    return with_month.join(
        seasonal_factors, ["top_label", "month_of_year"], "left"
    ).fillna({"season": 1.0})


def _levels(history: DataFrame) -> DataFrame:
    """Estimate each series' detrended, seasonally adjusted level, weighting recent months more."""
    series_window = Window.partitionBy(*_SERIES_KEYS)
    weight = F.pow(
        _MONTHLY_DECAY, row_number().over(series_window.orderBy(desc("offset")))
    )
    weighted_cdf = F.sum("weight").over(series_window.orderBy("value")) / F.sum(
        "weight"
    ).over(series_window)
    lower, upper = (
        F.min(when(col("share") >= q, col("value"))) for q in _MID_QUANTILES
    )
    return (
        history.withColumns({"weight": weight, "value": col("flat") / col("season")})
        .withColumn("share", weighted_cdf)
        .groupBy(*_SERIES_KEYS, "growth")
        .agg(
            ((lower + upper) / 2).alias("level"),
            max_by("engaged", "offset").alias("last_engaged"),
        )
    )
