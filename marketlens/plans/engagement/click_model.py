"""Click rate estimates by title, device and cohort membership, smoothed to handle rare titles."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit

from marketlens.operators.joins import LookupTable
from marketlens.plans.engagement.clicks import is_click, filter_job_seeker_traffic
from marketlens.plans.engagement.cohort import flag_cohort_members
from marketlens.sources.workspace import materialize

_CONTEXT_COLUMNS = ("device", "in_cohort")

# Prior strength: the expected click count at which a group's data has the same weight as the prior.
_TITLE_PRIOR = 4.0
_TITLE_IN_COHORT_PRIOR = 20.0
_RATE_EPSILON = 1e-4


def predict_click_rates(
    impressions: DataFrame, cohort: DataFrame, cutoff: date
) -> DataFrame:
    """Train on impressions before ``cutoff`` and predict for combinations seen on or after it.

    The base rate per device and cohort membership is scaled by each title's ratio of observed to
    expected clicks, first overall and then by cohort membership. Both factors are Gamma-Poisson
    estimates, which shrink towards 1 when data is sparse. Fitting takes one pass over the log.
    """
    is_train = col("event_date") < cutoff
    counts = materialize(
        filter_job_seeker_traffic(impressions)
        .transform(flag_cohort_members(cohort))
        .groupBy("title_id", *_CONTEXT_COLUMNS)
        .agg(
            count_if(is_train).alias("past_rows"),
            count_if(is_train & is_click()).alias("past_clicks"),
            count_if(~is_train).alias("test_rows"),
            count_if(~is_train & is_click()).alias("test_clicks"),
        ),
        "click-cells",
    )
    base_rates = counts.groupBy(*_CONTEXT_COLUMNS).agg(
        ((F.sum("past_clicks") + 1) / (F.sum("past_rows") + 2)).alias("rate")
    )
    clipped_rate = least(greatest("rate", lit(_RATE_EPSILON)), lit(1 - _RATE_EPSILON))
    return (
        LookupTable(base_rates, expands=False)
        .join_to(counts, _CONTEXT_COLUMNS)
        .withColumn("rate", _corrected_rate(["title_id"], _TITLE_PRIOR))
        .withColumn(
            "rate", _corrected_rate(["title_id", "in_cohort"], _TITLE_IN_COHORT_PRIOR)
        )
        .filter(col("test_rows") > 0)
        .select(
            "title_id",
            *_CONTEXT_COLUMNS,
            "test_rows",
            "test_clicks",
            clipped_rate.alias("predicted_rate")
        )
    )


def _corrected_rate(group_cols: list[str], prior: float) -> Column:
    """Scale ``rate`` by the group's smoothed ratio of observed to expected clicks.

    Each group has only a few pre-aggregated rows, so the window partitions are small.
    """
    group_window = Window.partitionBy(*group_cols)
    observed = F.sum("past_clicks").over(group_window)
    expected = F.sum(col("past_rows") * col("rate")).over(group_window)
    return col("rate") * (observed + prior) / (expected + prior)
