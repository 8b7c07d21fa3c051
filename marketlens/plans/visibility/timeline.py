"""Visibility over time: daily totals, state intervals, and revenue charged while hidden.

Updates are pre-aggregated to one row per job and day (or second) before any window function, so
window partition size is bounded by the time range, however often a job's state changes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    when,
)

from marketlens.functions.dates import Period, utc_day
from marketlens.functions.numbers import sum_or_zero
from marketlens.functions.typed_text import parse_date
from marketlens.operators.history import compute_value_intervals, as_of_join
from marketlens.plans.visibility.current import is_hidden_at_latest, is_hidden


def daily_trend(updates: DataFrame, period: Period) -> DataFrame:
    """Count known, hidden, newly hidden and restored jobs at the end of each day in the period.

    A job only has intermediate rows for the days on which it was updated. Totals are running sums
    of the daily changes, which avoids forward-filling every job across the calendar.
    """
    # Collapse all earlier history into the day before the period to get the opening totals.
    baseline_day = period.start.date() - timedelta(days=1)
    report_day = greatest(utc_day(col("epoch")), lit(baseline_day)).alias("report_day")
    end_of_day_states = (
        updates.filter(period.reaches_epoch(col("epoch")))
        .groupBy("job_id", report_day)
        .agg(is_hidden_at_latest().alias("hidden"))
    )
    previous_state = lag("hidden").over(
        Window.partitionBy("job_id").orderBy("report_day")
    )
    hidden = col("hidden")
    was_hidden = col("was_hidden")
    changes = (
        end_of_day_states.withColumn("was_hidden", previous_state)
        .groupBy("report_day")
        .agg(
            count_if(was_hidden.isNull()).alias("first_seen"),
            count_if(hidden & ~was_hidden.eqNullSafe(True)).alias("newly_hidden"),
            count_if(was_hidden & ~hidden).alias("restored"),
        )
    )
    calendar = updates.sparkSession.range(1, numPartitions=1).select(
        explode(sequence(lit(baseline_day), lit(period.end.date()))).alias("report_day")
    )
    running_window = Window.orderBy("report_day")
    daily_changes = calendar.join(changes, "report_day", "left").fillna(0)
    return daily_changes.select(
        "report_day",
        F.sum("first_seen").over(running_window).alias("known_jobs"),
        F.sum(col("newly_hidden") - col("restored"))
        .over(running_window)
        .alias("hidden_jobs"),
        "newly_hidden",
        "restored",
    ).filter(period.holds_day(col("report_day")))


def visibility_spells(updates: DataFrame) -> DataFrame:
    """Return the alternating intervals during which each job was hidden or visible."""
    epoch_states = updates.groupBy("job_id", "epoch").agg(
        F.max(is_hidden()).alias("is_hidden")
    )
    return compute_value_intervals(epoch_states, "job_id", "epoch", "is_hidden")


def revenue_while_hidden(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Return daily revenue by country, in total and for jobs hidden at the start of the day."""
    next_day = date_add(utc_day(col("epoch")), 1).alias("revenue_day")
    opening_states = updates.groupBy("job_id", next_day).agg(
        is_hidden_at_latest().alias("hidden")
    )
    daily_job_revenue = (
        charges.withColumn("revenue_day", parse_date("revenue_day"))
        .filter(col("revenue_day").isNotNull())
        .groupBy("job_id", "revenue_day", "country")
        .agg(F.sum("revenue_cents").alias("cents"))
    )
    return (
        as_of_join(daily_job_revenue, opening_states, "job_id", "revenue_day", "hidden")
        .groupBy("revenue_day", "country")
        .agg(
            sum_or_zero("cents").alias("revenue_cents"),
            sum_or_zero(when(col("hidden"), col("cents"))).alias(
                "hidden_revenue_cents"
            ),
            count_if("hidden").alias("hidden_jobs"),
        )
    )
