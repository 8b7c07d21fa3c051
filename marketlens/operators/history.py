"""Operations on change logs: newest rows, values in force on a day, and spells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from marketlens.functions.dates import to_epoch_day
from marketlens.operators.joins import skew_join


def get_latest_records(log: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """All rows that carry the greatest ``time`` of their non-null key; ties stay.

    These are the rows of rank 1. Joining on the key and its greatest time finds them without
    sorting, and without sending all of a busy key's rows to one task.
    """
    newest = log.groupBy(*key).agg(F.max(time).alias(time))
    return skew_join(log, newest, [*key, time], "left_semi").select(*log.columns)


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, day: str, value: str
) -> DataFrame:
    """Give each fact the ``value`` of its key's latest version on or before its ``day``.

    ``versions`` has one non-null value per key and day. Aggregate ``facts`` by key and day first:
    a key's window is then bounded by the calendar, however many raw rows it has. Facts with a null
    key or without an earlier version get null.
    """
    known = versions.filter(col(key).isNotNull()).select(key, day, value)
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        known.withColumn("_is_fact", lit(False)), allowMissingColumns=True
    )
    so_far = (
        Window.partitionBy(key)
        .orderBy(day, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(value, last(value, ignorenulls=True).over(so_far))
    return filled.filter("_is_fact").drop("_is_fact")


def compute_value_intervals(
    moments: DataFrame, key: str, epoch: str, value: str
) -> DataFrame:
    """The maximal runs of a key's consecutive moments that have the same value.

    ``moments`` has one row per key and epoch, without nulls. The result has the key,
    ``start_epoch``, ``end_epoch`` (the next spell's start, or null), the value and
    ``moment_count``.

    No window spans all of a key's moments. Changes are found within each day, and a second window
    over one summary row per day links the days.
    """
    in_day = Window.partitionBy(key, "_day").orderBy(epoch)
    # The join below would infer the filter for one side only. Stated here, both share a shuffle.
    marked = (
        moments.withColumn("_day", to_epoch_day(col(epoch)))
        .filter(col("_day").isNotNull())
        .withColumn("_place", row_number().over(in_day))
        .withColumn("_changed", col(value) != lag(value).over(in_day))
    )
    starts = (
        marked.filter(col("_changed") | (col("_place") == 1))
        .join(_compute_day_boundaries(marked, key, epoch, value), [key, "_day"])
        .filter(coalesce("_changed", "_opens_spell"))
        .withColumn("_number", col("_earlier") + col("_place"))
    )
    start = struct(col(epoch).alias("epoch"), col("_number").alias("number"))
    following = coalesce(lead(start).over(in_day), "_later_start")
    end_number = coalesce("_next.number", col("_all_moments") + 1)
    return starts.withColumn("_next", following).select(
        key,
        col(epoch).alias("start_epoch"),
        col("_next.epoch").alias("end_epoch"),
        value,
        (end_number - col("_number")).alias("moment_count"),
    )


def _compute_day_boundaries(
    marked: DataFrame, key: str, epoch: str, value: str
) -> DataFrame:
    """What each day of a key must know of the others.

    That is whether its first moment opens a spell, how many moments came earlier and in all, and
    the epoch and number of the first moment that opens a spell on a later day.
    """
    days = marked.groupBy(key, "_day").agg(
        count("*").alias("moments"),
        F.min(epoch).alias("first_epoch"),
        min_by(value, epoch).alias("first_value"),
        max_by(value, epoch).alias("last_value"),
        F.min(when(col("_changed"), col(epoch))).alias("change_epoch"),
        F.min(when(col("_changed"), col("_place"))).alias("change_place"),
    )
    whole = Window.partitionBy(key)
    forward = whole.orderBy("_day")
    later = whole.orderBy(desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns(
        {
            "_opens_spell": ~col("first_value").eqNullSafe(
                lag("last_value").over(forward)
            ),
            "_earlier": F.sum("moments").over(forward) - col("moments"),
            "_all_moments": F.sum("moments").over(whole),
        }
    )
    opens = col("_opens_spell")
    start_epoch = when(opens, col("first_epoch")).otherwise(col("change_epoch"))
    start_number = col("_earlier") + when(opens, 1).otherwise(col("change_place"))
    later_start = struct(
        F.min(start_epoch).over(later).alias("epoch"),
        F.min(start_number).over(later).alias("number"),
    )
    return days.select(
        key,
        "_day",
        "_opens_spell",
        "_earlier",
        "_all_moments",
        later_start.alias("_later_start"),
    )
