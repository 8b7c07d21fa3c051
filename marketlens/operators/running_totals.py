"""Globally ordered running totals, without shuffling all rows to a single partition."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_running_totals(
    df: DataFrame, measures: Mapping[str, Column], band: Column, order: Column
) -> DataFrame:
    """Add each measure's inclusive running total, and its grand total as ``total_<name>``.

    Rows are sorted by ascending ``band``, a non-null range bucket, then by ``order`` within a band.
    Only one row per band is shuffled to a single partition. ``df`` is scanned twice, so it should
    be materialized.
    """
    banded = df.withColumn("band", band)
    band_totals = banded.groupBy("band").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    cumulative_window = Window.orderBy("band")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = band_totals.select(
        "band",
        *(
            (F.sum(name).over(cumulative_window) - col(name)).alias(f"before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in measures),
    )
    band_window = (
        Window.partitionBy("band")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(f"before_{name}") + F.sum(value).over(band_window)
        for name, value in measures.items()
    }
    temp_cols = ["band", *(f"before_{name}" for name in measures)]
    return banded.join(offsets, "band").withColumns(running_totals).drop(*temp_cols)
