"""Approximate title reach and popularity in a single pass that shuffles only small sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_estimate,
    inline,
    lit,
    when,
)

from marketlens.functions.sketches import distinct_sketch
from marketlens.plans.engagement.clicks import is_click, filter_job_seeker_traffic


def title_reach(impressions: DataFrame) -> DataFrame:
    """Return the exact impression count and approximate distinct viewers and clickers per title."""
    account_id = col("account_id")
    viewers_hll = distinct_sketch(account_id)
    clickers_hll = distinct_sketch(when(is_click(), account_id))
    return (
        filter_job_seeker_traffic(impressions)
        .filter(col("title_id").isNotNull())
        .groupBy("title_id")
        .agg(
            count("*").alias("impression_count"),
            hll_sketch_estimate(viewers_hll).alias("approx_viewers"),
            hll_sketch_estimate(clickers_hll).alias("approx_clickers"),
        )
    )


def most_clicked_titles(impressions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return titles with at least ``min_share`` of a country's clicks, with approximate counts.

    A frequent-items sketch with m counters has an error below 3.5/m of the row count, so
    40/min_share counters keep the error below 0.1 * min_share. A threshold of 0.9 * min_share
    therefore includes every title that reaches min_share and none below 0.8 * min_share.
    """
    threshold = 0.9 * min_share
    top_k = lit(int(1 / (0.8 * min_share)))
    max_items_tracked = lit(int(40 / min_share))
    country_stats = (
        filter_job_seeker_traffic(impressions)
        .filter(is_click())
        .dropna(subset=["country", "title_id"])
        .groupBy("country")
        .agg(
            count("*").alias("country_rows"),
            call_function("approx_top_k", "title_id", top_k, max_items_tracked).alias(
                "commonest"
            ),
        )
    )
    top_titles = country_stats.select("country", "country_rows", inline("commonest"))
    return top_titles.filter(col("count") >= threshold * col("country_rows")).select(
        "country",
        col("item").alias("title_id"),
        "country_rows",
        col("count").alias("approx_title_rows"),
    )
