"""Revenue-per-job metrics computed from daily charges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    transform,
)

from marketlens.functions.dates import Period, week_start
from marketlens.functions.numbers import rounded_ratio, sum_or_zero
from marketlens.functions.sketches import distinct_sketch
from marketlens.functions.text import is_filled, underscore_count
from marketlens.functions.typed_text import parse_date

WEEKLY_SEGMENT_KEYS = ("week_start", "occupation", "country")

# The reported quantiles of revenue per job. The relative rank error is at most 1/accuracy.
_QUANTILES = {"p50_cents": 0.5, "p90_cents": 0.9, "p99_cents": 0.99}
_QUANTILE_ACCURACY = 2_000


def dated_charges(charges: DataFrame, period: Period | None = None) -> DataFrame:
    """Parse ``revenue_day``, keep valid dates (within ``period`` if given) and add ``week_start``."""
    day = col("revenue_day")
    if period:
        charges = charges.filter(period.may_hold_text(day))
    parsed = charges.withColumn("revenue_day", parse_date(day))
    parsed = parsed.filter(period.holds_day(day) if period else day.isNotNull())
    return parsed.withColumn("week_start", week_start(day))


def explode_segments(df: DataFrame) -> DataFrame:
    """Explode ``occupations``, dropping rows with a null or empty country or occupation."""
    exploded = df.filter(is_filled("country")).withColumn(
        "occupation", explode("occupations")
    )
    return exploded.filter(is_filled("occupation"))


def _revenue_per_job() -> Column:
    """Return revenue per job in currency units, rounding cents to four decimal places first."""
    cents_per_job = rounded_ratio(col("revenue_cents"), col("job_count"))
    return (cents_per_job.cast("double") / 100).alias("revenue_per_job")


def weekly_per_job(charges: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute revenue, distinct job count and revenue per job by week, occupation and country.

    Expects ``dated_charges`` output. A charge is attributed in full to each of its occupations.
    """
    metrics = (
        explode_segments(charges)
        .groupBy(*WEEKLY_SEGMENT_KEYS)
        .agg(
            F.sum("revenue_cents").alias("revenue_cents"),
            count_distinct("job_key").alias("job_count"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
    )
    return metrics.select(
        *WEEKLY_SEGMENT_KEYS,
        "revenue_cents",
        "job_count",
        _revenue_per_job(),
        *extra_aggs,
    )


def _code_with_ancestors(code: Column) -> Column:
    """Return an occupation code and its ancestors: ``a_b_c`` gives ``[a, a_b, a_b_c]``."""
    depths = sequence(lit(1), underscore_count(code) + 1)
    return transform(
        depths, lambda n: call_function("substring_index", code, lit("_"), n)
    )


def tree_rollup(charges: DataFrame) -> DataFrame:
    """Roll up weekly revenue and distinct job counts to every node of the occupation hierarchy.

    A charge counts once per node, even if several of its occupations descend from that node.
    Charges are pre-aggregated by job and week before being exploded to ancestor nodes.
    """
    job_totals = charges.groupBy("week_start", "job_key", "occupations").agg(
        F.sum("revenue_cents").alias("cents")
    )
    nodes = flatten(transform(array_compact("occupations"), _code_with_ancestors))
    metrics = (
        job_totals.withColumn("node", explode(array_distinct(nodes)))
        .filter(col("node") != "")
        .groupBy("week_start", "node")
        .agg(
            sum_or_zero("cents").alias("revenue_cents"),
            count_distinct("job_key").alias("job_count"),
        )
    )
    depth = (underscore_count("node") + 1).alias("node_depth")
    return metrics.select(
        "week_start", "node", depth, "revenue_cents", "job_count", _revenue_per_job()
    )


def weekly_quantiles(charges: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of per-job revenue totals, by week and country."""
    job_totals = (
        charges.filter(is_filled("country"))
        .dropna(subset=["job_key", "revenue_cents"])
        .groupBy("week_start", "country", "job_key")
        .agg(F.sum("revenue_cents").alias("cents"))
    )
    quantiles = percentile_approx(
        "cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return job_totals.groupBy("week_start", "country").agg(
        count("*").alias("job_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def daily_job_sketches(charges: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of billed jobs per day, country and occupation."""
    return (
        explode_segments(charges.filter(col("job_key").isNotNull()))
        .groupBy("week_start", "revenue_day", "country", "occupation")
        .agg(distinct_sketch(col("job_key")).alias("jobs"))
    )


def weekly_job_volume(sketches: DataFrame) -> DataFrame:
    """Distinct jobs per week from ``daily_job_sketches`` alone; a null occupation is a subtotal."""
    group_keys = ["week_start", "country", "occupation"]
    return sketches.groupingSets([group_keys, group_keys[:-1]], *group_keys).agg(
        hll_sketch_estimate(hll_union_agg("jobs")).alias("approx_jobs")
    )
