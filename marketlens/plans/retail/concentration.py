"""Revenue concentration: the share of total revenue from the top customers and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asinh, col, floor, lit, try_divide

from marketlens.functions.numbers import MONEY_TYPE, sum_money
from marketlens.operators.joins import skew_join
from marketlens.operators.reports import union_all
from marketlens.operators.running_totals import with_running_totals
from marketlens.sources.workspace import materialize

# Each mart's id and revenue columns.
_MARTS = {
    "customer_value_mart": ("customer_id", "lifetime_revenue"),
    "product_performance_mart": ("product_id", "gross_revenue"),
}
# Amounts are sorted within log-scale buckets, each with a relative width of about 0.1%.
_BANDS_PER_LOG = 1_000


def revenue_concentration(mart: DataFrame, key_col: str, revenue_col: str) -> DataFrame:
    """Return each id's revenue, rank and cumulative revenue over ids with equal or higher revenue.

    Ranks are computed over distinct amounts, so ties share a rank and no global sort is needed.
    """
    totals = mart.groupBy(col(key_col).alias("entity_id")).agg(
        sum_money(revenue_col).alias("revenue")
    )
    totals = materialize(totals.dropna(), "entity-revenue")
    revenue = col("revenue")
    entity_count = col("count")
    running_totals = with_running_totals(
        materialize(totals.groupBy("revenue").count(), "amounts"),
        {"reached": entity_count, "earned": entity_count * revenue},
        band=-floor(asinh(revenue) * _BANDS_PER_LOG),
        order=revenue.desc(),
    )
    cumulative_revenue, total_revenue = (
        col(name).cast("double") for name in ("earned", "total_earned")
    )
    return skew_join(totals, running_totals, ["revenue"]).select(
        "entity_id",
        "revenue",
        (col("reached") - entity_count + 1).alias("revenue_rank"),
        col("earned").cast(MONEY_TYPE).alias("cumulative_revenue"),
        try_divide(cumulative_revenue, total_revenue).alias("cumulative_share"),
    )


def published_mart_concentration(spark: SparkSession) -> DataFrame:
    """Compute ``revenue_concentration`` for both marts, which must be in the session catalog."""
    return union_all(
        revenue_concentration(spark.table(name), *columns).select(
            lit(name).alias("mart_name"), "*"
        )
        for name, columns in _MARTS.items()
    )
