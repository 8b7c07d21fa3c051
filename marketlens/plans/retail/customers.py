"""Customer analytics on the staging models: value tiers, retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, trim

from marketlens.functions.dates import month_start, calendar_months_between
from marketlens.functions.numbers import MONEY_TYPE, sum_money
from marketlens.operators.components import connected_components
from marketlens.operators.joins import skew_join
from marketlens.operators.reports import with_subtotals
from marketlens.plans.retail.marts import ValueTiers, completed_sales
from marketlens.plans.retail.staging import COMPLETED, has_status
from marketlens.sources.workspace import materialize


def channel_tiers(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    tiers: ValueTiers = ValueTiers(),
) -> DataFrame:
    """Aggregate customers and revenue by marketing channel and value tier, with channel subtotals.

    Each distinct customer id is counted once for every channel it appears with.
    """
    revenue = (
        completed_sales(orders, items)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    valid_customers = customers.filter(col("customer_id").isNotNull())
    channels = valid_customers.select("customer_id", "marketing_channel").distinct()
    with_revenue = skew_join(
        channels, revenue, ["customer_id"], "left", keys_from=valid_customers
    )
    return with_subtotals(
        with_revenue.withColumn("customer_segment", tiers.segment(col("revenue"))),
        "marketing_channel",
        "customer_segment",
        count("*").alias("customer_count"),
        sum_money("revenue").alias("lifetime_revenue"),
    ).drop("is_subtotal")


def tier_changes(
    orders: DataFrame, items: DataFrame, tiers: ValueTiers = ValueTiers()
) -> DataFrame:
    """Return the months in which a customer changed tier, based on month-end cumulative revenue.

    The running sum is over monthly totals, so windows stay small even for high-volume customers.
    """
    monthly_revenue = (
        completed_sales(orders.dropna(subset=["customer_id", "order_date"]), items)
        .groupBy("customer_id", month_start("order_date").alias("month_start"))
        .agg(sum_money("amount").alias("amount"))
    )
    running_total = F.sum("amount").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    monthly_tiers = monthly_revenue.withColumn(
        "revenue_to_date", running_total.cast(MONEY_TYPE)
    ).select(
        "customer_id",
        "month_start",
        tiers.segment(col("revenue_to_date") - col("amount")).alias("old_segment"),
        tiers.segment(col("revenue_to_date")).alias("new_segment"),
        "revenue_to_date",
    )
    return monthly_tiers.filter(col("old_segment") != col("new_segment"))


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort with a completed order, by months since signup."""
    cohorts = (
        customers.filter(
            col("customer_id").isNotNull() & col("signup_date").isNotNull()
        )
        .groupBy("customer_id")
        .agg(month_start(F.min("signup_date")).alias("cohort_month"))
    )
    active_months = (
        orders.filter(has_status(COMPLETED))
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    activity = (
        active_months.join(cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias(
                "months_since_signup"
            ),
        )
        .agg(count("*").alias("active_customers"))
        .filter(col("months_since_signup") >= 0)
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention_rate"),
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Resolve customer ids transitively linked by shared emails to their group's smallest id."""
    emails = customers.select(
        "customer_id", nullif(trim("email"), lit("")).alias("email")
    )
    components = materialize(
        connected_components(emails, "customer_id", "email"), "identities"
    )
    component_sizes = components.groupBy("component").agg(
        count("*").alias("identity_size")
    )
    return skew_join(components, component_sizes, ["component"]).select(
        "customer_id", col("component").alias("identity_id"), "identity_size"
    )
