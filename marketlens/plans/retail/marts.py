"""Order revenue, customer history and the two marts, built from the staging models.

The source exports have no key constraints, so duplicate rows or ids inflate the metrics just as
they would in a plain join. To get the same results without many-to-many fan-out, one side of every
join is pre-aggregated to a single row per join key.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, try_divide, when

from marketlens.functions.numbers import (
    MONEY_TYPE,
    sum_money,
    zero_if_null,
    sum_or_zero,
)
from marketlens.operators.joins import skew_join
from marketlens.plans.retail.staging import COMPLETED, STATUSES, has_status

# The value tiers, highest first.
HIGH_VALUE, MID_VALUE, LOW_VALUE, NO_PURCHASE = SEGMENTS = (
    "high_value",
    "mid_value",
    "low_value",
    "no_purchase",
)

ORDER_GRAIN = ("order_id", "customer_id", "order_date", "status")
PRODUCT_GRAIN = ("product_id", "product_name", "category", "is_active")
CUSTOMER_GRAIN = (
    "customer_id",
    "customer_name",
    "email",
    "signup_date",
    "state",
    "marketing_channel",
)


@dataclass(frozen=True)
class ValueTiers:
    """Minimum lifetime revenue thresholds for the high-value and mid-value customer tiers."""

    high: int | Decimal = 200
    mid: int | Decimal = 100

    def __post_init__(self) -> None:
        if not 0 < self.mid <= self.high:
            raise ValueError("The tiers need 0 < mid <= high")

    def segment(self, revenue: Column) -> Column:
        """Map revenue to a value tier. Any positive amount is at least in the low-value tier."""
        return (
            when(revenue >= self.high, HIGH_VALUE)
            .when(revenue >= self.mid, MID_VALUE)
            .when(revenue > 0, LOW_VALUE)
            .otherwise(NO_PURCHASE)
        )


def item_totals(items: DataFrame, *extra_keys: str) -> DataFrame:
    """Count lines and non-null item ids and sum units and amount per order. Empty sums are null."""
    return (
        items.filter(col("order_id").isNotNull())
        .groupBy("order_id", *extra_keys)
        .agg(
            count("*").alias("lines"),
            count("order_item_id").alias("numbered_items"),
            F.sum("quantity").alias("units"),
            F.sum("gross_item_revenue").alias("amount"),
        )
    )


def status_counts(orders: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count rows per order id, pivoted into one column per status."""
    return orders.groupBy("order_id", *extra_keys).agg(
        *(count_if(has_status(status)).alias(status) for status in STATUSES)
    )


def orders_by_status(weight: Column | int = 1) -> list[Column]:
    """Build per-status count aggregates. Each ``status_counts`` row counts as ``weight`` orders."""
    return [
        sum_or_zero(when(col(status) > 0, weight)).alias(f"{status}_orders")
        for status in STATUSES
    ]


def completed_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join completed order rows to their ``item_totals``, dropping orders without items."""
    return skew_join(
        orders.filter(has_status(COMPLETED)), item_totals(items), ["order_id"]
    )


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute item count, units, gross and net revenue per distinct order, including empty orders.

    Net revenue equals gross revenue (even if null) for completed orders and is zero otherwise.
    """
    metrics = (
        skew_join(orders, item_totals(items), ["order_id"], "left")
        .groupBy(*ORDER_GRAIN)
        .agg(
            sum_or_zero("numbered_items").alias("item_count"),
            F.sum("units").alias("total_units"),
            F.sum("amount").cast(MONEY_TYPE).alias("gross_order_revenue"),
        )
    )
    net_revenue = when(has_status(COMPLETED), col("gross_order_revenue")).otherwise(0)
    return metrics.withColumn("net_order_revenue", net_revenue.cast(MONEY_TYPE))


def customer_order_history(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Aggregate ``order_revenue`` into order dates, counts and value per distinct customer.

    Dates and the average cover completed orders only. The average ignores orders with null revenue,
    so it may differ from lifetime revenue divided by the completed order count.
    """
    has_id = col("order_id").isNotNull()
    count_filters = {"total_orders": has_id} | {
        f"{s}_orders": has_id & has_status(s) for s in STATUSES
    }
    completed_order_date = when(has_status(COMPLETED), col("order_date"))
    order_value = when(has_status(COMPLETED), col("net_order_revenue"))
    per_customer = revenue.groupBy("customer_id").agg(
        F.min(completed_order_date).alias("first_day"),
        F.max(completed_order_date).alias("last_day"),
        *(count_if(condition).alias(name) for name, condition in count_filters.items()),
        F.sum(order_value).alias("value"),
        count(order_value).alias("valued_orders"),
    )
    avg_order_value = try_divide(F.sum("value").cast("double"), F.sum("valued_orders"))
    return (
        skew_join(customers, per_customer, ["customer_id"], "left")
        .groupBy(*CUSTOMER_GRAIN)
        .agg(
            F.min("first_day").alias("first_order_date"),
            F.max("last_day").alias("last_order_date"),
            *(sum_or_zero(name).alias(name) for name in count_filters),
            sum_money("value").alias("lifetime_revenue"),
            zero_if_null(avg_order_value).alias("avg_completed_order_value"),
        )
    )


def customer_value(history: DataFrame, tiers: ValueTiers = ValueTiers()) -> DataFrame:
    """Add each customer's value tier based on ``lifetime_revenue``."""
    return history.withColumn(
        "customer_segment", tiers.segment(col("lifetime_revenue"))
    )


def product_performance(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute completed sales, refunds and cancellations per distinct product, even if unsold.

    Units and revenue are null for products with no completed sales. Order lines are pre-aggregated
    to one row per order and product, which avoids three distinct counts.
    """
    completed_count = nullif(col(COMPLETED), lit(0))
    lines = item_totals(items, "product_id").select(
        "order_id", "product_id", "units", "amount"
    )
    per_product = (
        skew_join(lines, status_counts(orders), ["order_id"], keys_from=items)
        .groupBy("product_id")
        .agg(
            *orders_by_status(),
            F.sum(col("units") * completed_count).alias("units"),
            F.sum(col("amount") * completed_count).alias("amount"),
        )
    )
    return (
        skew_join(products, per_product, ["product_id"], "left")
        .groupBy(*PRODUCT_GRAIN)
        .agg(
            zero_if_null(F.max("completed_orders")).alias("completed_orders"),
            F.sum("units").alias("units_sold"),
            F.sum("amount").cast(MONEY_TYPE).alias("gross_revenue"),
            zero_if_null(F.max("refunded_orders")).alias("refunded_orders"),
            zero_if_null(F.max("cancelled_orders")).alias("cancelled_orders"),
        )
    )
