"""Sales analytics on the staging models: category sales, pair affinity and mart reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide, when

from marketlens.functions.dates import month_start
from marketlens.functions.numbers import sum_money, zero_if_null
from marketlens.operators.cooccurrence import count_co_occurrences
from marketlens.operators.joins import skew_join
from marketlens.operators.labels import aggregate_by_label
from marketlens.plans.retail.marts import item_totals, orders_by_status, status_counts
from marketlens.plans.retail.staging import COMPLETED, STATUSES, has_status
from marketlens.sources.workspace import materialize


def category_monthly(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute order counts by status, completed revenue and refund rate per category and month.

    An order line counts toward every category of its product. Unknown products get a null category.
    """
    per_month = status_counts(
        orders.filter(col("order_date").isNotNull()),
        month_start("order_date").alias("month_start"),
    )
    # A duplicate order id can span many months, so pre-aggregate its lines to limit join fan-out.
    lines = skew_join(
        item_totals(items, "product_id"), per_month, ["order_id"], keys_from=items
    )
    lines = lines.withColumn("amount", col("amount") * col(COMPLETED))
    categories = products.select(
        "product_id", col("category").alias("label")
    ).distinct()
    group_cols = ["month_start", *STATUSES]
    metrics = (
        aggregate_by_label(
            lines, categories, "order_id", "product_id", group_cols, items_from=items
        )
        .groupBy("month_start", col("label").alias("category"))
        .agg(*orders_by_status(col("groups")), sum_money("amount").alias("revenue"))
    )
    paid_orders = col("completed_orders") + col("refunded_orders")
    return metrics.withColumn("refund_rate", try_divide("refunded_orders", paid_orders))


def pair_affinity(
    orders: DataFrame, items: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least ``min_orders`` completed orders."""
    completed = orders.filter(has_status(COMPLETED)).select("order_id").distinct()
    lines = items.select("order_id", "product_id").dropna()
    baskets = materialize(
        skew_join(lines, completed, ["order_id"]).distinct(), "baskets"
    )
    basket_count = baskets.select(count_distinct("order_id")).scalar()
    support = baskets.groupBy("product_id").count()

    pairs = count_co_occurrences(
        baskets, "order_id", "product_id", min_groups=min_orders
    )
    scored = pairs = materialize(
        pairs.toDF("product_a", "product_b", "shared_orders"), "pairs"
    )
    for side in "ab":
        join_key = f"product_{side}"
        scored = skew_join(
            scored,
            support.toDF(join_key, f"orders_{side}"),
            [join_key],
            keys_from=pairs,
        )
    support_product = col("orders_a").cast("double") * col("orders_b")
    lift = col("shared_orders").cast("double") * basket_count / support_product
    return scored.select(*pairs.columns, "orders_a", "orders_b", lift.alias("lift"))


def mart_reconciliation(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Break down each mart's completed revenue by customer and product match type.

    A mart counts a sale once per matching parent row, so it drops sales with a missing parent and
    overcounts those with a duplicate parent key.
    """
    completed = orders.filter(has_status(COMPLETED))
    headers = (
        _with_parent_counts(completed, customers, "customer_id", "customer_match")
        .groupBy("order_id", "customer_match")
        .agg(count("*").alias("copies"), F.sum("parent_rows").alias("customer_copies"))
    )
    lines = (
        _with_parent_counts(items, products, "product_id", "product_match")
        .groupBy("order_id", "product_match")
        .agg(
            count("*").alias("lines"),
            F.sum("gross_item_revenue").alias("amount"),
            F.sum(col("gross_item_revenue") * col("parent_rows")).alias(
                "product_amount"
            ),
        )
    )
    header_count = col("copies")
    amount = col("amount")
    return (
        headers.join(lines, "order_id")
        .groupBy("customer_match", "product_match")
        .agg(
            F.sum(col("lines") * header_count).alias("sale_count"),
            sum_money(amount * header_count).alias("revenue"),
            sum_money(amount * col("customer_copies")).alias("customer_mart_revenue"),
            sum_money(col("product_amount") * header_count).alias(
                "product_mart_revenue"
            ),
        )
    )


def _with_parent_counts(
    child: DataFrame, parent: DataFrame, join_key: str, match_col: str
) -> DataFrame:
    parent_counts = parent.groupBy(join_key).agg(count("*").alias("parent_rows"))
    parent_rows = zero_if_null("parent_rows")
    match_type = when(parent_rows == 0, "missing").when(parent_rows == 1, "single")
    return skew_join(child, parent_counts, [join_key], "left").withColumns(
        {"parent_rows": parent_rows, match_col: match_type.otherwise("repeated")}
    )
