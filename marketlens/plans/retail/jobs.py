"""Entry points for the retail jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from marketlens.operators.quality import find_unaccepted_values
from marketlens.plans.retail import (
    concentration,
    customer_models,
    customers,
    data_tests,
    marts,
    sales,
    staging,
    warehouse,
)
from marketlens.plans.retail.marts import ValueTiers
from marketlens.plans.retail.value_ledger import CustomerValueLedger
from marketlens.sources.loads import apply_new_files, for_each_batch
from marketlens.sources.tables import publish_view, read_table, stream_table
from marketlens.sources.workspace import output_folder


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in staging.RAW_TABLES}


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.customers(read_table(spark, data_dir, "raw_customers"))


def _read_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.products(read_table(spark, data_dir, "raw_products"))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.orders(read_table(spark, data_dir, "raw_orders"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.order_items(read_table(spark, data_dir, "raw_order_items"))


def retail_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
    tiers: ValueTiers = ValueTiers(),
) -> DataFrame:
    """Build and test the full warehouse from tables or CSV exports, and return its inventory."""
    raw_tables = (
        warehouse.read_csv_exports(spark, data_dir)
        if from_csv
        else _read_raw_tables(spark, data_dir)
    )
    folder = output_folder(spark, output_dir, "retail-warehouse")
    return warehouse.build(raw_tables, folder, tiers).inventory()


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned customer export as the view ``stg_customers``."""
    return publish_view(_customers(spark, data_dir), "stg_customers")


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned product catalog as the view ``stg_products``."""
    return publish_view(_read_staged_products(spark, data_dir), "stg_products")


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned order headers as the view ``stg_orders``."""
    return publish_view(_orders(spark, data_dir), "stg_orders")


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned order lines as the view ``stg_order_items``."""
    return publish_view(_items(spark, data_dir), "stg_order_items")


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every order's items, units, gross and net revenue as the view ``order_revenue``."""
    revenue = marts.order_revenue(_orders(spark, data_dir), _items(spark, data_dir))
    return publish_view(revenue, "order_revenue")


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every customer's order dates, counts and value as ``customer_order_history``."""
    revenue = order_revenue(spark, data_dir)
    history = marts.customer_order_history(_customers(spark, data_dir), revenue)
    return publish_view(history, "customer_order_history")


def customer_value_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tiers: ValueTiers = ValueTiers(),
) -> DataFrame:
    """Write and test the customer mart: order history, lifetime revenue and value tier."""
    mart = marts.customer_value(customer_order_history(spark, data_dir), tiers)
    folder = output_folder(spark, output_dir, "customer-mart")
    return warehouse.store_and_test(mart, "customer_value_mart", folder)


def product_performance_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and test the product mart: sales, units, revenue, refunds and cancellations."""
    mart = marts.product_performance(
        _read_staged_products(spark, data_dir),
        _orders(spark, data_dir),
        _items(spark, data_dir),
    )
    folder = output_folder(spark, output_dir, "product-mart")
    return warehouse.store_and_test(mart, "product_performance_mart", folder)


def retail_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality checks on the staging models and marts without writing any output."""
    staged = staging.stage_all(_read_raw_tables(spark, data_dir))
    mart_models = warehouse.mart_models(
        staged, warehouse.intermediate_models(staged), ValueTiers()
    )
    return data_tests.run_checks({**staged, **mart_models})


def retail_cast_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw rows that fail casting in staging, and count their invalid values."""
    raw_tables = _read_raw_tables(spark, data_dir)
    rejects = {
        table: data_tests.uncastable_rows(df, table) for table, df in raw_tables.items()
    }
    folder = output_folder(spark, output_dir, "cast-rejects")
    return data_tests.reject_counts(warehouse.store(rejects, f"{folder}/rejects"))


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids and emails in the raw tables."""
    return data_tests.duplicate_keys(_read_raw_tables(spark, data_dir))


def null_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full raw rows with a null in a required column, so they can be fixed upstream."""
    return data_tests.null_values(_read_raw_tables(spark, data_dir))


def unaccepted_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order statuses that are not accepted values, with their row counts."""
    return find_unaccepted_values(_orders(spark, data_dir), "status", staging.STATUSES)


def orphan_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders and order lines that reference a missing customer, order or product."""
    return data_tests.orphan_keys(_read_raw_tables(spark, data_dir))


def mart_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total revenue between the customer mart and the product mart."""
    return sales.mart_reconciliation(
        _customers(spark, data_dir),
        _read_staged_products(spark, data_dir),
        _orders(spark, data_dir),
        _items(spark, data_dir),
    )


def mart_revenue_concentration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse, and rank customers and products by their share of total revenue."""
    warehouse.build(
        _read_raw_tables(spark, data_dir),
        output_folder(spark, output_dir, "retail-warehouse"),
    )
    return concentration.published_mart_concentration(spark)


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders by status and the refund rate for each category and month."""
    return sales.category_monthly(
        _read_staged_products(spark, data_dir),
        _orders(spark, data_dir),
        _items(spark, data_dir),
    )


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Find product pairs that are bought together and compute their lift."""
    return sales.pair_affinity(
        _orders(spark, data_dir), _items(spark, data_dir), min_orders
    )


def channel_tier_subtotals(
    spark: SparkSession, data_dir: str, tiers: ValueTiers = ValueTiers()
) -> DataFrame:
    """Report customers and revenue by marketing channel and value tier, with subtotals."""
    return customers.channel_tiers(
        _customers(spark, data_dir),
        _orders(spark, data_dir),
        _items(spark, data_dir),
        tiers,
    )


def customer_tier_changes(
    spark: SparkSession, data_dir: str, tiers: ValueTiers = ValueTiers()
) -> DataFrame:
    """List the months in which each customer moved to another value tier."""
    return customers.tier_changes(
        _orders(spark, data_dir), _items(spark, data_dir), tiers
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly purchase retention for each signup cohort."""
    return customers.cohort_retention(
        _customers(spark, data_dir), _orders(spark, data_dir)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer ids that share emails into one identity per connected component."""
    return customers.identity_groups(_customers(spark, data_dir))


def customer_value_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = 3,
    tiers: ValueTiers = ValueTiers(),
) -> DataFrame:
    """Incrementally merge new orders and order lines into the customer value table.

    New orders are split into batches by order date, with null dates last.
    """
    folder = output_folder(spark, output_dir, "customer-value")
    ledger = CustomerValueLedger(spark, folder, tiers)

    def get_item_totals(batch_df: DataFrame) -> DataFrame:
        order_ids = batch_df.select("order_id").distinct()
        return marts.item_totals(_items(spark, data_dir)).join(
            order_ids, "order_id", "left_semi"
        )

    # Process order lines first, so an order that arrives with its lines is written only once.
    for_each_batch(
        stream_table(spark, data_dir, "raw_order_items").select("order_id"),
        f"{folder}/checkpoints/CustomerValueLines",
        lambda batch_df, _: ledger.reprice(get_item_totals(batch_df)),
    )
    orders = staging.orders(stream_table(spark, data_dir, "raw_orders"))
    apply_new_files(
        orders.withColumn("load_date", coalesce("order_date", lit(date.max))),
        f"{folder}/checkpoints/CustomerValueOrders",
        lambda batch_df, _: ledger.apply(batch_df, get_item_totals(batch_df)),
        loads,
    )
    return ledger.result()


def customer_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    profiles = customer_models.purchase_profiles(
        _orders(spark, data_dir), _items(spark, data_dir)
    )
    return customer_models.cluster_profiles(profiles, clusters)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 23),
    months: int = 6,
) -> DataFrame:
    """Predict repeat purchases within ``months`` of ``cutoff``, holding out every fifth id."""
    histories = customer_models.purchase_histories(
        _orders(spark, data_dir), cutoff, months
    )
    return customer_models.predict_repeat_purchase(
        histories, col("customer_id") % 5 == 0
    )
