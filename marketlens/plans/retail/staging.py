"""Staging layer: cast the raw retail exports to typed columns. No rows are filtered out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, lower

from marketlens.functions.typed_text import (
    parse_date,
    parse_flag,
    parse_price,
    parse_quantity,
)

# Valid order statuses.
COMPLETED, REFUNDED, CANCELLED = STATUSES = ("completed", "refunded", "cancelled")

# Parsers for the string columns cast in staging, by table. Unparseable values become null.
TYPED_COLUMNS = {
    "raw_customers": {"signup_date": parse_date},
    "raw_products": {"launch_date": parse_date, "is_active": parse_flag},
    "raw_orders": {"order_date": parse_date},
    "raw_order_items": {"quantity": parse_quantity, "unit_price": parse_price},
}
RAW_TABLES = tuple(TYPED_COLUMNS)


def has_status(status: str) -> Column:
    """Return a predicate matching orders with exactly the given status."""
    return col("status") == status


def _cast_columns(raw_df: DataFrame, table: str) -> DataFrame:
    return raw_df.withColumns(
        {name: parser(name) for name, parser in TYPED_COLUMNS[table].items()}
    )


def customers(raw_df: DataFrame) -> DataFrame:
    """Stage customers: parse the signup date, lowercase the email and add the full name.

    The full name is null if the first or last name is null.
    """
    return _cast_columns(raw_df, "raw_customers").select(
        "customer_id",
        "first_name",
        "last_name",
        concat("first_name", lit(" "), "last_name").alias("customer_name"),
        lower("email").alias("email"),
        "signup_date",
        "country",
        "state",
        "marketing_channel",
    )


def products(raw_df: DataFrame) -> DataFrame:
    """Stage products: parse the launch date and active flag, and drop the storefront arrays."""
    return _cast_columns(raw_df, "raw_products").drop("collections", "tags")


def orders(raw_df: DataFrame) -> DataFrame:
    """Stage order headers: parse the date. Unknown statuses are left for the data tests to flag."""
    return _cast_columns(raw_df, "raw_orders")


def order_items(raw_df: DataFrame) -> DataFrame:
    """Stage line items: parse numbers and compute revenue from the price rounded to cents."""
    revenue = col("quantity") * col("unit_price")
    return _cast_columns(raw_df, "raw_order_items").withColumn(
        "gross_item_revenue", revenue
    )


def stage_all(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four staging models from the raw tables. Both mappings are keyed by name."""
    return {
        "stg_customers": customers(raw_tables["raw_customers"]),
        "stg_products": products(raw_tables["raw_products"]),
        "stg_orders": orders(raw_tables["raw_orders"]),
        "stg_order_items": order_items(raw_tables["raw_order_items"]),
    }
