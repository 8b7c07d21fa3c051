"""Entry points for the storefront jobs."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.retail import staging
from marketlens.plans.storefront import facets
from marketlens.sources.tables import read_table


def collection_tag_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalog's tags into filter facets for each collection, with product counts."""
    return facets.collection_facets(read_table(spark, data_dir, "raw_products"))


def facet_drilldown_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the product count for each additional filter once one tag is selected."""
    return facets.drilldown_counts(read_table(spark, data_dir, "raw_products"))


def facet_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed orders and revenue per facet value."""
    return facets.facet_sales(
        read_table(spark, data_dir, "raw_products"),
        staging.orders(read_table(spark, data_dir, "raw_orders")),
        staging.order_items(read_table(spark, data_dir, "raw_order_items")),
    )
