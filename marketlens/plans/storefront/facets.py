"""Build filter facets from tags of the form ``Facet_value``.

Each tag is split on its first underscore into a facet and a value. Tags with no underscore or
with a leading underscore are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    instr,
    split,
    struct,
)

from marketlens.functions.numbers import MONEY_TYPE, zero_if_null
from marketlens.operators.cooccurrence import count_co_occurrences
from marketlens.operators.joins import skew_join
from marketlens.operators.labels import aggregate_by_label
from marketlens.plans.retail.staging import COMPLETED, has_status
from marketlens.sources.workspace import materialize


def _facet_tags(catalog: DataFrame) -> DataFrame:
    """Explode products with a non-null ``product_id`` into one row per facet ``tag``."""
    exploded = catalog.filter(col("product_id").isNotNull()).withColumn(
        "tag", explode("tags")
    )
    return exploded.filter(instr("tag", "_") > 1)


def _collection_tags(catalog: DataFrame) -> DataFrame:
    exploded = _facet_tags(catalog).withColumn("collection", explode("collections"))
    return exploded.select("collection", "product_id", "tag").dropna().distinct()


def _split_facet_tag(tag_col: str) -> tuple[Column, Column]:
    parts = split(tag_col, "_", 2)
    return parts[0].alias("facet"), parts[1].alias("facet_value")


def collection_facets(catalog: DataFrame) -> DataFrame:
    """Count distinct products per collection and facet value."""
    return (
        _collection_tags(catalog)
        .groupBy("collection", "tag")
        .agg(count("*").alias("product_count"))
        .select("collection", *_split_facet_tag("tag"), "product_count")
    )


def drilldown_counts(catalog: DataFrame) -> DataFrame:
    """For each collection and selected tag, count the products that also have each other tag."""
    collection_tags = materialize(_collection_tags(catalog), "collection-tags")
    pairs = count_co_occurrences(
        collection_tags, "product_id", "tag", within=["collection"]
    )
    directions = [
        struct(col(selected).alias("selected_tag"), col(other).alias("other_tag"))
        for selected, other in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    return pairs.select(
        "collection",
        inline(array(*directions)),
        col("shared_groups").alias("product_count"),
    )


def facet_sales(catalog: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute product count, completed order count and revenue per facet value.

    A sale is attributed in full to each distinct tag of its product.
    """
    tags = _facet_tags(catalog).select("product_id", col("tag").alias("label"))
    tags = materialize(tags.distinct(), "product-tags")
    completed_orders = (
        orders.filter(has_status(COMPLETED))
        .groupBy("order_id")
        .agg(count("*").alias("copies"))
    )
    sales = skew_join(items, completed_orders, ["order_id"]).withColumn(
        "amount", col("gross_item_revenue") * col("copies")
    )
    product_counts = tags.groupBy("label").agg(count("*").alias("product_count"))
    sales_by_tag = aggregate_by_label(
        sales, tags, "order_id", "product_id", items_from=items
    )
    return product_counts.join(sales_by_tag, "label", "left").select(
        *_split_facet_tag("label"),
        "product_count",
        zero_if_null("groups").alias("completed_orders"),
        zero_if_null("amount").cast(MONEY_TYPE).alias("revenue"),
    )
