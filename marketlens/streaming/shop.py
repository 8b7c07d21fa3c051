"""Web shop streaming jobs: order revenue and order validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, when
from pyspark.sql.types import StructType

from marketlens.functions.numbers import MONEY_TYPE
from marketlens.functions.typed_text import parse_date
from marketlens.operators.joins import skew_join
from marketlens.operators.quality import matching_condition_names
from marketlens.operators.reports import sum_by
from marketlens.plans.retail import staging
from marketlens.plans.retail.staging import COMPLETED, STATUSES, has_status
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.stored import StoredTable
from marketlens.sources.workspace import materialize
from marketlens.streaming.base import StatefulJob, StreamJob
from marketlens.streaming.differences import OrderLines, stream_deltas

_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


class OrderRevenue(StatefulJob):
    """Daily gross and net revenue from the order and order line streams, with no lateness limit.

    Spark's stream-stream join would keep every raw row in state and produce all pairs for a
    duplicated order ID in one task. Instead, the state holds each order's header counts and line
    totals, and each batch merges only the deltas for its own orders into the result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._days = StoredTable(
            spark,
            f"{folder}/daily_order_revenue",
            "order_date date, status string, line_count bigint, total_units bigint, "
            f"gross_revenue {MONEY_TYPE}, net_revenue {MONEY_TYPE}",
        )

    def prepare(self, raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
        headers = staging.orders(raw_orders).select(
            "order_id", "order_date", "status", lit(1).alias("copies")
        )
        lines = staging.order_items(raw_items).select(
            "order_id",
            lit(1).alias("lines"),
            col("quantity").alias("units"),
            col("gross_item_revenue").cast(MONEY_TYPE).alias("amount"),
        )
        union_df = headers.unionByName(lines, allowMissingColumns=True).dropna(
            subset=["order_id"]
        )
        gross_schema = StructType(self._days.schema.fields[:-1])
        return stream_deltas(union_df.fillna(0), OrderLines(), gross_schema)

    def apply_new(self, batch_df: DataFrame, load_id: str) -> None:
        net = when(has_status(COMPLETED), col("gross_revenue")).otherwise(0)
        self._days.merge(
            batch_df.withColumn("net_revenue", net),
            sum_by("order_date", "status"),
            load_id,
        )

    def result(self) -> DataFrame:
        return self._days.read()


class OrderValidation(StreamJob):
    """Validate incoming orders, accepting them unchanged or quarantining them with failed checks.

    A single write produces both partitions, ``outcome=accepted`` and ``outcome=quarantined``.
    Separate writes could lose an order whose customer is added between a stop and the batch replay.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder)
        customer_ids = customers.select(
            "customer_id", lit(True).alias("is_known")
        ).distinct()
        self._customers = materialize(customer_ids, "customer-ids")
        validation_fields = StructType.fromDDL("problems array<string>, outcome string")
        schema = StructType([*SCHEMAS["raw_orders"], *validation_fields])
        self._orders = StoredTable(
            spark, f"{folder}/validated_orders", schema, ["outcome"]
        )

    def prepare(self, raw_orders: DataFrame) -> DataFrame:
        return raw_orders

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        error_conditions = {
            "null_order_id": col("order_id").isNull(),
            "null_customer_id": col("customer_id").isNull(),
            "unknown_customer": col("customer_id").isNotNull()
            & col("is_known").isNull(),
            "bad_date": col("order_date").isNotNull()
            & parse_date("order_date").isNull(),
            "bad_status": ~col("status").isin(*STATUSES),
        }
        orders = skew_join(batch_df, self._customers, ["customer_id"], "left")
        orders = orders.withColumn(
            "problems", matching_condition_names(error_conditions)
        )
        outcome = when(array_size("problems") == 0, _ACCEPTED).otherwise(_QUARANTINED)
        self._orders.append(orders.withColumn("outcome", outcome), load_id)

    def accepted_rows(self) -> DataFrame:
        """Return the orders that passed validation, unchanged."""
        return (
            self._orders.read()
            .filter(col("outcome") == _ACCEPTED)
            .drop("problems", "outcome")
        )

    def quarantined_rows(self) -> DataFrame:
        """Return the quarantined orders, with their failed checks in ``problems``."""
        return (
            self._orders.read().filter(col("outcome") == _QUARANTINED).drop("outcome")
        )

    def result(self) -> DataFrame:
        """Return all orders with a boolean ``accepted`` column."""
        orders = self._orders.read()
        return orders.withColumn("accepted", col("outcome") == _ACCEPTED).drop(
            "outcome"
        )
