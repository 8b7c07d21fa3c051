"""Incrementally update customer lifetime value as order exports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from marketlens.functions.numbers import MONEY_TYPE, sum_money, zero_if_null
from marketlens.operators.joins import skew_join
from marketlens.plans.retail.marts import ValueTiers, customer_value
from marketlens.plans.retail.staging import CANCELLED, COMPLETED, REFUNDED
from marketlens.sources.keyed import KeyedTable
from marketlens.sources.workspace import temporary_copy


class CustomerValueLedger:
    """A persisted customer value table, plus the per-order facts needed to reverse revenue.

    An order counts toward revenue if it was ever completed and never refunded or cancelled. Both
    flags only change from false to true, so loads can be replayed or arrive out of order. A load
    upserts only its own orders and their customers, regardless of table size.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, tiers: ValueTiers = ValueTiers()
    ) -> None:
        self._spark, self._tiers = spark, tiers
        self._orders = KeyedTable(
            spark,
            f"{base_dir}/customer_orders",
            "customer_id bigint, order_id bigint, was_completed boolean, was_revoked boolean, "
            f"amount {MONEY_TYPE}, load_number int",
            ["customer_id", "order_id"],
            _merge_order_facts,
        )
        self._customers = KeyedTable(
            spark,
            f"{base_dir}/customer_value",
            "customer_id bigint, total_orders bigint, standing_orders bigint, "
            f"lifetime_revenue {MONEY_TYPE}, customer_segment string, load_number int",
            ["customer_id"],
            _latest_per_customer,
        )

    def apply(self, orders: DataFrame, item_totals: DataFrame) -> None:
        """Upsert one load of staged orders, given the ``item_totals`` of all their line items.

        A resent order takes its amount from these totals, which picks up late-arriving line items.
        """
        valid_orders = orders.dropna(subset=["order_id", "customer_id"])
        status = coalesce("status", lit(""))
        customer_ids = valid_orders.select("customer_id").distinct()
        last_load = (
            self._orders.read(customer_ids)
            .select(zero_if_null(F.max("load_number")))
            .first()[0]
        )
        facts = skew_join(valid_orders, item_totals, ["order_id"], "left").select(
            "customer_id",
            "order_id",
            (status == COMPLETED).alias("was_completed"),
            status.isin(REFUNDED, CANCELLED).alias("was_revoked"),
            col("amount").cast(MONEY_TYPE),
            lit(last_load + 1).alias("load_number"),
        )
        self._orders.upsert(facts)
        self._customers.upsert(self._summarize(self._orders.read(customer_ids)))

    def reprice(self, item_totals: DataFrame) -> None:
        """Update the amounts of existing orders that appear in ``item_totals``."""
        existing_orders = self._orders.read(item_totals.select("order_id")).select(
            "order_id", "customer_id"
        )
        # Applying a load may move the table's data files, so read the orders from a temporary copy.
        with temporary_copy(self._spark, existing_orders, "repriced-orders") as orders:
            if not orders.isEmpty():
                self.apply(
                    orders.withColumn("status", lit(None).cast("string")), item_totals
                )

    def result(self) -> DataFrame:
        """Return the persisted lifetime value and tier of every customer with an order."""
        return self._customers.read().drop("load_number")

    def _summarize(self, orders: DataFrame) -> DataFrame:
        counts_as_revenue = col("was_completed") & ~col("was_revoked")
        customer_totals = orders.groupBy("customer_id").agg(
            count("*").alias("total_orders"),
            count_if(counts_as_revenue).alias("standing_orders"),
            sum_money(when(counts_as_revenue, col("amount"))).alias("lifetime_revenue"),
            F.max("load_number").alias("load_number"),
        )
        return customer_value(customer_totals, self._tiers)


def _merge_order_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id", "order_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("was_completed", "was_revoked", "load_number")
        ),
        max_by("amount", "load_number").alias("amount"),
    )


def _latest_per_customer(values: DataFrame) -> DataFrame:
    latest = max_by(struct("*"), "load_number").alias("latest")
    return values.groupBy("customer_id").agg(latest).select("latest.*")
