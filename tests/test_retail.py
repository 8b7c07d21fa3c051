"""Tests for the retail warehouse on a synthetic dataset small enough to verify by hand."""

import csv
import logging
from datetime import date
from decimal import Decimal

import pytest

from marketlens.plans.retail import jobs
from marketlens.plans.retail.marts import ValueTiers
from marketlens.plans.retail.staging import stage_all
from marketlens.plans.retail.warehouse import intermediate_models, mart_models
from marketlens.sources.schemas import SCHEMAS, without_array_columns
from tests.support import assert_rows, table, collect_tuples, write_tables

RAW_EXPORTS = {
    "raw_customers": [
        (n, "Sam", f"No{n}", f"Sam{n}@Example.org", "2024-01-01", "US", "WA", "email")
        for n in range(1, 6)
    ],
    "raw_products": [
        (n, f"Pan, size {n}", "Tools", "2023-01-01", "yes") for n in (11, 12, 13)
    ],
    "raw_orders": [
        (21, 1, "2024-03-01", "completed"),
        (22, 1, "2024-04-01", "completed"),
        (23, 1, "2024-05-01", "completed"),
        (24, 2, "2024-03-02", "refunded"),
        (25, 2, "2024-03-03", "completed"),
        (26, 3, "2024-03-04", "completed"),
        (27, 4, "2024-03-05", "cancelled"),
    ],
    "raw_order_items": [
        (31, 21, 11, 1, "50"),
        (32, 21, 11, 2, "50"),
        (33, 22, 12, 1, "50.00"),
        (34, 24, 11, 9, "50"),
        (35, 25, 11, 2, "50"),
        (36, 26, 12, 2, "12.345"),
        (37, 27, 12, 1, "50"),
    ],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    for name, rows in RAW_EXPORTS.items():
        with open(
            export_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [without_array_columns(SCHEMAS[name]).names, *rows]
            )
    return str(export_dir)


@pytest.fixture(scope="module")
def warehouse(spark, exports, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("retail"))
    jobs.retail_warehouse_build(spark, exports, warehouse_dir, from_csv=True)
    return warehouse_dir


def test_customer_mart(spark, warehouse):
    mart = spark.read.parquet(f"{warehouse}/customer_value_mart")
    assert_rows(
        mart.drop(
            "customer_name", "email", "signup_date", "state", "marketing_channel"
        ),
        [
            (
                1,
                date(2024, 3, 1),
                date(2024, 5, 1),
                3,
                3,
                0,
                0,
                200,
                100.0,
                "high_value",
            ),
            (
                2,
                date(2024, 3, 3),
                date(2024, 3, 3),
                2,
                1,
                1,
                0,
                100,
                100.0,
                "mid_value",
            ),
            (
                3,
                date(2024, 3, 4),
                date(2024, 3, 4),
                1,
                1,
                0,
                0,
                Decimal("24.7"),
                24.7,
                "low_value",
            ),
            (4, None, None, 1, 0, 0, 1, 0, 0.0, "no_purchase"),
            (5, None, None, 0, 0, 0, 0, 0, 0.0, "no_purchase"),
        ],
    )


def test_product_mart(spark, warehouse):
    assert_rows(
        spark.read.parquet(f"{warehouse}/product_performance_mart").drop("category"),
        [
            (11, "Pan, size 11", True, 2, 5, 250, 1, 0),
            (12, "Pan, size 12", True, 2, 3, Decimal("74.70"), 0, 1),
            (13, "Pan, size 13", True, 0, None, None, 0, 0),
        ],
    )


def test_rebuild_is_idempotent_registers_views_and_passes_quality_checks(
    spark, exports, warehouse, caplog
):
    with caplog.at_level(logging.INFO, "marketlens"):
        inventory = jobs.retail_warehouse_build(
            spark, exports, warehouse, from_csv=True
        )
    assert sum(message.endswith("passed") for message in caplog.messages) == 21
    counts = {row[0]: row[3] for row in collect_tuples(inventory)}
    assert counts["raw_orders"] == 7
    assert counts["order_revenue"] == spark.table("order_revenue").count() == 7
    assert (
        counts["customer_value_mart"]
        == spark.table("customer_order_history").count()
        == 5
    )
    assert {
        name: spark.sql(f"SELECT * FROM {name}").count() for name in counts
    } == counts


def test_customer_and_product_marts_reconcile_on_clean_data(spark):
    # Unit prices by product ID, then orders as (customer_id, status, {product_id: quantity}).
    prices = {101: 49, 102: 149, 103: 29, 104: 39, 105: 79}
    baskets = [
        (1, "completed", {101: 1, 103: 1}),
        (1, "completed", {104: 1}),
        (1, "completed", {103: 2, 104: 1}),
        (2, "completed", {102: 1}),
        (2, "completed", {104: 1}),
        (3, "refunded", {105: 1}),
        (3, "completed", {102: 1}),
        (4, "completed", {101: 2}),
        (5, "completed", {103: 3}),
        (6, "cancelled", {102: 1}),
        (7, "completed", {105: 1}),
        (8, "completed", {101: 1, 105: 1}),
    ]
    orders, order_items = [], []
    for order_id, (customer_id, status, basket) in enumerate(baskets):
        orders.append(
            {"order_id": order_id, "customer_id": customer_id, "status": status}
        )
        order_items += [
            {
                "order_id": order_id,
                "product_id": p,
                "quantity": str(n),
                "unit_price": str(prices[p]),
            }
            for p, n in basket.items()
        ]
    raw = {
        "raw_customers": [{"customer_id": n} for n in range(1, 9)],
        "raw_products": [{"product_id": product_id} for product_id in prices],
        "raw_orders": orders,
        "raw_order_items": order_items,
    }
    staged = stage_all({name: table(spark, name, rows) for name, rows in raw.items()})
    customers, products = mart_models(
        staged, intermediate_models(staged), ValueTiers()
    ).values()
    assert_rows(
        customers.select("customer_id", "lifetime_revenue", "customer_segment"),
        [
            (1, 214, "high_value"),
            (2, 188, "mid_value"),
            (3, 149, "mid_value"),
            (4, 98, "low_value"),
            (5, 87, "low_value"),
            (6, 0, "no_purchase"),
            (7, 79, "low_value"),
            (8, 128, "mid_value"),
        ],
    )
    assert_rows(
        products.drop("product_name", "category", "is_active"),
        [
            (101, 3, 4, 196, 0, 0),
            (102, 2, 2, 298, 0, 1),
            (103, 3, 6, 174, 0, 0),
            (104, 3, 3, 117, 0, 0),
            (105, 2, 2, 158, 1, 0),
        ],
    )


def test_cast_rejects_store_full_row_per_failing_column(spark, tmp_path):
    rows = [
        {"product_id": 1, "launch_date": "soon", "is_active": "", "tags": ["a_b"]},
        {"product_id": 2, "launch_date": None, "is_active": "no"},
    ]
    data_dir = write_tables(tmp_path / "data", {"raw_products": rows})
    jobs.retail_cast_rejects(spark, data_dir, str(tmp_path))
    rejected_row = (1, None, None, "soon", "", None, ["a_b"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejects/raw_products"),
        [(*rejected_row, "launch_date", "soon"), (*rejected_row, "is_active", "")],
    )


def test_tiers_must_be_ordered():
    with pytest.raises(ValueError, match="mid <= high"):
        ValueTiers(high=10, mid=20)
