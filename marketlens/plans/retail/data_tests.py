"""Retail data quality checks, and reports of the raw rows and values that violate them."""

import logging
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from marketlens.operators import quality
from marketlens.operators.quality import ColumnChecks
from marketlens.operators.reports import union_all
from marketlens.plans.retail import staging
from marketlens.plans.retail.marts import SEGMENTS
from marketlens.sources.schemas import without_array_columns
from marketlens.sources.stored import replace_table

logger = logging.getLogger(__name__)

CHECKS = (
    ColumnChecks("stg_customers", "customer_id", unique=True, not_null=True),
    ColumnChecks("stg_customers", "email", unique=True, not_null=True),
    ColumnChecks("stg_products", "product_id", unique=True, not_null=True),
    ColumnChecks("stg_products", "category", not_null=True),
    ColumnChecks("stg_orders", "order_id", unique=True, not_null=True),
    ColumnChecks("stg_orders", "customer_id", not_null=True, parent="stg_customers"),
    ColumnChecks("stg_orders", "status", accepted=staging.STATUSES),
    ColumnChecks("stg_order_items", "order_item_id", unique=True, not_null=True),
    ColumnChecks("stg_order_items", "order_id", parent="stg_orders"),
    ColumnChecks("stg_order_items", "product_id", parent="stg_products"),
    ColumnChecks("customer_value_mart", "customer_id", unique=True, not_null=True),
    ColumnChecks("customer_value_mart", "customer_segment", accepted=SEGMENTS),
    ColumnChecks("product_performance_mart", "product_id", unique=True, not_null=True),
)


def run_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the result of every check declared for the given models."""
    return quality.build_quality_report(
        models, [check for check in CHECKS if check.model in models]
    )


def run_and_record(models: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Run the models' checks, write the report and log each result. Failed checks do not raise."""
    report = replace_table(run_checks(models), path)
    for result in report.collect():
        name = f"{result.test_name}({result.model_name}.{result.column_name})"
        if result.passed:
            logger.info("Data test %s passed", name)
        else:
            logger.warning("Data test %s failed: %d failures", name, result.failures)
    return report


def row_fields(raw_df: DataFrame) -> Column:
    """Return a raw row's values as a string array in column order, excluding array columns."""
    return array(
        *(
            col(name).cast("string")
            for name in without_array_columns(raw_df.schema).names
        )
    )


def duplicate_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values that violate a uniqueness check. Emails are compared in lowercase."""
    staged = staging.stage_all(raw_tables)
    return union_all(
        quality.find_duplicate_values(staged[check.model], check.column).select(
            *_source_columns(table, check.column),
            col(check.column).cast("string").alias("key_value"),
            "row_count",
        )
        for table, check in _staging_checks(lambda check: check.unique)
    )


def null_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the full raw rows that violate a not-null check, once per failed check."""
    return union_all(
        quality.find_null_rows(raw_tables[table], check.column).select(
            *_source_columns(table, check.column),
            row_fields(raw_tables[table]).alias("fields"),
        )
        for table, check in _staging_checks(lambda check: check.not_null)
    )


def orphan_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw rows whose foreign key references a missing customer, order or product."""
    return union_all(
        quality.find_orphan_rows(
            raw_tables[table], check.column, raw_tables[_raw_table_name(check.parent)]
        ).select(
            *_source_columns(table, check.column),
            _row_id(raw_tables[table]),
            col(check.column).alias("missing_id"),
        )
        for table, check in _staging_checks(lambda check: check.parent is not None)
    )


def uncastable_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Return the raw rows with a value that staging would cast to null, once per failed cast.

    Adds ``column_name`` and ``raw_value`` columns. Null inputs do not count as cast failures.
    """
    failures = [
        when(
            col(name).isNotNull() & cast_fn(name).isNull(),
            struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
        )
        for name, cast_fn in staging.TYPED_COLUMNS[table].items()
    ]
    exploded = raw_df.select("*", inline(array(*failures)))
    return exploded.filter(col("column_name").isNotNull())


def reject_counts(rejects: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``uncastable_rows`` of each table by column, row id and value."""
    failures = union_all(
        df.select(
            lit(table).alias("table_name"), "column_name", _row_id(df), "raw_value"
        )
        for table, df in rejects.items()
    )
    return failures.groupBy(*failures.columns).agg(count("*").alias("row_count"))


def _raw_table_name(model: str) -> str:
    return model.replace("stg_", "raw_", 1)


def _staging_checks(
    predicate: Callable[[ColumnChecks], bool],
) -> Iterator[tuple[str, ColumnChecks]]:
    for check in CHECKS:
        if _raw_table_name(check.model) in staging.RAW_TABLES and predicate(check):
            yield _raw_table_name(check.model), check


def _source_columns(table: str, column: str) -> tuple[Column, Column]:
    return lit(table).alias("table_name"), lit(column).alias("column_name")


def _row_id(raw_df: DataFrame) -> Column:
    return col(raw_df.columns[0]).alias("row_id")
