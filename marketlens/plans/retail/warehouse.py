"""Retail warehouse: raw tables, staging and intermediate views, two marts and data tests."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marketlens.operators.reports import union_all
from marketlens.plans.retail import data_tests, marts, staging
from marketlens.plans.retail.marts import ValueTiers
from marketlens.sources.csv_exports import read_export
from marketlens.sources.schemas import SCHEMAS, without_array_columns
from marketlens.sources.stored import replace_table
from marketlens.sources.tables import publish_view

Relations = Mapping[str, DataFrame]

_STORED_LAYERS = ("raw", "mart")


@dataclass(frozen=True)
class Warehouse:
    """The output of a build: the published relations of each layer and the data test results."""

    layers: Mapping[str, Relations]
    test_report: DataFrame

    def inventory(self) -> DataFrame:
        """Return one row per published relation, with its layer and row count."""
        return union_all(
            df.agg(count("*").alias("row_count")).select(
                lit(name).alias("relation_name"),
                lit(layer).alias("layer"),
                lit(layer in _STORED_LAYERS).alias("is_stored"),
                "row_count",
            )
            for layer, relations in self.layers.items()
            for name, df in relations.items()
        )


def read_csv_exports(spark: SparkSession, export_dir: str) -> Relations:
    """Read the four exports, each a CSV file or a directory of CSV files named ``<table>.csv``."""
    return {
        table: read_export(
            spark, f"{export_dir}/{table}.csv", without_array_columns(SCHEMAS[table])
        )
        for table in staging.RAW_TABLES
    }


def intermediate_models(staged: Relations) -> Relations:
    """Build the intermediate order and customer models from the staging models."""
    revenue = marts.order_revenue(staged["stg_orders"], staged["stg_order_items"])
    history = marts.customer_order_history(staged["stg_customers"], revenue)
    return {"order_revenue": revenue, "customer_order_history": history}


def mart_models(
    staged: Relations, intermediate: Relations, tiers: ValueTiers
) -> Relations:
    """Build the customer and product marts without writing them."""
    return {
        "customer_value_mart": marts.customer_value(
            intermediate["customer_order_history"], tiers
        ),
        "product_performance_mart": marts.product_performance(
            staged["stg_products"], staged["stg_orders"], staged["stg_order_items"]
        ),
    }


def store(relations: Relations, base_dir: str) -> Relations:
    """Overwrite each relation's table under ``base_dir`` and return the written tables.

    Writes run concurrently so that a small table doesn't leave the cluster idle.
    """
    futures = {}
    with ThreadPoolExecutor() as pool:
        for name, df in relations.items():
            inherit_job_group = inheritable_thread_target(df.sparkSession)
            futures[name] = pool.submit(
                inherit_job_group(replace_table), df, f"{base_dir}/{name}"
            )
    return {name: future.result() for name, future in futures.items()}


def publish_tables(relations: Relations, base_dir: str) -> Relations:
    """Write the relations with ``store`` and register each table as a view of the same name."""
    return {
        name: publish_view(df, name) for name, df in store(relations, base_dir).items()
    }


def load_csv_exports(spark: SparkSession, export_dir: str, base_dir: str) -> Relations:
    """Overwrite the four raw tables with the contents of the CSV exports."""
    return publish_tables(read_csv_exports(spark, export_dir), base_dir)


def store_and_test(mart: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Publish one mart, run its data tests and write the results alongside it."""
    published = publish_tables({name: mart}, base_dir)
    data_tests.run_and_record(published, f"{base_dir}/{name}_tests")
    return published[name]


def build(
    exports: Relations, base_dir: str, tiers: ValueTiers = ValueTiers()
) -> Warehouse:
    """Load, transform and test the retail exports. Each layer reads published upstream relations."""
    raw = publish_tables(exports, base_dir)
    staged = staging.stage_all(raw)
    intermediate = intermediate_models(staged)
    for name, df in {**staged, **intermediate}.items():
        publish_view(df, name)
    mart_tables = publish_tables(mart_models(staged, intermediate, tiers), base_dir)
    report = data_tests.run_and_record(
        {**staged, **mart_tables}, f"{base_dir}/data_tests"
    )
    layers = {
        "raw": raw,
        "staging": staged,
        "intermediate": intermediate,
        "mart": mart_tables,
    }
    return Warehouse(layers, report)
