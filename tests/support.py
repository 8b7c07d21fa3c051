"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.catalog import with_shared_ctes
from marketlens.operators.joins import BROADCAST_SETTING, SALTING_SETTING
from marketlens.sources.filesystem import Folder
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.stored import StoredTable

# Force the large-input code paths on small tables: disable broadcast joins and salt hot keys.
LARGE_INPUT_SETTINGS = {
    SALTING_SETTING: "0",
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class InjectedFailure(Exception):
    """Simulates a job failing partway through a run."""


def _fail_before_call(
    target: type, method_name: str, call_number: int
) -> AbstractContextManager:
    call_counter = count(1)
    original = getattr(target, method_name)

    def call_or_fail(*args) -> None:
        if next(call_counter) == call_number:
            raise InjectedFailure
        original(*args)

    return patch.object(target, method_name, call_or_fail)


def fail_before_write(call_number: int) -> AbstractContextManager:
    """Raise ``InjectedFailure`` instead of the nth ``StoredTable`` write in this context."""
    return _fail_before_call(StoredTable, "_write", call_number)


def fail_before_move(call_number: int) -> AbstractContextManager:
    """Raise ``InjectedFailure`` instead of the nth rename in this context, mid-commit."""
    return _fail_before_call(Folder, "move_to", call_number)


def append_input_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def count_written_rows(output_dir: Path) -> int:
    """Count the rows in all Parquet part files under a directory, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in output_dir.rglob("part-*.parquet")
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def arrow_table(table_name: str, rows: Iterable[dict], **defaults) -> pa.Table:
    """Build an input table in Arrow format, filling missing columns with defaults or null."""
    records = [{**defaults, **row} for row in rows]
    assert all(set(record) <= set(SCHEMAS[table_name].names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def table(
    spark: SparkSession, table_name: str, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Build an input table with ``arrow_table`` and return it as a DataFrame."""
    return spark.createDataFrame(
        arrow_table(table_name, rows, **defaults), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def reference_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the library's shared CTEs."""
    return collect_tuples(query_duckdb(data_dir, with_shared_ctes(query)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert (
            matches
        ), f"{len(actual)} rows against {len(expected)}; found {row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that a DataFrame has the same columns, types and rows as an Arrow table."""
    actual_schema = df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_rows(df, collect_tuples(expected))
