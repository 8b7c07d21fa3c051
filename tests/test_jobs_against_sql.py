"""Tests that compare each job with its reference SQL on sample, edge-case and empty tables.

The edge-case ("odd") tables run with salted joins, a non-default time zone and ANSI mode disabled.
Jobs without reference SQL are only smoke-tested on empty tables; other modules test their results.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from marketlens.catalog import get_all_jobs, load_sql_statements
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_table,
    physical_plan,
    query_duckdb,
    settings,
)

JOBS = get_all_jobs()
STATEMENTS = load_sql_statements()
SQL_TEST_CASES = [(tables, name) for tables in ("sample", "odd") for name in STATEMENTS]
SQL_TEST_CASES += [("empty", name) for name in JOBS]

NON_DEFAULT_SPARK_CONF = {
    **LARGE_INPUT_SETTINGS,
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}


def compare(spark: SparkSession, data_dir: str, tables: str, name: str) -> None:
    with settings(spark, NON_DEFAULT_SPARK_CONF if tables == "odd" else {}):
        result_df = JOBS[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
        )
        if name in STATEMENTS:
            expected = query_duckdb(data_dir, STATEMENTS[name])
            assert expected.num_rows > 0 or tables == "empty"
            assert_same_table(result_df, expected)
        else:
            assert result_df.collect() == []


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest, spark: SparkSession):
    """Run the selected cases in parallel sessions, since one small job leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for item in selected_items:
        params = item.callspec.params
        data_dir = request.getfixturevalue(f"{params['tables']}_dir")
        futures[params["tables"], params["name"]] = pool.submit(
            compare, spark.newSession(), data_dir, **params
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", SQL_TEST_CASES)
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_every_sql_statement_has_a_matching_job():
    assert set(STATEMENTS) <= set(JOBS)
