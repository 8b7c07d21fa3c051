"""Tests for streaming jobs across multiple micro-batches, including mid-batch failure recovery."""

import os
import shutil
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlens.catalog import get_all_jobs, load_sql_statements
from marketlens.sources.tables import stream_table
from marketlens.streaming.job_site import DailyRevenue, HiddenJobsPerFeed
from marketlens.streaming.shop import OrderValidation
from tests.support import (
    arrow_table,
    assert_rows,
    assert_same_table,
    make_df,
    query_duckdb,
    fail_before_write,
    write_tables,
)

# Job name -> (streaming source tables, number of table writes per micro-batch).
STREAMING_JOBS = {
    "stream_hidden_jobs_per_feed": (["visibility_updates"], 1),
    "stream_cohort_clicks": (["impressions"], 1),
    "stream_daily_revenue": (["job_revenue_daily"], 1),
    "stream_attach_rate": (["job_snapshots"], 2),
    "stream_title_tagging": (["job_snapshots"], 1),
    "stream_order_revenue": (["raw_orders", "raw_order_items"], 1),
    "stream_order_validation": (["raw_orders"], 1),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_resumes_without_data_loss_or_duplicates(spark, odd_dir, tmp_path, name):
    source_tables, writes_per_batch = STREAMING_JOBS[name]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shutil.copytree(
        odd_dir,
        data_dir,
        ignore=lambda *_: [f"{table}.parquet" for table in source_tables],
    )

    def write_input_batch(batch_id: int) -> None:
        for table in source_tables:
            rows = pq.read_table(f"{odd_dir}/{table}.parquet")
            (data_dir / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                rows[batch_id::3], data_dir / f"{table}.parquet" / f"{batch_id}.parquet"
            )

    def run_job():
        return get_all_jobs()[name](spark, str(data_dir), str(output_dir))

    write_input_batch(0)
    assert_same_table(
        run_job(), query_duckdb(str(data_dir), load_sql_statements()[name])
    )
    write_input_batch(1)
    with pytest.raises(StreamingQueryException), fail_before_write(writes_per_batch):
        run_job()
    write_input_batch(2)
    run_job()
    # Simulate a crash after the last batch is written but before Spark commits it to the checkpoint.
    commit_files = [
        *output_dir.glob("checkpoints/*/commits/2"),
        *output_dir.glob("checkpoints/*/commits/.2.*"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert_same_table(run_job(), query_duckdb(odd_dir, load_sql_statements()[name]))


def test_deduplicates_charges_across_consecutive_batches(spark, tmp_path):
    source_dir = tmp_path / "job_revenue_daily.parquet"
    source_dir.mkdir()
    common_fields = {
        "revenue_day": "2024-01-01",
        "country": "US",
        "occupations": ["a", "a", None],
    }
    for batch_id in range(4):
        rows = 2 * [{"revenue_cents": 10**n} for n in range(batch_id + 1)]
        load_date = date(2024 + batch_id, 1, 2)
        charges = arrow_table(
            "job_revenue_daily", rows, load_date=load_date, **common_fields
        )
        pq.write_table(charges, source_dir / f"{batch_id}.parquet")
    stream_df = stream_table(
        spark, str(tmp_path), "job_revenue_daily", files_per_batch=1
    )
    result_df = DailyRevenue(spark, f"{tmp_path}/output").catch_up(stream_df)
    assert len(list(tmp_path.glob("output/_history/daily_revenue/loads/*"))) == 4
    assert_rows(result_df, [(date(2024, 1, 1), "a", "US", 4, 1_111)])


def test_each_order_is_either_accepted_or_quarantined(spark, tmp_path):
    valid_order = {"order_id": 1, "customer_id": 7, "order_date": " 2024-01-01"}
    invalid_order = {"customer_id": 8, "order_date": "soon", "status": "Completed"}
    data_dir = write_tables(
        tmp_path / "data", {"raw_orders": [valid_order, valid_order, invalid_order]}
    )
    job = OrderValidation(
        spark, str(tmp_path), make_df(spark, "customer_id bigint", [(7,), (7,)])
    )
    job.catch_up(stream_table(spark, data_dir, "raw_orders"))
    expected_errors = ["null_order_id", "unknown_customer", "bad_date", "bad_status"]
    assert_rows(job.accepted_rows(), 2 * [(1, 7, " 2024-01-01", None)])
    assert_rows(
        job.quarantined_rows(), [(None, 8, "soon", "Completed", expected_errors)]
    )


def test_running_job_processes_new_files_regardless_of_modification_time(
    spark, tmp_path
):
    source_dir = tmp_path / "visibility_updates.parquet"
    source_dir.mkdir()
    job = HiddenJobsPerFeed(spark, f"{tmp_path}/output", excluded_feed=0)
    updates_df = stream_table(spark, str(tmp_path), "visibility_updates")
    query = job.start(updates_df, interval="1 second")
    steps = [
        ({"epoch": 5, "feed_id": 1, "state": 0}, [(1, 1, 1)]),
        ({"epoch": 9, "feed_id": 2, "state": 1}, [(2, 1, 0)]),
        ({"epoch": 7, "feed_id": 1, "state": 0}, [(2, 1, 0)]),
    ]
    try:
        for batch_id, (update, expected) in enumerate(steps):
            pq.write_table(
                arrow_table("visibility_updates", [update], job_id=1), tmp_path / "next"
            )
            os.utime(tmp_path / "next", (0, time.time() - batch_id * 30 * 86_400))
            (tmp_path / "next").rename(source_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
            assert_rows(job.result(), expected)
    finally:
        query.stop()
