"""Tests for the command-line interface."""

from datetime import date

import pytest

from marketlens.catalog import get_all_jobs
from marketlens.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_writes_report_for_requested_period(spark, sample_dir, tmp_path):
    options = ["--output-dir", str(tmp_path), "--period", "2025-04-14..2025-04-27"]
    main(["weekly_revenue_per_job", sample_dir, *options])
    report_df = spark.read.parquet(f"{tmp_path}/weekly_revenue_per_job")
    assert {row.week_start for row in report_df.collect()} == {
        date(2025, 4, 14),
        date(2025, 4, 21),
    }


def test_passes_output_dir_to_job_that_writes_its_own_output(
    spark, sample_dir, tmp_path
):
    options = ["--output-dir", str(tmp_path), "--high", "0.01", "--mid", "0.01"]
    main(["customer_value_mart", sample_dir, *options])
    mart_df = spark.read.parquet(f"{tmp_path}/customer_value_mart")
    assert len(list(tmp_path.glob("_history/customer_value_mart/loads/*"))) == 1
    assert {row.customer_segment for row in mart_df.collect()} == {
        "high_value",
        "no_purchase",
    }


def test_rejects_reversed_period(sample_dir):
    with pytest.raises(SystemExit):
        main(
            ["weekly_revenue_per_job", sample_dir, "--period", "2025-04-27..2025-04-14"]
        )
