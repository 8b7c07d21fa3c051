"""Tests that incremental tables are unaffected by batching, load order, replays and failures."""

import re
import shutil
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from marketlens.catalog import get_all_jobs, load_sql_statements
from marketlens.functions.dates import Period
from marketlens.plans.retail import staging
from marketlens.plans.retail.marts import item_totals
from marketlens.plans.retail.value_ledger import CustomerValueLedger
from marketlens.plans.segments.landing import SnapshotLanding
from marketlens.plans.segments.revenue_table import RevenuePerJobTable
from marketlens.plans.visibility.state_table import VisibilityState
from marketlens.sources.loads import split_days
from marketlens.sources.tables import read_table, stream_table
from marketlens.streaming.job_site import HiddenJobsPerFeed
from marketlens.streaming.shop import OrderRevenue
from tests.odd_tables import to_epoch
from tests.support import (
    InjectedFailure,
    arrow_table,
    assert_rows,
    assert_same_table,
    append_input_file,
    physical_plan,
    query_duckdb,
    count_written_rows,
    fail_before_move,
    fail_before_write,
    table,
)


@pytest.mark.parametrize(
    "name, source",
    [
        ("visibility_state_upsert", "visibility_updates"),
        ("revenue_per_job_refresh", "job_revenue_daily"),
    ],
)
def test_ingests_new_and_late_rows_without_rereading_processed_files(
    spark, odd_dir, tmp_path, name, source
):
    rows = pq.read_table(f"{odd_dir}/{source}.parquet")
    on_time, late = rows[::2], rows[1::2]
    is_last_day = pc.field("load_date") == pc.max(rows["load_date"])
    input_dir = tmp_path / "arrivals"
    reference_dir = tmp_path / "everything"
    shutil.copytree(odd_dir, reference_dir, ignore=lambda *_: [f"{source}.parquet"])

    def run_job(loads: int):
        return get_all_jobs()[name](spark, str(input_dir), f"{tmp_path}/output", loads)

    for batch in (on_time.filter(~is_last_day), on_time.filter(is_last_day), late):
        append_input_file(input_dir, source, batch)
        append_input_file(reference_dir, source, batch)
        if batch is late:
            with pytest.raises(StreamingQueryException), fail_before_write(3):
                run_job(loads=2)
        assert_same_table(
            run_job(loads=3),
            query_duckdb(str(reference_dir), load_sql_statements()[name]),
        )
        # Corrupt the processed files so that the next run fails if it rereads any of them.
        for file in input_dir.glob("*/*.parquet"):
            file.write_bytes(b"already applied")


@pytest.mark.parametrize(
    "name, stored",
    [
        ("customer_value_mart", "customer_value_mart"),
        ("product_performance_mart", "product_performance_mart"),
        ("retail_warehouse_build", "raw_orders"),
        ("segment_dashboard_table", "segment_dashboard"),
        ("visibility_spells", "visibility_spells"),
        ("snapshot_daily_landing", "job_snapshots"),
    ],
)
def test_parquet_reader_sees_no_duplicates_after_failure_and_rerun(
    spark, small_sample_dir, tmp_path, name, stored
):
    def run_and_count_rows() -> int:
        get_all_jobs()[name](spark, small_sample_dir, str(tmp_path))
        return spark.read.parquet(f"{tmp_path}/{stored}").count()

    initial_count = run_and_count_rows()
    with pytest.raises(InjectedFailure), fail_before_move(3):
        run_and_count_rows()
    assert run_and_count_rows() == initial_count > 0


class TestCostOfASmallLoad:
    """Check write amplification when updating 100 keys spread across 100,000 existing keys."""

    MANY, FEW = range(100_000), range(0, 100_000, 1_000)

    def test_visibility_state(self, spark, tmp_path):
        def make_updates(job_ids: range, epoch: int):
            return table(
                spark,
                "visibility_updates",
                [{"job_id": j} for j in job_ids],
                epoch=epoch,
            )

        state = VisibilityState(spark, str(tmp_path))
        state.apply(make_updates(self.MANY, epoch=1))
        initial_count = count_written_rows(tmp_path)
        state.apply(make_updates(self.FEW, epoch=2))
        assert count_written_rows(tmp_path) - initial_count == 100
        assert_rows(
            state.result().groupBy("last_epoch").count(), [(1, 99_900), (2, 100)]
        )

    def test_customer_value(self, spark, tmp_path):
        def make_orders(ids: range, status: str):
            rows = [{"order_id": n, "customer_id": n} for n in ids]
            return staging.orders(table(spark, "raw_orders", rows, status=status))

        item_totals_df = item_totals(
            staging.order_items(table(spark, "raw_order_items", []))
        )
        ledger = CustomerValueLedger(spark, str(tmp_path))
        ledger.apply(make_orders(self.MANY, "completed"), item_totals_df)
        initial_count = count_written_rows(tmp_path)
        ledger.apply(make_orders(self.FEW, "refunded"), item_totals_df)
        assert count_written_rows(tmp_path) - initial_count == 200
        assert_rows(
            ledger.result().groupBy("standing_orders").count(), [(1, 99_900), (0, 100)]
        )

    @staticmethod
    def state_rows_updated(job, data_dir, *table_names: str) -> int:
        query = job.start(
            *(stream_table(job.spark, str(data_dir), name) for name in table_names)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    def test_hidden_jobs_stream(self, spark, tmp_path):
        job = HiddenJobsPerFeed(spark, f"{tmp_path}/output", excluded_feed=0)
        for job_ids, state in [(self.MANY, 1), (self.FEW, 0)]:
            rows = [
                {"job_id": n, "epoch": 1, "feed_id": 7, "state": state} for n in job_ids
            ]
            append_input_file(
                tmp_path, "visibility_updates", arrow_table("visibility_updates", rows)
            )
            updated_count = self.state_rows_updated(job, tmp_path, "visibility_updates")
        assert updated_count == 100 and count_written_rows(tmp_path / "output") == 2
        assert_rows(job.result(), [(7, 100_000, 100)])

    def test_order_revenue_stream(self, spark, tmp_path):
        job = OrderRevenue(spark, f"{tmp_path}/output")
        orders = [{"order_id": n, "status": "completed"} for n in self.MANY]
        append_input_file(tmp_path, "raw_orders", arrow_table("raw_orders", orders))
        for order_ids in (self.MANY, self.FEW):
            items = [
                {"order_id": n, "quantity": "1", "unit_price": "2"} for n in order_ids
            ]
            append_input_file(
                tmp_path, "raw_order_items", arrow_table("raw_order_items", items)
            )
            updated_count = self.state_rows_updated(
                job, tmp_path, "raw_orders", "raw_order_items"
            )
        assert updated_count == 100 and count_written_rows(tmp_path / "output") == 2
        assert_rows(
            job.result(), [(None, "completed", 100_100, 100_100, 200_200, 200_200)]
        )


class TestRevenuePerJob:
    def test_loads_are_idempotent_across_failures_and_retries(
        self, spark, odd_dir, tmp_path
    ):
        charges_df = read_table(spark, odd_dir, "job_revenue_daily")
        revenue_table = RevenuePerJobTable(spark, str(tmp_path))
        for write_number, date_range in enumerate(
            split_days(charges_df, "load_date", 2), start=2
        ):
            batch_df = charges_df.filter(date_range.holds("load_date"))
            with pytest.raises(InjectedFailure), fail_before_write(write_number):
                revenue_table.apply(batch_df, date_range.name)
            for _ in range(2):
                revenue_table.apply(batch_df, date_range.name)
        expected = query_duckdb(
            odd_dir, load_sql_statements()["revenue_per_job_refresh"]
        )
        assert_same_table(revenue_table.result(), expected)
        is_valid = col("revenue_day").rlike(r"\A *202[35]-\d\d-\d\d *\z")
        assert (
            revenue_table.quarantined_rows().count()
            == charges_df.filter(~is_valid.eqNullSafe(True)).count()
        )

    def test_late_row_overwrites_only_its_week_partition(self, spark, tmp_path):
        rows = [
            {"revenue_day": "2024-01-01", "load_date": date(2024, 1, 9)},
            {"revenue_day": "2024-01-08", "load_date": date(2024, 1, 9)},
            {"revenue_day": "2024-01-07", "load_date": date(2024, 2, 1)},
        ]
        defaults = {
            "country": "US",
            "job_key": "k",
            "occupations": ["a"],
            "revenue_cents": 100,
        }
        charges_df = table(spark, "job_revenue_daily", rows, **defaults)
        revenue_table = RevenuePerJobTable(spark, str(tmp_path))
        for date_range in split_days(charges_df, "load_date", 2):
            revenue_table.apply(
                charges_df.filter(date_range.holds("load_date")), date_range.name
            )
        assert_rows(
            revenue_table.result().drop("occupation", "country"),
            [
                (date(2024, 1, 1), 200, 1, 2.0, date(2024, 2, 1)),
                (date(2024, 1, 8), 100, 1, 1.0, date(2024, 1, 9)),
            ],
        )
        replaced_partitions = tmp_path.glob(
            "_history/revenue_per_job/loads/*/replaced/*"
        )
        assert [partition.name for partition in replaced_partitions] == [
            "week_start=2024-01-01"
        ]


def test_visibility_state_handles_out_of_order_and_duplicate_loads(
    spark, odd_dir, tmp_path
):
    updates_df = read_table(spark, odd_dir, "visibility_updates")
    date_ranges = split_days(updates_df, "load_date", 3)
    for date_range in [*reversed(date_ranges), date_ranges[1]]:
        VisibilityState(spark, str(tmp_path)).apply(
            updates_df.filter(date_range.holds("load_date"))
        )
    expected = query_duckdb(odd_dir, load_sql_statements()["visibility_state_upsert"])
    assert_same_table(VisibilityState(spark, str(tmp_path)).result(), expected)


def test_late_refund_permanently_reverses_revenue(spark, tmp_path):
    items = [{"order_id": 1, "unit_price": "150"}, {"order_id": 2, "unit_price": "60"}]
    item_totals_df = item_totals(
        staging.order_items(table(spark, "raw_order_items", items, quantity="1"))
    )

    def make_orders(*orders: tuple[int, str]):
        rows = [{"order_id": order_id, "status": status} for order_id, status in orders]
        return staging.orders(table(spark, "raw_orders", rows, customer_id=7))

    ledger = CustomerValueLedger(spark, str(tmp_path))
    ledger.apply(make_orders((1, "completed"), (2, "completed")), item_totals_df)
    assert_rows(ledger.result(), [(7, 2, 2, 210, "high_value")])
    with pytest.raises(InjectedFailure), fail_before_write(2):
        ledger.apply(make_orders((1, "refunded")), item_totals_df)
    ledger.apply(make_orders((1, "completed")), item_totals_df)
    assert_rows(ledger.result(), [(7, 2, 1, 60, "low_value")])
    ledger.apply(
        make_orders((2, "completed")),
        item_totals_df.withColumn("amount", col("amount") - 10),
    )
    assert_rows(ledger.result(), [(7, 2, 1, 50, "low_value")])


def test_customer_value_merges_late_orders_and_items_without_rereading_order_files(
    spark, tmp_path
):
    def run_job():
        return get_all_jobs()["customer_value_merge"](
            spark, str(tmp_path), f"{tmp_path}/output"
        )

    def append_orders(*orders: tuple[int, str]) -> None:
        rows = [{"order_id": order_id, "status": status} for order_id, status in orders]
        append_input_file(
            tmp_path, "raw_orders", arrow_table("raw_orders", rows, customer_id=7)
        )

    def append_order_items(*items: tuple[int, str]) -> None:
        rows = [
            {"order_id": order_id, "unit_price": price} for order_id, price in items
        ]
        append_input_file(
            tmp_path,
            "raw_order_items",
            arrow_table("raw_order_items", rows, quantity="1"),
        )

    append_orders((1, "completed"), (2, "completed"))
    append_order_items((1, "150"), (2, "60"), (3, "5"))
    assert_rows(run_job(), [(7, 2, 2, 210, "high_value")])
    # Corrupt the processed file so that the next run fails if it rereads it.
    (tmp_path / "raw_orders.parquet/0.parquet").write_bytes(b"already applied")

    append_orders((1, "refunded"), (3, "completed"))
    append_order_items((2, "40"))
    with pytest.raises(StreamingQueryException), fail_before_write(2):
        run_job()
    assert_rows(run_job(), [(7, 3, 2, 105, "mid_value")])
    count_before_rerun = count_written_rows(tmp_path / "output")
    assert_rows(run_job(), [(7, 3, 2, 105, "mid_value")])
    assert count_written_rows(tmp_path / "output") == count_before_rerun


class TestSnapshotLanding:
    @staticmethod
    def snapshots(spark, *rows: tuple):
        records = [
            {"job_id": j, "epoch": to_epoch(t), "snapshot_hour": h} for j, t, h in rows
        ]
        return table(spark, "job_snapshots", records)

    def test_reloading_a_day_overwrites_only_its_partition(self, spark, tmp_path):
        landing = SnapshotLanding(spark, str(tmp_path))
        landing.land(
            self.snapshots(
                spark,
                (1, "2024-01-01 09:59:59", " 2024-01-01 09:00:00"),
                (2, "2024-01-01 10:00:00", "2024-01-01 09:00:00"),
                (3, "2024-01-01 10:00:00", None),
                (4, "2024-01-02 10:00:00", "ten"),
            )
        )
        expected_reasons = [
            (2, "hour_differs_from_epoch"),
            (3, "missing_hour"),
            (4, "invalid_hour"),
        ]
        assert_rows(
            landing.quarantined_rows().select("job_id", "reason"), expected_reasons
        )
        landing.land(
            self.snapshots(spark, (4, "2024-01-02 10:00:00", "2024-01-02 10:00:00"))
        )
        expected_counts = [(date(2024, 1, 1), 1, 2, 1), (date(2024, 1, 2), 1, 0, 1)]
        assert_rows(landing.daily_counts(), expected_counts)
        first_day_df = landing.good_rows(Period.of_days(date(2024, 1, 1)))
        assert_rows(first_day_df.select("snapshot_hour"), [(" 2024-01-01 09:00:00",)])
        assert re.search(
            "PartitionFilters: .*snapshot_day.*2024-01-01", physical_plan(first_day_df)
        )

    def test_rejects_schema_mismatch(self, spark, tmp_path):
        mismatched_df = self.snapshots(spark).withColumn("age_days", lit("0"))
        with pytest.raises(ValueError, match="age_days:string"):
            SnapshotLanding(spark, str(tmp_path)).land(mismatched_df)
