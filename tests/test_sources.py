"""Tests for CSV exports, stored tables and workspace directories."""

import csv
from contextlib import suppress
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketlens.operators.reports import sum_by
from marketlens.sources import keyed, workspace
from marketlens.sources.csv_exports import read_export
from marketlens.sources.filesystem import Folder
from marketlens.sources.loads import split_days
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.stored import StoredTable, replace_table
from tests.support import InjectedFailure, assert_rows, make_df, fail_before_move

SPARK_ERRORS = (Py4JJavaError, PySparkException)
SCHEMA_DDL = "part int, amount bigint"
ORDERS_CSV_HEADER = "order_id,customer_id,order_date,status\n"


class TestCsvExports:
    # Synthetic edge cases for CSV parsing.
    VALUES = [
        "a,b",
        '"',
        'say ""hi""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        " pad ",
        "NULL",
        "#é担",
    ]

    @pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    @pytest.mark.parametrize("line_break", ["\n", "\r\n"])
    def test_values_round_trip(self, spark, tmp_path, line_break, quoting):
        rows = [
            (n, None, value, value)
            for n, value in enumerate(self.VALUES + ["x" * 200_000])
        ]
        rows += 2 * [(None, None, None, None)]
        for file_index, file_rows in enumerate([rows[:5], rows[5:], []]):
            with open(
                tmp_path / f"{file_index}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.writer(file, lineterminator=line_break, quoting=quoting)
                writer.writerows([SCHEMAS["raw_orders"].names, *file_rows])
        assert_rows(read_export(spark, str(tmp_path), SCHEMAS["raw_orders"]), rows)

    def test_reads_files_with_different_line_endings(self, spark, tmp_path):
        windows_header = ORDERS_CSV_HEADER.replace("\n", "\r\n")
        files = {
            "unix.csv": ORDERS_CSV_HEADER + '1,2,"a\r\nb",completed\n',
            "windows [2].csv": windows_header + '3,4,"a\nb",completed\r\n5,6,,unended',
            "marked.csv": "\ufeff" + windows_header + "7,8,,unended",
        }
        for name, content in files.items():
            (tmp_path / name).write_bytes(content.encode())
        expected = [(1, 2, "a\r\nb", "completed"), (3, 4, "a\nb", "completed")]
        expected += [(5, 6, None, "unended"), (7, 8, None, "unended")]
        assert_rows(read_export(spark, str(tmp_path), SCHEMAS["raw_orders"]), expected)

    @pytest.mark.parametrize(
        "content, problem",
        [
            ("customer_id,order_id,order_date,status\n1,2,x,y\n", "header"),
            ("order_id,customer_id,order_date\n1,2,x\n", "header"),
            (ORDERS_CSV_HEADER.upper() + ORDERS_CSV_HEADER, "header"),
            (ORDERS_CSV_HEADER + "1,2,x,completed\r\n", "mix"),
            (ORDERS_CSV_HEADER.replace("\n", "\r\n") + "1,2,x,completed\n", "mix"),
        ],
    )
    def test_invalid_file_raises_error_with_filename(
        self, spark, tmp_path, content, problem
    ):
        (tmp_path / "a.csv").write_text(ORDERS_CSV_HEADER)
        (tmp_path / "faulty.csv").write_bytes(content.encode())
        with pytest.raises(ValueError, match=problem) as exc_info:
            read_export(spark, str(tmp_path), SCHEMAS["raw_orders"])
        assert "faulty.csv" in str(exc_info.value)

    @pytest.mark.parametrize(
        "content",
        [
            ORDERS_CSV_HEADER + "1,2,x\n",
            ORDERS_CSV_HEADER + "1,2,x,y,z\n",
            ORDERS_CSV_HEADER + "one,2,x,y\n",
        ],
    )
    def test_fails_on_malformed_record(self, spark, tmp_path, content):
        (tmp_path / "orders.csv").write_text(content)
        with pytest.raises(SPARK_ERRORS):
            read_export(
                spark, str(tmp_path / "orders.csv"), SCHEMAS["raw_orders"]
            ).collect()

    def test_empty_file_raises_missing_header_error(self, spark, tmp_path):
        (tmp_path / "orders.csv").touch()
        with pytest.raises(ValueError, match="no header"):
            read_export(spark, str(tmp_path), SCHEMAS["raw_orders"])


class TestStoredTables:
    @pytest.fixture
    def path(self, tmp_path) -> str:
        return str(tmp_path / "a table")

    @staticmethod
    def plainly(spark, path: str):
        return spark.read.parquet(path).select("part", "amount")

    def test_failed_write_preserves_existing_rows(self, spark, path):
        replace_table(spark.range(3), path)
        with pytest.raises(SPARK_ERRORS):
            replace_table(spark.range(99).select(expr("1 div (98 - id) AS id")), path)
        assert spark.read.parquet(path).count() == 3
        assert (
            replace_table(spark.range(5), path).count()
            == spark.read.parquet(path).count()
            == 5
        )

    @pytest.mark.parametrize(
        "write, staying",
        [
            ("replace", []),
            ("replace_partitions", [(1, 1)]),
            ("append", [(1, 1), (2, 2)]),
        ],
    )
    def test_retry_recovers_from_failure_at_any_rename(
        self, spark, path, write, staying
    ):
        load_df = make_df(spark, SCHEMA_DDL, [(2, 5), (3, 5)])
        for move_number in range(1, 6):
            table = StoredTable(spark, f"{path}{move_number}", SCHEMA_DDL, ["part"])
            table.append(make_df(spark, SCHEMA_DDL, [(1, 1), (2, 2)]))
            with suppress(InjectedFailure), fail_before_move(move_number):
                getattr(table, write)(load_df, "second")
            getattr(table, write)(load_df, "second")
            assert_rows(
                self.plainly(spark, f"{path}{move_number}"), [*staying, (2, 5), (3, 5)]
            )

    def test_full_overwrite_drops_stale_partitions(self, spark, path):
        replace_table(make_df(spark, SCHEMA_DDL, [(1, 10), (2, 20)]), path, ["part"])
        assert_rows(
            replace_table(make_df(spark, SCHEMA_DDL, [(2, 5)]), path, ["part"]),
            [(2, 5)],
        )
        assert_rows(replace_table(make_df(spark, SCHEMA_DDL, []), path, ["part"]), [])

    def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
        self, spark, tmp_path, path
    ):
        table = StoredTable(spark, path, SCHEMA_DDL, ["part"])
        table.merge(
            make_df(spark, SCHEMA_DDL, [(1, 1), (2, 2), (None, 3)]), sum_by("part"), "a"
        )
        for _ in range(2):
            table.merge(
                make_df(spark, SCHEMA_DDL, [(2, 5), (None, 5)]), sum_by("part"), "b"
            )
        assert_rows(self.plainly(spark, path), [(1, 1), (2, 7), (None, 8)])
        replaced_path = f"{tmp_path}/_history/a table/loads/b/replaced"
        assert_rows(self.plainly(spark, replaced_path), [(2, 2), (None, 3)])

    def test_summary_updates_incrementally_without_listing_log_history(
        self, spark, path, monkeypatch
    ):
        log_table = StoredTable(spark, f"{path} log", SCHEMA_DDL, ["part"])
        summary_table = StoredTable(spark, path, SCHEMA_DDL, ["part"])
        listings, original_names = [], Folder.names

        def record_listing(folder: Folder) -> list[str]:
            listings.append(original_names(folder))
            return listings[-1]

        monkeypatch.setattr(Folder, "names", record_listing)
        for load_number, rows in enumerate(
            [[(1, 1)], [(2, 2)], [], [(3, 3)], [(2, 3)]]
        ):
            log_table.append(make_df(spark, SCHEMA_DDL, rows), f"load{load_number}")
            summary_table.follow(log_table, sum_by("part"), f"load{load_number}")
        assert_rows(summary_table.read(), [(1, 1), (2, 5), (3, 3)])
        assert max(map(len, listings)) <= 2

    def test_does_not_overwrite_directory_with_unrelated_files(self, spark, path):
        Path(path).mkdir()
        Path(path, "notes.txt").touch()
        with pytest.raises(FileExistsError):
            replace_table(spark.range(1), path)
        assert Path(path, "notes.txt").exists()

    @pytest.mark.parametrize("load", ["../elsewhere", ".."])
    def test_rejects_path_traversal_in_load_name(self, spark, path, load):
        with pytest.raises(ValueError, match="name"):
            StoredTable(spark, path, "id bigint").append(spark.range(1), load)

    def test_small_upserts_keep_change_file_count_bounded(
        self, spark, path, monkeypatch
    ):
        def aggregate_max_amount(df):
            return df.groupBy("part").agg(F.max("amount").alias("amount"))

        monkeypatch.setattr(keyed, "_MOST_CHANGE_FILES", 3)
        table = keyed.KeyedTable(
            spark, path, SCHEMA_DDL, ["part"], aggregate_max_amount
        )
        table.upsert(spark.range(20_000).selectExpr("int(id) AS part", "-id AS amount"))
        for load_number in range(1, 9):
            table.upsert(make_df(spark, SCHEMA_DDL, [(load_number % 4, load_number)]))
            assert len(list(Path(f"{path}_changes").glob("part-*"))) <= 3
        updated_rows = [(1, 5), (2, 6), (3, 7), (0, 8)]
        assert_rows(table.read().filter("amount > 0"), updated_rows)
        table.compact()
        assert_rows(self.plainly(spark, path).filter("amount > 0"), updated_rows)
        assert table.read().count() == 20_000


def test_loads_cover_every_day_once(spark):
    df = make_df(
        spark, "day date", [(date(2024, 1, n),) for n in (1, 1, 2, 5, 9)] + [(None,)]
    )
    load_names = [date_range.name for date_range in split_days(df, "day", 3)]
    assert load_names == [
        "2024-01-01_2024-01-01",
        "2024-01-02_2024-01-02",
        "2024-01-05_2024-01-09",
    ]
    assert len(split_days(df, "day", 10)) == 4


class TestWorkspace:
    def test_materializes_copies_in_checkpoint_directory(self, spark):
        checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
        files = workspace.materialize(spark.range(3), "lasting").inputFiles()
        assert files and all(checkpoint_dir in path for path in files)
        with workspace.temporary_copy(spark, spark.range(3), "short-lived") as temp_df:
            assert temp_df.count() == 3
        assert not list(Path(checkpoint_dir).glob("short-lived*"))

    def test_materialize_step_cleans_up_intermediate_results(self, spark):
        checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
        input_df = workspace.materialize(spark.range(3), "step-input")
        result_df = workspace.materialize_step(
            lambda: workspace.materialize(input_df, "halfway"), "step"
        )
        assert input_df.count() == result_df.count() == 3 and not list(
            checkpoint_dir.glob("halfway*")
        )

    def test_cluster_requires_shared_checkpoint_directory(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
            workspace.shared_folder(
                SimpleNamespace(sparkContext=spark_context, conf={})
            )
