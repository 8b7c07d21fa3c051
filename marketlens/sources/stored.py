"""Plain Parquet tables with crash-safe, idempotent writes.

A table's folder contains only its current data, so any Parquet reader can use it. Spark's overwrite
mode deletes the old data before the new data exists, and its append mode duplicates rows on retry.
To avoid both, each write is fully staged next to the table, under ``_history``, and then renamed
into place. Replaced data is archived there under the load name, which also marks the load as
applied. Nothing is ever deleted. Concurrent writers to a table are not supported.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from posixpath import split
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from marketlens.sources.filesystem import Folder

Reduction = Callable[[DataFrame], DataFrame]

_FULL = "full"
_PARTITIONS = "partitions"
_APPEND = "append"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """The writer's handle to a Parquet table. Other readers can read its folder directly.

    Writes take an optional ``load_name`` and are skipped if that load was already committed.
    Partitions are identified by the string value of the first ``partition_by`` column; values
    must be dates, integers or strings without special characters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._folder = Folder(spark, path)
        parent, name = split(self._folder.path)
        self._history = Folder(spark, f"{parent}/_history/{name}")
        self._publishing = Lock()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, only those are listed and read."""
        self._publish_pending()
        folders = [self._folder]
        if partitions is not None:
            folders = [
                self._folder / f"{self._partition_by[0]}={value}"
                for value in partitions
            ]
        paths = [folder.path for folder in folders if folder.exists()]
        options = {"basePath": self._folder.path} if paths else {}
        df = self.spark.read.options(**options).schema(self.schema).parquet(*paths)
        return df.select(*self.schema.names)

    def holds(self, load_name: str | None) -> bool:
        """Return whether the load has already been committed."""
        self._publish_pending()
        return (
            load_name is not None
            and (self._history / f"loads/{_validate_load(load_name)}").exists()
        )

    def replace(self, rows: DataFrame, load_name: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, _FULL, load_name)

    def replace_partitions(self, rows: DataFrame, load_name: str | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(rows, _PARTITIONS if self._partition_by else _FULL, load_name)

    def append(self, rows: DataFrame, load_name: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, _APPEND, load_name)

    def merge(
        self, changes: DataFrame, combine: Reduction, load_name: str | None = None
    ) -> None:
        """Merge a load into the affected partitions without reading the others.

        ``changes`` must have the table's columns, and ``combine`` reduces existing and new rows to
        one row per key.
        """
        if self.holds(load_name):
            return
        if self._folder.exists():
            existing = self.read(
                self._touched_by(changes) if self._partition_by else None
            )
            changes = existing.unionByName(changes)
        self.replace_partitions(combine(changes), load_name)

    def follow(
        self, source: "StoredTable", aggregate: Reduction, load_name: str
    ) -> None:
        """Recompute the partitions a load wrote to ``source``, which has the same partitioning."""
        updated_partitions = (source._history / f"loads/{load_name}/partitions").names()
        self.replace_partitions(aggregate(source.read(updated_partitions)), load_name)

    def _touched_by(self, rows: DataFrame) -> set[str]:
        value = coalesce(
            col(self._partition_by[0]).cast("string"), lit(_NULL_PARTITION)
        )
        return {row[0] for row in rows.select(value).distinct().collect()}

    def _write(self, rows: DataFrame, mode: str, load_name: str | None) -> None:
        if self.holds(load_name):
            return
        if not self._history.exists() and self._folder.names():
            raise FileExistsError(
                f"{self._folder.path} holds files that aren't a stored table's"
            )
        rows = rows.select(*self.schema.names)
        if self._partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *self._partition_by)
        attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        staging_dir = self._history / f"attempts/{attempt_id}"
        rows.write.parquet(f"{staging_dir.path}/rows", partitionBy=self._partition_by)
        for name in (staging_dir / "rows").names() if self._partition_by else ():
            if value := name.partition("=")[2]:
                (staging_dir / f"partitions/{value}").make()
        # This rename is the commit point: once it succeeds, the load survives a job failure.
        staging_dir.move_to(self._history / f"pending/{mode}.{load_name or attempt_id}")
        self._publish_pending()

    def _publish_pending(self) -> None:
        """Move committed loads into place, resuming any interrupted publish."""
        with self._publishing:
            for name in (self._history / "pending").names():
                self._publish(self._history / f"pending/{name}", *name.split(".", 1))

    def _publish(self, pending_dir: Folder, mode: str, load_name: str) -> None:
        staging_dir = pending_dir / "rows"
        archive_dir = pending_dir / "replaced"
        if mode == _FULL:
            _swap_in(staging_dir, self._folder, archive_dir)
        elif mode == _PARTITIONS:
            self._folder.make()
            for partition in _list_data_entries(staging_dir):
                _swap_in(
                    staging_dir / partition,
                    self._folder / partition,
                    archive_dir / partition,
                )
        else:
            _move_data_files(staging_dir, self._folder)
        pending_dir.move_to(self._history / f"loads/{load_name}")


def _validate_load(load_name: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", load_name, re.ASCII):
        raise ValueError(
            f"A load's name may hold letters, digits, '_', '.' and '-': {load_name!r}"
        )
    return load_name


def _list_data_entries(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _swap_in(source: Folder, target: Folder, archive: Folder) -> None:
    """Archive ``target`` and move ``source`` into its place. Safe to retry after either rename."""
    if source.exists():
        if target.exists():
            target.move_to(archive)
        source.move_to(target)


def _move_data_files(source: Folder, target: Folder) -> None:
    target.make()
    for name in _list_data_entries(source):
        if "=" in name and (target / name).exists():
            _move_data_files(source / name, target / name)
        else:
            (source / name).move_to(target / name)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return its new contents."""
    table = StoredTable(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()
