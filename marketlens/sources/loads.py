"""Helpers for splitting a table into successive loads for incremental processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketlens.sources.filesystem import Folder


@dataclass(frozen=True)
class LoadDays:
    """The inclusive date range of one load, with ``first`` and ``last`` as ``yyyy-MM-dd``."""

    first: str
    last: str

    @property
    def name(self) -> str:
        """The name under which stored tables record the load."""
        return f"{self.first}_{self.last}"

    def holds(self, date_col: str) -> Column:
        """Return whether ``date_col`` falls within the load's date range."""
        return col(date_col).between(self.first, self.last)


def _validate_load_count(num_loads: int) -> None:
    if num_loads < 1:
        raise ValueError("A table is applied as at least one load")


def split_days(df: DataFrame, date_col: str, num_loads: int) -> list[LoadDays]:
    """Split the distinct dates in ``date_col`` into at most ``num_loads`` consecutive ranges."""
    _validate_load_count(num_loads)
    distinct_days = df.filter(col(date_col).isNotNull()).select(date_col).distinct()
    days = sorted(row[0].isoformat() for row in distinct_days.collect())
    chunks = (
        days[len(days) * i // num_loads : len(days) * (i + 1) // num_loads]
        for i in range(num_loads)
    )
    return [LoadDays(chunk[0], chunk[-1]) for chunk in chunks if chunk]


def for_each_batch(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each micro-batch of unprocessed files and its batch id."""
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_new_files(
    stream: DataFrame,
    checkpoint: str,
    apply_load: Callable[[DataFrame, str], None],
    num_loads: int,
) -> None:
    """Split unprocessed files into loads by ``load_date`` and call ``apply_load`` on each.

    Progress is tracked by source file, so late-arriving rows are processed even if their load date
    was already applied, and old files are not reread. Rows must arrive as new files: in-place
    changes are not detected. After a restart, the same loads are replayed under the same names.
    """
    _validate_load_count(num_loads)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A retried batch must be split the same way, even if num_loads has since changed.
        marker_dir = Folder(stream.sparkSession, f"{checkpoint}/cuts/{batch_id}")
        if not marker_dir.names():
            (marker_dir / str(num_loads)).make()
        for days in split_days(batch_df, "load_date", int(marker_dir.names()[0])):
            apply_load(
                batch_df.filter(days.holds("load_date")),
                f"delivery{batch_id}_{days.name}",
            )

    for_each_batch(stream, checkpoint, process_batch)
