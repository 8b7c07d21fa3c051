"""Working directories on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``, so they survive executor
loss and Spark plans the next step with accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_folders: ContextVar[list[OwnedFolder]] = ContextVar("folders_of_step")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(Path(tempfile.mkdtemp(prefix="marketlens-")).as_uri())
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if set, otherwise a new directory for the job on shared storage."""
    return output_dir or OwnedFolder(spark, shared_folder(spark), job_name).path


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: OwnedFolder
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. Files are kept until application exit."""
    spark = rows.sparkSession
    folder = OwnedFolder(spark, shared_folder(spark), purpose)
    folder.remove_on_exit()
    _step_folders.get([]).append(folder)
    return _write_and_read(spark, rows, folder)


def materialize_step(step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate results it materialized."""
    folders: list[OwnedFolder] = []
    token = _step_folders.set(folders)
    try:
        df = step()
    finally:
        _step_folders.reset(token)
    result = materialize(df, purpose)
    for folder in folders:
        folder.remove()
    return result


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query finishes.

    Otherwise shuffle files remain until garbage collection and accumulate across steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def temporary_copy(
    spark: SparkSession, rows: DataFrame, purpose: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the copy with ``spark`` and delete it when the block exits."""
    folder = OwnedFolder(spark, shared_folder(spark), purpose)
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        folder.remove()
