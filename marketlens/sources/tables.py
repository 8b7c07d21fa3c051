"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.filesystem import is_file
from marketlens.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession, data_dir: str, table: str, like: str | None = None
) -> DataFrame:
    """Read a table with its declared schema, or with the schema of the ``like`` table if given."""
    return spark.read.schema(SCHEMAS[like or table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with the merged schema of its files, for use in schema validation."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet", mergeSchema=True)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    path = f"{data_dir}/{table}.parquet"
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table}.parquet}}"
    # By default Spark ignores new files with a timestamp over a week older than the latest file's.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[table]).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` without persisting it, and return it."""
    df.createOrReplaceTempView(name)
    return df
