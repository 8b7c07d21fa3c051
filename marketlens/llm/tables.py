"""The corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
- ``pages``: ``page_id``, ``url`` and ``html``.
- ``embeddings``: ``vec_id`` and ``embedding``, a numeric array.
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with all columns present in its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
