"""Reader for UTF-8 CSV exports with a header row and quotes escaped by doubling."""

import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

_BYTE_ORDER_MARK_BYTES = 3


def _detect_file_formats(
    spark: SparkSession, path: str, header_pattern: str
) -> DataFrame:
    """Return one row per ``file`` with a ``has_header`` flag and its record ``separators``.

    A line ends a record if the cumulative quote count at its end is even. Only per-line metadata
    is shuffled, not the line contents.
    """
    line = col("value")
    line_stats = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        (octet_length(line) + 1).alias("bytes"),
        (octet_length(line) - octet_length(replace(line, lit('"')))).alias("quotes"),
        when(line.endswith("\r"), "\r\n").otherwise("\n").alias("separator"),
        line.rlike(header_pattern).alias("is_header"),
    )
    window = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The last line may lack a line feed. The reader strips a BOM, so its bytes are not counted.
    remaining_bytes = col("size") - F.sum("bytes").over(window)
    is_unterminated = remaining_bytes.isin(-1, _BYTE_ORDER_MARK_BYTES - 1)
    ends_record = (F.sum("quotes").over(window) % 2 == 0) & ~is_unterminated
    return (
        line_stats.withColumn("separator", when(ends_record, col("separator")))
        .groupBy("file")
        .agg(
            min_by("is_header", "place").alias("has_header"),
            collect_set("separator").alias("separators"),
        )
    )


def _files_by_separator(
    spark: SparkSession, path: str, schema: StructType
) -> dict[str, list[str]]:
    """Validate every file using a distributed scan, and group the files by line separator.

    With separator auto-detection, the CSV reader would also rewrite line breaks in quoted values.
    """
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, schema.names)
    )
    file_groups = defaultdict(list)
    for file_format in _detect_file_formats(
        spark, path, rf"\A{header_pattern}\r?\z"
    ).collect():
        file_path = unquote(file_format.file)
        if not file_format.has_header:
            raise ValueError(
                f"The header of {file_path} is not {','.join(schema.names)}"
            )
        if len(file_format.separators) > 1:
            raise ValueError(f"The records of {file_path} end in a mix of LF and CRLF")
        separator = file_format.separators[0] if file_format.separators else "\n"
        file_groups[separator].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path))
    if not file_groups:
        raise ValueError(f"The export {path} has no header line")
    return file_groups


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder of CSV files, without altering any value.

    Each file may use LF or CRLF record separators. Mixed separators, or a header that doesn't
    exactly match the schema, raise ``ValueError`` immediately. A record with the wrong number of
    fields or a non-numeric id fails the Spark action that reads it. Empty fields are read as null.

    Values may be multiline, so files are not splittable: deliver a large export as many files.
    Spark's parser can drop NUL characters.
    """
    file_groups = _files_by_separator(spark, path, schema)
    dfs = (
        spark.read.csv(
            files if len(file_groups) > 1 else path,
            schema=schema,
            header=True,
            mode="FAILFAST",
            multiLine=True,
            lineSep=separator,
            encoding="UTF-8",
            escape='"',
            unescapedQuoteHandling="RAISE_ERROR",
        )
        for separator, files in file_groups.items()
    )
    return reduce(lambda acc, df: acc.union(df), dfs)
