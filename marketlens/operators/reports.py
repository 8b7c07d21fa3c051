"""Reporting helpers: unions, subtotals and top-N rankings."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, pmod, when, xxhash64

SUBTOTAL = "SUBTOTAL"

_SHARDS_PER_COUNT = 1_024


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. ``pad`` fills missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by ``keys`` and sums every other column, keeping its name."""

    def sum_columns(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return sum_columns


def with_subtotals(
    df: DataFrame, outer: str, inner: str, *measures: Column
) -> DataFrame:
    """Aggregate by ``outer`` and ``inner``, with subtotals per ``outer``, in a single scan.

    Subtotal rows have ``is_subtotal`` true and ``SUBTOTAL`` in the inner column. They are computed
    directly from the input rows, so distinct counts are correct. There is no grand total.
    """
    grouped = df.groupingSets([[outer, inner], [outer]], outer, inner).agg(
        (grouping(inner) == 1).alias("is_subtotal"), *measures
    )
    return grouped.withColumn(
        inner, when(col("is_subtotal"), SUBTOTAL).otherwise(col(inner))
    )


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1 and sorted by rank.

    Each task emits only its local top rows, so the ranking window processes at most ``n`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    ).orderBy(rank_col)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Filtering directly after the window lets Spark push the limit below the shuffle, so a large
    group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def rank_by_count(
    df: DataFrame, group_col: str, count_col: str, key_col: str, rank_col: str
) -> DataFrame:
    """Rank all rows of each group from 1 by descending ``count_col``, for groups of any size.

    Ties are broken by a hash of ``key_col``. Rows with the same count are sharded and ranked within
    each shard, so the only window over a whole group runs on shard sizes. Counts that sum to n have
    fewer than sqrt(2n) distinct values, which keeps the number of shards small.
    """
    shard_keys = [group_col, count_col, "_shard"]
    sharded = df.withColumn("_shard", pmod(xxhash64(key_col), _SHARDS_PER_COUNT))
    group_window = Window.partitionBy(group_col).orderBy(desc(count_col), "_shard")
    offsets = (
        sharded.groupBy(*shard_keys)
        .agg(count("*").alias("_size"))
        .select(
            *shard_keys,
            (F.sum("_size").over(group_window) - col("_size")).alias("_ahead"),
        )
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy(*shard_keys).orderBy(key_col)
    )
    rank_in_group = (col("_ahead") + rank_in_shard).alias(rank_col)
    return sharded.join(offsets, shard_keys).select(*df.columns, rank_in_group)
