"""Compare entries within hash buckets in bounded-size tasks, regardless of bucket skew."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marketlens.llm.batches import Batches, map_batches, group_batches_by_key
from marketlens.operators.joins import LookupTable, get_shuffle_partitions


def map_tiles(
    entries_df: DataFrame,
    member_col: str,
    block_size: int,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
    weight: Column | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``compare`` to each tile of each ``bucket``, with rows sorted by ``member_col``.

    Entries with ``is_resident`` set are indexed in their bucket, while the rest only probe it. Each
    bucket is split into blocks of about ``block_size`` entries. A tile pairs the indexed entries of
    one block, flagged ``is_indexed``, with all entries of one block, flagged ``is_probing``. Each
    indexed entry is therefore paired with each entry of its bucket in exactly one tile, without
    materializing pairs as rows.

    If given, ``weight`` sets how much each entry counts towards ``block_size``. Tiles are
    distributed across ``num_partitions``, which defaults to the session's shuffle partition count.
    """
    bucket_size = count("*") if weight is None else F.sum(weight)
    block_counts_df = entries_df.groupBy("bucket").agg(
        ceil(bucket_size / block_size).alias("blocks")
    )
    joined_df = LookupTable(block_counts_df.filter(col("blocks") > 1)).join_to(
        entries_df, ["bucket"], "left"
    )
    num_blocks = coalesce("blocks", lit(1))
    own_block = pmod(xxhash64(member_col), num_blocks)

    # A non-negative step selects a block the entry probes; a negative step, a block that probes it.
    steps = sequence(
        when(col("is_resident"), 1 - num_blocks).otherwise(0), num_blocks - 1
    )
    step = col("step")
    other_block = pmod(own_block + step, num_blocks)
    probe_tile = xxhash64("bucket", other_block, own_block)
    index_tile = xxhash64("bucket", own_block, other_block)
    tiles_df = joined_df.withColumn("step", explode(steps)).select(
        *entries_df.drop("bucket", "is_resident").columns,
        when(step >= 0, probe_tile).otherwise(index_tile).alias("tile"),
        (col("is_resident") & (step <= 0)).alias("is_indexed"),
        (step >= 0).alias("is_probing"),
    )

    def compare_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            result
            for result in map(compare, group_batches_by_key(batches, "tile"))
            if result is not None
        )

    partitioned_df = tiles_df.repartition(
        num_partitions or get_shuffle_partitions(tiles_df), "tile"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("tile", member_col), compare_tiles, schema
    )
