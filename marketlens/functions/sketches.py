"""Mergeable, bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Unlike the ``approx_count_distinct`` buffer, a sketch stays small at low cardinality, which
    matters when most groups are small. Values are hashed first, as the sketch skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)
