"""Joins that keep partitions balanced when the join key is skewed.

Spark's adaptive skew handling only splits a join when both sides come directly from a shuffle.
It misses the most common case here, where one side has just been grouped by the join key. These
joins detect hot keys themselves and salt them.
"""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from marketlens.functions.numbers import sum_or_zero
from marketlens.sources.workspace import materialize

# Session config keys and their defaults, in bytes.
SALTING_SETTING = "spark.marketlens.salting.minInputBytes"
BROADCAST_SETTING = "spark.marketlens.broadcast.maxBytes"
_DEFAULTS = {SALTING_SETTING: 16 << 20, BROADCAST_SETTING: 64 << 20}

_SAMPLE_BYTES = 4 << 20
_MAX_HOT_KEYS = 1_000
_SALT_COLUMN = "_salt"

_MAX_CACHED_INPUTS = 1_000
_hot_key_cache: dict[tuple[int, int, int], list[int]] = {}

# Plan nodes that produce rows in the same order when a task is retried.
_ORDER_PRESERVING_NODES = set(
    "LogicalRelation LocalRelation Range Project Filter Generate Union".split()
)

# These join types drop null keys before the shuffle, so null is never a hot key for them.
_MATCH_ONLY_JOIN_TYPES = ("inner", "left_semi")


def _get_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the tables that ``rows`` reads, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_large(rows: DataFrame) -> bool:
    """Return whether the input size justifies extra stages. False for streams (size unknown)."""
    return not rows.isStreaming and estimate_input_bytes(rows) > _get_setting(
        rows, SALTING_SETTING
    )


def _will_be_broadcast(lookup: DataFrame) -> bool:
    """Return whether Spark's size estimate for a table is within the auto-broadcast threshold."""
    estimated_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(estimated_bytes) <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of keys that have more rows than the average shuffle partition.

    Hot keys are detected by sampling the key columns, which affects only partitioning and never
    the join result. Inputs too small to overload a task are not sampled, and results are cached
    per input and key columns.
    """
    if not is_large(rows):
        return []
    keys = rows.select(*on)
    size = estimate_input_bytes(rows)
    cache_key = keys.semanticHash(), size, get_shuffle_partitions(rows)
    if (hot_hashes := _hot_key_cache.get(cache_key)) is None:
        if len(_hot_key_cache) >= _MAX_CACHED_INPUTS:
            _hot_key_cache.clear()
        hot_hashes = _hot_key_cache[cache_key] = _sample_hot_keys(keys, size)
    return hot_hashes


def _sample_hot_keys(keys: DataFrame, size: int) -> list[int]:
    # Spark reports Long.MaxValue when a table's size is unknown.
    fraction = min(1.0, _SAMPLE_BYTES / size) if size < 2**63 - 1 else 1.0
    sample = keys.sample(fraction, seed=0).select(xxhash64(*keys.columns).alias("key"))
    top_keys = (
        sample.rollup("key").count().orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    counts = {row["key"]: row["count"] for row in top_keys}
    threshold = counts.pop(None, 0) / get_shuffle_partitions(keys)
    return [key for key, count in counts.items() if count > threshold]


def _has_deterministic_order(plan: JavaObject) -> bool:
    children = plan.children()
    subplans = (children.apply(i) for i in range(children.size()))
    return plan.nodeName() in _ORDER_PRESERVING_NODES and all(
        map(_has_deterministic_order, subplans)
    )


def _row_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is deterministic across task retries.

    Scanned rows use their position in the partition, which also distributes duplicate rows. After a
    shuffle that position is nondeterministic, so the salt is a hash of the row and partition id.
    """
    if _has_deterministic_order(rows._jdf.queryExecution().analyzed()):
        return xxhash64(monotonically_increasing_id())
    hashable_cols = [
        rows[i] for i, (_, dtype) in enumerate(rows.dtypes) if "map<" not in dtype
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Join by salting the ``hot_keys`` of ``rows`` and replicating their lookup rows per salt."""
    if how not in (*_MATCH_ONLY_JOIN_TYPES, "left", "left_anti"):
        raise ValueError(f"A salted {how} join would repeat unmatched lookup rows")
    if not hot_hashes:
        return rows.join(lookup, list(on), how)
    if rows.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"Both sides of a salted join need the same types in {list(on)}"
        )
    if how in _MATCH_ONLY_JOIN_TYPES:
        rows = rows.dropna(subset=list(on))
    n_salts = when(
        xxhash64(*on).isin(*hot_hashes), get_shuffle_partitions(rows)
    ).otherwise(1)
    salted = rows.withColumn(_SALT_COLUMN, pmod(_row_salt(rows), n_salts).cast("int"))
    replicated = lookup.withColumn(_SALT_COLUMN, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table of any size with few rows per key.

    If ``rows`` is expensive to compute, pass its source table as ``keys_from`` so that hot key
    detection only scans that table's key columns.
    """
    key_source = rows if keys_from is None else keys_from
    if how in _MATCH_ONLY_JOIN_TYPES:
        key_source = key_source.dropna(subset=list(on))
    hot_hashes = [] if _will_be_broadcast(lookup) else hot_keys(key_source, on)
    return salted_join(rows, lookup, on, how, hot_hashes)


def _fits_broadcast_limit(materialized: DataFrame) -> bool:
    limit = _get_setting(materialized, BROADCAST_SETTING)
    json_bytes = sum_or_zero(octet_length(to_json(struct("*"))))
    return (
        estimate_input_bytes(materialized) <= limit
        and materialized.select(json_bytes).first()[0] <= limit
    )


class LookupTable:
    """A typically small lookup table, broadcast if its measured size allows and salted otherwise.

    Spark's size estimate is unreliable for these tables. It ignores filters, so a small cohort of a
    large profile table looks large, and it misses that a few compressed rules can expand into
    millions of entries. The entries are therefore materialized once and measured as JSON. No job
    runs if ``expands`` is false (no row becomes several) and the estimate is already small.
    """

    def __init__(self, entries: DataFrame, expands: bool = True) -> None:
        is_known_small = not expands and _will_be_broadcast(entries)
        self.entries = entries if is_known_small else materialize(entries, "dictionary")
        self.is_small = is_known_small or _fits_broadcast_limit(self.entries)

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` on the left to the entries on the right; see ``skew_join``."""
        if self.is_small:
            return rows.join(broadcast(self.entries), list(on), how)
        return skew_join(rows, self.entries.hint("merge"), on, how, keys_from)
