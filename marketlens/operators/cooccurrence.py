"""Exact item co-occurrence counts, without a self-join on the group key.

Groups with identical items are deduplicated into one weighted item list before pairs are generated,
so cost scales with the number of distinct item sets rather than the number of groups. A group too
wide for one list is split into blocks that are paired in separate tasks. When pairs must occur in
multiple groups, wide groups are mostly probed for candidate pairs instead of being expanded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from marketlens.functions.numbers import zero_if_null
from marketlens.operators.joins import get_shuffle_partitions, skew_join
from marketlens.sources.workspace import materialize

BLOCK_SIZE = 512


def count_co_occurrences(
    memberships: DataFrame,
    group_col: str,
    item_col: str,
    within: Sequence[str] = (),
    min_groups: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Count ``shared_groups`` for each pair ``item_a < item_b`` in at least ``min_groups`` groups.

    ``memberships`` must have distinct rows and no nulls. It is read several times, so materialize
    it first. Groups and counts are computed separately for each value of the ``within`` columns.
    """
    scope_cols = list(within)
    group_key = [*within, "_group"]
    members = memberships.select(
        *scope_cols, col(group_col).alias("_group"), col(item_col).alias("_item")
    )
    sizes = members.groupBy(*group_key).agg(
        ceil(count("*") / block_size).alias("_blocks")
    )
    wide_groups = sizes.filter(col("_blocks") > 1)
    if wide_groups.isEmpty():
        pairs = _count_narrow_pairs(members, scope_cols)
    else:
        wide_groups = materialize(wide_groups, "wide-groups")
        narrow_pairs = _count_narrow_pairs(
            skew_join(members, wide_groups, group_key, "left_anti"), scope_cols
        )
        wide_members = materialize(
            skew_join(members, wide_groups, group_key), "wide-members"
        )
        if min_groups > 1:
            pairs = _count_probed_pairs(
                materialize(narrow_pairs, "pairs"), wide_members, scope_cols
            )
        else:
            pairs = _sum_pair_counts(
                narrow_pairs.unionByName(_count_block_pairs(wide_members, scope_cols)),
                scope_cols,
            )
    return pairs.filter(col("shared_groups") >= min_groups)


def _sum_pair_counts(pairs: DataFrame, scope_cols: list[str]) -> DataFrame:
    shared_groups = F.sum("shared_groups").alias("shared_groups")
    return pairs.groupBy(*scope_cols, "item_a", "item_b").agg(shared_groups)


def _count_narrow_pairs(members: DataFrame, scope_cols: list[str]) -> DataFrame:
    """Count pairs in groups that fit in one block, using their deduplicated item lists."""
    item_lists = members.groupBy(*scope_cols, "_group").agg(
        sort_array(collect_list("_item")).alias("_items")
    )
    weighted_lists = (
        item_lists.filter(array_size("_items") > 1)
        .groupBy(*scope_cols, "_items")
        .agg(count("*").alias("shared_groups"))
    )
    exploded = weighted_lists.select(
        "*", posexplode("_items").alias("_place", "item_a")
    )
    remaining_items = F.slice("_items", col("_place") + 2, array_size("_items"))
    return _sum_pair_counts(
        exploded.withColumn("item_b", explode(remaining_items)), scope_cols
    )


def _count_block_pairs(wide_members: DataFrame, scope_cols: list[str]) -> DataFrame:
    """Count pairs in wide groups, using a separate join key for each pair of blocks in a group."""
    group_key = [*scope_cols, "_group"]
    block_id = pmod(xxhash64("_item"), "_blocks").alias("_block")
    blocks = wide_members.groupBy(*group_key, "_blocks", block_id).agg(
        collect_list("_item").alias("_items")
    )
    lower_blocks = blocks.select(
        *group_key,
        col("_block").alias("_lower"),
        explode(sequence("_block", col("_blocks") - 1)).alias("_upper"),
        col("_items").alias("_lower_items"),
    )
    upper_blocks = blocks.select(
        *group_key,
        explode(sequence(lit(0), "_block")).alias("_lower"),
        col("_block").alias("_upper"),
        col("_items").alias("_upper_items"),
    )
    join_key = [*group_key, "_lower", "_upper"]
    # An explicit count stops AQE from coalescing partitions that are small only until exploded.
    n_partitions = get_shuffle_partitions(wide_members)
    pairs = (
        lower_blocks.repartition(n_partitions, *join_key)
        .join(upper_blocks.repartition(n_partitions, *join_key), join_key)
        .withColumn("_one", explode("_lower_items"))
        .withColumn("_other", explode("_upper_items"))
        .filter((col("_lower") < col("_upper")) | (col("_one") < col("_other")))
    )
    ordered_pairs = pairs.select(
        *scope_cols,
        least("_one", "_other").alias("item_a"),
        greatest("_one", "_other").alias("item_b"),
        lit(1).alias("shared_groups"),
    )
    return _sum_pair_counts(ordered_pairs, scope_cols)


def _count_probed_pairs(
    narrow_pairs: DataFrame, wide_members: DataFrame, scope_cols: list[str]
) -> DataFrame:
    """Return exact counts for a superset of the pairs that occur in two or more groups.

    If such a pair occurs in a narrow group, the wide groups are probed for it. Otherwise both of
    its items must occur in multiple wide groups, so only those items are expanded into pairs.
    """
    pair_key = [*scope_cols, "item_a", "item_b"]
    item_key = [*scope_cols, "_item"]
    recurring_items = wide_members.groupBy(*item_key).count().filter(col("count") > 1)
    wide_only = _count_block_pairs(
        skew_join(wide_members, recurring_items, item_key, "left_semi"), scope_cols
    ).join(narrow_pairs, pair_key, "left_anti")
    members = wide_members.drop("_blocks")
    matched_a = skew_join(
        narrow_pairs,
        members.withColumnRenamed("_item", "item_a"),
        [*scope_cols, "item_a"],
    )
    matched_both = matched_a.join(
        members.withColumnRenamed("_item", "item_b"),
        [*scope_cols, "_group", "item_b"],
        "left_semi",
    )
    wide_counts = matched_both.groupBy(*pair_key).agg(count("*").alias("_in_wide"))
    probed_pairs = narrow_pairs.join(wide_counts, pair_key, "left").select(
        *pair_key,
        (col("shared_groups") + zero_if_null("_in_wide")).alias("shared_groups"),
    )
    return probed_pairs.unionByName(wide_only)
