"""Aggregate by label when an item can have many labels, such as product tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, struct, when

from marketlens.operators.joins import LookupTable, skew_join
from marketlens.operators.reports import sum_by
from marketlens.sources.workspace import materialize

MANY_LABELS_THRESHOLD = 32


def aggregate_by_label(
    lines: DataFrame,
    labels: DataFrame,
    group_col: str,
    item_col: str,
    by: Sequence[str] = (),
    fanout_threshold: int = MANY_LABELS_THRESHOLD,
    items_from: DataFrame | None = None,
) -> DataFrame:
    """Return the total ``amount`` and the distinct group count (``groups``) for each ``label``.

    ``lines`` must have non-null group and ``by`` columns, an item and an ``amount``. ``labels``
    holds distinct item and ``label`` pairs; unlabelled items count under the null label. If
    ``lines`` is expensive to compute, pass its source table as ``items_from`` to detect hot items.

    Joining every line to its item's labels causes a large fan-out when a popular item has many
    labels. To avoid this, each group's most labelled item becomes its lead item if it has more than
    ``fanout_threshold`` labels. Lead items are aggregated before the join, and other lines count
    their group only for labels that the lead item doesn't have.
    """
    label_counts = labels.groupBy(item_col).agg(count("*").alias("_labels"))
    high_fanout = label_counts.filter(col("_labels") > fanout_threshold)
    if high_fanout.isEmpty():
        labelled = skew_join(lines, labels, [item_col], "left", keys_from=items_from)
        return _aggregate_totals(labelled, [*by, "label"], group_col)
    materialized = materialize(
        lines.select(*by, group_col, item_col, "amount"), "lines"
    )
    return _aggregate_with_lead_items(
        materialized,
        labels,
        LookupTable(high_fanout, expands=False),
        group_col,
        item_col,
        by,
    )


def _aggregate_totals(
    lines: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    measures = count_distinct(group_col).alias("groups"), F.sum("amount").alias(
        "amount"
    )
    return lines.groupBy(*keys).agg(*measures)


def _aggregate_with_lead_items(
    lines: DataFrame,
    labels: DataFrame,
    high_fanout: LookupTable,
    group_col: str,
    item_col: str,
    by: Sequence[str],
) -> DataFrame:
    lead_items = (
        high_fanout.join_to(lines, [item_col])
        .groupBy(*by, group_col)
        .agg(max_by(item_col, struct("_labels", item_col)).alias("_lead"))
    )
    lines_with_lead = skew_join(lines, lead_items, [*by, group_col], "left")
    is_lead = (col(item_col) == col("_lead")).eqNullSafe(True)
    high_fanout_labels = high_fanout.join_to(labels, [item_col], "left_semi")
    lead_totals = _aggregate_totals(
        lines_with_lead.filter(is_lead), [*by, item_col], group_col
    )
    lead_label_totals = skew_join(
        high_fanout_labels, lead_totals, [item_col], keys_from=labels
    )

    # Wrap the label in a struct to make the join key null-safe.
    label_key = struct("label").alias("_label")
    lead_labels = high_fanout_labels.select(
        col(item_col).alias("_lead"), label_key, lit(1).alias("_led")
    )
    other_lines = skew_join(
        lines_with_lead.filter(~is_lead), labels, [item_col], "left", keys_from=lines
    )
    other_lines = other_lines.select("*", label_key)
    lead_lookup = LookupTable(lead_labels, expands=False)
    # These hot keys can only be detected in the joined rows, so materialize them before sampling.
    other_lines = (
        other_lines
        if lead_lookup.is_small
        else materialize(other_lines, "labelled-lines")
    )
    masked_lines = lead_lookup.join_to(
        other_lines, ["_lead", "_label"], "left"
    ).withColumn(group_col, when(col("_led").isNull(), col(group_col)))
    other_label_totals = _aggregate_totals(masked_lines, [*by, "label"], group_col)
    return other_label_totals.unionByName(lead_label_totals.drop(item_col)).transform(
        sum_by(*by, "label")
    )
