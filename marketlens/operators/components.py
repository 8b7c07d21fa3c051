"""Connected components of entities that share attributes.

Implements the alternating large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). A chain converges in a number of iterations that is
logarithmic in its length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from marketlens.operators.joins import skew_join
from marketlens.sources.workspace import materialize


def connected_components(
    memberships: DataFrame, node_col: str, attribute_col: str
) -> DataFrame:
    """Label each non-null node with the smallest node reachable through shared attributes.

    Null attributes create no edges. The result has one row per node, with its ``component``.
    """
    members = memberships.filter(col(node_col).isNotNull()).select(
        node_col, attribute_col
    )
    # Connect each attribute's nodes to its smallest node to avoid enumerating all pairs.
    non_null = members.filter(col(attribute_col).isNotNull())
    bounds = non_null.groupBy(attribute_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("high")
    )
    hubs = bounds.filter(col("low") < col("high")).drop("high")
    roots = find_component_roots(
        skew_join(non_null, hubs, [attribute_col]).select(node_col, "low"), node_col
    )
    labelled = members.select(node_col).distinct().join(roots, node_col, "left")
    return labelled.select(node_col, coalesce("component", node_col).alias("component"))


def find_component_roots(pairs: DataFrame, node_col: str) -> DataFrame:
    """Map each node in a two-column edge list to its smallest reachable node, as ``component``.

    The root (smallest node) of each component is omitted, and pairs containing a null are ignored.
    """
    endpoints = pairs.columns
    edges = pairs.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges), before=edges), "links")
    return edges.select(col("high").alias(node_col), col("low").alias("component"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, before: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    The large-star step only changes ``low``, so hot ``high`` keys can be sampled from its input,
    ``before``.
    """
    joined = skew_join(edges, _find_min_neighbours(edges), ["high"], keys_from=before)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether only stars remain, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
