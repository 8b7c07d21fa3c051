"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine similarity.

Identical vectors are collapsed into one weighted point. Points are shuffled to the buckets they
probe, one hash table at a time, and each tile of a bucket is verified by matrix multiplication.
Each tile emits link counts and a spanning forest, which avoids one row per pair in dense clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from marketlens.functions.numbers import zero_if_null
from marketlens.llm.batches import Batches, to_bool_array, map_batches
from marketlens.llm.columns import HASH128_COLUMNS, hash128
from marketlens.llm.cross_polytope import CrossPolytopeHash, buckets_collide
from marketlens.llm.tiles import map_tiles
from marketlens.operators.components import find_component_roots
from marketlens.operators.joins import skew_join
from marketlens.sources.workspace import materialize

_MIN_HASH_BITS = 7


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for
    closer pairs. The bucket and table counts grow with the input to maintain that recall at about
    ``bucket_size`` points per bucket. ``block_size`` limits the size of each matrix multiplication.
    """

    threshold: float = 0.9
    recall: float = 0.999
    probes: int = 3
    bucket_size: int = 256
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                f"The threshold must be in (0, 1] and the recall in (0, 1): {self}"
            )

    def hash_for(self, num_points: int) -> CrossPolytopeHash:
        """Return hash tables sized and tuned for ``num_points`` vectors."""
        bits = max(
            _MIN_HASH_BITS, math.ceil(math.log2(1 + num_points / self.bucket_size))
        )
        return CrossPolytopeHash(bits, 1, self.probes, self.seed).tuned(
            self.threshold, self.recall
        )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison rejects both.
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by exact powers of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_buckets(
    batches: Batches, hashing: CrossPolytopeHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique():
            dim_batch = batch.filter(pc.equal(dims, dim))
            buckets = hashing.buckets(_to_scaled_matrix(dim_batch["vector"]))
            offsets = np.arange(0, buckets.size + 1, buckets[0].size, np.int32)
            yield dim_batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(unmerged_edges := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged_edges]]
        dst = roots[dst[unmerged_edges]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _verify_tile(
    tile: pa.RecordBatch, table: int, threshold: float
) -> pa.RecordBatch | None:
    """Return each linked point's ``links`` count and component ``root`` within this tile.

    A pair is counted only in the first hash table where it collides. If both points probe each
    other's bucket in that table, it is counted in the bucket of the lower-numbered point.
    """
    indexed, probing = (
        np.flatnonzero(to_bool_array(tile[flag]))
        for flag in ("is_indexed", "is_probing")
    )
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[indexed] @ vectors[probing].T / np.outer(norms[indexed], norms[probing])
    )
    rows, columns = np.nonzero(cosines >= threshold)
    left, right = indexed[rows], probing[columns]

    buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), table + 1, -1)
    for prev_table in range(table):
        is_new = ~buckets_collide(buckets[left, prev_table], buckets[right, prev_table])
        left, right = left[is_new], right[is_new]
    is_counted = (left < right) | (
        buckets[left, table] != buckets[right, table, :1]
    ).all(axis=1)
    left, right = left[is_counted], right[is_counted]
    if not len(left):
        return None

    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    result = tile.select(["point", "vec_id"]).append_column(
        "links", pa.array(link_counts, pa.int64())
    )
    roots = tile["vec_id"].take(_label_components(len(tile), left, right))
    return result.append_column("root", roots).filter(link_counts > 0)


def _find_hash_table_links(
    points: DataFrame, table: int, config: CosineSearchConfig
) -> DataFrame:
    probe_buckets = F.slice("buckets", table * config.probes + 1, config.probes)
    entries = points.select(
        "*", posexplode(probe_buckets).alias("probe", "code")
    ).select(
        xxhash64(size("vector"), "code").alias("bucket"),
        (col("probe") == 0).alias("is_resident"),
        "point",
        "vec_id",
        "copies",
        "vector",
        F.slice("buckets", 1, (table + 1) * config.probes).alias("buckets"),
    )
    verify = partial(_verify_tile, table=table, threshold=config.threshold)
    schema = "point long, vec_id long, links long, root long"
    return materialize(
        map_tiles(entries, "point", config.block_size, verify, schema), "links"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    ``n_links`` is the number of other rows it links to directly. ``component_id`` is the smallest
    ``vec_id`` in its connected component, and the row with that id is kept. Cosine similarity is
    computed in double precision, and pairs below the threshold are never linked.

    Null, empty and zero vectors have no links, nor do vectors with null or non-finite elements.
    Vectors of different dimensions are never linked. A row with a null id has no links, gets a null
    component and is kept. Duplicate rows link to each other, and rows with the same id share a
    component. Empty input returns no rows. Other columns are ignored.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"), col(vector_col).alias("vector")
    )
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("vector"))
    hashed = vectors.select("*", *hash128(when(is_valid, col("vector"))))
    deduplicated = hashed.filter(is_valid).groupBy(*HASH128_COLUMNS)
    deduplicated = deduplicated.agg(
        F.min("vec_id").alias("vec_id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    ).withColumn("point", monotonically_increasing_id())

    hashing = config.hash_for(vectors.count())
    schema = StructType([*deduplicated.schema]).add("buckets", ArrayType(LongType()))
    points = map_batches(deduplicated, partial(_with_buckets, hashing=hashing), schema)
    points = materialize(points, "points")
    table_links = (
        _find_hash_table_links(points, table, config) for table in range(hashing.tables)
    )
    links = reduce(lambda acc, df: acc.union(df), table_links)

    point_links = points.join(
        links.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    n_links = (col("copies") - 1 + zero_if_null("links")).alias("n_links")
    link_counts = point_links.select(
        *HASH128_COLUMNS, col("vec_id").alias("root"), n_links
    )
    link_counts = materialize(link_counts.filter(col("n_links") > 0), "link-counts")
    with_counts = skew_join(
        materialize(hashed.drop("vector"), "vectors"),
        link_counts,
        HASH128_COLUMNS,
        "left",
    )

    edges = links.select("vec_id", "root").union(with_counts.select("vec_id", "root"))
    component = coalesce("component", "vec_id")
    return with_counts.join(
        find_component_roots(edges, "vec_id"), "vec_id", "left"
    ).select(
        "vec_id",
        zero_if_null("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )
