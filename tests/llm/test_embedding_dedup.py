"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from marketlens.llm import jobs
from marketlens.llm.cross_polytope import hadamard_transform, buckets_collide
from marketlens.llm.embedding_dedup import (
    CosineSearchConfig,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import ConnectedComponents, with_clashing_columns
from tests.support import assert_rows, make_df


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_result(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = ConnectedComponents(
        (ids[i], ids[j]) for i, j in np.argwhere(adjacency)
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (n, degree, components.of(n), components.of(n) == n)
        for n, degree in zip(ids, degrees)
    ]


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


@pytest.mark.parametrize("points, dimension", [(1_000, 64), (10**6, 100), (10**9, 24)])
def test_recall_at_threshold_holds_across_dataset_sizes(points, dimension):
    rng = np.random.default_rng(points)
    lsh = CosineSearchConfig().hash_for(points)
    vectors = rng.standard_normal((1_500, dimension))
    buckets = lsh.buckets(vectors)
    near_buckets = lsh.buckets(vectors_at_cosine(vectors, 0.9, rng))
    assert buckets_collide(buckets, near_buckets).any(axis=1).mean() >= 0.995
    assert (
        buckets_collide(buckets, near_buckets[::-1]).mean()
        <= 1e-3 + 10 * 2.0**-lsh.bits
    )


def test_clusters_chains_and_duplicates_match_brute_force(spark, either_size):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((200, 48))
    neighbours = vectors_at_cosine(base[:60], 0.93, rng)
    cluster = vectors_at_cosine(np.repeat(base[-1:], 120, axis=0), 0.99, rng)
    parts = [
        base,
        neighbours,
        vectors_at_cosine(neighbours, 0.93, rng),
        cluster,
        cluster[:5],
    ]
    vectors = np.concatenate(
        [*parts, vectors_at_cosine(base[60:120], 0.8999, rng), 3 * base[:9]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    df = embeddings(spark, zip(ids, vectors.tolist()))
    actual = find_near_duplicate_vectors(df, CosineSearchConfig(block_size=32))
    assert_rows(actual, reference_result(ids, vectors))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    cases = [
        *(
            ((100 + n, vector), (0, 100 + n, True))
            for n, vector in enumerate(invalid_vectors)
        ),
        ((1, [1e300, 1e300]), (3, 1, True)),
        ((2, [1e-300, 1e-300]), (3, 1, False)),
        ((3, [1.0, 1.0]), (3, 1, False)),
        ((3, [1.0, 1.0]), (3, 1, False)),
        ((None, [1.0, 1.0]), (0, None, True)),
        ((4, [1.0, 1.0, 0.0]), (0, 4, True)),
        ((5, [-1.0, -1.0]), (0, 5, True)),
        ((6, [1.0] * 5_000), (1, 6, True)),
        ((7, [2.0] * 5_000), (1, 6, False)),
    ]
    actual = find_near_duplicate_vectors(embeddings(spark, [row for row, _ in cases]))
    assert_rows(actual, [(row[0], *expected) for row, expected in cases])


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    expected = reference_result(
        [row.vec_id for row in rows], np.array([row.embedding for row in rows])
    )
    assert_rows(jobs.embedding_duplicates(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
