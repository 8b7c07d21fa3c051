"""Deterministic k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame

from marketlens.functions.numbers import sum_or_zero

# Use large partitions: every task sends all centroids as dense vectors on each iteration.
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_VALUE, _BYTES_PER_POINT = 12, 64
_MAX_ITERATIONS = 2**31 - 1


def fit_k_means(
    points: DataFrame, key: str, n_values: Column, attempts: int = 1, **params
) -> KMeansModel:
    """Fit k-means on ``features`` to convergence and return the lowest-cost model of all attempts.

    ``n_values`` is the number of values stored in each point's vector. Initial centroids are
    sampled by position, so the points are first partitioned and sorted by their unique ``key``.
    This makes the result independent of the input row order and the session.
    """
    n_bytes = points.select(
        sum_or_zero(n_values * _BYTES_PER_VALUE + _BYTES_PER_POINT)
    ).first()[0]
    n_partitions = 1 + n_bytes // _BYTES_PER_TASK
    sorted_points = points.repartition(n_partitions, key).sortWithinPartitions(key)
    # The block solver fails when there are fewer distinct points than clusters.
    params = {"solver": "row", "maxIter": _MAX_ITERATIONS, **params}
    sorted_points.persist()
    try:
        models = [
            KMeans(seed=seed, **params).fit(sorted_points) for seed in range(attempts)
        ]
    finally:
        sorted_points.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost)
