"""Multi-probe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each vector is
rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the
nearest signed axis. A table's bucket id concatenates several such hashes. The next-nearest axes
give the other buckets most likely to contain the vector's neighbours.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_AXIS_BITS = 6
_AXES = 1 << _AXIS_BITS
_TRANSFORMS = 3
_TRIAL_PAIRS, _TRIAL_DIMENSION = 4_000, 256


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    length = len(columns)
    result = np.ascontiguousarray(columns / math.sqrt(length))
    for level in range(length.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def buckets_collide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check whether either vector probes the other's primary bucket, given one table's buckets."""
    return (left == right[..., :1]).any(axis=-1) | (right == left[..., :1]).any(axis=-1)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH scheme with ``tables`` independent hash tables of ``2 ** bits`` buckets each."""

    bits: int
    tables: int
    probes: int
    seed: int = 0

    def tuned(self, cosine: float, recall: float) -> "CrossPolytopeHash":
        """Return a copy with enough tables to reach ``recall`` at the given cosine similarity."""
        rng = np.random.default_rng(self.seed)
        left, noise = rng.standard_normal((2, _TRIAL_PAIRS, _TRIAL_DIMENSION))
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        n_collisions = buckets_collide(
            self._table_buckets(left, 0), self._table_buckets(right, 0)
        ).sum()
        collision_prob = (n_collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            self, tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, primary bucket first."""
        return np.stack(
            [self._table_buckets(vectors, table) for table in range(self.tables)], 1
        )

    def _rotated(self, vectors: np.ndarray, table: int, hash_idx: int) -> np.ndarray:
        n_vectors, dimension = vectors.shape
        columns = np.zeros(
            (max(_AXES, 1 << (dimension - 1).bit_length()), n_vectors), np.float32
        )
        columns[:dimension] = vectors.T
        rng = np.random.default_rng([self.seed, table, hash_idx])
        for signs in rng.choice(np.float32([-1, 1]), (_TRANSFORMS, len(columns), 1)):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def _table_buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        codes = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for hash_idx, bit_offset in enumerate(range(0, self.bits, _AXIS_BITS + 1)):
            # The last hash uses fewer axes to support an arbitrary number of bits.
            bits = min(_AXIS_BITS + 1, self.bits - bit_offset)
            axes = self._rotated(vectors, table, hash_idx)[:, : 1 << bits - 1]
            scores = np.concatenate([axes, -axes], axis=1)
            vertices = np.argsort(-scores, axis=1)[:, : self.probes]
            top_scores = np.take_along_axis(scores, vertices, axis=1)
            gaps = np.square(top_scores[:, :1] - top_scores)
            codes = (codes[:, :, None] << bits | vertices[:, None]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + gaps[:, None]).reshape(len(vectors), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return codes
