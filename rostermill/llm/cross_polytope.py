"""Cross-polytope hashing of vectors, with fast Hadamard rotations and multiprobe.

A hash is the signed axis nearest to the rotated vector. See Andoni, Indyk, Laarhoven, Razenshteyn
and Schmidt, "Practical and optimal LSH for angular distance", NeurIPS 2015.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pad shorter vectors, since low dimensions have few distinct Hadamard rotations.
_MIN_PADDED_DIMENSION = 32
_ROTATION_ROUNDS = 3
_VALUES_PER_BATCH = 65_536
_NUM_TRIAL_PAIRS = 1000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multiprobe cross-polytope LSH for finding near-duplicate vectors.

    Attributes:
        threshold: the minimum cosine similarity for two vectors to be near duplicates.
        miss_probability: the acceptable probability that a pair at the threshold does not collide
            in any hash table.
        hashes_per_table: a table has ``(2 * dimension) ** hashes_per_table`` buckets. Increase it
            when a single label has more vectors than buckets.
        probes: the number of buckets probed per vector and table, including its primary bucket.
    """

    threshold: float = 0.98
    miss_probability: float = 1e-6
    hashes_per_table: int = 3
    probes: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        min_count = min(self.hashes_per_table, self.probes)
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1 <= min_count):
            raise ValueError(f"A parameter is out of range in {self}")

    def tables_needed(self, dimension: int) -> int:
        """Estimate the table count from the collision rate of random pairs at the threshold."""
        rng = np.random.default_rng(self.seed)
        queries, orthogonal = rng.normal(
            size=(2, _NUM_TRIAL_PAIRS, _padded_dimension(dimension))
        )
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        orthogonal -= queries * (queries * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbors = (
            self.threshold * queries + math.sqrt(1 - self.threshold**2) * orthogonal
        )
        collisions = (
            (self.cells(queries, 0) == self.cells(neighbors, 0)[:, :1])
            .any(axis=1)
            .sum()
        )
        miss_rate = 1 - (collisions + 1) / (_NUM_TRIAL_PAIRS + 2)
        return math.ceil(math.log(self.miss_probability) / math.log(miss_rate))

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's buckets to probe in a table: primary first, then by likelihood."""
        padded_dim = _padded_dimension(vectors.shape[1])
        columns = np.zeros((padded_dim, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = rescale_vectors(vectors).T
        ranks = self._rank_choices()
        buckets = np.zeros((len(vectors), len(ranks)), np.int64)
        costs = np.zeros(buckets.shape, np.float32)
        for hash_index, rank in enumerate(ranks.T):
            rotated = rotate(
                columns, np.random.default_rng([self.seed, table, hash_index])
            ).T
            axes = np.argsort(-np.abs(rotated), axis=1)[:, rank]
            values = np.take_along_axis(rotated, axes, axis=1)
            buckets = buckets * 2 * padded_dim + 2 * axes + (values < 0)
            costs += (np.abs(values[:, :1]) - np.abs(values)) ** 2
        best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(buckets, best_indices, axis=1)

    def probe_lists(self, vector: Column | str, num_tables: int) -> Column:
        """Return the ``cells`` of a finite, non-zero vector across all tables as one flat array."""

        def compute_probes(vectors: pa.Array) -> pa.Array:
            rows = vectors.to_numpy(zero_copy_only=False)
            lengths = vectors.value_lengths()
            buckets = np.empty((len(rows), num_tables, self.probes), np.int64)
            for length in lengths.unique().to_pylist():
                indices = np.flatnonzero(lengths.to_numpy() == length)
                batch_size = max(1, _VALUES_PER_BATCH // _padded_dimension(length))
                for batch in np.split(
                    indices, range(batch_size, len(indices), batch_size)
                ):
                    matrix = np.stack(rows[batch])
                    buckets[batch] = np.stack(
                        [self.cells(matrix, t) for t in range(num_tables)], axis=1
                    )
            offsets = (
                np.arange(len(rows) + 1, dtype=np.int32) * num_tables * self.probes
            )
            return pa.ListArray.from_arrays(offsets, buckets.ravel())

        return F.arrow_udf(compute_probes, "array<long>")(vector)

    def _rank_choices(self) -> np.ndarray:
        """Return the axis rank to take from each hash, for every candidate probe bucket."""
        choices = product(
            range(min(self.probes, _MIN_PADDED_DIMENSION)), repeat=self.hashes_per_table
        )
        return np.array(
            [c for c in choices if math.prod(r + 1 for r in c) <= self.probes]
        )


def rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rotate column vectors by rounds of random signs and the fast Walsh-Hadamard transform."""
    dimension = len(columns)
    for _ in range(_ROTATION_ROUNDS):
        signs = (rng.integers(2, size=(dimension, 1)) * 2 - 1) / math.sqrt(dimension)
        columns = columns * signs.astype(columns.dtype)
        for level in range(dimension.bit_length() - 1):
            low, high = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
            columns = np.stack([low + high, low - high], axis=1).reshape(dimension, -1)
    return columns


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return float64 rows scaled by powers of two to avoid over/underflow, preserving cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _padded_dimension(dimension: int) -> int:
    return max(_MIN_PADDED_DIMENSION, 1 << (dimension - 1).bit_length())
