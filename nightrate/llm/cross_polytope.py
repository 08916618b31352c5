"""Multiprobe cross-polytope LSH for unit vectors (Andoni et al., 2015)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from nightrate.llm.arrays import GOLDEN_GAMMA, mix64, generate_salts

_MIN_WIDTH = 64
_TRIAL_PAIRS = 1000
_TRIAL_VALUES_PER_BATCH = 1 << 20


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalised fast Walsh-Hadamard transform to each column."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty_like(columns)
        np.add(columns[0::2], columns[1::2], out=transformed[:half])
        np.subtract(columns[0::2], columns[1::2], out=transformed[half:])
        columns = transformed
    return columns


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise nonzero rows in double precision, rescaling first to avoid overflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def padded_width(dimensions: int) -> int:
    """Return the power-of-two width that vectors of this dimension are zero-padded to."""
    return max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """``n_tables`` hash tables, each keyed by the nearest signed axes of ``n_hashes`` rotations."""

    n_hashes: int
    n_tables: int
    n_probes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        dimensions: int,
        cosine: float,
        miss_rate: float,
        n_probes: int,
    ):
        """Choose ``n_hashes`` to limit false positives and ``n_tables`` to meet ``miss_rate``.

        The per-table collision probability at exactly ``cosine`` is estimated from random pairs.
        It does not depend on the data, because the rotations are also random.
        """
        n_buckets = 32 * max(n_vectors, 1)
        width = padded_width(dimensions)
        lsh = cls(math.ceil(math.log(n_buckets, 2 * width)), 1, n_probes)
        rng = np.random.default_rng(0)
        batch_size = max(_TRIAL_VALUES_PER_BATCH // width, 1)
        sizes = (
            min(batch_size, _TRIAL_PAIRS - i)
            for i in range(0, _TRIAL_PAIRS, batch_size)
        )
        n_collisions = sum(
            lsh._meetings(rng.normal(size=(2, n, width)), cosine) for n in sizes
        )
        collision_prob = (n_collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(lsh, n_tables=math.ceil(math.log(miss_rate, 1 - collision_prob)))

    def _meetings(self, noise: np.ndarray, cosine: float) -> int:
        """Count collisions among pairs built from two random matrices at similarity ``cosine``."""
        left, other = map(unit_rows, noise)
        orthogonal = unit_rows(other - left * (left * other).sum(axis=1, keepdims=True))
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_keys = self.buckets(left)
        right_keys = self.buckets(right)
        return int(
            ((left_keys[:, :1] == right_keys) | (left_keys == right_keys[:, :1]))
            .any(axis=1)
            .sum()
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's bucket keys by table: its home bucket, then the likeliest probes."""
        columns = np.zeros(
            (padded_width(unit_vectors.shape[1]), len(unit_vectors)), np.float32
        )
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        shape = (self.n_tables, self.n_hashes, 3, len(columns), 1)
        signs = np.where(
            generate_salts(math.prod(shape), self.seed) & np.uint64(1), 1, -1
        )
        # Vectors of different dimensions are not comparable, so salt them into separate buckets.
        table_salts = generate_salts(self.n_tables, seed=unit_vectors.shape[1])
        tables = zip(signs.astype(np.float32).reshape(shape), table_salts, strict=True)
        return np.hstack([self._probe(columns, *table) for table in tables]).view(
            np.int64
        )

    def _probe(
        self, columns: np.ndarray, rotations: np.ndarray, salt: np.uint64
    ) -> np.ndarray:
        n = columns.shape[1]
        keys = np.full((n, 1), salt)
        costs = np.zeros((n, 1), np.float32)
        for rotation in rotations:
            rotated = columns
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            vertices, penalties = self._nearest_vertices(
                np.ascontiguousarray(rotated.T)
            )
            keys = (keys[:, :, None] * GOLDEN_GAMMA + vertices[:, None, :]).reshape(
                n, -1
            )
            costs = (costs[:, :, None] + penalties[:, None, :]).reshape(n, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            keys = mix64(np.take_along_axis(keys, best, 1))
            costs = np.take_along_axis(costs, best, 1)
        return keys

    def _nearest_vertices(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest signed axes and their squared gaps to the top magnitude."""
        magnitudes = np.abs(points)
        rows = np.arange(len(points))
        axes = np.empty((len(points), self.n_probes), np.int64)
        for probe in range(self.n_probes):
            axes[:, probe] = magnitudes.argmax(axis=1)
            magnitudes[rows, axes[:, probe]] = -1
        values = np.take_along_axis(points, axes, 1)
        penalties = np.square(np.abs(values[:, :1]) - np.abs(values))
        return (2 * axes + (values < 0)).view(np.uint64), penalties
