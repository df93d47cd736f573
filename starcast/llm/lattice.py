"""Locality-sensitive hashing (LSH) of unit vectors using E8 lattice cells as buckets.

E8 is the best known lattice quantizer in eight dimensions, so it is more selective than a cubic
grid (Jégou et al., "Query Adaptative Locality Sensitive Hashing", 2008).
"""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

from starcast.llm.arrays import mix64

_DIMENSIONS = 8

# Projections are scaled so that two vectors at the threshold are this far apart in each lattice.
_THRESHOLD_SPACING = 0.5

# Number of random pairs sampled to estimate the collision probability.
_TRIALS = 4096


def _shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from an E8 lattice point to its nearest neighbours."""
    axes = np.eye(_DIMENSIONS)
    ints = [
        a * u + b * v
        for u, v in combinations(axes, 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_ints = [
        step for step in product((0.5, -0.5), repeat=_DIMENSIONS) if sum(step) % 2 == 0
    ]
    return np.array(ints + half_ints)


NEIGHBOUR_STEPS = _shortest_vectors()


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: all integers or all half-integers, with an even sum."""
    ints = _round_to_even_sum(points)
    half_ints = _round_to_even_sum(points - 0.5) + 0.5
    error_diff = np.square(points - half_ints).sum(-1) - np.square(points - ints).sum(
        -1
    )
    return np.where(error_diff[..., None] >= 0, ints, half_ints)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(_DIMENSIONS) == np.abs(error).argmax(-1)[..., None]
    return rounded + is_max_error * np.copysign(
        rounded.sum(-1, keepdims=True) % 2, error
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` hash tables, each projecting into `lattices` copies of E8.

    Each table assigns a vector to `probes` cells: its own and the nearest neighbouring ones.
    """

    scale: float
    lattices: int
    tables: int
    probes: int = 3
    seed: int = 0

    @classmethod
    def plan(
        cls,
        threshold: float,
        recall: float,
        n_vectors: int,
        cell_size: int,
        seed: int = 0,
    ) -> "LatticeHash":
        """Choose enough lattices that about `cell_size` of `n_vectors` unrelated vectors share a
        cell, and enough tables that a pair at `threshold` collides with probability `recall`.
        """
        radius = math.sqrt(max(2 - 2 * threshold, 1e-6))
        base = cls(
            _THRESHOLD_SPACING / radius / math.sqrt(_DIMENSIONS), 1, 1, seed=seed
        )
        p_collision = replace(base, probes=1)._chance_of_meeting(math.sqrt(2))
        load_factor = max(n_vectors, 1) * base.probes / cell_size
        tuned = replace(
            base, lattices=max(1, math.ceil(math.log(load_factor, 1 / p_collision)))
        )
        tables = math.log(1 - recall, 1 - tuned._chance_of_meeting(radius))
        return replace(tuned, tables=math.ceil(tables))

    def cells(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return the cell ids of each unit vector. Vectors in different `scopes` share no cells."""
        keys = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
            projection = rng.normal(0, self.scale, (unit_vectors.shape[1], self._width))
            keys.append(self._probe(unit_vectors @ projection, rng))
        return mix64(mix64(np.hstack(keys)) + scopes.view(np.uint64)[:, None]).view(
            np.int64
        )

    @property
    def _width(self) -> int:
        return self.lattices * _DIMENSIONS

    def _probe(self, projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the keys of each point's own and nearest cells in a randomly shifted lattice."""
        shape = (self.lattices, _DIMENSIONS)
        points = projected.reshape(-1, *shape) + rng.uniform(0, 2, shape)
        quantized = nearest_lattice_points(points)
        probe_scores = ((points - quantized) @ NEIGHBOUR_STEPS.T).reshape(
            len(points), -1
        )
        nearest = np.argpartition(-probe_scores, self.probes - 1)[:, : self.probes - 1]

        # Keys are linear in the coordinates, so each neighbour's key differs by a constant.
        weights = rng.integers(0, 2**64, shape, np.uint64)
        key = (_to_integer_coordinates(quantized) * weights).sum(axis=(1, 2))[:, None]
        key_deltas = (weights @ _to_integer_coordinates(NEIGHBOUR_STEPS).T).ravel()
        return np.hstack([key, key + key_deltas[nearest]])

    def _chance_of_meeting(self, distance: float) -> float:
        """Estimate the data-independent, per-table collision probability at `distance`."""
        rng = np.random.default_rng(0)
        left = rng.uniform(0, 2, (_TRIALS, self._width))
        right = left + rng.normal(0, self.scale * distance, left.shape)
        left_keys, right_keys = np.split(self._probe(np.vstack([left, right]), rng), 2)
        collisions = (left_keys[:, :, None] == right_keys[:, None, :]).any(axis=(1, 2))
        return (collisions.sum() + 1) / (_TRIALS + 2)


def _to_integer_coordinates(lattice_points: np.ndarray) -> np.ndarray:
    return (2 * lattice_points).astype(np.int64).view(np.uint64)
