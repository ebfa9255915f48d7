"""Multi-probe locality-sensitive hashing (LSH) of unit vectors using the Voronoi cells of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import product

import numpy as np

from corpusml.llm.arrays import GOLDEN_GAMMA, hash_last_axis, mix64

_RANK = 8


def _shortest_vectors() -> np.ndarray:
    integer_vectors = [
        v for v in product((-1, 0, 1), repeat=_RANK) if v.count(0) == _RANK - 2
    ]
    half_integer_vectors = [
        v for v in product((-0.5, 0.5), repeat=_RANK) if sum(v) % 2 == 0
    ]
    return np.array(integer_vectors + half_integer_vectors)


# The 240 step vectors from a lattice point to the neighbours whose cells share a face with its own.
NEIGHBOUR_STEPS = _shortest_vectors()


def find_nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each vector along the last axis, using Conway and Sloane's decoder.

    E8 is the union of the integer vectors with an even sum and their coset shifted by 1/2 in every coordinate.
    """
    integer = _round_to_even_sum(points)
    shifted = _round_to_even_sum(points - 0.5) + 0.5
    integer_sq_dist, shifted_sq_dist = (
        np.square(points - nearest) @ np.ones(_RANK) for nearest in (integer, shifted)
    )
    return np.where((integer_sq_dist <= shifted_sq_dist)[..., None], integer, shifted)


def find_nearest_faces(
    residuals: np.ndarray, n_faces: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the block and step vector of each nearest face, given each point's per-block lattice residuals.

    All faces of a cell are equidistant from its centre, so the nearest have the largest step-residual dot product.
    E8 is invariant under coordinate permutations and an even number of sign flips, so each residual is
    sorted first. Only a few of the 240 steps then need to be scored.
    """
    order = np.argsort(-np.abs(residuals), axis=-1)
    sorted_residuals = np.take_along_axis(residuals, order, axis=-1)
    signs = np.copysign(1.0, sorted_residuals)
    signs[..., -1] *= signs.prod(axis=-1)
    steps = _find_candidate_steps(n_faces)
    row_indices = np.arange(len(residuals))
    scores = ((sorted_residuals * signs).reshape(-1, _RANK) @ steps.T).reshape(
        len(residuals), -1
    )
    for _ in range(n_faces):
        face = scores.argmax(axis=1)
        scores[row_indices, face] = -np.inf
        block, step_index = np.divmod(face, len(steps))
        step = np.empty((len(residuals), _RANK))
        np.put_along_axis(
            step,
            order[row_indices, block],
            steps[step_index] * signs[row_indices, block],
            axis=1,
        )
        yield block, step


@dataclass(frozen=True)
class LatticeHash:
    """LSH tables whose cells are products of E8 cells in random projections.

    With the defaults, two vectors with a cosine similarity of 0.95 collide with probability above 99%,
    regardless of dimension. About one in 100,000 unrelated pairs collides. Each additional block divides
    that rate by about 50 and needs twice as many tables, which pays off from roughly 10 million vectors.

    Attributes:
        n_tables: the number of independent projections.
        n_blocks: the number of eight-dimensional blocks per projection.
        n_probes: the number of neighbouring cells a vector probes per table, nearest first.
        width: the lattice scale, in multiples of the distance between vectors at the similarity threshold.
    """

    n_tables: int = 24
    n_blocks: int = 3
    n_probes: int = 3
    width: float = 6.0
    seed: int = 0

    def cells(
        self, unit_vectors: np.ndarray, threshold: float, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return cell keys by vector and table: the vector's own cell first, then the cells it probes."""
        n_vectors, n_dimensions = unit_vectors.shape
        projections = _generate_projections(self, n_dimensions)[:, tables].reshape(
            n_dimensions, -1
        )
        scale = self.width * np.sqrt(2 - 2 * threshold)
        points = (unit_vectors @ projections / scale).reshape(-1, self.n_blocks, _RANK)
        lattice_points = find_nearest_point(points)

        # A cell's key is linear in its coordinates, so a neighbour's key can be derived from the step alone.
        coefficients = mix64(
            np.arange(1, self.n_blocks * _RANK + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        base_keys = (2 * lattice_points).astype(np.int64).reshape(
            len(points), -1
        ) @ coefficients
        probe_keys = (
            base_keys
            + np.vecdot(
                (2 * step).astype(np.int64), coefficients.reshape(-1, _RANK)[block]
            )
            for block, step in find_nearest_faces(
                points - lattice_points, self.n_probes
            )
        )
        seeds = n_dimensions * self.n_tables + np.arange(self.n_tables)[tables, None]
        return hash_last_axis(
            np.column_stack([base_keys, *probe_keys]).reshape(
                n_vectors, len(seeds), -1, 1
            ),
            seeds,
        )


@lru_cache(maxsize=8)
def _generate_projections(lattice: LatticeHash, n_dimensions: int) -> np.ndarray:
    rng = np.random.default_rng([lattice.seed, n_dimensions])
    return rng.standard_normal(
        (n_dimensions, lattice.n_tables, lattice.n_blocks * _RANK)
    )


@cache
def _find_candidate_steps(n_faces: int) -> np.ndarray:
    """Return the steps that can rank in the top ``n_faces`` for a residual with ``x1 >= ... >= x7 >= |x8|``.

    These residuals form a cone. A step that scores at least as high as another on every extreme ray dominates it.
    """
    extreme_rays = np.vstack([np.tri(_RANK), np.append(np.ones(_RANK - 1), -1)])
    scores = NEIGHBOUR_STEPS @ extreme_rays.T
    n_dominating = (scores[:, None] <= scores).all(axis=-1).sum(axis=1)
    return NEIGHBOUR_STEPS[n_dominating <= n_faces]


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to the nearest integers. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points).reshape(-1, _RANK)
    odd_sum_rows = np.flatnonzero((rounded @ np.ones(_RANK)).astype(np.int64) & 1)
    errors = points.reshape(-1, _RANK)[odd_sum_rows] - rounded[odd_sum_rows]
    max_error_indices = np.abs(errors).argmax(axis=1)
    rounded[odd_sum_rows, max_error_indices] += np.copysign(
        1, errors[np.arange(len(odd_sum_rows)), max_error_indices]
    )
    return rounded.reshape(points.shape)
