"""Multi-probe locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

Each hash table applies a random 16-dimensional projection and a random shift, then quantizes both
halves to their nearest E8 points (Jégou et al., "Query-adaptative locality sensitive hashing",
2008). The result is the vector's primary cell. The neighbouring cells with the closest boundaries
are also probed. Two vectors collide in a table if the primary cell of one is among the primary and
probed cells of the other.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from reknock.llm.arrays import mix

# The 240 offsets from an E8 lattice point to its nearest neighbours.
E8_MINIMAL_VECTORS = np.array(
    [vector for vector in product((-1, 0, 1), repeat=8) if vector.count(0) == 6]
    + [vector for vector in product((-0.5, 0.5), repeat=8) if sum(vector) % 2 == 0]
)

_N_SUBSPACES = 2
_SKETCH_BITS = 256
# Per-dimension variance of a point distributed uniformly in an E8 cell.
_CELL_VARIANCE = 929 / 12_960
# Limits cell width by capping the probability that unrelated vectors share a primary cell.
_MAX_COLLISION_PROBABILITY = 0.005
_N_CALIBRATION_PAIRS = 2_000


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the E8 point nearest to each row: integers with an even sum, or those plus 0.5."""
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    use_integers = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """LSH parameters from which any task can deterministically rebuild the hash tables."""

    n_tables: int
    n_probes: int
    cell_width: float

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        cell_rows: int,
        n_probes: int,
    ) -> "LatticeHash":
        """Choose parameters so that each cell holds about ``cell_rows`` unrelated vectors.

        Uses enough tables for a ``recall`` fraction of the pairs at ``min_cosine`` to collide.
        """
        collision_prob = min(_MAX_COLLISION_PROBABILITY, cell_rows / max(n_vectors, 1))
        density = 4 * math.pi * collision_prob ** (1 / (4 * _N_SUBSPACES))
        single_table = cls(
            1, n_probes, math.sqrt(density / (1 - density * _CELL_VARIANCE))
        )

        # A pair's projections differ by Gaussian noise whose scale is proportional to its distance.
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (_N_CALIBRATION_PAIRS, 8 * _N_SUBSPACES))
        perturbed = rng.normal(
            points, math.sqrt(2 - 2 * min_cosine) / single_table.cell_width
        )
        a = single_table._cells_around(points)
        b = single_table._cells_around(perturbed)
        n_collisions = ((a[:, :1] == b) | (b[:, :1] == a)).any(axis=1).sum()
        miss_rate = 1 - (n_collisions + 1) / (_N_CALIBRATION_PAIRS + 2)
        return cls(
            math.ceil(math.log(1 - recall, miss_rate)),
            n_probes,
            single_table.cell_width,
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit IDs of each unit vector's primary and probed cells, table by table."""
        cell_ids = []
        for table_idx in range(self.n_tables):
            rng = np.random.default_rng([1, table_idx])
            projection = rng.normal(
                0, 1 / self.cell_width, (unit_vectors.shape[1], 8 * _N_SUBSPACES)
            )
            points = unit_vectors @ projection + rng.uniform(0, 2, 8 * _N_SUBSPACES)
            cell_ids.append(mix(self._cells_around(points).view(np.uint64) + table_idx))
        return np.hstack(cell_ids).view(np.int64)

    def first_meeting(
        self, cells: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the first cell in which rows ``a`` and ``b`` collide.

        Within each table, the primary cell of ``a`` is checked first.
        """
        collision_cells = np.zeros(len(a), np.int64)
        pending = np.arange(len(a))
        for table in np.hsplit(cells, self.n_tables):
            for indexed_rows, query_rows in ((a, b), (b, a)):
                primary_cells = table[indexed_rows[pending], 0]
                collides = (table[query_rows[pending]] == primary_cells[:, None]).any(
                    axis=1
                )
                collision_cells[pending[collides]] = primary_cells[collides]
                pending = pending[~collides]
        return collision_cells

    def _cells_around(self, points: np.ndarray) -> np.ndarray:
        """Return the primary and probed cell IDs for each point.

        A cell ID is linear in its lattice point, so each neighbour's ID takes a single addition.
        """
        coefficients = np.random.default_rng(2).integers(2**63, size=(_N_SUBSPACES, 8))
        subvectors = points.reshape(-1, 8)
        centres = nearest_lattice_points(subvectors)
        cell_ids = [
            (2 * centres).astype(np.int64).reshape(len(points), -1)
            @ coefficients.ravel()
        ]
        id_offsets = (
            coefficients @ (2 * E8_MINIMAL_VECTORS.T).astype(np.int64)
        ).ravel()
        probe_scores = ((subvectors - centres) @ E8_MINIMAL_VECTORS.T).reshape(
            len(points), -1
        )
        for _ in range(self.n_probes):
            neighbour_idx = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), neighbour_idx] = -np.inf
            cell_ids.append(cell_ids[0] + id_offsets[neighbour_idx])
        return np.column_stack(cell_ids)


def compute_sign_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Return each vector's sign bits for 256 random hyperplanes, packed as four 64-bit integers."""
    hyperplanes = np.random.default_rng(3).normal(
        size=(unit_vectors.shape[1], _SKETCH_BITS)
    )
    return np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)


def max_sketch_distance(min_cosine: float) -> int:
    """Return the maximum Hamming distance allowed between two sketches.

    The threshold is five standard deviations above the mean distance at ``min_cosine``.
    """
    flip_prob = math.acos(min_cosine) / math.pi
    return math.ceil(
        _SKETCH_BITS * flip_prob
        + 5 * math.sqrt(_SKETCH_BITS * flip_prob * (1 - flip_prob))
    )


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dim = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_dim] += np.where(
        points[odd_rows, worst_dim] >= rounded[odd_rows, worst_dim], 1, -1
    )
    return rounded
