"""Approximate nearest neighbour search graph for one shard of vectors.

Implements the Vamana graph (Subramanya et al., "DiskANN", 2019), inserting nodes in batches of
increasing size (Manohar et al., "ParlayANN", 2024) so that each step is vectorized over many nodes.
Edges are chosen by cosine distance, while searches rank by inner product with the query.
"""

from dataclasses import dataclass

import numpy as np

from reknock.llm.arrays import lengths_to_row_indices, concat_ranges, run_offsets

_N_ENTRY_POINTS = 8
_EXPANDED_PER_STEP = 4
# Number of initial search path steps used as long-range edge candidates, besides the final beam.
_TRAIL_STEPS = 8
_ROW_BATCH_SIZE = 128

# A beam entry is packed into one integer that sorts by descending score. From high bits to low, it
# holds the score, the node ID, and a flag set once the node has been expanded.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """Unit vectors, their relative norms, and adjacency lists padded with self-loops."""

    directions: np.ndarray
    lengths: np.ndarray
    edges: np.ndarray

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search and return each query's top nodes, best first, and its search path.

        Both are padded with -1. The entry points are the first nodes and the largest-norm vectors.
        """
        top_norm_nodes = np.argsort(-self.lengths, kind="stable")[:_N_ENTRY_POINTS]
        entry_points = np.union1d(np.arange(len(top_norm_nodes)), top_norm_nodes)
        results = [
            self._walk(batch, entry_points, beam_width)
            for batch in _split_into_batches(queries)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        n_nodes = len(self.edges)
        visited = np.zeros(len(queries) * n_nodes, bool)

        def visit(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            cosines = (self.directions.take(nodes, axis=0) @ queries[rows, :, None])[
                :, :, 0
            ]
            bits = (-cosines * self.lengths[nodes]).view(np.int32).astype(np.int64)
            candidates = (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | nodes << 1
            flat_idx = rows[:, None] * n_nodes + nodes
            candidates = np.where(visited[flat_idx], _EMPTY_ENTRY, candidates)
            visited[flat_idx] = True
            return candidates

        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        paths = np.full((len(queries), _TRAIL_STEPS), _EMPTY_ENTRY)
        rows, step = np.arange(len(queries)), 0
        candidates = [visit(rows, np.tile(entry_points, (len(rows), 1)))]
        while len(rows):
            beams[rows] = beam = np.sort(np.hstack([beams[rows], *candidates]), axis=1)[
                :, :beam_width
            ]
            paths[rows, step : step + 1] = beam[:, :1]
            rows, step, candidates = rows[~(beam & 1).all(axis=1)], step + 1, []
            for _ in range(_EXPANDED_PER_STEP):
                best = (beams[rows] & 1).argmin(axis=1)
                beams[rows, best] |= 1
                candidates.append(
                    visit(rows, self.edges[_decode_node_ids(beams[rows, best])])
                )
        return _decode_node_ids(beams), _decode_node_ids(paths)


def build_edges(
    unit_vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists with ``degree + 1`` edges per node. Vectors must be in random order.

    The extra edge points to the next node, forming a ring, so that a wide enough beam can reach
    every node regardless of how the other edges were pruned.
    """
    n_nodes = len(unit_vectors)
    edges = np.tile(np.arange(n_nodes)[:, None], degree)
    n_added = 1
    while n_added < n_nodes:
        new_nodes = np.arange(n_added, min(n_nodes, n_added + 1 + n_added // 4))
        partial_graph = Graph(
            unit_vectors[:n_added], np.ones(n_added, np.float32), edges[:n_added]
        )
        candidates = np.hstack(
            partial_graph.search(unit_vectors[new_nodes], min(beam_width, n_added))
        )
        candidates = np.where(candidates < 0, new_nodes[:, None], candidates)
        edges[new_nodes] = robust_prune(
            unit_vectors, new_nodes, candidates, degree, alpha
        )
        targets, sources = _reverse_edges(new_nodes, edges[new_nodes], degree // 2)
        candidates = np.hstack([edges[targets], sources])
        edges[targets] = robust_prune(unit_vectors, targets, candidates, degree, alpha)
        n_added += len(new_nodes)

    successors = np.roll(np.arange(n_nodes), -1)
    has_ring_edge = (edges == successors[:, None]).any(axis=1)
    return np.column_stack(
        [edges, np.where(has_ring_edge, np.arange(n_nodes), successors)]
    )


def robust_prune(
    unit_vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select at most ``degree`` of each node's candidate neighbours, nearest first.

    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is.
    A first pass with a factor of 1 selects long-range edges before short ones fill all the slots.
    """
    edges = np.tile(nodes[:, None], degree)
    for rows in _split_into_batches(np.arange(len(nodes))):
        batch_nodes = nodes[rows, None]
        neighbours = np.sort(candidates[rows], axis=1)
        distances = (
            1 - (unit_vectors[neighbours] @ unit_vectors[batch_nodes].mT)[:, :, 0]
        )
        distances[
            (neighbours == batch_nodes) | (np.diff(neighbours, axis=1, prepend=-1) == 0)
        ] = np.inf
        order = distances.argsort(axis=1, kind="stable")
        neighbours = np.take_along_axis(neighbours, order, 1)
        distances = np.take_along_axis(distances, order, 1)
        vectors = unit_vectors[neighbours]
        pairwise_distances = 1 - vectors @ vectors.mT.copy()

        selected = np.zeros(neighbours.shape, bool)
        free_slots = np.full(len(rows), degree)
        for factor in (1, alpha):
            occludes = pairwise_distances <= distances[:, None, :] / np.float32(
                factor**2
            )
            excluded = np.isinf(distances) | selected
            for rank in range(neighbours.shape[1]):
                accepted = ~excluded[:, rank] & (free_slots > 0)
                selected[:, rank] |= accepted
                free_slots -= accepted
                excluded |= occludes[:, rank] & selected[:, rank, None]
        edges[
            np.repeat(rows, degree - free_slots), concat_ranges(0, degree - free_slots)
        ] = neighbours[selected]
    return edges


def _reverse_edges(
    nodes: np.ndarray, edges: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct edge target and up to ``limit`` source nodes that rank it highest."""
    dst = edges.T.ravel()
    src = np.tile(nodes, edges.shape[1])
    order = dst.argsort(kind="stable")
    runs = run_offsets(dst[order])
    targets = dst[order[runs[:-1]]]
    n_sources = np.minimum(np.diff(runs), limit)
    sources = np.tile(targets[:, None], limit)
    sources[lengths_to_row_indices(n_sources), concat_ranges(0, n_sources)] = src[
        order[concat_ranges(runs[:-1], n_sources)]
    ]
    return targets, sources


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, -1, (entries & 0xFFFFFFFF) >> 1)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROW_BATCH_SIZE, len(rows), _ROW_BATCH_SIZE))
