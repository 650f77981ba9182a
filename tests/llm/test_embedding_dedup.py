import numpy as np
import pytest

from reknock.llm.embedding_dedup import near_duplicate_vectors
from reknock.llm.lattice import E8_MINIMAL_VECTORS, LatticeHash, nearest_lattice_points
from tests.llm.made_up import (
    EMBEDDINGS_SCHEMA,
    connected_components,
    invalid_vectors,
    table,
)
from tests.plans import run_with_plans, find_unscalable_operators


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None]
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    centres = nearest_lattice_points(points)
    assert (
        len(E8_MINIMAL_VECTORS) == 240
        and (np.vecdot(E8_MINIMAL_VECTORS, E8_MINIMAL_VECTORS) == 2).all()
    )
    assert (centres.sum(axis=1) % 2 == 0).all() and (
        (centres - centres[:, :1]) % 1 == 0
    ).all()
    assert (2 * centres % 1 == 0).all() and (
        (points - centres) @ E8_MINIMAL_VECTORS.T <= 1
    ).all()


@pytest.mark.parametrize("n_vectors", [100, 10**7])
def test_pairs_at_threshold_collide_at_any_scale(n_vectors):
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(1_000, 64)))
    lsh = LatticeHash.sized_for(n_vectors, 0.9, recall=0.999, cell_rows=24, n_probes=2)
    cells = lsh.cells(np.vstack([vectors, make_vectors_at_cosine(rng, vectors, 0.9)]))
    indices = np.arange(1_000)
    assert (lsh.first_meeting(cells, indices, indices + 1_000) != 0).mean() >= 0.99
    assert (lsh.first_meeting(cells, indices, np.roll(indices, 1)) != 0).mean() < 0.25


def test_links_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(150, 32)))
    chain = [base_vectors[:1]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    vectors = np.vstack(
        [
            base_vectors,
            *chain[1:],
            make_vectors_at_cosine(rng, base_vectors[10:40], 0.91) * 1e20,
            make_vectors_at_cosine(rng, base_vectors[40:70], 0.89) * 1e-20,
            make_vectors_at_cosine(rng, base_vectors[[70] * 80], 0.99),
            base_vectors[[70] * 40 + [71] * 3],
        ]
    ).astype(np.float32)
    vectors = rng.permutation(vectors)
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], n == component_ids[n])
        for n in component_ids
    ]
    expected += [(row["vec_id"], 0, row["vec_id"], True) for row in invalid_vectors(32)]
    expected += [(1_000, 1, 1_000, True), (1_001, 1, 1_000, False)]

    rows = [
        {"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors.tolist())
    ]
    rows += [*invalid_vectors(32), rows[0], rows[1] | {"vec_id": None}]
    rows += [
        {"vec_id": 1_000, "embedding": [2.0]},
        {"vec_id": 1_001, "embedding": [3.0, 0.0]},
    ]
    result_df, plans = run_with_plans(
        lambda: near_duplicate_vectors(
            table(spark, rows, EMBEDDINGS_SCHEMA), block_rows=16
        )
    )
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(result_df.collect()) == sorted(expected)
    assert not find_unscalable_operators(plans)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
