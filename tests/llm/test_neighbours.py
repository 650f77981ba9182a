import numpy as np
import pytest

from reknock.llm.graph import Graph, build_edges, robust_prune
from reknock.llm.neighbours import build_index, search_index
from tests.llm.made_up import EMBEDDINGS_SCHEMA, invalid_vectors, table
from tests.plans import run_with_plans, find_unscalable_operators


def to_embedding_rows(vectors: np.ndarray) -> list[dict]:
    return [
        {"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors.tolist())
    ]


def brute_force_neighbours(vectors: np.ndarray) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_ids = [
            n for n in np.argsort(-scores, kind="stable")[:21].tolist() if n != query_id
        ][:20]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return neighbours


def search(spark, rows, shard_rows=None, **settings):
    embeddings_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    index = build_index(embeddings_df, shard_rows=shard_rows)
    return search_index(index, embeddings_df.filter("vec_id % 20 = 0"), **settings)


@pytest.mark.parametrize("shape", ["even", "clustered", "of many lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4_000, 64))
    if shape == "clustered":
        vectors += 8 * rng.normal(size=(12, 64))[rng.integers(12, size=4_000)]
    if shape == "of many lengths":
        vectors *= rng.lognormal(0, 0.7, (4_000, 1))
    vectors = vectors.astype(np.float32)
    actual, plans = run_with_plans(
        lambda: search(spark, to_embedding_rows(vectors), 2_000, block_rows=120)
    )
    actual = {(query_id, n): score for query_id, _, n, score in actual.collect()}
    expected = {
        (query_id, n): score
        for query_id, _, n, score in brute_force_neighbours(vectors)
    }
    assert len(actual) == len(expected)
    assert len(actual.items() & expected.items()) >= 0.95 * len(expected)
    assert not find_unscalable_operators(plans)


@pytest.mark.parametrize("n_vectors", [7, 150])
def test_handles_ties_duplicates_and_invalid_rows(spark, n_vectors):
    vectors = np.random.default_rng(0).integers(1, 4, (n_vectors, 4)).astype(np.float32)
    vectors[::3], vectors[1] = 3, -1
    rows = to_embedding_rows(vectors)
    rows += [*invalid_vectors(4), rows[0], rows[3] | {"vec_id": None}]
    assert sorted(
        search(spark, rows, shard_rows=80).collect()
    ) == brute_force_neighbours(vectors)


@pytest.mark.parametrize("rows", [[], [{"vec_id": 0, "embedding": [1.0]}]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(spark, rows).collect() == []


def test_robust_prune_prefers_diverse_directions_over_nearer_neighbours():
    angles = np.radians([0, 10, 12, -40, 100])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    candidates = np.array([[4, 3, 2, 1, 1, 0]])
    assert robust_prune(unit_vectors, np.array([0]), candidates, 4, 1.0).tolist() == [
        [1, 3, 0, 0]
    ]
    assert robust_prune(unit_vectors, np.array([0]), candidates, 4, 1.2).tolist() == [
        [1, 3, 4, 0]
    ]


def test_full_width_beam_search_reaches_every_node():
    unit_vectors = np.random.default_rng(0).normal(size=(300, 16)).astype(np.float32)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    graph = Graph(
        unit_vectors, np.ones(300, np.float32), build_edges(unit_vectors, 2, 8, 1.2)
    )
    assert sorted(graph.search(unit_vectors[:1], 300)[0][0]) == list(range(300))
