import numpy as np
import pyarrow as pa
import pytest

from reknock.llm.network import fit_network, fit_temperature, sigmoid
from reknock.llm.quality import (
    QUALITY_THRESHOLD,
    compute_context_sums,
    fit_quality_model,
    random_index_positions,
)
from reknock.llm.text import SPLIT_KEEP_SYMBOLS, split_words
from tests.llm.made_up import (
    document,
    make_label_table,
    edge_case_documents,
    prose,
    table,
)


def example(n: int) -> tuple[str, int]:
    """Return a (text, quality label) pair. Two in five texts are deliberately corrupted."""
    words = prose(n, 40 + n % 50).split()
    corrupted = {0: " | ".join(words), 1: " ".join(words[:2] * 30)}
    return corrupted.get(n % 5, " ".join(words)), int(n % 5 not in corrupted)


def test_context_vectors_sum_neighbour_index_vectors(spark):
    texts = [prose(n, 12) + "?! ka" for n in range(9)] + ["", "alone"]
    n_slots, width = 64, 8
    index_vectors = np.zeros((n_slots, width), int)
    for positions, sign in zip(random_index_positions(n_slots, width), (1, -1, 1, -1)):
        index_vectors[np.arange(n_slots), positions] += sign
    expected = np.zeros((n_slots, width + 1), int)
    for text in texts:
        slots = (
            split_words(pa.array([text]), SPLIT_KEEP_SYMBOLS).hashes() % n_slots
        ).tolist()
        np.add.at(expected[:, width], slots, 1)
        for left, right in zip(slots, slots[1:]):
            expected[right, :width] += index_vectors[left]
            expected[left, :width] += np.roll(index_vectors[right], 1)
    documents = table(spark, [document(1, text) for text in [*texts, None]])
    actual = dict(compute_context_sums(documents, n_slots, width).collect())
    assert actual == {
        slot: row.tolist() for slot, row in enumerate(expected) if row[width]
    }


def test_scores_held_out_and_edge_case_documents(spark):
    rows = [*(document(n, example(n)[0]) for n in range(600)), *edge_case_documents()]
    labels = [(n, example(n)[1]) for n in range(400)] + [
        (-1, 0),
        (-2, None),
        (None, 1),
        (-7, 1),
    ]
    documents = table(spark, rows)
    model = fit_quality_model(documents, make_label_table(spark, "quality", labels))
    scored_rows = documents.select("doc_id", model.score()).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert (
        sum((scores[n] >= QUALITY_THRESHOLD) == example(n)[1] for n in range(400, 600))
        >= 198
    )
    assert scores[-1] == scores[-2] == scores[-3] == 0


def test_empty_training_set_yields_neutral_score(spark):
    model = fit_quality_model(table(spark, []), make_label_table(spark, "quality", []))
    assert table(spark, []).select(model.score()).collect() == []
    assert table(spark, [document(1, "ka")]).select(model.score()).first()[0] == 0.5


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2_000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:1_500], labels[:1_500])
    assert (
        (network.probabilities(points[1_500:]) > 0.5) == labels[1_500:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
