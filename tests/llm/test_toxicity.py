import numpy as np
import pyarrow as pa
import pytest

from reknock.llm.corpus import sample_labelled_texts
from reknock.llm.toxicity import Ftrl, _select_features, drop_toxic, fit_toxicity_model
from tests.compare import to_multiset, to_records
from tests.llm.made_up import (
    document,
    make_label_table,
    edge_case_documents,
    prose,
    table,
)


def example(n: int) -> tuple[str, int]:
    """Return a (text, label) pair. Toxic phrases are synthetic; two depend on word order alone."""
    phrase, label = [
        ("“Grobnik”!", 1),
        ("wet sock", 1),
        (f"go {prose(n, 1)}{n} away", 1),
        ("sock wet", 0),
        (f"away {prose(n, 1)}{n} go", 0),
        ("", 0),
    ][n % 6]
    return f"{prose(n, 20)} {phrase} {prose(10_000 + n, 20)}", label


@pytest.fixture(scope="module")
def model(spark):
    rows = [document(n, example(n)[0]) for n in range(600)]
    labels = [(n, example(n)[1]) for n in range(600)] + [
        (-1, 0),
        (-2, None),
        (None, 1),
        (-7, 0),
    ]
    documents = table(spark, [*rows, *edge_case_documents()])
    return fit_toxicity_model(documents, make_label_table(spark, "toxic", labels))


def collect_scores(spark, model, rows) -> dict:
    return dict(table(spark, rows).select("doc_id", model.score()).collect())


def test_detects_toxic_unigrams_bigrams_and_skip_grams_in_held_out_data(spark, model):
    scores = collect_scores(
        spark, model, [document(n, example(n)[0]) for n in range(600, 900)]
    )
    assert {n: int(score >= 0.5) for n, score in scores.items()} == {
        n: example(n)[1] for n in scores
    }
    assert 0 < len(model.weights) < 100 and model.weights.all()


def test_detects_single_toxic_term_at_end_of_long_text(spark, model):
    long_text = prose(1, 120_000)
    scores = collect_scores(
        spark, model, [document(0, long_text), document(1, f"{long_text} grobnik")]
    )
    assert scores[0] < 0.5 <= scores[1]


def test_features_do_not_cross_document_boundaries(spark, model):
    scores = collect_scores(
        spark, model, [document(n, "sock ka ka ka ka wet") for n in range(9)]
    )
    assert len(set(scores.values())) == 1


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    documents = table(spark, [document(1, "GROBNIK"), *edge_case_documents()])
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        edge_case_documents(), "doc_id", "text"
    )


def test_rare_term_is_selected_regardless_of_sharding(spark, monkeypatch):
    # "grobnik" is a synthetic toxic term.
    rows = [(f"{prose(n, 60)} grobnik", 1) for n in range(3)]
    rows += [(prose(n, 4), 0) for n in range(3, 29)] + [("", 0)]
    examples = spark.createDataFrame(rows, "text string, label int")
    single_shard_features = _select_features(examples, 50_000, 10.0)
    monkeypatch.setattr("reknock.llm.toxicity._SHARD_BYTES", 32)
    multi_shard_features = _select_features(examples, 50_000, 10.0)
    assert multi_shard_features.hashes.tolist() == single_shard_features.hashes.tolist()
    assert len(multi_shard_features.present_in(pa.array(["grobnik"]))[1]) == 3


def test_first_ftrl_update_matches_published_formula():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=2, epochs=1)
    weights = learner.fit([np.array([0])], np.array([1]), 2)
    assert weights.tolist() == pytest.approx([(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2), 0])


def test_sample_is_bounded_and_deduplicated(spark):
    documents = table(spark, [document(n, prose(n % 30, 5)) for n in range(90)])
    labels = make_label_table(spark, "toxic", [(n, 0) for n in range(5_000)])
    assert len(to_records(sample_labelled_texts(documents, labels, "toxic", 90))) == 30
    assert (
        0 < len(to_records(sample_labelled_texts(documents, labels, "toxic", 10))) <= 10
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    rows = [document(doc_id, "ka lo") for doc_id, _ in labels]
    model = fit_toxicity_model(
        table(spark, rows), make_label_table(spark, "toxic", labels)
    )
    assert collect_scores(spark, model, []) == {}
    assert 0 < collect_scores(spark, model, [document(1, "ka")])[1] < 0.5
