import math
from collections import Counter

import numpy as np
import pytest

from reknock.llm.language import fit_language_model, keep_known_languages
from tests.compare import to_multiset, to_records
from tests.llm.made_up import SYLLABLES, document, edge_case_documents, prose, table

TRAINING_DOCUMENTS = [
    document(n, prose(n, 40, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [document(99, None, "dd"), document(98, "x", None)]
    return fit_language_model(table(spark, [*TRAINING_DOCUMENTS, *invalid_rows]))


def collect_predictions(spark, model, rows):
    predictions_df = table(spark, rows).select("doc_id", model.predict().alias("found"))
    return to_records(predictions_df.select("doc_id", "found.*"))


def reference_code_length(lang: str, text: str, order: int = 3) -> float:
    """Compute the code length in bits, byte by byte, using PPM with escape method C and exclusions."""
    context_counts = {}
    for row in TRAINING_DOCUMENTS:
        data = b" " * order + row["text"].encode()
        for end in range(order, len(data) if row["lang"] == lang else 0):
            for length in range(order + 1):
                context_counts.setdefault(data[end - length : end], Counter())[
                    data[end]
                ] += 1
    bits = 0.0
    data = b" " * order + text.lower().encode()
    for end in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if byte_counts := context_counts.get(data[end - length : end]):
                total = sum(
                    n for byte, n in byte_counts.items() if byte not in excluded
                ) + len(byte_counts)
                bits += math.log2(total / byte_counts.get(data[end], len(byte_counts)))
                if data[end] in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_implementation(spark, model):
    texts = [prose(50, 9, "bb"), "Kalo? quix 中 schün", "k", "ka при zu"]
    rows = [document(n, text) for n, text in enumerate(texts)]
    for prediction in collect_predictions(spark, model, rows):
        text = texts[prediction["doc_id"]]
        bits = {lang: reference_code_length(lang, text) for lang in SYLLABLES}
        min_bits = min(bits.values())
        assert prediction["lang_pred"] == min(bits, key=bits.get)
        assert prediction["bits_per_byte"] == pytest.approx(
            min_bits / len(text.encode())
        )
        assert prediction["score"] == pytest.approx(
            1 / sum(2 ** (min_bits - b) for b in bits.values())
        )


@pytest.mark.parametrize("context", [b"kal", b"zka", b"qqq", b"   "])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context, "little") + (np.arange(256) << 24)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_classifies_unseen_documents_using_full_text(spark, model):
    langs = [*SYLLABLES] * 10
    rows = [document(n, prose(100 + n, 6, lang), None) for n, lang in enumerate(langs)]
    rows.append(
        document(len(langs), prose(1, 50_000, "aa") + " " + prose(1, 90_000, "cc"))
    )
    predictions = collect_predictions(spark, model, rows)
    assert {row["doc_id"]: row["lang_pred"] for row in predictions} == dict(
        enumerate([*langs, "cc"])
    )


def test_handles_edge_case_documents(spark):
    rows = [*TRAINING_DOCUMENTS, *edge_case_documents()]
    predictions = collect_predictions(
        spark, fit_language_model(table(spark, rows)), rows
    )
    assert to_multiset(predictions, "doc_id") == to_multiset(rows, "doc_id")
    undetermined = {
        (row["doc_id"], row["score"])
        for row in predictions
        if row["lang_pred"] == "und"
    }
    assert undetermined == {(-1, 0), (-2, 0), (-3, 0), (-4, 0)}


def test_breaks_ties_alphabetically_and_respects_max_grams(spark):
    rows = [document(1, "ka " * 50 + prose(1, 50), lang) for lang in ("zz", "yy")]
    model = fit_language_model(table(spark, rows), max_grams=40)
    assert sum(len(tree.depths[-1].grams) for tree in model.trees.values()) <= 40
    assert to_multiset(
        collect_predictions(spark, model, rows), "lang_pred", "score"
    ) == {("yy", 0.5): 2}


def test_keeps_rare_ngrams_of_high_volume_language(spark):
    rows = [document(1, "ka " * 800_000, "aa"), document(2, "quiz9", "aa")]
    rows.append(document(3, "zu qi", "bb"))
    model = fit_language_model(table(spark, rows))
    assert set(model.trees["aa"].depths[0].grams) == set(b"ka quiz9")
    assert collect_predictions(spark, model, rows[1:2])[0]["lang_pred"] == "aa"


@pytest.mark.parametrize("order, n_held", [(1, 0), (3, 0), (3, 1), (6, 2)])
def test_max_grams_does_not_change_predictions(spark, order, n_held):
    training_df = table(spark, TRAINING_DOCUMENTS)
    full_model = fit_language_model(training_df, order)
    tree_sizes = sorted(
        len(tree.depths[-1].grams) for tree in full_model.trees.values()
    )
    bounded_model = fit_language_model(
        training_df, order, max_grams=sum(tree_sizes[:n_held]) + 1
    )
    rows = [
        *TRAINING_DOCUMENTS[:3],
        document(50, "Kalo? quix 中 schün"),
        *edge_case_documents()[:5],
    ]
    columns = "doc_id", "lang_pred", "score", "bits_per_byte"
    actual, expected = (
        to_multiset(collect_predictions(spark, m, rows), *columns)
        for m in (bounded_model, full_model)
    )
    assert actual == expected
    assert len(bounded_model.trees) == n_held
    assert keep_known_languages(training_df, bounded_model).count() == len(
        TRAINING_DOCUMENTS
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    unknown_lang_row = document(-20, "αυτό δεν είναι γνωστή γλώσσα")
    documents_df = table(
        spark, [*TRAINING_DOCUMENTS[:3], *edge_case_documents()[:5], unknown_lang_row]
    )
    filtered_df = keep_known_languages(documents_df, model, ["aa", "cc"])
    assert filtered_df.columns == documents_df.columns
    assert sorted(row["doc_id"] for row in to_records(filtered_df)) == [-5, 0, 2]


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(table(spark, []))
    assert collect_predictions(spark, model, []) == []
    assert (
        collect_predictions(spark, model, TRAINING_DOCUMENTS[:1])[0]["lang_pred"]
        == "und"
    )
