import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reknock.llm import jobs
from tests.compare import to_records
from tests.llm.made_up import (
    document,
    replace_words,
    make_label_table,
    edge_case_documents,
    prose,
    table,
)


def write(spark, folder, rows, labels) -> str:
    table(spark, rows).write.parquet(str(folder / "documents.parquet"))
    make_label_table(spark, "toxic", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [
        document(n, prose(n, 300), source="web" if n % 9 else "books")
        for n in range(200)
    ]
    # "grobnik" is a synthetic toxic term.
    toxic = [document(n, f"{prose(n, 40)} grobnik") for n in range(200, 260)]
    duplicates = [
        document(300, clean[0]["text"]),
        document(301, replace_words(clean[1]["text"], 50)),
    ]
    labels = [(n, int(n >= 200)) for n in range(0, 260, 2)]
    data_dir = write(
        spark, tmp_path, [*clean, *toxic, *duplicates, *edge_case_documents()], labels
    )

    docs_df = original_df = jobs.read_table(spark, data_dir, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = input_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        assert name == "packing" or docs_df.schema == original_df.schema

    assert dropped_ids["toxicity"] == set(range(200, 260))
    assert dropped_ids["language_id"] == {-1, -2, -3, -4, -8}
    assert dropped_ids["near_dedup"] == {300, 301}
    assert dropped_ids["source_mixing"] and dropped_ids["source_mixing"].isdisjoint(
        range(0, 200, 9)
    )
    assert not dropped_ids["packing"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).collect() == []


@pytest.mark.parametrize(
    "job, name, column, fold, n_folds",
    [
        (jobs.identify_languages, "documents", "lang", 2, 4),
        (jobs.score_quality, "labels", "quality", 2, 4),
        (jobs.score_toxicity, "labels", "toxic", 0, 5),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_data, tmp_path, job, name, column, fold, n_folds
):
    """Corrupt the held-out labels: a job that trained on them would reproduce some of the errors."""
    data_dir = sample_data / "sf0.01"
    tables = {
        n: pq.read_table(data_dir / f"{n}.parquet") for n in ("documents", "labels")
    }
    rows = tables[name].to_pylist()
    held_out = [
        row for row in rows if zlib.crc32(b"%d" % row["doc_id"]) % n_folds == fold
    ]
    true_labels = {row["doc_id"]: row[column] for row in held_out}
    for row in rows:
        if row["doc_id"] in true_labels:
            row[column] = "xx" if column == "lang" else 1 - row[column]
    tables[name] = pa.Table.from_pylist(rows, tables[name].schema)
    for table_name, arrow_table in tables.items():
        pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")

    predictions = {row["doc_id"]: row for row in to_records(job(spark, str(tmp_path)))}
    assert len(predictions) == len(tables["documents"])
    assert all(
        predictions[row["doc_id"]]["held_out"] == (row["doc_id"] in true_labels)
        for row in rows
    )
    prediction_col = "lang_pred" if column == "lang" else "predicted"
    assert sum(
        predictions[n][prediction_col] == true_labels[n] for n in true_labels
    ) >= 0.95 * len(true_labels)
