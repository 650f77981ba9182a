"""Evaluate the models on held-out data."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reknock.models.profile_creation import predict_profile_creation
from reknock.models.same_person import link_same_person
from tests.compare import to_multiset, to_records, run_sql
from tests.made_up import request

OUTCOMES_SQL = """
    WITH starts AS (
      SELECT iden_no, min(created_at) AS began FROM requests WHERE iden_no IS NOT NULL GROUP BY 1
    ), profiles AS (
      SELECT iden_no, min(created_at) AS served FROM profile_index GROUP BY 1
    )
    SELECT iden_no, coalesce(served <= began + INTERVAL 1440 HOUR, false) AS got_profile
    FROM starts LEFT JOIN profiles USING (iden_no)
    WHERE began >= '2023-10-01' AND began < '2023-12-25'
"""

FINAL_PROFILES_SQL = """
    SELECT iden_no, min(profile_id) AS profile_id, bool_or(entry_id IS NULL) AS known
    FROM (FROM profile_index UNION ALL BY NAME FROM index_feed)
    WHERE iden_no IN (SELECT iden_no FROM requests)
    GROUP BY iden_no HAVING count(DISTINCT profile_id) = 1
"""


def read_report(work_dir: str, name: str) -> dict:
    (path,) = Path(work_dir, "reports", name).glob("[!.]*.json")
    return json.loads(path.read_text())


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.66), ("sf0.1", 0.7)])
def test_scores_meet_auc_threshold_and_are_calibrated(
    spark, sample_data, work_dir, scale, least_area
):
    data_dir = str(sample_data / scale)
    result = predict_profile_creation(spark, data_dir, work_dir=work_dir).toArrow()
    assert to_multiset(result, "iden_no", "got_profile") == to_multiset(
        run_sql(data_dir, OUTCOMES_SQL)
    )

    scores = result.to_pandas()
    labels = scores["got_profile"]
    auc = (scores["score"].rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= least_area
    assert scores["score"].mean() == pytest.approx(labels.mean(), abs=0.05)
    report = read_report(work_dir, "profile_creation")
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_later_request_state_does_not_leak_into_scores(spark, sample_data, tables):
    source_dir = sample_data / "sf0.001"
    requests = pq.read_table(source_dir / "requests.parquet")
    for name in ("profile_status", "retry_count", "updated_at"):
        null_column = pa.nulls(len(requests), requests[name].type)
        requests = requests.drop_columns(name).append_column(name, null_column)
    masked_dir = tables(
        requests=requests,
        profile_index=pq.read_table(source_dir / "profile_index.parquet"),
    )
    baseline_df = predict_profile_creation(spark, str(source_dir))
    assert to_multiset(predict_profile_creation(spark, masked_dir)) == to_multiset(
        baseline_df
    )


def test_scores_all_edge_case_rows(spark, awkward_dir, as_if_large):
    result = to_records(predict_profile_creation(spark, awkward_dir))
    assert to_multiset(result, "iden_no", "got_profile") == to_multiset(
        run_sql(awkward_dir, OUTCOMES_SQL)
    )
    assert all(0 <= row["score"] <= 1 for row in result)


@pytest.mark.parametrize("months", [(), (11,), (9, 11)])
def test_returns_scores_with_insufficient_training_data(spark, tables, months):
    rows = [
        request(f"ID{m}", "e1", created_at=datetime(2023, m, 1, tzinfo=UTC))
        for m in months
    ]
    result = to_records(
        predict_profile_creation(spark, tables(requests=rows, profile_index=[]))
    )
    assert [0 <= row["score"] <= 1 for row in result] == [True] * (11 in months)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_linkage_meets_precision_and_recall_thresholds(
    spark, sample_data, work_dir, scale
):
    data_dir = str(sample_data / scale)
    links = to_records(link_same_person(spark, data_dir, work_dir=work_dir))

    ground_truth = to_records(run_sql(data_dir, FINAL_PROFILES_SQL))
    known = {row["iden_no"]: row["profile_id"] for row in ground_truth if row["known"]}
    held_out = {
        row["iden_no"]: row["profile_id"] for row in ground_truth if not row["known"]
    }
    known_profiles = set(known.values())
    n_linkable = sum(profile in known_profiles for profile in held_out.values())
    is_correct = [
        held_out[row["iden_no"]] == known[row["known_iden_no"]]
        for row in links
        if row["iden_no"] in held_out and row["known_iden_no"] in known
    ]
    metrics = {
        "right_share": sum(is_correct) / len(is_correct),
        "found_share": sum(is_correct) / n_linkable,
    }

    assert len({row["iden_no"] for row in links}) == len(links)
    assert metrics["right_share"] >= 0.93 and metrics["found_share"] >= 0.75
    assert metrics.items() <= read_report(work_dir, "same_person").items()


def test_linkage_tolerates_typos_and_format_variants_but_excludes_namesakes(
    spark, tables, as_if_large
):
    def make_request(iden_no, first_name, last_name, birth_date):
        return request(
            iden_no,
            "e1",
            first_name=first_name,
            last_name=last_name,
            birth_date=birth_date,
        )

    requests, index_rows = [], []
    for i in range(10):
        birth_date = f"198{i}-03-07"
        for prefix, first_name in [
            ("a", "Malee"),
            ("b", "Malee" if i % 2 else "Males"),
        ]:
            requests.append(
                make_request(f"{prefix}{i}", first_name, "Sook", birth_date)
            )
            index_rows.append({"iden_no": f"{prefix}{i}", "profile_id": i})
        requests.append(make_request("placeholder", "Niran", "Chai", f"199{i}-05-04"))
    requests += [
        make_request("known", "Niran", "Chai", "1990-05-04"),
        make_request("padded", " NIRAN ", "Chai, Cha", "04/05/1990"),
        make_request("slipped", "Nirran", "Chai", "2533-05-04"),
        make_request("namesake", "Niran", "Chai", "1961-01-01"),
        make_request("twin", "Anan", "Chai", "1990-05-04"),
        make_request("nameless", None, " ", "1990-05-04"),
        make_request(None, "Niran", "Chai", "1990-05-04"),
    ]
    index_rows.append({"iden_no": "known", "profile_id": 99})

    links_df = link_same_person(
        spark, tables(requests=requests, profile_index=index_rows, index_feed=[])
    )
    pairs = set(to_multiset(links_df, "iden_no", "known_iden_no"))
    assert pairs == {("padded", "known"), ("slipped", "known")}


def test_returns_no_links_for_empty_tables(spark, empty_dir):
    assert link_same_person(spark, empty_dir).isEmpty()
