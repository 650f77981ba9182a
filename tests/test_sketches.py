"""Check that sketch estimates are within each job's error bounds of the exact results."""

import pytest

from reknock.sketches.heavy import approx_heavy_identifiers
from reknock.sketches.membership import approx_profile_membership
from reknock.sketches.sends import (
    approx_identifiers_reached,
    approx_send_latency,
    estimate_reach,
)
from reknock.sources.workspace import Workspace
from tests.compare import to_records, run_sql

RUN_MONTH_SQL = "strftime(attempted_at + INTERVAL 7 HOUR, '%Y-%m')"


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, awkward_dir, empty_dir) -> str:
    data_dirs = {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in to_records(run_sql(data_dir, sql))]


def test_reach_estimate_is_within_five_percent(spark, data_dir, work_dir):
    result_df = approx_identifiers_reached(spark, data_dir, work_dir=work_dir)
    estimates = to_records(result_df.sort("run_month"))
    monthly_ids = query_exact_rows(
        data_dir,
        f"SELECT {RUN_MONTH_SQL}, list(iden_no) FROM send_log"
        " WHERE delivered AND iden_no IS NOT NULL GROUP BY 1 ORDER BY 1",
    )
    cumulative_ids = set()
    for row, (month, reached_ids) in zip(estimates, monthly_ids, strict=True):
        cumulative_ids.update(reached_ids)
        assert (row["run_month"], row["n_sends"]) == (month, len(reached_ids))
        assert row["est_identifiers"] == pytest.approx(
            len(set(reached_ids)), rel=0.05, abs=2
        )
        assert row["est_identifiers_to_date"] == pytest.approx(
            len(cumulative_ids), rel=0.05, abs=2
        )

    sketches_df = Workspace(spark, data_dir, work_dir).table("reach_summaries").read()
    ids_in_range = {
        iden_no
        for month, ids in monthly_ids
        if "2023-09" <= month <= "2023-11"
        for iden_no in ids
    }
    assert estimate_reach(sketches_df, "2023-09", "2023-11") == pytest.approx(
        len(ids_in_range), rel=0.05
    )


def test_latency_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    estimates = to_records(
        approx_send_latency(spark, data_dir).sort("run_month", "delivered")
    )
    groups = query_exact_rows(
        data_dir,
        f"SELECT {RUN_MONTH_SQL}, delivered, list(latency_ms) FROM send_log"
        " WHERE latency_ms IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2",
    )
    for row, (month, delivered, latencies) in zip(estimates, groups, strict=True):
        assert (row["run_month"], row["delivered"]) == (month, delivered)
        assert row["n_attempts"] == len(latencies)
        for column, quantile in [("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)]:
            assert row[column] in latencies
            assert (
                sum(ms < row[column] for ms in latencies)
                <= (quantile + 0.002) * len(latencies) + 1
            )
            assert (
                sum(ms <= row[column] for ms in latencies)
                >= (quantile - 0.002) * len(latencies) - 1
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_identifiers(spark, data_dir):
    heavy_hitters = to_records(approx_heavy_identifiers(spark, data_dir))
    counts = dict(
        query_exact_rows(
            data_dir, "SELECT iden_no, count(iden_no) FROM requests GROUP BY 1"
        )
    )
    total = sum(counts.values())

    assert {iden_no for iden_no, n in counts.items() if n > 0.001 * total} <= {
        r["iden_no"] for r in heavy_hitters
    }
    for row in heavy_hitters:
        assert row["n_total"] == total
        assert counts[row["iden_no"]] >= 0.0005 * total
        assert abs(row["est_requests"] - counts[row["iden_no"]]) <= 0.0005 * total


def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, work_dir
):
    results = to_records(approx_profile_membership(spark, data_dir, work_dir=work_dir))
    known_ids = {
        iden_no
        for (iden_no,) in query_exact_rows(
            data_dir, "SELECT iden_no FROM profile_index"
        )
    }
    counts = query_exact_rows(
        data_dir,
        "SELECT iden_no, count(*) FROM requests WHERE iden_no IS NOT NULL GROUP BY 1",
    )

    assert sorted((row["iden_no"], row["n_requests"]) for row in results) == sorted(
        counts
    )
    assert all(
        row["maybe_has_profile"] for row in results if row["iden_no"] in known_ids
    )
    non_member_flags = [
        row["maybe_has_profile"] for row in results if row["iden_no"] not in known_ids
    ]
    assert sum(non_member_flags) <= 0.01 * len(non_member_flags) + 5
    filter_df = Workspace(spark, data_dir, work_dir).table("profile_filter").read()
    assert {dtype for _, dtype in filter_df.dtypes} == {"bigint"}
