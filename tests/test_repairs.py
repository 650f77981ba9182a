"""Repairs combined into a single write must match the same repairs applied sequentially."""

from reknock.plans.repairs import (
    correct_misspelt_identifiers,
    release_stranded_requests,
    repair_birth_dates,
    repair_queue,
)
from reknock.sources.workspace import Workspace
from tests.compare import to_multiset, to_records

REPAIRS = {
    "released": release_stranded_requests,
    "respelt": correct_misspelt_identifiers,
    "redated": repair_birth_dates,
}


def compare_repairs(spark, data_dir, base_dir) -> dict[str, int]:
    serial_dir = str(base_dir / "apart")
    combined_dir = str(base_dir / "together")
    counts = {
        flag: job(spark, data_dir, work_dir=serial_dir).count()
        for flag, job in REPAIRS.items()
    }
    changed_rows = to_records(repair_queue(spark, data_dir, work_dir=combined_dir))

    assert {flag: sum(row[flag] for row in changed_rows) for flag in REPAIRS} == counts
    queues = [
        Workspace(spark, data_dir, path).read("requests")
        for path in (serial_dir, combined_dir)
    ]
    assert to_multiset(queues[0]) == to_multiset(queues[1])
    assert len(list(base_dir.glob("together/requests/*-replace*.json"))) == 1
    return counts


def test_combined_repairs_match_sequential_on_sample_data(spark, sample_data, tmp_path):
    assert all(compare_repairs(spark, str(sample_data / "sf0.01"), tmp_path).values())


def test_combined_repairs_match_sequential_on_edge_cases(
    spark, awkward_dir, as_if_large, tmp_path
):
    assert any(compare_repairs(spark, awkward_dir, tmp_path).values())
