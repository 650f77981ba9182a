import random
from collections import Counter
from itertools import groupby

import pyarrow as pa

from reknock.plans.history import record_queue_history
from reknock.policy import REQUEST_KEY, PENDING
from reknock.sources.workspace import Workspace
from tests.compare import to_multiset
from tests.made_up import SCHEMAS, request
from tests.plans import run_with_plans


def test_history_plan_has_one_shuffle_and_no_sort(spark, awkward_dir, as_if_large):
    aggregation_plan, _ = run_with_plans(
        lambda: record_queue_history(spark, awkward_dir)
    )[1]
    assert aggregation_plan.count("Exchange") == 1
    assert "Sort" not in aggregation_plan


def test_version_ranges_track_state_changes_across_passes(
    spark, tables, work_dir, monkeypatch
):
    monkeypatch.setattr("reknock.plans.history._VERSIONS_PER_PASS", 3)
    rng = random.Random(7)
    variants = [
        request(i, e, s)
        for i in ("A", None)
        for e in ("e1", None)
        for s in (PENDING, None)
    ]
    snapshots = [[request("B", "e2"), *rng.choices(variants, k=8)] for _ in range(7)]
    workspace = Workspace(spark, tables(requests=snapshots[0]), work_dir)
    for rows in snapshots[1:]:
        workspace.queue.replace(
            spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["requests"]))
        )

    versions = [
        to_multiset(rows, *REQUEST_KEY, "profile_status", "retry_count")
        for rows in snapshots
    ]
    expected = Counter()
    for state in set().union(*versions):
        start = 0
        for row_count, group in groupby(version[state] for version in versions):
            end = start + len(list(group))
            if row_count:
                expected[
                    *state, start, end if end < len(snapshots) else None, row_count
                ] += 1
            start = end
    assert (
        to_multiset(record_queue_history(spark, workspace.data_dir, work_dir=work_dir))
        == expected
    )
