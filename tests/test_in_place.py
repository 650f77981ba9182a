"""Check that lookups that avoid shuffling wide rows return the same results as regular joins."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reknock.operators.in_place import left_anti_join, flag_key_matches
from reknock.operators.skew import anti_join, with_exists_flag
from reknock.plans.cycle import RunTables, run_cycle
from reknock.sources.table import ROW_POSITION_COLUMN, row_position
from reknock.sources.workspace import Workspace
from tests.compare import to_multiset
from tests.made_up import SCHEMAS, TRIGGER_BODY, make_links, request
from tests.plans import run_with_plans, find_shuffled_scans


@pytest.fixture
def run(spark, tables, work_dir, months, as_if_large):
    """Return a function that appends input rows, runs a cycle and returns its report and plans."""

    def append_and_run(**new_rows):
        workspace = Workspace(spark, tables(**new_rows), work_dir)
        reports = []

        def job():
            reports.append(
                run_cycle(TRIGGER_BODY, RunTables.of(workspace), workspace.clock)
            )
            return workspace.queue.read()

        plans = run_with_plans(job)[1]
        return reports[0], plans

    return append_and_run


@pytest.mark.parametrize(("max_blocks", "is_moved"), [(100, False), (3, True)])
def test_in_place_lookups_match_regular_joins(
    spark, tmp_path, as_if_large, monkeypatch, max_blocks, is_moved
):
    monkeypatch.setattr("reknock.operators.in_place.MAX_BLOCKS", max_blocks)
    key_expr = (
        "CASE id % 7 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    spark.range(9_000, numPartitions=3).selectExpr("id AS cargo", key_expr).write.save(
        f"{tmp_path}/t"
    )
    source_df = spark.read.parquet(f"{tmp_path}/t")
    positioned_df = source_df.withColumn(ROW_POSITION_COLUMN, row_position())
    lookup_df = spark.range(5_000).select(
        F.nullif(F.col("id") % 2_500 * 3, F.lit(3)).alias("key")
    )

    flagged_df, (plan,) = run_with_plans(
        lambda: flag_key_matches(positioned_df, lookup_df, ["key"], "found")
    )
    assert to_multiset(flagged_df) == to_multiset(
        with_exists_flag(source_df, lookup_df, ["key"], "found")
    )
    assert to_multiset(
        left_anti_join(positioned_df, lookup_df, ["key"])
    ) == to_multiset(anti_join(source_df, lookup_df, ["key"]))
    assert ("cargo" in "".join(find_shuffled_scans(plan))) == is_moved


def test_incremental_runs_do_not_shuffle_personal_detail_columns(run):
    runs = [
        run(
            requests=[request(iden_no, "e1") for iden_no in "ABCD"],
            profile_index=make_links("A"),
        ),
        run(profile_index=make_links("B")),
        run(
            requests=[request("A", "e2"), request("E", "e2")],
            profile_index=make_links("C"),
        ),
    ]
    assert [(r.newly_resolved, r.messages) for r, _ in runs] == [(1, 3), (1, 2), (2, 2)]
    for _, (staging_plan, *_) in runs:
        shuffled_scans = "".join(find_shuffled_scans(staging_plan))
        assert "iden_no" in shuffled_scans and "first_name" not in shuffled_scans


def test_overwritten_index_file_is_rescanned(spark, run, tables, work_dir):
    run(
        requests=[request(iden_no, "e1") for iden_no in "AB"],
        profile_index=make_links("A"),
    )
    (index_file,) = Path(tables(), "profile_index.parquet").glob("*.parquet")
    pq.write_table(
        pa.Table.from_pylist(make_links("B"), SCHEMAS["profile_index"]), index_file
    )
    run()
    queue_df = Workspace(spark, tables(), work_dir).queue.read(annotated=True)
    assert set(to_multiset(queue_df, "iden_no", "_outcome")) == {
        ("A", "untouched"),
        ("B", "newly_resolved"),
    }
