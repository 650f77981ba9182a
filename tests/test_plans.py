"""Physical plan checks for performance issues that only show up on large tables."""

import re

import pytest
from pyspark.sql.streaming import StreamingQuery

from reknock.audits.dead_letters import sample_dead_letters
from reknock.audits.sends import repeated_publishes
from reknock.catalog import equivalent_sql, jobs
from reknock.plans.cycle import reconcile_cycle
from reknock.plans.feeds import upsert_request_feed
from reknock.plans.queue_upkeep import mark_failed_requests
from reknock.plans.steps import bump_retry_counters, select_due_requests
from reknock.streaming.sends import stream_retry_budget
from reknock.streaming.triggers import stream_triggered_cycles
from tests.plans import run_with_plans, find_unscalable_operators


@pytest.fixture
def plans(spark, awkward_dir, as_if_large, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    return lambda job: run_with_plans(lambda: job(spark, awkward_dir))[1]


@pytest.mark.parametrize(
    "job", [job for job in jobs().values() if not equivalent_sql(job)]
)
def test_job_has_no_unscalable_operators(job, plans):
    """Jobs with equivalent SQL get the same check in their SQL comparison tests."""
    assert not find_unscalable_operators(plans(job))


def test_cycle_scans_and_shuffles_queue_once(plans):
    staging_plan, *other_plans = plans(reconcile_cycle)
    full_scan, key_scan = [
        line for line in staging_plan.splitlines() if "requests.parquet" in line
    ]
    assert (
        "first_name" in full_scan
        and "Exchange" not in staging_plan.partition(full_scan)[0]
    )
    assert key_scan.endswith(
        "ReadSchema: struct<iden_no:string,_tmp_metadata_row_index:bigint>"
    )
    above_key_scan = staging_plan.partition(key_scan)[0]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(iden_no#\d+, \d", above_key_scan))
        == 1
    )
    assert "requests.parquet" not in "".join(other_plans)


def test_cycles_in_one_batch_scan_profile_index_once(plans):
    assert "".join(plans(stream_triggered_cycles)).count("profile_index.parquet") == 1


def test_mark_failed_shuffles_only_exhausted_requests(plans):
    update_plan, _ = plans(mark_failed_requests)
    join_branch, passthrough_branch = re.split(
        r"\n {6}\+- ", update_plan.partition("Union")[2]
    )
    assert "EqualTo(retry_count,5)" in join_branch
    assert (
        "requests.parquet" in passthrough_branch
        and "Exchange" not in passthrough_branch
    )


def test_request_feed_upsert_reuses_exchange_across_joins(plans, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert "ReusedExchange" in "".join(plans(upsert_request_feed))


def test_filters_are_pushed_down_and_columns_pruned(plans):
    (plan,) = plans(select_due_requests)
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(profile_status,CREATION_PENDING\)", plan
    )
    assert "ReadSchema: struct<iden_no:string>" in plan
    assert "first_name" not in plan


def test_incrementing_retry_counters_does_not_shuffle(plans):
    assert "Exchange" not in "".join(plans(bump_retry_counters))


def test_payload_is_parsed_once(plans):
    (plan,) = plans(repeated_publishes)
    assert plan.count("parseJson") == 1


def test_window_group_limit_is_applied_before_shuffle(plans):
    assert re.search(
        r"WindowGroupLimit .*, Partial", "".join(plans(sample_dead_letters))
    )


def test_sends_are_partially_aggregated_before_state_store(
    spark, awkward_dir, monkeypatch
):
    original_stop, plans = StreamingQuery.stop, []

    def capture_plan_and_stop(query):
        plans.append(query._jsq.explainInternal(False))
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", capture_plan_and_stop)
    stream_retry_budget(spark, awkward_dir)
    assert re.search(r"(?s)StateStoreSave.*Exchange.*partial_collect_top_k", plans[0])


def test_cycle_does_not_sort_queue_by_outcome(spark, plans):
    assert not re.search(r"Sort \[_outcome", plans(reconcile_cycle)[0])
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    all_plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    staging_plans = [
        plan for plan in all_plans if '__partition_columns=["_outcome"]' in plan
    ]
    assert staging_plans and not re.search(r"\[_outcome#\d+ ASC", staging_plans[-1])
