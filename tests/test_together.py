"""Integration tests for jobs that share a work directory, including runs that are months apart."""

import json
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from reknock.audits.sends import counter_send_audit
from reknock.plans.backfill import catch_up_cycles
from reknock.plans.cycle import reconcile_cycle
from reknock.plans.dead_letter_upkeep import clear_recovered_dead_letters
from reknock.plans.delivery import publish_and_log_cycle
from reknock.plans.feeds import merge_index_feed, upsert_request_feed
from reknock.plans.history import record_queue_history
from reknock.plans.queue_upkeep import archive_resolved_requests
from reknock.plans.repairs import refund_failed_sends, repair_birth_dates
from reknock.policy import PENDING, SUCCESS, Policy
from reknock.sources.workspace import Workspace
from reknock.streaming.feeds import stream_route_new_requests
from reknock.streaming.triggers import stream_triggered_cycles
from tests.compare import to_multiset
from tests.faults import run_with_crashes
from tests.made_up import CLOCK, TRIGGER_BODY, dead_letter, make_links, request


@pytest.fixture
def in_folder(spark, tables, work_dir):
    """Return a callable that runs a job, or opens a ``Workspace``, on the test's tables and work dir."""
    return lambda job, **kwargs: job(spark, tables(), work_dir=work_dir, **kwargs)


def make_arrival(seq_num: int, **fields) -> dict:
    ids = {"trigger_id": seq_num, "entry_id": seq_num}
    return {**ids, "received_at": CLOCK + timedelta(days=seq_num), **fields}


def test_cycle_uses_links_merged_into_index(tables, in_folder):
    tables(
        requests=[request(iden_no, "e1") for iden_no in "ABCD"],
        profile_index=make_links("A"),
    )
    for seq_num, iden_no in enumerate("BC"):
        tables(index_feed=[make_arrival(seq_num, iden_no=iden_no)])
        for _ in range(2):
            merged_df = in_folder(merge_index_feed, run_id=iden_no)
            assert (iden_no, "inserted") in to_multiset(
                merged_df, "iden_no", "merge_action"
            )

    assert in_folder(Workspace).read("profile_index").count() == 3
    assert to_multiset(
        in_folder(reconcile_cycle).filter("outcome = 'create'"), "iden_no"
    ) == {("D",): 1}


@pytest.mark.parametrize(
    "jobs",
    [
        (catch_up_cycles, stream_triggered_cycles),
        (stream_triggered_cycles, catch_up_cycles),
    ],
)
def test_backfill_and_stream_process_each_trigger_once(tables, in_folder, jobs):
    tables(
        requests=[request("A", "e1")], profile_index=[], request_feed=[], index_feed=[]
    )
    for seq_num, job in enumerate(jobs):
        tables(run_triggers=[make_arrival(seq_num, body=TRIGGER_BODY)])
        in_folder(job)
    assert to_multiset(in_folder(Workspace).read("requests"), "retry_count") == {
        (2,): 1
    }


def test_archive_resumed_months_later_loses_no_rows(tables, in_folder):
    timestamps = [
        datetime(2023, 11, 9, tzinfo=UTC) + timedelta(days=30 * n) for n in range(8)
    ]
    tables(requests=[request("A", "e1", SUCCESS, created_at=ts) for ts in timestamps])
    clocks = (CLOCK + timedelta(days=30 * n) for n in count())
    run_archive = partial(in_folder, archive_resolved_requests, run_id="slow")

    run_with_crashes(lambda: run_archive(clock=next(clocks)))

    workspace = in_folder(Workspace)
    combined_df = workspace.read("requests").union(workspace.table("archive").read())
    assert to_multiset(combined_df, "created_at") == {(ts,): 1 for ts in timestamps}


def test_no_dead_letters_are_lost_when_profiles_arrive_between_restarts(
    tables, in_folder
):
    iden_nos = "ABCDEFGHIJ"
    tables(dead_letters=[dead_letter(iden_no, "e1") for iden_no in iden_nos])
    ids_to_link = iter(iden_nos)

    def run_with_new_profile():
        tables(profile_index=make_links(next(ids_to_link)))
        return in_folder(clear_recovered_dead_letters)

    recovered_df, _ = run_with_crashes(run_with_new_profile)

    remaining_df = in_folder(Workspace).read("dead_letters")
    assert to_multiset(recovered_df, "iden_no") + to_multiset(
        remaining_df, "iden_no"
    ) == {(iden_no,): 1 for iden_no in iden_nos}


def test_run_id_rejects_path_traversal(in_folder):
    with pytest.raises(ValueError, match="only letters"):
        in_folder(Workspace, run_id="..")


def test_retries_and_dead_letters_accumulate_over_seven_monthly_cycles(
    tables, in_folder, months
):
    for month in range(7):
        tables(
            requests=[request(f"P{month}", "e1")],
            profile_index=make_links(*["P2"] * (month == 4)),
        )
        in_folder(publish_and_log_cycle)

    workspace = in_folder(Workspace)
    retry_counts = {"P0": 5, "P1": 5, "P2": 2, "P3": 4, "P4": 3, "P5": 2, "P6": 1}
    assert to_multiset(
        workspace.read("requests"), "iden_no", "retry_count"
    ) == dict.fromkeys(retry_counts.items(), 1)
    assert to_multiset(workspace.read("send_log"), "iden_no") == {
        (iden_no,): n for iden_no, n in retry_counts.items()
    }
    assert set(
        to_multiset(workspace.read("dead_letters"), "iden_no", "created_at")
    ) == {
        ("P0", CLOCK + timedelta(150)),
        ("P1", CLOCK + timedelta(180)),
    }
    assert in_folder(counter_send_audit).isEmpty()


def test_retry_without_run_id_resumes_crashed_run_with_original_timestamp(
    tables, in_folder, months
):
    tables(
        requests=[request("A", "e1"), request("B", "e2", retries=5)], profile_index=[]
    )
    outcomes_df, n_crashes = run_with_crashes(lambda: in_folder(reconcile_cycle))

    workspace = in_folder(Workspace)
    assert n_crashes == 6 and len(workspace.outbox.run_ids()) == 1
    assert ("A", 1, CLOCK) in to_multiset(
        outcomes_df, "iden_no", "retry_count", "updated_at"
    )
    assert to_multiset(workspace.read("dead_letters"), "iden_no", "created_at") == {
        ("B", CLOCK): 1
    }


def test_refunds_do_not_cause_infinite_retries(tables, in_folder, months):
    tables(requests=[request("", "always refused")], profile_index=[], send_log=[])
    single_retry_policy = Policy(max_retries=1)
    refund_counts = []
    for _ in range(3):
        in_folder(publish_and_log_cycle, policy=single_retry_policy)
        refund_counts.append(
            in_folder(refund_failed_sends, policy=single_retry_policy).count()
        )
    assert refund_counts == [1, 0, 0]
    assert in_folder(Workspace).read("dead_letters").count() == 1


@pytest.mark.parametrize("first", [0, 1, 2])
def test_feed_row_is_ingested_once_across_loaders(tables, in_folder, months, first):
    loaders = [upsert_request_feed, stream_route_new_requests, catch_up_cycles]
    row = request(
        "A", "e1", forced=True, birth_date="31/01/1990", arrival_id=1, received_at=CLOCK
    )
    tables(requests=[], profile_index=[], index_feed=[], request_feed=[row])
    tables(run_triggers=[make_arrival(1, body=TRIGGER_BODY)])
    for job in (loaders.pop(first), repair_birth_dates, *loaders):
        in_folder(job)
    assert to_multiset(in_folder(Workspace).read("requests"), "birth_date") == {
        ("1990-01-31",): 1
    }


def test_history_is_updated_incrementally_from_new_versions(
    tables, in_folder, months, work_dir
):
    tables(
        requests=[request("A", "e1", retries=3), request(None, None, None)],
        profile_index=[],
    )
    for _ in range(2):
        in_folder(reconcile_cycle)
    in_folder(record_queue_history, expire=True, run_id="expiry")
    report = json.loads(
        Path(work_dir, "reports/expired_queues/expiry.json").read_text()
    )
    (expired_dir,) = report["to_remove"]
    for path in Path(expired_dir).rglob("part-*"):
        path.unlink()

    tables(requests=[request(None, None, None)])
    in_folder(reconcile_cycle)
    for _ in range(2):
        assert set(to_multiset(in_folder(record_queue_history))) == {
            ("A", "e1", PENDING, 3, 0, 1, 1),
            ("A", "e1", PENDING, 4, 1, 2, 1),
            ("A", "e1", PENDING, 5, 2, None, 1),
            (None, None, None, 0, 0, 3, 1),
            (None, None, None, 0, 3, None, 2),
        }
