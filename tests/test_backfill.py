import json
from datetime import datetime, timedelta

import pytest

from reknock.operators.triggers import make_run_id
from reknock.plans.backfill import catch_up_cycles
from reknock.policy import REQUEST_KEY, PENDING
from reknock.sources.workspace import Workspace
from tests.by_hand import QueueByHand
from tests.compare import to_multiset, to_records
from tests.faults import run_with_crashes
from tests.made_up import (
    CLOCK,
    SCHEMAS,
    TRIGGER_BODY,
    make_adversarial_tables,
    make_links,
    request,
)

MANY_RUN_DAYS = (-1, 0, 30, 30, 40, 69, 100, 130, 131)


def with_trigger_calls(rows: dict, *days: int) -> dict:
    triggers = [
        {
            "trigger_id": trigger_id,
            "received_at": CLOCK + timedelta(day),
            "body": TRIGGER_BODY,
        }
        for trigger_id, day in enumerate(days)
    ]
    return rows | {
        "run_triggers": [
            *triggers,
            {"trigger_id": 99, "received_at": CLOCK, "body": "{}"},
        ]
    }


def simulate_sequential_runs(rows: dict) -> tuple[QueueByHand, dict[int, list[dict]]]:
    queue, outboxes, previous_run_time = (
        QueueByHand.of(rows),
        {},
        CLOCK - timedelta(999),
    )
    for trigger in rows["run_triggers"][:-1]:
        run_time = trigger["received_at"]
        new_rows = {
            feed: [
                row
                for row in rows[feed]
                if previous_run_time < row["received_at"] <= run_time
            ]
            for feed in ("request_feed", "index_feed")
        }
        initial_state = {"profile_status": PENDING, "retry_count": 0}
        queue.add(
            [row | initial_state for row in new_rows["request_feed"]],
            new_rows["index_feed"],
        )
        queue.run(run_time)
        outboxes[trigger["trigger_id"]], queue.messages, previous_run_time = (
            queue.messages,
            [],
            run_time,
        )
    return queue, outboxes


def assert_matches_sequential_runs(result, workspace: Workspace, rows: dict) -> None:
    expected, outboxes = simulate_sequential_runs(rows)
    assert to_multiset(result) == to_multiset(expected.requests, *result.columns)
    assert to_multiset(workspace.queue.read()) == to_multiset(
        expected.requests, *SCHEMAS["requests"].names
    )
    columns = (*REQUEST_KEY, "first_name", "created_at")
    assert to_multiset(workspace.dead_letters.read(), *columns) == to_multiset(
        expected.dead_letters, *columns
    )
    for trigger_id, messages in outboxes.items():
        sent = [
            row
            | {
                "sent_at": datetime.fromisoformat(
                    json.loads(row["value"])["event_timestamp"]
                )
            }
            for row in to_records(
                workspace.outbox.messages(make_run_id(trigger_id)).read()
            )
        ]
        assert to_multiset(sent, *REQUEST_KEY, "sent_at") == to_multiset(
            messages, *REQUEST_KEY, "sent_at"
        )


@pytest.mark.parametrize(
    ("seed", "days", "runs_per_pass"),
    [(1, (), 9), (2, (10,), 9), (3, MANY_RUN_DAYS, 9), (3, MANY_RUN_DAYS, 4)],
)
def test_backfill_matches_sequential_runs(
    spark, tables, work_dir, as_if_large, seed, days, runs_per_pass
):
    rows = with_trigger_calls(make_adversarial_tables(seed), *days)
    workspace = Workspace(spark, tables(**rows), work_dir)
    result = catch_up_cycles(
        spark, workspace.data_dir, runs_per_pass, work_dir=work_dir
    )
    assert_matches_sequential_runs(result, workspace, rows)


def test_backfill_recovers_from_write_crashes_without_loss_or_duplicates(
    spark, tables, work_dir
):
    rows = with_trigger_calls(make_adversarial_tables(seed=4, n=200), 0, 30)
    workspace = Workspace(spark, tables(**rows), work_dir)
    result, _ = run_with_crashes(
        lambda: catch_up_cycles(spark, workspace.data_dir, work_dir=work_dir)
    )
    assert_matches_sequential_runs(result, workspace, rows)


def test_empty_queue_produces_empty_outboxes(spark, tables, work_dir):
    rows = with_trigger_calls({name: [] for name in SCHEMAS}, 0, 30)
    workspace = Workspace(spark, tables(**rows), work_dir)
    result = catch_up_cycles(spark, workspace.data_dir, work_dir=work_dir)
    assert_matches_sequential_runs(result, workspace, rows)


def test_backfill_resumes_from_last_processed_trigger(spark, tables, work_dir):
    rows = with_trigger_calls(make_adversarial_tables(seed=5, n=200), 0, 30, 70, 130)
    triggers = rows["run_triggers"]
    workspace = Workspace(
        spark, tables(**rows | {"run_triggers": triggers[:2]}), work_dir
    )
    catch_up_cycles(spark, workspace.data_dir, work_dir=work_dir, run_id="spring")
    tables(run_triggers=triggers[2:])
    for run_id in ("summer", "nothing-new"):
        catch_up_cycles(spark, workspace.data_dir, work_dir=work_dir, run_id=run_id)
    assert_matches_sequential_runs(workspace.queue.read(), workspace, rows)


def test_late_file_is_ingested_once_and_rejects_are_saved_per_run(
    spark, tables, work_dir, months
):
    triggers = with_trigger_calls({}, 10, 40, 70)["run_triggers"]
    index_entries = [
        make_links("A")[0] | {"entry_id": 1, "received_at": CLOCK + timedelta(50)}
    ]
    tables(
        requests=[request("A", "e1", forced=None)],
        profile_index=[],
        index_feed=index_entries,
    )
    catch_up_cycles(
        spark, tables(run_triggers=triggers[:1], request_feed=[]), work_dir=work_dir
    )
    late_request = request("B", "e2", arrival_id=1, received_at=CLOCK + timedelta(9))
    data_dir = tables(run_triggers=triggers[1:], request_feed=[late_request])
    for _ in range(2):
        catch_up_cycles(spark, data_dir, work_dir=work_dir)

    workspace = Workspace(spark, data_dir, work_dir)
    assert to_multiset(workspace.queue.read(), "iden_no", "retry_count") == {
        ("A", 2): 1,
        ("B", 2): 1,
    }
    rejects = [
        to_records(workspace.outbox.rejects(make_run_id(n)).read()) for n in range(3)
    ]
    assert rejects == [
        [request("A", "e1", retries=1, forced=None, updated_at=CLOCK + timedelta(10))],
        [request("A", "e1", retries=2, forced=None, updated_at=CLOCK + timedelta(40))],
        [],
    ]
