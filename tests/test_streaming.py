"""Streaming results must match batch results regardless of batching, input order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from functools import partial
from hashlib import sha256
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from reknock.catalog import equivalent_sql
from reknock.policy import REQUEST_KEY, PENDING, SUCCESS
from reknock.schemas import SchemaError
from reknock.sources.workspace import Workspace
from reknock.streaming.feeds import stream_resolve_requests, stream_route_new_requests
from reknock.streaming.sends import (
    stream_retry_budget,
    stream_run_sessions,
    stream_send_failure_rate,
)
from reknock.streaming.timeouts import stream_profile_timeouts, timed_out_requests
from reknock.streaming.topic import stream_consume_once
from reknock.streaming.triggers import stream_triggered_cycles
from tests.by_hand import QueueByHand
from tests.compare import assert_same_table, to_multiset, to_records, run_sql
from tests.faults import run_with_crashes
from tests.made_up import CLOCK, SCHEMAS, TRIGGER_BODY, request, write_tables


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory, awkward_rows):
    rng = random.Random(2)
    shuffled = {
        name: rng.sample(rows, len(rows)) for name, rows in awkward_rows.items()
    }
    return write_tables(tmp_path_factory.mktemp("shuffled"), n_files=3, **shuffled)


def run_incrementally_with_crashes(job, spark, data_dir, work_dir):
    run_job = partial(job, spark, data_dir, work_dir=work_dir, files_per_batch=1)
    result_df, n_crashes = run_with_crashes(run_job)
    assert n_crashes >= 3
    if sql := equivalent_sql(job):
        assert_same_table(result_df.toArrow(), run_sql(data_dir, sql))
    return result_df


def send(attempt_id: int, offset_minutes: float) -> dict:
    attempted_at = CLOCK + timedelta(minutes=offset_minutes)
    return {"attempt_id": attempt_id, "attempted_at": attempted_at, "delivered": True}


@pytest.mark.parametrize(
    "job",
    [
        stream_resolve_requests,
        stream_send_failure_rate,
        stream_run_sessions,
        stream_retry_budget,
    ],
)
def test_result_is_independent_of_order_batching_and_restarts(
    job, spark, shuffled_dir, work_dir
):
    run_incrementally_with_crashes(job, spark, shuffled_dir, work_dir)


@pytest.mark.parametrize("inputs", ["awkward_dir", "shuffled_dir"])
def test_timed_out_requests_are_saved(spark, work_dir, inputs, request):
    data_dir = request.getfixturevalue(inputs)
    states_df = run_incrementally_with_crashes(
        stream_profile_timeouts, spark, data_dir, work_dir
    )
    saved_df = timed_out_requests(Workspace(spark, data_dir, work_dir))
    assert to_multiset(saved_df, "arrival_id") == to_multiset(
        states_df.filter("wait_state = 'timed_out'"), "arrival_id"
    )


def test_late_profile_event_retracts_timeout(spark, tables, work_dir):
    def make_feed_row(row_id: int, days: int) -> dict:
        received_at = CLOCK + timedelta(days)
        return {
            "arrival_id": row_id,
            "entry_id": row_id,
            "iden_no": "A",
            "received_at": received_at,
        }

    data_dir = tables(
        request_feed=[make_feed_row(1, 0), make_feed_row(2, 31)], index_feed=[]
    )
    first_df = stream_profile_timeouts(spark, data_dir, work_dir=work_dir)
    assert set(to_multiset(first_df, "arrival_id", "wait_state")) == {
        (1, "timed_out"),
        (2, "open"),
    }

    tables(index_feed=[make_feed_row(1, 30)])
    second_df = stream_profile_timeouts(spark, data_dir, work_dir=work_dir)
    assert set(to_multiset(second_df, "arrival_id", "wait_state")) == {
        (1, "answered"),
        (2, "open"),
    }


def test_new_requests_are_enqueued_exactly_once(
    spark, awkward_dir, awkward_rows, work_dir
):
    routes_df = run_incrementally_with_crashes(
        stream_route_new_requests, spark, awkward_dir, work_dir
    )

    workspace = Workspace(spark, awkward_dir, work_dir)
    state_cols = (*REQUEST_KEY, "profile_status", "retry_count")
    added = to_multiset(workspace.queue.read(), *state_cols) - to_multiset(
        awkward_rows["requests"], *state_cols
    )
    assert added == {
        (*key, PENDING, 0): 1
        for key in to_multiset(routes_df.filter("route = 'new'"), *REQUEST_KEY)
    }
    quarantined_df = spark.read.parquet(f"{work_dir}/quarantine/arrivals")
    assert to_multiset(quarantined_df, "arrival_id") == to_multiset(
        routes_df.filter("route = 'invalid'"), "arrival_id"
    )


def test_each_accepted_trigger_runs_exactly_one_cycle(
    spark, awkward_dir, awkward_rows, work_dir
):
    run_incrementally_with_crashes(
        stream_triggered_cycles, spark, awkward_dir, work_dir
    )

    expected = QueueByHand.of(awkward_rows)
    for trigger in awkward_rows["run_triggers"]:
        if trigger["body"] == TRIGGER_BODY:
            expected.run(trigger["received_at"])
    workspace = Workspace(spark, awkward_dir, work_dir)
    assert to_multiset(workspace.queue.read()) == to_multiset(
        expected.requests, *SCHEMAS["requests"].names
    )
    compare_cols = (*REQUEST_KEY, "created_at")
    assert to_multiset(workspace.dead_letters.read(), *compare_cols) == to_multiset(
        expected.dead_letters, *compare_cols
    )
    outbox_df = spark.read.parquet(f"{work_dir}/outbox/messages/trigger-*")
    assert to_multiset(outbox_df, *REQUEST_KEY) == to_multiset(
        expected.messages, *REQUEST_KEY
    )


def test_each_payload_is_consumed_once(
    spark, configure, shuffled_dir, awkward_rows, work_dir
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    consumed_df = run_incrementally_with_crashes(
        stream_consume_once, spark, shuffled_dir, work_dir
    )

    published = {
        (
            sha256(row["payload"].encode()).hexdigest(),
            row["message_id"],
            row["published_at"],
        )
        for row in awkward_rows["topic_messages"]
        if row["payload"]
    }
    assert set(to_multiset(consumed_df)) <= published
    assert to_multiset(consumed_df, "payload_sha256") == {
        (digest,): 1 for digest, _, _ in published
    }


def test_replaying_saved_but_uncheckpointed_batch_is_idempotent(
    spark, tables, work_dir
):
    data_dir = tables(send_log=[send(1, 0), send(2, 20)])
    assert stream_run_sessions(spark, data_dir, work_dir=work_dir).count() == 2
    for commit_file in Path(work_dir, "checkpoints/send_slots/commits").iterdir():
        commit_file.unlink()

    tables(send_log=[send(3, 10)])
    (merged_session,) = to_records(
        stream_run_sessions(spark, data_dir, work_dir=work_dir)
    )
    assert (merged_session["n_attempts"], merged_session["limit_share"]) == (
        3,
        1200 / 540,
    )


def test_feed_with_missing_column_raises_schema_error(spark, tables):
    data_dir = tables(
        send_log=SCHEMAS["send_log"].empty_table().drop_columns("delivered")
    )
    with pytest.raises(SchemaError, match="delivered"):
        stream_send_failure_rate(spark, data_dir)


def test_each_batch_writes_resolved_queue_as_plain_parquet(spark, tables, work_dir):
    tables(requests=[request("A", "e1"), request("B", "e2")])
    for iden_no, status_of_b in [("A", PENDING), ("B", SUCCESS)]:
        data_dir = tables(index_feed=[{"iden_no": iden_no, "received_at": CLOCK}])
        stream_resolve_requests(spark, data_dir, work_dir=work_dir)
        last_commit = Workspace(spark, data_dir, work_dir).queue.changes()[-1]
        saved_df = spark.read.parquet(last_commit.output.location.path)
        assert to_multiset(saved_df, "iden_no", "profile_status") == {
            ("A", SUCCESS): 1,
            ("B", status_of_b): 1,
        }


def test_polling_stream_keeps_queue_up_to_date(spark, tables, work_dir):
    data_dir = tables(requests=[request("A", "e1"), request("B", "e2")], index_feed=[])
    queue = Workspace(spark, data_dir, work_dir).queue
    write_tables(Path(work_dir), index_feed=[{"iden_no": "A", "received_at": CLOCK}])
    (new_file,) = Path(work_dir, "index_feed.parquet").iterdir()
    run_stream = partial(
        stream_resolve_requests, spark, data_dir, work_dir=work_dir, poll_seconds=1
    )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_stream)
        time.sleep(2)
        new_file.rename(f"{data_dir}/index_feed.parquet/new.parquet")
        deadline = time.monotonic() + 60
        while not queue.changes() and not future.done() and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert set(to_multiset(queue.read(), "iden_no", "profile_status")) == {
        ("A", SUCCESS),
        ("B", PENDING),
    }


@pytest.mark.parametrize(
    "job",
    [
        stream_retry_budget,
        stream_resolve_requests,
        stream_route_new_requests,
        stream_profile_timeouts,
    ],
)
def test_batch_does_not_read_output_of_old_batches(job, spark, tables, work_dir):
    def make_rows(year: int) -> list[dict]:
        timestamp = CLOCK + timedelta(365 * year)
        ids = dict.fromkeys(["attempt_id", "arrival_id", "entry_id"], year)
        return [
            request(
                "A",
                f"e{year}",
                **ids,
                attempted_at=timestamp,
                received_at=timestamp,
                delivered=True,
            )
        ]

    tables(requests=[request("A", "e")], profile_index=[])
    for year in range(3):
        old_files = list(Path(work_dir).rglob("part-*.parquet"))
        logs = dict.fromkeys(
            ["send_log", "request_feed", "index_feed"], make_rows(year)
        )
        # The job's result includes old batches, so it may fail. The stream itself must not.
        with suppress(Py4JJavaError):
            job(spark, tables(**logs), work_dir=work_dir)
        assert list(Path(work_dir).glob(f"checkpoints/*/commits/{year}"))
        # Deliberately corrupt the old files so that any later read of them fails.
        for path in old_files:
            path.write_bytes(b"unreadable")
