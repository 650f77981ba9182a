import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from reknock.plans.cycle import (
    Run,
    RunTables,
    reconcile_cycle,
    run_cycle,
    summarize_run,
)
from reknock.plans.steps import (
    append_dead_letters,
    bootstrap_dead_letters,
    bump_retry_counters,
    publish_retry_messages,
    resolve_requests_merge,
)
from reknock.policy import FAILED, REQUEST_KEY, PENDING, SUCCESS, Policy
from reknock.schemas import DEAD_LETTERS_SCHEMA, SchemaError
from reknock.sources.table import UnfinishedJobError
from reknock.sources.workspace import Workspace
from tests.by_hand import QueueByHand
from tests.compare import to_multiset, to_records
from tests.faults import SimulatedCrash, run_with_crashes, crash_at_write
from tests.made_up import (
    CLOCK,
    OLD_TIMESTAMP,
    SCHEMAS,
    TRIGGER_BODY,
    dead_letter,
    make_links,
    request,
)

QUEUE_SCHEMA = SCHEMAS["requests"]
SHIFTED_CLOCK = CLOCK + timedelta(hours=7)

# Each case is a request and its expected (status, retry count, updated_at, outcome) after one run.
CASES = [
    (request("A", "e01", PENDING, 0), (SUCCESS, 0, SHIFTED_CLOCK, "resolved")),
    (request("B", "e02", PENDING, 5, True), (SUCCESS, 5, SHIFTED_CLOCK, "resolved")),
    (request("A", "e03", SUCCESS, 2), (SUCCESS, 2, SHIFTED_CLOCK, "resolved")),
    (request("A", "e04", FAILED, 5), (SUCCESS, 5, SHIFTED_CLOCK, "resolved")),
    (request("A", None, PENDING, 0), (PENDING, 1, CLOCK, "create")),
    (request("C", "e06", PENDING, 0), (PENDING, 1, CLOCK, "create")),
    (request("C", "e07", PENDING, 4, True), (PENDING, 5, CLOCK, "force_create")),
    (request("D", "e08", PENDING, 5), (PENDING, 5, OLD_TIMESTAMP, "dead_letter")),
    (
        request("E", "e09", PENDING, 5, True),
        (PENDING, 5, OLD_TIMESTAMP, "already_recorded"),
    ),
    (request("D", "e09", PENDING, 5), (PENDING, 5, OLD_TIMESTAMP, "dead_letter")),
    (request("F", "e11", PENDING, 6), (PENDING, 6, OLD_TIMESTAMP, "untouched")),
    (request("F", "e12", PENDING, None), (PENDING, None, OLD_TIMESTAMP, "untouched")),
    (request("G", "e13", PENDING, 1, None), (PENDING, 2, CLOCK, "reject")),
    (request(None, "e14", PENDING, 5), (PENDING, 5, OLD_TIMESTAMP, "dead_letter")),
    (request("H", "e15", PENDING, 5, None), (PENDING, 5, OLD_TIMESTAMP, "dead_letter")),
    (request("H", "e15", PENDING, 5, None), (PENDING, 5, OLD_TIMESTAMP, "dead_letter")),
    (request("I", "e17", PENDING, 0), (SUCCESS, 0, SHIFTED_CLOCK, "resolved")),
    (request("J", "e18", SUCCESS, 1), (SUCCESS, 1, OLD_TIMESTAMP, "untouched")),
    (request("J", "e19", None, 0), (None, 0, OLD_TIMESTAMP, "untouched")),
    (request(None, "e20", PENDING, -1), (PENDING, 0, CLOCK, "create")),
]
STORED_KEYS = [("B", "e02"), ("E", "e09"), ("D", "e99"), (None, "e14")]


@pytest.fixture
def data_dir(tables):
    return tables(
        requests=[row for row, _ in CASES],
        profile_index=make_links("A", "B", "I", "I", None),
        dead_letters=[dead_letter(*key) for key in STORED_KEYS],
    )


@pytest.fixture
def space(spark, data_dir, work_dir):
    return Workspace(spark, data_dir, work_dir)


def list_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def test_requests_transition_to_expected_states(spark, data_dir):
    result = reconcile_cycle(spark, data_dir)
    actual = to_multiset(
        result, *REQUEST_KEY, "profile_status", "retry_count", "updated_at", "outcome"
    )
    assert sorted(actual.elements(), key=str) == sorted(
        [(row["iden_no"], row["event_id"], *expected) for row, expected in CASES],
        key=str,
    )


def test_run_writes_and_reports_all_outputs(space):
    report = run_cycle(TRIGGER_BODY, RunTables.of(space), CLOCK)

    assert (report.messages, report.rejects, report.new_dead_letters) == (4, 1, 5)
    assert report.newly_resolved == 4
    assert space.outbox.messages(report.run_id).read().count() == 4
    assert to_multiset(space.outbox.rejects(report.run_id).read(), *REQUEST_KEY) == {
        ("G", "e13"): 1
    }
    assert space.dead_letters.read().count() == len(STORED_KEYS) + 5
    assert space.queue.read().columns == SCHEMAS["requests"].names


def test_messages_are_compact_utf8_json_with_nulls_preserved(space):
    report = run_cycle(TRIGGER_BODY.encode(), RunTables.of(space), CLOCK)

    payloads = {
        m["event_id"]: m["value"]
        for m in to_records(space.outbox.messages(report.run_id).read())
    }
    assert payloads[None].decode() == (
        '{"event_id":"None","event_name":"profile.create",'
        '"event_timestamp":"2024-02-23T12:00:00.123456+07:00","x_correlation_id":"c1",'
        '"event_parameter":{"profile_value":"A","profile_type":"PASSPORT"}}'
    )
    assert payloads["e07"].decode() == (
        '{"event_id":"e07","event_name":"profile.force_create",'
        '"event_timestamp":"2024-02-23T12:00:00.123456+07:00","x_correlation_id":"c1",'
        '"event_parameter":{"profile_value":"C","profile_type":"PASSPORT","profile_subtype":null,'
        '"profile_force_create_info":{"title":"คุณ","first_name":"Test","last_name":"Person",'
        '"birth_date":"1990-01-31"}}}'
    )


@pytest.mark.parametrize(
    "body", [None, "", "[1]", b"\xff", TRIGGER_BODY.lower(), TRIGGER_BODY + "x"]
)
def test_non_trigger_body_writes_nothing(space, body):
    assert run_cycle(body, RunTables.of(space), CLOCK) is None
    assert not list_files(space.work_dir)


def test_dry_run_writes_nothing(spark, data_dir, work_dir):
    assert summarize_run(spark, data_dir, work_dir=work_dir).count() == 8
    assert not list_files(work_dir)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("requests", "birth_date"),
        ("profile_index", "iden_no"),
        ("dead_letters", "max_retry_count"),
    ],
)
def test_missing_column_fails_before_any_write(spark, tables, work_dir, table, column):
    inputs = {"requests": [request("A", "e1")], "profile_index": [], "dead_letters": []}
    inputs[table] = SCHEMAS[table].empty_table().drop_columns(column)
    with pytest.raises(SchemaError, match=column):
        reconcile_cycle(spark, tables(**inputs), work_dir=work_dir)
    assert not list_files(work_dir)


def test_rejects_timezone_naive_clock(space):
    with pytest.raises(ValueError, match="time zone"):
        run_cycle(TRIGGER_BODY, RunTables.of(space), datetime(2024, 2, 23))


def test_preserves_extra_columns_and_creates_dead_letter_table(spark, tables, work_dir):
    requests = pa.Table.from_pylist([request("A", "e1")], SCHEMAS["requests"])
    requests = requests.drop_columns("created_at")
    extra_columns = {"outcome": "ours", "a.b c": [1, 2], "source": {"batch": 7}}
    for name, value in extra_columns.items():
        requests = requests.append_column(name, pa.array([value]))
    workspace = Workspace(spark, tables(requests=requests, profile_index=[]), work_dir)

    run_cycle(TRIGGER_BODY, RunTables.of(workspace), CLOCK)

    (before,) = to_records(requests)
    assert to_records(workspace.queue.read()) == [
        before | {"retry_count": 1, "updated_at": CLOCK}
    ]
    assert workspace.dead_letters.read().schema == DEAD_LETTERS_SCHEMA
    assert workspace.dead_letters.read().isEmpty()


def test_request_is_dead_lettered_once_after_max_retries_and_can_still_resolve(
    spark, tables, work_dir
):
    data_dir = tables(requests=[request("A", "e1")], profile_index=[])
    policy = Policy(max_retries=2, resolved_shift_hours=0)
    history = []
    for month in range(5):
        if month == 4:
            tables(profile_index=make_links("A"))
        workspace = Workspace(
            spark, data_dir, work_dir, clock=CLOCK + timedelta(days=30 * month)
        )
        report = run_cycle(
            TRIGGER_BODY, RunTables.of(workspace), workspace.clock, policy
        )
        (row,) = to_records(workspace.queue.read())
        history.append((report.messages, row["retry_count"], report.new_dead_letters))

    assert history == [(1, 1, 0), (1, 2, 0), (0, 2, 1), (0, 2, 0), (0, 2, 0)]
    assert (row["profile_status"], row["updated_at"]) == (SUCCESS, workspace.clock)


def test_run_with_crash_at_every_write_matches_uninterrupted_run(
    spark, awkward_dir, awkward_rows, work_dir
):
    def start_run():
        return run_cycle(
            TRIGGER_BODY, RunTables.of(Workspace(spark, awkward_dir, work_dir)), CLOCK
        )

    report, n_crashes = run_with_crashes(start_run)

    expected = QueueByHand.of(awkward_rows)
    expected.run(CLOCK)
    workspace = Workspace(spark, awkward_dir, work_dir)
    columns = SCHEMAS["requests"].names
    assert n_crashes == 5
    assert to_multiset(workspace.queue.read(), *columns) == to_multiset(
        expected.requests, *columns
    )
    assert to_multiset(workspace.dead_letters.read(), *REQUEST_KEY) == to_multiset(
        expected.dead_letters, *REQUEST_KEY
    )
    assert to_multiset(
        workspace.outbox.messages(report.run_id).read(), *REQUEST_KEY
    ) == to_multiset(expected.messages, *REQUEST_KEY)

    files_before_rerun = list_files(work_dir)
    assert start_run() == report
    assert list_files(work_dir) == files_before_rerun


def test_crashed_run_leaves_counters_unchanged_and_blocks_other_jobs_until_resumed(
    spark, space, tables
):
    before = to_multiset(space.queue.read())
    with crash_at_write(2), pytest.raises(SimulatedCrash):
        run_cycle(TRIGGER_BODY, RunTables.of(space), CLOCK, run_id="february")

    assert not space.outbox.messages("february").exists()
    assert to_multiset(space.queue.read()) == before
    with pytest.raises(UnfinishedJobError, match="february"):
        bump_retry_counters(spark, space.data_dir, work_dir=space.work_dir)

    tables(profile_index=make_links("C"))
    resumed_workspace = Workspace(spark, space.data_dir, space.work_dir)
    report = run_cycle(
        TRIGGER_BODY,
        RunTables.of(resumed_workspace),
        CLOCK + timedelta(1),
        run_id="february",
    )
    assert report.messages == 4
    assert to_multiset(resumed_workspace.dead_letters.read(), "created_at") == {
        (OLD_TIMESTAMP,): 4,
        (CLOCK,): 5,
    }


def test_standalone_steps_are_idempotent_and_match_full_run(spark, data_dir, tmp_path):
    full_workspace = Workspace(spark, data_dir, str(tmp_path / "whole"))
    steps_workspace = Workspace(spark, data_dir, str(tmp_path / "steps"))
    run_cycle(TRIGGER_BODY, RunTables.of(full_workspace), CLOCK)
    for step in (
        resolve_requests_merge,
        publish_retry_messages,
        append_dead_letters,
        bump_retry_counters,
    ):
        for _ in range(2):
            step(spark, data_dir, work_dir=steps_workspace.work_dir)

    for name in ("requests", "dead_letters"):
        assert to_multiset(steps_workspace.read(name)) == to_multiset(
            full_workspace.read(name)
        )
    run_id = full_workspace.run_id
    assert to_multiset(steps_workspace.outbox.messages(run_id).read()) == to_multiset(
        full_workspace.outbox.messages(run_id).read()
    )
    assert to_multiset(steps_workspace.outbox.rejects(run_id).read(), *REQUEST_KEY) == {
        ("G", "e13"): 1
    }


def test_skips_append_when_no_new_dead_letters(spark, tables, work_dir):
    data_dir = tables(
        requests=[request("A", "e1", retries=5)],
        profile_index=[],
        dead_letters=[dead_letter("A", "e1")],
    )
    assert append_dead_letters(spark, data_dir, work_dir=work_dir).count() == 1
    assert Workspace(spark, data_dir, work_dir).dead_letters.changes() == []


def test_fixed_clock_is_used_only_without_work_dir(
    spark, data_dir, work_dir, monkeypatch
):
    monkeypatch.setattr("reknock.sources.workspace.now", lambda: SHIFTED_CLOCK)
    assert Workspace(spark, data_dir).reopened().clock == CLOCK
    assert Workspace(spark, data_dir, work_dir).clock == SHIFTED_CLOCK


def test_chained_run_sees_requests_queued_between_runs(space):
    first_run = Run(RunTables.of(space), "first", CLOCK, space.policy)
    first_run.finish()
    late_df = space.spark.createDataFrame(
        pa.Table.from_pylist([request("A", "late")], QUEUE_SCHEMA)
    )
    space.queue.append(late_df, "late")

    second_run = Run(first_run.tables, "second", CLOCK, space.policy, follows=first_run)
    assert second_run.finish().newly_resolved == 1


def test_task_retries_do_not_duplicate_rows_or_counts(
    spark, awkward_dir, awkward_rows, work_dir, as_if_large
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    requests_df = Workspace(spark, awkward_dir).read("requests")
    requests_df.mapInArrow(
        fail_first_attempt, requests_df.schema
    ).createOrReplaceTempView("shaky_requests")
    workspace = Workspace(
        spark, awkward_dir, work_dir, {"requests": "table:shaky_requests"}
    )
    report = run_cycle(TRIGGER_BODY, RunTables.of(workspace), CLOCK)

    expected = QueueByHand.of(awkward_rows)
    expected.run(CLOCK)
    assert to_multiset(workspace.queue.read()) == to_multiset(
        expected.requests, *QUEUE_SCHEMA.names
    )
    assert report.messages == len(expected.messages)
    copy = workspace.output("copy").write(spark.table("shaky_requests"))
    assert copy.summary["n_rows"] == copy.read().count() == len(expected.requests)


def test_bootstrap_reports_rows_added_per_run(spark, data_dir, work_dir):
    bootstrap_dead_letters(spark, data_dir, work_dir=work_dir, run_id="first")
    report_paths = Path(work_dir, "reports/fresh_dead_letters").glob("[!.]*.json")
    added_by_run = {
        path.stem: json.loads(path.read_text())["n_added"] for path in report_paths
    }
    assert added_by_run == {"first": 6, "first-again": 1}
