"""Tests for the tables that maintenance jobs write, including crash recovery and idempotency."""

import json
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from reknock.audits.inputs import input_column_report
from reknock.plans.dead_letter_upkeep import (
    clear_recovered_dead_letters,
    compact_dead_letters,
    dead_letter_json_round_trip,
    redrive_dead_letters,
)
from reknock.plans.erasure import erase_served_details
from reknock.plans.feeds import merge_index_feed, upsert_request_feed
from reknock.plans.queue_upkeep import (
    archive_resolved_requests,
    compact_queue,
    mark_failed_requests,
    repair_shifted_timestamps,
)
from reknock.plans.repairs import (
    correct_misspelt_identifiers,
    refund_failed_sends,
    release_stranded_requests,
    repair_birth_dates,
)
from reknock.plans.topic import decode_topic_messages, validate_topic_messages
from reknock.policy import REQUEST_KEY, PENDING
from reknock.schemas import DEAD_LETTERS_SCHEMA, SchemaError
from reknock.sources.workspace import Workspace
from tests.compare import to_multiset
from tests.faults import SimulatedCrash, run_with_crashes, crash_at_write
from tests.made_up import CLOCK, SCHEMAS, dead_letter, make_links, request

QUEUE_JOBS = [
    upsert_request_feed,
    compact_queue,
    archive_resolved_requests,
    mark_failed_requests,
    repair_shifted_timestamps,
    redrive_dead_letters,
    refund_failed_sends,
    correct_misspelt_identifiers,
    repair_birth_dates,
    release_stranded_requests,
    erase_served_details,
]


@pytest.fixture
def space(spark, awkward_dir, work_dir):
    return Workspace(spark, awkward_dir, work_dir)


def start(job, workspace, **kwargs):
    return job(
        workspace.spark, workspace.data_dir, work_dir=workspace.work_dir, **kwargs
    )


@pytest.mark.parametrize("job", QUEUE_JOBS)
def test_job_preserves_unknown_columns_and_is_idempotent(
    job, spark, tables, awkward_rows, work_dir
):
    input_table = pa.Table.from_pylist(awkward_rows["requests"], SCHEMAS["requests"])
    for col_name in ("source", "received_at", "a.b"):
        input_table = input_table.append_column(
            col_name, pa.repeat("kept", len(input_table))
        )
    workspace = Workspace(
        spark, tables(**awkward_rows | {"requests": input_table}), work_dir
    )

    start(job, workspace, run_id="first")
    first_result = workspace.queue.read().toArrow()
    start(job, workspace, run_id="second")

    assert first_result.column_names == input_table.column_names
    assert set(to_multiset(first_result, "source", "received_at", "a.b")) - {
        (None,) * 3
    } == {("kept",) * 3}
    assert to_multiset(first_result) != to_multiset(input_table)
    assert to_multiset(workspace.queue.read()) == to_multiset(first_result)


@pytest.mark.parametrize(
    ("job", "other_table"),
    [(compact_queue, "dropped_requests"), (archive_resolved_requests, "archive")],
)
def test_rows_moved_from_queue_are_not_lost_or_duplicated(job, other_table, space):
    original_rows = to_multiset(space.queue.read())
    run_with_crashes(lambda: start(job, space))
    moved_rows = to_multiset(space.table(other_table).read())
    assert moved_rows
    assert to_multiset(space.queue.read()) + moved_rows == original_rows


def test_recovered_dead_letters_are_not_lost_or_duplicated(space):
    original_rows = to_multiset(space.dead_letters.read())
    result_df, _ = run_with_crashes(lambda: start(clear_recovered_dead_letters, space))
    moved_rows = to_multiset(
        space.table("recovered_dead_letters").read(), *DEAD_LETTERS_SCHEMA.names
    )
    assert moved_rows.total() == result_df.count() > 0
    assert to_multiset(space.dead_letters.read()) + moved_rows == original_rows
    assert start(clear_recovered_dead_letters, space, run_id="later").isEmpty()


def test_archive_is_partitioned_by_local_month(space):
    counts_df = start(archive_resolved_requests, space).filter(
        "destination = 'archive'"
    )
    partitions = {
        path.name for path in Path(space.work_dir, "archive").glob("*/created_month=*")
    }
    assert partitions == {
        f"created_month={month}" for (month,) in to_multiset(counts_df, "created_month")
    }
    assert max(partitions) == "created_month=2023-11"


def test_redrive_crash_between_writes_loses_no_requests(spark, tables, work_dir):
    dead_letters = [
        dead_letter("gone", "e1", first_name="Old"),
        dead_letter("gone", "e1", first_name="New", created_at=CLOCK - timedelta(1)),
        dead_letter("queued", "e2"),
        dead_letter("served", "e3"),
        dead_letter(None, "e4"),
    ]
    queued_requests = [request("queued", "e2", retries=5)]
    data_dir = tables(
        requests=queued_requests,
        profile_index=make_links("served"),
        dead_letters=dead_letters,
    )
    workspace = Workspace(spark, data_dir, work_dir)

    with crash_at_write(3), pytest.raises(SimulatedCrash):
        start(redrive_dead_letters, workspace)
    assert workspace.dead_letters.read().count() == len(dead_letters)
    start(redrive_dead_letters, workspace)

    assert to_multiset(
        workspace.queue.read(), "iden_no", "first_name", "profile_status", "retry_count"
    ) == {
        ("gone", "New", PENDING, 0): 1,
        ("queued", "Test", PENDING, 0): 1,
    }
    assert to_multiset(workspace.dead_letters.read(), *REQUEST_KEY) == {
        ("served", "e3"): 1,
        (None, "e4"): 1,
    }


def test_compacted_dead_letters_are_written_with_declared_schema(spark, space):
    compacted_df = start(compact_dead_letters, space).drop("copies")
    saved_df = spark.read.parquet(space.dead_letters.changes()[-1].output.location.path)
    assert saved_df.schema == DEAD_LETTERS_SCHEMA
    assert to_multiset(saved_df, *compacted_df.columns) == to_multiset(compacted_df)


def test_export_writes_json_lines_with_local_timestamps_partitioned_by_month(
    spark, tables, work_dir
):
    dead_letters = [
        dead_letter("A", "e1", created_at=CLOCK),
        dead_letter("B", "e2", created_at=None),
    ]
    dead_letter_json_round_trip(
        spark, tables(dead_letters=dead_letters), work_dir=work_dir
    )

    files = Path(work_dir, "dead_letter_export").glob("*/*/part-*.json")
    exported = {
        path.parent.name: json.loads(path.read_text(encoding="utf-8")) for path in files
    }
    assert set(exported) == {"export_month=2024-02", "export_month=unknown"}
    assert (
        exported["export_month=2024-02"]["created_at"]
        == "2024-02-23T12:00:00.123456+07:00"
    )
    assert (
        exported["export_month=unknown"]["updated_at"]
        == "2024-01-01T07:00:00.000000+07:00"
    )


def test_invalid_feed_rows_are_quarantined(space, awkward_rows):
    start(upsert_request_feed, space)
    start(merge_index_feed, space)

    missing_key_rows = [
        row | {"reason": "no_event_id" if row["iden_no"] else "no_identifier"}
        for row in awkward_rows["request_feed"]
        if not (row["iden_no"] and row["event_id"])
    ]
    quarantined_df = space.table("quarantine/request_feed").read()
    assert to_multiset(quarantined_df, "arrival_id", "reason") == to_multiset(
        missing_key_rows, "arrival_id", "reason"
    )

    all_links = awkward_rows["profile_index"] + awkward_rows["index_feed"]
    null_id_links = [link for link in all_links if link["iden_no"] is None]
    quarantined_df = space.table("quarantine/profile_links").read()
    assert to_multiset(quarantined_df, "profile_id") == to_multiset(
        null_id_links, "profile_id"
    )


def test_invalid_messages_are_quarantined_with_payload(space, awkward_rows):
    payloads = {
        row["message_id"]: row["payload"] for row in awkward_rows["topic_messages"]
    }
    validation_results = to_multiset(start(validate_topic_messages, space))
    start(decode_topic_messages, space)

    assert to_multiset(space.table("quarantine/invalid_messages").read()) == {
        (message_id, status, payloads[message_id]): 1
        for message_id, status in validation_results
        if status != "ok"
    }
    assert to_multiset(
        space.output("quarantine/unreadable_messages").read(), "message_id", "payload"
    ) == {
        (message_id, payloads[message_id]): 1
        for message_id, status in validation_results
        if status == "unreadable"
    }


def test_column_report_raises_on_type_mismatch(spark, tables):
    wrong_type_table = pa.table({"iden_no": [1]})
    with pytest.raises(SchemaError, match="column iden_no is bigint, not string"):
        input_column_report(
            spark, tables(requests=[], profile_index=wrong_type_table, dead_letters=[])
        )


def test_refunds_are_capped_at_failed_sends_and_applied_once(
    spark, tables, work_dir, months
):
    retries_by_id = {
        "one": [4],
        "many": [2],
        "shared": [3, 1],
        "too few": [2, 2],
        "by hand": [9],
    }
    failed_ids = ["one", *["many"] * 3, *["shared"] * 5, "too few", "by hand"]
    requests = [
        request(iden_no, "e", retries=n)
        for iden_no, counts in retries_by_id.items()
        for n in counts
    ]
    sends = [
        {
            "attempt_id": n,
            "iden_no": iden_no,
            "event_id": "e",
            "delivered": n >= len(failed_ids),
        }
        for n, iden_no in enumerate([*failed_ids, "one"])
    ]
    run_refund = partial(
        refund_failed_sends, spark, tables(requests=requests), work_dir=work_dir
    )
    tables(send_log=sends)
    assert set(to_multiset(run_refund(), "iden_no", "retry_count", "n_refunded")) == {
        ("one", 3, 1),
        ("many", 0, 2),
        ("shared", 1, 2),
        ("shared", 0, 1),
    }
    assert run_refund().isEmpty()
    tables(send_log=[sends[0] | {"attempt_id": 99}])
    assert to_multiset(run_refund()) == {("one", "e", 2, 1): 1}


def test_erasure_preserves_other_payload_fields(spark, tables, work_dir):
    def make_payload(identifier: object, details: object) -> str:
        parameters = {"profile_value": identifier, "profile_force_create_info": details}
        return json.dumps(
            {"more": [1, 2.5, None, {"title": "ก"}], "event_parameter": parameters}
        )

    details = {"title": "Dr", "first_name": {"given": "Test"}, "note": True}
    payloads = [
        make_payload("A", details),
        make_payload("B", details),
        make_payload("A", "none"),
        "{",
        None,
    ]
    messages = [{"message_id": n, "payload": text} for n, text in enumerate(payloads)]
    workspace = Workspace(
        spark, tables(requests=[], profile_index=make_links("A")), work_dir
    )
    tables(topic_messages=messages)
    start(erase_served_details, workspace)

    saved_df = workspace.read("topic_messages").sort("message_id")
    erased_payload, *other_payloads = [row.payload for row in saved_df.collect()]
    redacted_details = details | {"title": None, "first_name": None}
    assert json.loads(erased_payload) == json.loads(make_payload("A", redacted_details))
    assert other_payloads == payloads[1:]
    report = json.loads(
        Path(work_dir, f"reports/erasure/{workspace.run_id}.json").read_text()
    )
    assert report == dict(
        requests=0, dead_letters=0, topic_messages=1, unreadable_payloads=2
    )
