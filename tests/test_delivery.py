import json
import sys
import uuid
from collections import Counter
from concurrent.futures import Future
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle

from reknock.audits.sends import counter_send_audit
from reknock.plans.cycle import reconcile_cycle
from reknock.plans.delivery import (
    RelayIncompleteError,
    RelayLimits,
    coalesce_retries_per_identifier,
    deliver_with_status,
    publish_and_log_cycle,
    relay_outbox_to_topic,
)
from reknock.plans.repairs import resend_lost_messages
from reknock.sources.topics import FolderTopic
from reknock.sources.workspace import Workspace
from tests.compare import to_multiset, to_records
from tests.made_up import OLD_TIMESTAMP, make_links, request

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENT_IDS = [f"e{number:02d}" for number in range(20)]
SINGLE_PASS_LIMITS = RelayLimits(in_flight=4, timeout_seconds=0.05, passes=1)


class FailingTopic(FolderTopic):
    """Topic that flushes two batches per connection, then raises ConnectionError."""

    flushes = 0

    def flush(self) -> None:
        self.flushes += 1
        if self.flushes > 2:
            raise ConnectionError("link dropped")
        super().flush()

    def close(self) -> None:
        pass


class RejectingTopic(FolderTopic):
    """Topic that rejects the first four events and publishes the last without acknowledging it."""

    def publish(self, data: bytes) -> Future:
        event_id = json.loads(data)["event_id"]
        if event_id in EVENT_IDS[:4]:
            raise ValueError("too large")
        ack = super().publish(data)
        return Future() if event_id == EVENT_IDS[-1] else ack


@pytest.fixture
def data_dir(tables):
    return tables(
        requests=[request("A", event_id) for event_id in EVENT_IDS], profile_index=[]
    )


def count_published_events(folder: Path) -> Counter:
    lines = [
        line for path in folder.glob("[!.]*") for line in path.read_bytes().splitlines()
    ]
    return Counter(json.loads(line)["event_id"] for line in lines)


def test_send_failure_affects_only_its_row_and_rerun_does_not_resend(
    spark, data_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def send_message(message: bytes) -> None:
        (inbox / uuid.uuid4().hex).write_bytes(message)
        if b"e03" in message:
            raise TimeoutError

    for _ in range(2):
        status_df = deliver_with_status(
            spark, data_dir, send_message, work_dir=str(tmp_path / "work")
        )
        assert to_multiset(status_df, "delivered", "error_text", "retry_count") == {
            (True, None, 1): 19,
            (False, "TimeoutError", 1): 1,
        }
    assert count_published_events(inbox) == Counter(EVENT_IDS)


def test_relay_publishes_all_pending_outboxes_byte_for_byte(
    spark, awkward_dir, work_dir, months
):
    for job in (coalesce_retries_per_identifier, resend_lost_messages, reconcile_cycle):
        job(spark, awkward_dir, work_dir=work_dir)
    receipts = to_records(relay_outbox_to_topic(spark, awkward_dir, work_dir=work_dir))
    assert relay_outbox_to_topic(spark, awkward_dir, work_dir=work_dir).isEmpty()

    outbox_df = spark.read.schema("value binary").parquet(
        f"{work_dir}/outbox/messages/*"
    )
    payloads = [row["value"] for row in to_records(outbox_df)]
    topic_files = Path(work_dir, "topic").iterdir()
    lines = [line for path in topic_files for line in path.read_bytes().splitlines()]
    assert sorted(lines) == sorted(payloads)
    assert len({receipt["message_id"] for receipt in receipts}) == len(payloads) > 0


def test_relay_retries_after_outage(spark, data_dir, tmp_path):
    topic_dir = tmp_path / "topic"
    limits = RelayLimits(in_flight=4, backoff_seconds=0.01)
    topic_factory = partial(FailingTopic, str(topic_dir))
    receipts_df = relay_outbox_to_topic(spark, data_dir, topic_factory, limits)
    assert count_published_events(topic_dir) == Counter(EVENT_IDS)
    assert to_multiset(receipts_df, "n_attempts") == {(1,): 12, (2,): 8}


def test_resumed_relay_skips_acknowledged_and_rejected_messages(
    spark, data_dir, work_dir
):
    topic_dir = Path(work_dir, "topic")
    reconcile_cycle(spark, data_dir, work_dir=work_dir)
    with pytest.raises(RelayIncompleteError, match="1 messages"):
        relay_outbox_to_topic(
            spark,
            data_dir,
            partial(RejectingTopic, str(topic_dir)),
            SINGLE_PASS_LIMITS,
            work_dir=work_dir,
        )
    assert count_published_events(topic_dir) == Counter(EVENT_IDS[4:])

    for _ in range(2):
        relay_outbox_to_topic(
            spark, data_dir, limits=SINGLE_PASS_LIMITS, work_dir=work_dir
        )
        assert count_published_events(topic_dir) == Counter(
            [*EVENT_IDS[4:], EVENT_IDS[-1]]
        )
    send_log_df = Workspace(spark, data_dir, work_dir).read("send_log")
    assert to_multiset(send_log_df, "delivered", "error_text") == {
        (True, None): 16,
        (False, "too large"): 4,
    }


def test_publish_and_log_cycle_sends_and_logs_each_retry(spark, tables, work_dir):
    requests = [request("A", "e1", retries=1), *[request("B", "e2", forced=True)] * 2]
    requests += [request("", "e3"), request("C", "e4", forced=None), request("D", "e5")]
    previous_send = {
        "attempt_id": 7,
        "attempted_at": OLD_TIMESTAMP,
        "delivered": True,
        **requests[0],
    }
    data_dir = tables(
        requests=requests, profile_index=make_links("D"), send_log=[previous_send]
    )
    run_job = partial(publish_and_log_cycle, spark, data_dir, work_dir=work_dir)
    assert (
        to_multiset(run_job(body="{}"), "is_new") == {(False,): 1}
        and not Path(work_dir).exists()
    )

    sends = to_records(run_job())
    assert to_multiset(
        sends, "is_new", "iden_no", "message_name", "delivered", "error_text"
    ) == {
        (False, "A", None, True, None): 1,
        (True, "A", "profile.create", True, None): 1,
        (True, "B", "profile.force_create", True, None): 2,
        (True, "", "profile.create", False, "no identifier"): 1,
        (True, "C", None, False, "force_create is null"): 1,
    }
    new_sends = [send for send in sends if send["is_new"]]
    assert len({send["attempt_id"] for send in sends}) == len(sends)
    assert {send["iden_no"] for send in new_sends if send["latency_ms"] is None} == {
        "C"
    }
    published_events = {
        int(path.stem) + offset: json.loads(line)["event_id"]
        for path in Path(work_dir, "topic").iterdir()
        for offset, line in enumerate(path.read_bytes().splitlines())
    }
    assert published_events == {
        send["message_id"]: send["event_id"] for send in new_sends if send["delivered"]
    }
    findings_df = counter_send_audit(spark, data_dir, work_dir=work_dir)
    assert set(to_multiset(findings_df, "iden_no", "finding")) == {
        ("", "failed_sends"),
        ("C", "failed_sends"),
    }


def test_relay_does_not_connect_when_outbox_is_empty(spark, empty_dir):
    assert relay_outbox_to_topic(spark, empty_dir, topic=lambda: 1 / 0).isEmpty()


def test_coalesced_message_uses_details_of_selected_request(spark, tables, work_dir):
    requests = [
        request("A", "e1"),
        request("A", "e2", forced=True, first_name="Chosen"),
    ]
    workspace = Workspace(spark, tables(requests=requests, profile_index=[]), work_dir)
    coalesce_retries_per_identifier(spark, workspace.data_dir, work_dir=work_dir)

    (message,) = to_records(
        workspace.outbox.messages(f"{workspace.run_id}-coalesced").read()
    )
    details = json.loads(message["value"])["event_parameter"][
        "profile_force_create_info"
    ]
    assert (details["first_name"], message["n_covered"]) == ("Chosen", 2)
