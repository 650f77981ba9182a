"""Tests for the Kafka sink, using a mocked client library and fake broker addresses."""

import sys
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from reknock.sources.topics import make_topic_factory

ADDRESS = "kafka://a.invalid:9092,b.invalid:9092/profiles"


class FakeNoBrokersError(Exception):
    retriable = True


class FakeTimeoutError(Exception):
    pass


@pytest.fixture
def producer_class(monkeypatch):
    client = SimpleNamespace(KafkaProducer=Mock(), KafkaTimeoutError=FakeTimeoutError)
    monkeypatch.setitem(sys.modules, "kafka", client)
    monkeypatch.setitem(sys.modules, "kafka.errors", client)
    return client.KafkaProducer


def test_publish_completes_only_after_broker_ack(producer_class):
    future = make_topic_factory(ADDRESS)().publish(b"{}")

    brokers = ["a.invalid:9092", "b.invalid:9092"]
    producer_class.assert_called_once_with(acks="all", bootstrap_servers=brokers)
    send = producer_class.return_value.send
    send.assert_called_once_with("profiles", b"{}")
    assert not future.done()
    send.return_value.add_callback.call_args.args[0](
        SimpleNamespace(partition=3, offset=17)
    )
    assert future.result(0) == "3:17"


@pytest.mark.parametrize(
    ("error", "seen_as"), [(FakeNoBrokersError(), OSError), (ValueError(), ValueError)]
)
def test_only_retriable_errors_are_treated_as_outage(producer_class, error, seen_as):
    future = make_topic_factory(ADDRESS)().publish(b"{}")
    producer_class.return_value.send.return_value.add_errback.call_args.args[0](error)
    assert isinstance(future.exception(0), seen_as)

    producer_class.side_effect = error
    with pytest.raises(seen_as):
        make_topic_factory(ADDRESS)()


def test_publish_fails_fast_after_first_timeout(producer_class):
    send = producer_class.return_value.send
    send.side_effect = FakeTimeoutError("no metadata")
    topic = make_topic_factory(ADDRESS)()
    for _ in range(3):
        with pytest.raises(OSError, match="no metadata"):
            topic.publish(b"{}")
    assert send.call_count == 1


def test_rejects_address_without_topic():
    with pytest.raises(ValueError, match="TOPIC"):
        make_topic_factory("kafka://a.invalid:9092")
