"""Handing messages to the outside world from within tasks.

Sending is a side effect: it happens whenever these DataFrames are computed, and once more for a
task that is lost and run again. Save a result once and read the saved copy. Delivery is at least
once, and a repeat is the same bytes, which a subscriber can drop.
"""

import time
from collections.abc import Callable, Iterator
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Takes one message as UTF-8 JSON, and raises if it could not send it.
Sender = Callable[[bytes], object]

# ``is_final`` tells an acknowledgement or a refusal of the message from an outage of the topic.
RECEIPT_SCHEMA = (
    "outbox_id string, message_id string, error_text string, is_final boolean,"
    " attempted_micros bigint, latency_ms bigint"
)

# A message's id or its error, and the time at which that was known.
_SendResult = tuple[str | Exception, float]


class Acknowledgement(Protocol):
    def result(self, timeout: float) -> object:
        """Wait for the topic's id of the message, or raise why it has none."""


class Topic(Protocol):
    """A task's connection to a message topic. An ``OSError`` means that it is unreachable."""

    def publish(self, data: bytes) -> Acknowledgement:
        """Start to send one message."""

    def flush(self) -> None:
        """Send whatever ``publish`` has held back."""

    def close(self) -> None:
        """Give up the connection."""


def deliver(messages: DataFrame, sender: Sender) -> DataFrame:
    """Send each message's ``value``, and replace that with ``error_text`` and ``delivered``.

    Each task gets its own copy of ``sender``, which may thus keep a connection open.
    """

    def attempt(value: bytes) -> str | None:
        try:
            sender(value)
        except Exception as error:
            return _format_error(error)
        return None

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(map(attempt, batch["value"].to_pylist()), pa.string())
            yield batch.drop_columns("value").append_column("error_text", errors)

    schema = (
        messages.drop("value")
        .withColumn("error_text", F.lit(None).cast("string"))
        .schema
    )
    return messages.mapInArrow(send, schema).withColumn(
        "delivered", F.col("error_text").isNull()
    )


def publish(
    messages: DataFrame,
    connect: Callable[[], Topic],
    in_flight: int,
    timeout_seconds: float,
) -> DataFrame:
    """Publish the ``value`` of each message, and return one row of ``RECEIPTS`` per attempt.

    A task keeps ``in_flight`` messages under way at a time. If the topic is unreachable for all
    of them, it leaves the rest of its messages without a receipt rather than time out on each.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        topic = None
        try:
            for window in batched(rows, in_flight):
                began = time.time()
                try:
                    topic = topic or connect()
                    answers = _publish_window(
                        topic, [r["value"] for r in window], timeout_seconds
                    )
                except OSError as outage:
                    answers = [(outage, time.time())] * len(window)
                yield _build_receipts_batch(
                    [row["outbox_id"] for row in window], began, answers
                )
                if all(isinstance(answer, OSError) for answer, _ in answers):
                    return
        finally:
            if topic:
                topic.close()

    return messages.select("outbox_id", "value").mapInArrow(send, RECEIPT_SCHEMA)


def _publish_window(
    topic: Topic, values: list[bytes], timeout: float
) -> list[_SendResult]:
    """Publish all ``values`` at once, and wait for the answer to each."""

    def outcome(action: Callable, argument: object) -> object:
        try:
            return argument if isinstance(argument, Exception) else action(argument)
        except Exception as error:
            return error

    def await_id(acknowledgement: Acknowledgement) -> str:
        return str(acknowledgement.result(max(0.0, deadline - time.monotonic())))

    under_way = [outcome(topic.publish, value) for value in values]
    topic.flush()
    deadline = time.monotonic() + timeout
    return [
        (outcome(await_id, acknowledgement), time.time())
        for acknowledgement in under_way
    ]


def _build_receipts_batch(
    outbox_ids: list[str], began: float, answers: list[_SendResult]
) -> pa.RecordBatch:
    fates, times = zip(*answers)
    message_ids = [None if isinstance(fate, Exception) else fate for fate in fates]
    errors = [
        _format_error(fate) if isinstance(fate, Exception) else None for fate in fates
    ]
    return pa.record_batch(
        {
            "outbox_id": outbox_ids,
            "message_id": pa.array(message_ids, pa.string()),
            "error_text": pa.array(errors, pa.string()),
            "is_final": [not isinstance(fate, OSError) for fate in fates],
            "attempted_micros": [int(began * 1e6)] * len(fates),
            "latency_ms": [max(0, round((at - began) * 1e3)) for at in times],
        }
    )


def _format_error(error: Exception) -> str:
    return str(error) or type(error).__name__
