"""Message sinks: a Kafka topic, a drop folder, and a validate-only sender for dry runs."""

import json
import secrets
from collections.abc import Callable
from concurrent.futures import Future
from functools import partial
from urllib.parse import urlparse

from pyarrow import fs

from reknock.operators.sending import Topic


def make_topic_factory(address: str) -> Callable[[], Topic]:
    """Return a factory that tasks call to open ``kafka://HOST:PORT,.../TOPIC`` or a drop folder."""
    url = urlparse(address)
    if url.scheme != "kafka":
        return partial(FolderTopic, address)
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(f"expected kafka://HOST:PORT/TOPIC, not {address}")
    return partial(KafkaTopic, topic_name, bootstrap_servers=url.netloc.split(","))


def require_identity(message: bytes) -> None:
    """Dry-run sender that only checks for the identifier and type needed to create a profile."""
    parameters = json.loads(message)["event_parameter"]
    if not parameters["profile_value"]:
        raise ValueError("no identifier")
    if parameters["profile_type"] is None:
        raise ValueError("no type")


class FolderTopic:
    """A drop folder of JSON Lines files that subscribers consume as a file stream.

    A message is acknowledged once its file is fully written and renamed to a visible name. Each
    file is named after its first message ID, and the remaining IDs are sequential. ``folder`` is
    a URI or an absolute path.
    """

    def __init__(self, folder: str) -> None:
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._files.create_dir(self._folder)
        self._held: list[tuple[bytes, Future]] = []

    def publish(self, data: bytes) -> Future:
        ack = Future()
        self._held.append((data, ack))
        return ack

    def flush(self) -> None:
        pending, self._held = self._held, []
        if not pending:
            return
        first_id = secrets.randbits(62)
        with self._files.open_output_stream(f"{self._folder}/.{first_id}") as stream:
            stream.write(b"".join(data + b"\n" for data, _ in pending))
        self._files.move(
            f"{self._folder}/.{first_id}", f"{self._folder}/{first_id}.jsonl"
        )
        for message_id, (_, ack) in enumerate(pending, start=first_id):
            ack.set_result(message_id)

    def close(self) -> None:
        self.flush()


class StrictFolderTopic(FolderTopic):
    """A drop folder that rejects messages without an identifier."""

    def publish(self, data: bytes) -> Future:
        if not json.loads(data)["event_parameter"]["profile_value"]:
            raise ValueError("no identifier")
        return super().publish(data)


class KafkaTopic:
    """A Kafka topic. Requires ``kafka-python`` on the executors.

    A message is acknowledged once all in-sync replicas have it, and its ID is its partition and
    offset. Messages are unkeyed, so a high-volume identifier cannot create a hot partition.
    """

    def __init__(self, name: str, **producer_settings: object) -> None:
        from kafka import KafkaProducer

        self._name = name
        self._outage: ConnectionError | None = None
        try:
            self._producer = KafkaProducer(**{"acks": "all", **producer_settings})
        except Exception as error:
            raise _to_connection_error(error) or error

    def publish(self, data: bytes) -> Future:
        # Fail fast after a connection error: without a broker, every send blocks for a minute.
        if self._outage:
            raise self._outage
        try:
            send_future = self._producer.send(self._name, data)
        except Exception as error:
            self._outage = _to_connection_error(error)
            raise self._outage or error
        ack = Future()
        send_future.add_callback(
            lambda record: ack.set_result(f"{record.partition}:{record.offset}")
        )
        send_future.add_errback(
            lambda error: ack.set_exception(_to_connection_error(error) or error)
        )
        return ack

    def flush(self) -> None:
        """Do nothing, since the producer's background thread sends messages without a flush."""

    def close(self) -> None:
        """Close without waiting. Unsent messages get no receipt and are retried in the next pass."""
        self._producer.close(timeout=0)


def _to_connection_error(error: Exception) -> ConnectionError | None:
    """Convert a transient error to ``ConnectionError``. Return None for message or config errors."""
    from kafka.errors import KafkaTimeoutError

    is_transient = isinstance(error, KafkaTimeoutError) or getattr(
        error, "retriable", False
    )
    return ConnectionError(str(error)) if is_transient else None
