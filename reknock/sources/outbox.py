"""The outbox directory, where runs write messages for a relay to publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.policy import FORCE_CREATE
from reknock.sources.files import Location
from reknock.sources.output import AtomicOutput, count_where

# Run ID suffixes for outboxes whose messages do not count toward the retry limit.
COALESCED, RESENT = UNCOUNTED_SUFFIXES = ("-coalesced", "-resent")


class Outbox:
    """Stores one directory of messages and one of rejected requests per run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.location = Location(spark, path)

    def messages(self, run_id: str) -> AtomicOutput:
        """Return a run's message output: request key, ``message_name`` and UTF-8 JSON ``value``."""
        return AtomicOutput(self.location / "messages" / run_id)

    def run_ids(self) -> list[str]:
        """Return the names of all committed message directories."""
        return [
            name for name in (self.location / "messages").names() if name[0] not in "_."
        ]

    def put(self, run_id: str, messages: DataFrame) -> AtomicOutput:
        """Write a run's ``messages`` unless already written, and record the ``n_forced`` metric."""
        n_forced = count_where(F.col("message_name") == FORCE_CREATE)
        return self.messages(run_id).write(messages, figures={"n_forced": n_forced})

    def rejects(self, run_id: str) -> AtomicOutput:
        """Return a run's output of due requests that lacked the flag selecting the message type."""
        return AtomicOutput(self.location / "rejects" / run_id)
