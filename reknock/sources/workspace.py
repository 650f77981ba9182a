"""Job context: input tables, work directory, clock and policy."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reknock.functions.times import format_path_timestamp, now
from reknock.policy import DEFAULT_POLICY, SIMULATION_CLOCK, Policy
from reknock.schemas import (
    DEAD_LETTERS_SCHEMA,
    LOG_SCHEMAS,
    PROFILE_INDEX_SCHEMA,
    REQUESTS_SCHEMA,
)
from reknock.session import SQL_DEFAULTS, set_defaults
from reknock.sources.batches import BatchLog
from reknock.sources.files import Location
from reknock.sources.inputs import InputSource, InputSnapshot
from reknock.sources.outbox import Outbox
from reknock.sources.output import AtomicOutput
from reknock.sources.scratch import new_work_dir_path
from reknock.sources.table import Table, check_label

log = logging.getLogger(__name__)


@dataclass
class Workspace:
    """The settings that every job accepts as keyword arguments, and the tables they refer to.

    Attributes:
        data_dir: Read-only directory with each input as ``NAME.parquet``, a file or a directory.
        work_dir: Directory for all output. The queue and dead letters are seeded from their inputs
            and maintained here, so jobs that share the directory see each other's changes. Files
            added to an input later are ingested exactly once. If omitted, the job runs as a
            simulation in a new directory under ``spark.checkpoint.dir``.
        locations: Path overrides for inputs or outputs, by name. An input may also be a table in
            the session catalog, given as ``table:NAME``.
        clock: The fixed timestamp that the job uses as "now". Defaults to the current time, or to
            ``SIMULATION_CLOCK`` in a simulation so that results are reproducible.
        run_id: Identifies the job's output. Restarting a job with the same ID resumes it rather
            than repeating it. Derived from the clock by default.
        files_per_batch: Maximum number of new files per micro-batch. Unlimited by default.
        poll_seconds: Keep streams running and poll for new files at this interval. By default a
            stream stops once it has caught up, and resumes from its checkpoint on the next run.
        inputs_expire: Whether old input files are expected to be deleted. If false, an input with
            both removed and added files is rejected, since it may have been rewritten.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    clock: datetime | None = None
    run_id: str | None = None
    policy: Policy = DEFAULT_POLICY
    files_per_batch: int | None = None
    poll_seconds: int | None = None
    inputs_expire: bool = False

    def __post_init__(self) -> None:
        set_defaults(self.spark, SQL_DEFAULTS)
        self.clock = self.clock or (now() if self.work_dir else SIMULATION_CLOCK)
        self.work_dir = self.work_dir or new_work_dir_path(self.spark).path
        self.run_id = self.run_id or format_path_timestamp(self.clock)
        check_label(self.run_id)

    @cached_property
    def queue(self) -> Table:
        return self._working_copy("requests", REQUESTS_SCHEMA)

    @cached_property
    def profile_index(self) -> Table:
        return self._working_copy("profile_index", PROFILE_INDEX_SCHEMA)

    @cached_property
    def dead_letters(self) -> Table:
        return self._working_copy("dead_letters", DEAD_LETTERS_SCHEMA)

    @cached_property
    def send_log(self) -> Table:
        return self._working_copy("send_log", LOG_SCHEMAS["send_log"])

    @cached_property
    def topic_messages(self) -> Table:
        return self._working_copy("topic_messages", LOG_SCHEMAS["topic_messages"])

    @cached_property
    def outbox(self) -> Outbox:
        return Outbox(
            self.spark, self.locations.get("outbox") or self.folder("outbox").path
        )

    def reopened(self) -> "Workspace":
        """Return a copy of the workspace with no cached state, so it picks up new input files."""
        return replace(self)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an input, validated against its declared schema.

        The dead-letter table reads as empty until the first run creates it.
        """
        if name == "requests":
            return self.queue.read()
        if name == "profile_index":
            return self.profile_index.read()
        if name == "dead_letters":
            return self.dead_letters.read_or_empty()
        working_copies = {
            "send_log": self.send_log,
            "topic_messages": self.topic_messages,
        }
        return (
            working_copies.get(name, self._log(name))
            .read()
            .select(*LOG_SCHEMAS[name].names)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a log or feed as a file stream with its declared schema, oldest files first."""
        return self._log(name).stream(self.files_per_batch)

    def folder(self, name: str) -> Location:
        """Return the location of ``name`` under the work directory."""
        return Location(self.spark, self.work_dir) / name

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a table stored in the work directory."""
        return Table(self.spark, self.folder(name).path, schema)

    def batch_log(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> BatchLog:
        """Return a streaming output table stored in the work directory."""
        return BatchLog(self.folder(name), schema, key)

    def output(self, name: str) -> AtomicOutput:
        """Return this run's output under ``name`` in the work directory."""
        return AtomicOutput(self.folder(name) / self.run_id)

    def quarantine(self, name: str, invalid_df: DataFrame) -> None:
        """Replace the table ``quarantine/NAME`` with the input rows that a job rejected."""
        output = self.table(f"quarantine/{name}").replace(invalid_df)
        log.info(
            "%d rows are set aside in %s", output.summary["n_rows"], output.location
        )

    def report(self, name: str, **figures: object) -> None:
        """Log this run's metrics and save them as JSON under ``reports/NAME``."""
        log.info("%s: %s", name, figures)
        self.folder(f"reports/{name}/{self.run_id}.json").write_text_once(
            json.dumps(figures)
        )

    def _address(self, name: str) -> str:
        return str(self.locations.get(name) or f"{self.data_dir}/{name}.parquet")

    def _log(self, name: str) -> InputSource:
        return InputSource(self.spark, self._address(name), LOG_SCHEMAS[name])

    def _working_copy(self, name: str, declared_schema: StructType) -> Table:
        seed = InputSnapshot(
            self.spark, self._address(name), declared_schema, self.inputs_expire
        )
        return Table(self.spark, self.folder(name).path, declared_schema, seed=seed)
