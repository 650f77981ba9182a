"""The monthly run: resolve, publish, dead-letter and count requests, resumable at any point.

The queue is joined to the profile index once and staged once, as a draft that records each
request's outcome. The outbox, rejects and dead letters are derived from that draft, which is
committed as the next queue only after they are complete. This keeps all outputs consistent, even
if the index has grown by the time of a restart.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import has_key, is_exhausted, is_successful
from reknock.functions.times import (
    format_path_timestamp,
    from_micros,
    timestamp_literal,
    to_micros,
)
from reknock.operators.dead_letters import new_dead_letters
from reknock.operators.messages import build_messages
from reknock.operators.resolve import flag_profiles
from reknock.operators.retries import (
    OUTCOME,
    RESOLVED_OUTCOMES,
    RETRIED_OUTCOMES,
    SENT_OUTCOMES,
    advance_queue,
    restore_profile_flags,
    refresh_profile_flags,
    classify_run_outcome,
)
from reknock.operators.rows import union_with_source
from reknock.operators.skew import (
    distinct_keys,
    with_exists_flag_where,
    is_broadcastable,
    repartition_single_file,
)
from reknock.operators.triggers import build_scheduled_call_body, should_start_run
from reknock.policy import DEFAULT_POLICY, REQUEST_KEY, Policy
from reknock.session import run_concurrently
from reknock.sources.outbox import Outbox
from reknock.sources.output import count_where
from reknock.sources.table import ROW_POSITION_COLUMN, Table, row_position
from reknock.sources.workspace import Workspace

log = logging.getLogger(__name__)

_LABEL_PREFIX = "run-"


class RunTables(NamedTuple):
    """The tables and outbox that a run reads and writes."""

    queue: Table
    profile_index: Table
    dead_letters: Table
    outbox: Outbox

    @classmethod
    def of(cls, workspace: Workspace) -> "RunTables":
        return cls(
            workspace.queue,
            workspace.profile_index,
            workspace.dead_letters,
            workspace.outbox,
        )


@dataclass(frozen=True)
class RunReport:
    """Request counts for a finished run."""

    run_id: str
    newly_resolved: int
    creates: int
    force_creates: int
    rejects: int
    new_dead_letters: int

    @property
    def messages(self) -> int:
        return self.creates + self.force_creates


class Run:
    """A single run, identified by its ID. Progress is persisted in the tables, not in this object.

    Args:
        follows: The immediately preceding run against the same index. Its profile lookups are
            reused unless the queue has changed since.
    """

    def __init__(
        self,
        tables: RunTables,
        run_id: str,
        clock: datetime,
        policy: Policy,
        follows: "Run | None" = None,
    ) -> None:
        self.tables = tables
        self.run_id = run_id
        self.clock = clock
        self.policy = policy
        self._label = _LABEL_PREFIX + run_id
        self._draft = tables.queue.drafted(self._label)
        self._previous_label = follows and follows._label

    def has_begun(self) -> bool:
        """Return whether the run has already persisted the request outcomes."""
        return self._draft.exists() or self._is_finished()

    def finish(self) -> RunReport:
        """Perform all pending writes and return the run report."""
        if not self._is_finished():
            self._draft_next_queue()
            run_concurrently(self.tables.queue.spark, *self._writes_from_draft())
            self._adopt_next_queue()
        message_summary = self.tables.outbox.messages(self.run_id).summary
        dead_letter_output = self.tables.dead_letters.find(self._label)
        report = RunReport(
            run_id=self.run_id,
            newly_resolved=self.tables.queue.find(self._label).summary[
                "newly_resolved"
            ],
            creates=message_summary["n_rows"] - message_summary["n_forced"],
            force_creates=message_summary["n_forced"],
            rejects=self.tables.outbox.rejects(self.run_id).summary["n_rows"],
            new_dead_letters=(
                dead_letter_output.summary["n_rows"] if dead_letter_output else 0
            ),
        )
        log.info("%d messages: %s", report.messages, report)
        return report

    def step(self) -> bool:
        """Perform only the next pending write and return whether there was one."""
        writes = [
            self._draft_next_queue,
            *self._writes_from_draft(),
            self._adopt_next_queue,
        ]
        return not self._is_finished() and any(write() for write in writes)

    def saved_queue(self) -> DataFrame:
        """Return the queue committed by the finished run, including the ``OUTCOME`` column."""
        return self.tables.queue.find(self._label).read()

    def saved_messages(self) -> DataFrame:
        return self.tables.outbox.messages(self.run_id).read()

    def saved_dead_letters(self) -> DataFrame:
        """Return the dead letters appended by the finished run."""
        return self.tables.dead_letters.appended(self._label)

    def _is_finished(self) -> bool:
        return self.tables.queue.find(self._label) is not None

    def _writes_from_draft(self) -> list[Callable[[], bool]]:
        """Return the write steps that read the draft. Each step returns whether it did any work."""
        return [self._save_messages, self._save_rejects, self._save_dead_letters]

    def _draft_next_queue(self) -> bool:
        if self._draft.exists():
            return False
        self.tables.dead_letters.check()
        (flagged_df, index_files), clock_micros = self._flagged_queue(), to_micros(
            self.clock
        )
        clock_file = self.tables.queue.claim(self._label) / "clock.txt"
        clock_file.write_text_once(str(clock_micros))
        clock = from_micros(int(clock_file.read_text()))
        # Partition by outcome so that downstream writes benefit from partition pruning.
        self.tables.queue.draft(
            advance_queue(flagged_df, clock, self.policy),
            self._label,
            partition_by=[OUTCOME],
            figures={"newly_resolved": count_where(F.col(OUTCOME) == "newly_resolved")},
            clock=clock.isoformat(),
            index_files=index_files,
        )
        return True

    def _flagged_queue(self) -> tuple[DataFrame, list[int] | None]:
        """Return the queue with profile flags, and the fingerprints of the index files covered.

        The last run's matches remain valid as long as all the files it covered are unchanged.
        """
        queue = self.tables.queue
        requests = self.tables.queue.read_placed()
        if queue.is_as_left_by(self._previous_label):
            return restore_profile_flags(queue.find(self._previous_label).read()), None
        index_df = self.tables.profile_index.read_placed()
        last_change = queue.last_replace()
        current_files = _get_file_fingerprints(index_df)
        covered_files = last_change and last_change.output.summary.get("index_files")
        if not (
            current_files and covered_files and set(covered_files) <= set(current_files)
        ):
            return (
                flag_profiles(repartition_single_file(requests), index_df),
                current_files,
            )
        if queue.is_as_left_by(last_change.label):
            index_df = index_df.filter(
                F.col(ROW_POSITION_COLUMN)["stamp"].isin(
                    sorted(set(current_files) - set(covered_files))
                )
            )
        return (
            refresh_profile_flags(queue.read_placed(annotated=True), index_df),
            current_files,
        )

    def _save_messages(self) -> bool:
        outbox = self.tables.outbox
        if outbox.messages(self.run_id).exists():
            return False
        sendable_df = self._having(*SENT_OUTCOMES)
        outbox.put(
            self.run_id, build_messages(sendable_df, self._began_at(), self.policy)
        )
        return True

    def _save_rejects(self) -> bool:
        rejects_output = self.tables.outbox.rejects(self.run_id)
        if rejects_output.exists():
            return False
        rejects_output.write(self._having("reject"))
        return True

    def _save_dead_letters(self) -> bool:
        table = self.tables.dead_letters
        if table.find(self._label):
            return False
        table.create()
        exhausted_df = self._having("exhausted").withColumn(
            ROW_POSITION_COLUMN, row_position()
        )
        new_df = new_dead_letters(
            exhausted_df, table.read(), timestamp_literal(self._began_at()), self.policy
        )
        return table.append(new_df, self._label) > 0

    def _adopt_next_queue(self) -> bool:
        self.tables.queue.adopt(self._label)
        return True

    def _having(self, *outcomes: str) -> DataFrame:
        return self._draft.read().filter(F.col(OUTCOME).isin(*outcomes)).drop(OUTCOME)

    def _began_at(self) -> datetime:
        """Return the draft's run timestamp, which a restart reuses even if given another clock."""
        return datetime.fromisoformat(self._draft.summary["clock"])


def get_finished_run_ids(queue: Table) -> set[str]:
    """Return the IDs of runs that committed their own queue, which excludes backfilled runs."""
    labels = [
        change.label
        for change in queue.changes()
        if change.label.startswith(_LABEL_PREFIX)
    ]
    return {label.removeprefix(_LABEL_PREFIX) for label in labels}


def run_cycle(
    trigger_body: str | bytes | None,
    tables: RunTables,
    clock: datetime,
    policy: Policy = DEFAULT_POLICY,
    run_id: str | None = None,
) -> RunReport | None:
    """Execute one run if ``trigger_body`` requests it. This is the monthly job's entry point.

    For a non-matching, missing or malformed body, write nothing and return None. An interrupted run
    is resumed with its original ID and clock, unless ``run_id`` names a different run. Otherwise
    the ID defaults to one derived from ``clock``.
    """
    if not should_start_run(tables.queue.spark, trigger_body, policy):
        log.info("the call does not name %s, so nothing is done", policy.trigger_name)
        return None
    interrupted_run_id = (tables.queue.unfinished(_LABEL_PREFIX) or "").removeprefix(
        _LABEL_PREFIX
    )
    return Run(
        tables,
        run_id or interrupted_run_id or format_path_timestamp(clock),
        clock,
        policy,
    ).finish()


def reconcile_cycle(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Execute the monthly run and return each request's new state and outcome.

    ``outcome`` is ``resolved``, ``create``, ``force_create``, ``reject``, ``dead_letter``,
    ``already_recorded`` or ``untouched``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    tables = RunTables.of(workspace)
    trigger_body = build_scheduled_call_body(workspace.policy)
    report = run_cycle(
        trigger_body, tables, workspace.clock, workspace.policy, settings.get("run_id")
    )

    run = Run(tables, report.run_id, workspace.clock, workspace.policy)
    state_columns = [
        *REQUEST_KEY,
        "profile_status",
        "retry_count",
        "force_create",
        "updated_at",
    ]
    outcome = F.col(OUTCOME)
    retries_exhausted = F.col(OUTCOME) == "exhausted"
    queue_df = with_exists_flag_where(
        run.saved_queue(),
        retries_exhausted,
        run.saved_dead_letters(),
        REQUEST_KEY,
        "_added",
    )
    coarse_outcome = F.when(outcome.isin(*RESOLVED_OUTCOMES), "resolved").otherwise(
        outcome
    )
    reported_outcome = _refine_exhausted_outcome(
        coarse_outcome, was_recorded=has_key() & ~F.col("_added")
    )
    return queue_df.select(*state_columns, reported_outcome.alias("outcome"))


def restart_cycle_after_stop(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Simulate crash recovery by restarting a run after every write, then count its output rows.

    Each restart receives only the run's ID and clock. The last one finds the run finished and is a
    no-op. The counts per request key must match those of an uninterrupted run.
    """
    workspace = Workspace(spark, data_dir, **settings)

    def restart() -> Run:
        return Run(
            RunTables.of(workspace.reopened()),
            workspace.run_id,
            workspace.clock,
            workspace.policy,
        )

    while restart().step():
        log.info("stopped run %s after one more write", workspace.run_id)
    run = restart()
    run.finish()

    outputs_df = union_with_source(
        queue=run.saved_queue().select(*REQUEST_KEY, "profile_status", "retry_count"),
        outbox=run.saved_messages().select(*REQUEST_KEY),
        dead_letters=run.saved_dead_letters().select(*REQUEST_KEY),
    )
    return outputs_df.groupBy(*REQUEST_KEY).agg(
        F.count_if(F.col("source") == "queue").alias("queue_rows"),
        F.count_if(is_successful()).alias("success_rows"),
        F.max("retry_count").alias("top_retry_count"),
        F.count_if(F.col("source") == "outbox").alias("messages"),
        F.count_if(F.col("source") == "dead_letters").alias("new_dead_letters"),
    )


def summarize_run(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Dry-run the next run and return counts by outcome, without sending or changing anything.

    Requests are pre-aggregated per identifier for two scenarios: with and without a profile. The
    join to the index then needs only one row per identifier, and selects the scenario that applies.
    """
    workspace = Workspace(spark, data_dir, **settings)
    outcome_names = [
        *RESOLVED_OUTCOMES,
        *RETRIED_OUTCOMES,
        "dead_letter",
        "already_recorded",
        "untouched",
    ]
    resolved_by_scenario = {
        "with_profile": F.col("event_id").isNotNull(),
        "without": F.lit(False),
    }

    def classify_outcome(scenario: str) -> Column:
        outcome = classify_run_outcome(resolved_by_scenario[scenario], workspace.policy)
        return _refine_exhausted_outcome(outcome, F.col("_recorded")).alias(scenario)

    def count_outcomes(scenario: str) -> Column:
        return F.array(
            *[F.count_if(F.col(scenario) == name) for name in outcome_names]
        ).alias(scenario)

    requests = workspace.read("requests")
    dead_letters = workspace.read("dead_letters")
    linked_identifiers = distinct_keys(workspace.read("profile_index"), ["iden_no"])
    outcome_counts = F.when(F.col("is_linked"), F.col("with_profile")).otherwise(
        F.col("without")
    )
    totals = [
        F.struct(
            F.lit(name).alias("outcome"),
            F.zeroifnull(F.sum(outcome_counts[i])).alias("n_requests"),
            F.count(F.when(outcome_counts[i] > 0, F.col("iden_no"))).alias(
                "n_identifiers"
            ),
        )
        for i, name in enumerate(outcome_names)
    ]
    return (
        with_exists_flag_where(
            requests,
            is_exhausted(workspace.policy),
            dead_letters,
            REQUEST_KEY,
            "_recorded",
        )
        .select("iden_no", *map(classify_outcome, resolved_by_scenario))
        .groupBy("iden_no")
        .agg(*map(count_outcomes, resolved_by_scenario))
        .join(
            linked_identifiers.withColumn("is_linked", F.lit(True)), "iden_no", "left"
        )
        .agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
    )


def _get_file_fingerprints(index_df: DataFrame) -> list[int] | None:
    """Return a fingerprint per index file.

    Return None if the index exposes no file metadata or is small enough to broadcast.
    """
    if ROW_POSITION_COLUMN not in index_df.columns or is_broadcastable(
        distinct_keys(index_df, ["iden_no"])
    ):
        return None
    return sorted(
        fingerprint
        for (fingerprint,) in index_df.select(F.col(ROW_POSITION_COLUMN)["stamp"])
        .distinct()
        .collect()
    )


def _refine_exhausted_outcome(outcome: Column, was_recorded: Column) -> Column:
    refined_outcome = F.when(was_recorded, "already_recorded").otherwise("dead_letter")
    return F.when(outcome == "exhausted", refined_outcome).otherwise(outcome)
