"""Delivery of retry messages to the downstream consumers that create profiles."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.functions.times import timestamp_literal
from reknock.operators.messages import build_messages, deduplicate_by_identifier
from reknock.operators.retries import bump_retries, select_sendable
from reknock.operators.sending import RECEIPT_SCHEMA, Sender, Topic, deliver, publish
from reknock.operators.triggers import build_scheduled_call_body
from reknock.plans.cycle import RunTables, run_cycle
from reknock.policy import DEFAULT_POLICY, REQUEST_KEY
from reknock.schemas import LOG_SCHEMAS
from reknock.sources.files import Location
from reknock.sources.outbox import COALESCED, UNCOUNTED_SUFFIXES
from reknock.sources.output import AtomicOutput, empty_dataframe, count_where
from reknock.sources.table import Table
from reknock.sources.topics import (
    StrictFolderTopic,
    make_topic_factory,
    require_identity,
)
from reknock.sources.workspace import Workspace

log = logging.getLogger(__name__)

_DELIVERY_STATUS_SCHEMA = (
    "iden_no string, event_id string, message_name string, message_id string, n_attempts bigint,"
    " error_text string"
)


class RelayIncompleteError(RuntimeError):
    """The topic is still unreachable. Rerunning the relay sends only the remaining messages."""


@dataclass(frozen=True)
class RelayLimits:
    """Concurrency, timeout and retry limits for a relay.

    Attributes:
        in_flight: Maximum number of unacknowledged messages per task.
        timeout_seconds: How long to wait for acknowledgements.
        passes: Maximum number of passes over the unsent messages before failing.
        backoff_seconds: Delay before the second pass. It doubles with each subsequent pass.
    """

    in_flight: int = 1_000
    timeout_seconds: float = 60.0
    passes: int = 6
    backoff_seconds: float = 5.0


def deliver_with_status(
    spark: SparkSession, data_dir: str, sender: Sender = require_identity, **settings
) -> DataFrame:
    """Send each retry message through ``sender`` and return the persisted delivery log.

    A sender error affects only its own row. ``retry_count`` includes this attempt, since a failed
    send also consumes a retry. Reading the log or repeating the same run does not resend messages.
    """
    workspace = Workspace(spark, data_dir, **settings)
    retried_df = bump_retries(
        _read_sendable_requests(workspace), workspace.clock, workspace.policy
    )
    messages = build_messages(
        retried_df, workspace.clock, workspace.policy, "retry_count"
    )
    status_df = deliver(messages, sender).select(
        *REQUEST_KEY, "message_name", "delivered", "error_text", "retry_count"
    )
    n_delivered = count_where(F.col("delivered"))
    delivery_log = workspace.output("delivery_log").write(
        status_df, figures={"delivered": n_delivered}
    )
    log.info(
        "%(delivered)d of %(n_rows)d messages were delivered", delivery_log.summary
    )
    return delivery_log.read()


def coalesce_retries_per_identifier(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Write one retry message per identifier and return each with the number of requests it covers.

    One profile resolves all requests for its identifier, so extra messages only flood the topic.
    """
    workspace = Workspace(spark, data_dir, **settings)
    deduplicated_df = deduplicate_by_identifier(_read_sendable_requests(workspace))
    messages = build_messages(
        deduplicated_df, workspace.clock, workspace.policy, "created_at", "n_covered"
    )
    outbox = workspace.outbox.put(workspace.run_id + COALESCED, messages)
    return outbox.read().select(*REQUEST_KEY, "created_at", "message_name", "n_covered")


def relay_outbox_to_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str | Callable[[], Topic] = "",
    limits: RelayLimits | None = None,
    **settings,
) -> DataFrame:
    """Publish all pending outboxes and return the delivery status of each message.

    Delivery is at-least-once. Outages are retried with backoff, while messages that the topic
    rejects are recorded in the receipts with their error. Send attempts for runs are appended to
    ``send_log``. A trial run (no ``work_dir``) has no outbox, so it first writes the one that a
    real run would.

    ``topic`` is a Kafka address such as ``kafka://HOST:PORT/TOPIC``, a drop folder, or a factory
    that opens a per-task connection to any other broker. It defaults to ``WORK_DIR/topic``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    if not settings.get("work_dir"):
        workspace.outbox.put(
            workspace.run_id,
            build_messages(
                _read_sendable_requests(workspace), workspace.clock, workspace.policy
            ),
        )
    status_dfs = [
        _read_delivery_statuses(workspace, run_id)
        for run_id in relay_outboxes(workspace, topic, limits)
    ]
    empty_df = empty_dataframe(spark, StructType.fromDDL(_DELIVERY_STATUS_SCHEMA))
    return reduce(
        DataFrame.union, [df.select(empty_df.columns) for df in status_dfs], empty_df
    )


def publish_and_log_cycle(
    spark: SparkSession,
    data_dir: str,
    body: str | None = build_scheduled_call_body(DEFAULT_POLICY),
    topic: str | Callable[[], Topic] = "",
    limits: RelayLimits | None = None,
    **settings,
) -> DataFrame:
    """Execute the run triggered by ``body``, publish its messages and return the updated send log.

    ``is_new`` flags the rows added by this call: one per retry consumed, delivered or not. The
    default topic is a drop folder in the work directory that rejects messages without an identity.
    """
    workspace = Workspace(spark, data_dir, **settings)
    workspace.send_log.check()
    run_ids = []
    if run_cycle(
        body,
        RunTables.of(workspace),
        workspace.clock,
        workspace.policy,
        settings.get("run_id"),
    ):
        default_topic = partial(StrictFolderTopic, workspace.folder("topic").uri)
        run_ids = relay_outboxes(workspace, topic or default_topic, limits)

    labels = [
        label
        for run_id in run_ids
        if workspace.send_log.find(label := f"sends-{run_id}")
    ]
    columns = LOG_SCHEMAS["send_log"].names
    existing_df = workspace.send_log.read_or_empty(
        before=labels[0] if labels else None
    ).select(columns)
    new_dfs = [
        workspace.send_log.appended(label).select(*columns, F.lit(True))
        for label in labels
    ]
    return reduce(
        DataFrame.union, new_dfs, existing_df.withColumn("is_new", F.lit(False))
    )


def relay_outboxes(
    workspace: Workspace,
    topic: str | Callable[[], Topic] = "",
    limits: RelayLimits | None = None,
) -> list[str]:
    """Publish and log all outboxes that have not been relayed yet, and return their run IDs."""
    topic_factory = topic
    if not callable(topic):
        # Resolve the path on the driver. In a task, a bare path would refer to the executor's disk.
        folder = (
            Location(workspace.spark, topic) if topic else workspace.folder("topic")
        )
        topic_factory = make_topic_factory(
            topic if topic.startswith("kafka:") else folder.uri
        )
    marker_dir = workspace.folder("relayed")
    run_ids = sorted(set(workspace.outbox.run_ids()) - set(marker_dir.names()))
    for run_id in run_ids:
        outbox = workspace.outbox.messages(run_id)
        receipts = _get_receipts_table(workspace, run_id)
        relay(outbox, receipts, topic_factory, limits or RelayLimits())
        if not run_id.endswith(UNCOUNTED_SUFFIXES):
            _append_send_log(workspace, run_id)
        (marker_dir / run_id).write_text_once("")
    return run_ids


def relay(
    outbox: AtomicOutput,
    receipts: Table,
    topic_factory: Callable[[], Topic],
    limits: RelayLimits,
) -> None:
    """Publish the messages in ``outbox`` that have no final receipt in ``receipts``.

    Each pass persists its receipts, so later passes and restarts do not resend finalized messages.
    Tasks only abort during an outage, so a pass without one leaves no messages unsent.
    """
    metrics = {
        "n_open": count_where(~F.col("is_final")),
        "n_failed": F.count("error_text"),
    }
    for delay in [
        0,
        *(limits.backoff_seconds * 2**n for n in range(limits.passes - 1)),
    ]:
        time.sleep(delay)
        final_receipts = receipts.read_or_empty().filter("is_final")
        unsent_df = _with_outbox_ids(outbox).join(
            final_receipts, "outbox_id", "left_anti"
        )
        new_receipts = publish(
            unsent_df, topic_factory, limits.in_flight, limits.timeout_seconds
        )
        label = f"pass-{len(receipts.changes()) + 1}"
        if not receipts.append(new_receipts, label, figures=metrics):
            return
        summary = receipts.find(label).summary
        log.info(
            "the relay made %(n_rows)d sends, of which %(n_failed)d failed", summary
        )
        if not summary["n_open"]:
            return
    raise RelayIncompleteError(
        f"{summary['n_open']} messages are left; see {receipts.location}"
    )


def _get_receipts_table(workspace: Workspace, run_id: str) -> Table:
    return workspace.table(f"receipts/{run_id}", StructType.fromDDL(RECEIPT_SCHEMA))


def _read_delivery_statuses(workspace: Workspace, run_id: str) -> DataFrame:
    """Return each message of a relayed outbox with its final receipt and ``n_attempts``."""
    final_receipt = F.max_by(F.struct("*"), "is_final").alias("final")
    receipts = _get_receipts_table(workspace, run_id).read()
    status_df = receipts.groupBy("outbox_id").agg(
        final_receipt, F.count("*").alias("n_attempts")
    )
    messages = _with_outbox_ids(workspace.outbox.messages(run_id))
    return messages.join(status_df.select("final.*", "n_attempts"), "outbox_id")


def _append_send_log(workspace: Workspace, run_id: str) -> None:
    """Append one send log row per retry the run consumed. Non-numeric message IDs are hashed."""
    message_id = F.col("message_id")
    numeric_id = F.coalesce(message_id.try_cast("long"), F.xxhash64(message_id))
    attempts_df = _read_delivery_statuses(workspace, run_id).select(
        F.timestamp_micros("attempted_micros").alias("attempted_at"),
        *REQUEST_KEY,
        "message_name",
        F.when(message_id.isNotNull(), numeric_id).alias("message_id"),
        "latency_ms",
        "error_text",
    )
    if (rejects_output := workspace.outbox.rejects(run_id)).exists():
        rejected_df = rejects_output.read().select(
            *REQUEST_KEY, F.lit("force_create is null").alias("error_text")
        )
        attempts_df = attempts_df.unionByName(rejected_df, allowMissingColumns=True)
    max_attempt_id = (
        workspace.send_log.read_or_empty().agg(F.max("attempt_id")).first()[0] or 0
    )
    send_log_df = attempts_df.withColumns(
        {
            "attempt_id": max_attempt_id + 1 + F.monotonically_increasing_id(),
            "attempted_at": F.greatest(
                "attempted_at", timestamp_literal(workspace.clock)
            ),
            "delivered": message_id.isNotNull(),
        }
    )
    workspace.send_log.append(
        send_log_df.select(LOG_SCHEMAS["send_log"].names), f"sends-{run_id}"
    )


def _read_sendable_requests(workspace: Workspace) -> DataFrame:
    return select_sendable(
        workspace.read("requests"), workspace.read("profile_index"), workspace.policy
    )


def _with_outbox_ids(outbox: AtomicOutput) -> DataFrame:
    """Read the outbox and add a stable ``outbox_id`` built from the file name and row index."""
    outbox_id = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    return outbox.read().withColumn("outbox_id", outbox_id)
