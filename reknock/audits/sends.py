"""Reconcile the send log with retry counts and the topic, and detect repeated or failing sends."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.json_fields import get_string_field, with_json_object
from reknock.functions.payloads import IDENTIFIER_PATH, MISSING_ID, format_id
from reknock.functions.states import has_key
from reknock.functions.times import timestamp_literal, local_date, month_start
from reknock.operators.rows import union_with_source
from reknock.operators.running import running_sum
from reknock.operators.skew import lookup_join, missing_keys, repartition_single_file
from reknock.policy import REQUEST_KEY
from reknock.sources.workspace import Workspace

# The topic retains this many UTC months before the current one. Older sends are not reported lost.
TOPIC_RETENTION_MONTHS = 3


def counter_send_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List request keys whose retry count, send attempts and deliveries do not match.

    ``finding`` is ``counted_unsent``, ``sent_uncounted`` or, if only the delivery count is lower,
    ``failed_sends``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    combined = union_with_source(
        queue=workspace.read("requests")
        .select(*REQUEST_KEY, "retry_count")
        .filter(F.col("retry_count") > 0),
        log=workspace.read("send_log").select(*REQUEST_KEY, "delivered"),
    )
    n_counted = F.col("n_counted")
    n_attempts = F.col("n_attempts")
    finding = (
        F.when(n_counted > n_attempts, "counted_unsent")
        .when(n_counted < n_attempts, "sent_uncounted")
        .when(F.col("n_delivered") < n_attempts, "failed_sends")
    )
    return (
        combined.filter(has_key())
        .groupBy(*REQUEST_KEY)
        .agg(
            F.zeroifnull(F.sum("retry_count")).alias("n_counted"),
            F.count_if(F.col("source") == "log").alias("n_attempts"),
            F.count_if("delivered").alias("n_delivered"),
        )
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )


def delivery_topic_audit(
    spark: SparkSession,
    data_dir: str,
    kept_months: int = TOPIC_RETENTION_MONTHS,
    **settings
) -> DataFrame:
    """Reconcile delivered sends with topic messages by message ID and list the discrepancies.

    ``finding`` is ``lost`` for a send with no message, ``unlogged`` for a message with no send,
    ``unreadable``, or ``wrong_payload`` if the payload's request key differs from the logged one.
    """
    workspace = Workspace(spark, data_dir, **settings)
    topic_messages = workspace.read("topic_messages")
    sends = workspace.read("send_log").filter("delivered")
    unlogged = missing_keys(topic_messages, sends, ["message_id"])
    return (
        check_deliveries(
            sends, topic_messages, month_start(workspace.clock, kept_months)
        )
        .filter(F.col("finding").isNotNull())
        .select("attempt_id", "message_id", "finding")
        .unionByName(
            unlogged.withColumn("finding", F.lit("unlogged")), allowMissingColumns=True
        )
    )


def check_deliveries(
    sends: DataFrame, topic_messages: DataFrame, retention_start: datetime
) -> DataFrame:
    """Add a ``finding`` column to delivered ``sends``, null where no discrepancy is found."""
    received = (
        _with_payload_request_key(topic_messages)
        .select("message_id", "readable", "subject")
        .distinct()
    )
    logged_key = F.struct("iden_no", format_id(F.col("event_id")).alias("event_id"))
    is_readable = F.col("readable")
    finding = (
        F.when(
            is_readable.isNull(),
            F.when(F.col("attempted_at") >= timestamp_literal(retention_start), "lost"),
        )
        .when(~is_readable, "unreadable")
        .when(F.col("subject") != logged_key, "wrong_payload")
    )
    joined = lookup_join(sends, received, ["message_id"])
    return joined.select(*sends.columns, finding.alias("finding"))


def repeated_publishes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find requests that were published more than once on the same local day.

    A fresh resend has a new timestamp, whereas ``n_stale`` counts messages whose payload is
    byte-identical to an earlier one. Redeliveries of the same message ID count once.
    """
    workspace = Workspace(spark, data_dir, **settings)
    digest = F.unhex(F.sha2("payload", 256))
    messages = (
        _with_payload_request_key(workspace.read("topic_messages"))
        .select("message_id", "published_at", "subject.*", digest.alias("digest"))
        .filter(has_key() & (F.col("event_id") != MISSING_ID))
        .distinct()
    )
    run_day = local_date(F.col("published_at"), workspace.policy.utc_offset_hours)
    return (
        messages.groupBy(*REQUEST_KEY, run_day.alias("run_day"))
        .agg(
            F.count("*").alias("n_messages"),
            (F.count("*") - F.count_distinct("digest")).alias("n_stale"),
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
        )
        .filter(F.col("n_messages") > 1)
    )


def send_failure_streaks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List each request's streaks of two or more failed sends, and whether it recovered.

    Failures in the same streak have the same number of later deliveries. That number is computed
    as a running sum in reverse time order, so only the failures need to be grouped.
    """
    workspace = Workspace(spark, data_dir, **settings)
    reverse_sort_cols = {
        "ago": -F.unix_micros("attempted_at"),
        "id_reversed": F.bitwise_not("attempt_id"),
    }
    sends = workspace.read("send_log").filter(has_key()).withColumns(reverse_sort_cols)
    failure = F.struct("attempted_at", "attempt_id", "error_text")
    return (
        running_sum(
            sends,
            REQUEST_KEY,
            list(reverse_sort_cols),
            F.col("delivered").cast("int"),
            "deliveries_after",
        )
        .filter(~F.col("delivered"))
        .groupBy(*REQUEST_KEY, "deliveries_after")
        .agg(
            F.min(failure).alias("first"),
            F.max(failure).alias("last"),
            F.count("*").alias("n_failures"),
        )
        .filter(F.col("n_failures") > 1)
        .select(
            F.col("first.attempt_id").alias("first_attempt_id"),
            *REQUEST_KEY,
            F.col("first.attempted_at").alias("first_at"),
            F.col("last.attempted_at").alias("last_at"),
            "n_failures",
            F.col("last.error_text").alias("last_error"),
            (F.col("deliveries_after") > 0).alias("recovered"),
        )
    )


def _with_payload_request_key(topic_messages: DataFrame) -> DataFrame:
    """Add a ``readable`` flag and ``subject``, the request key parsed from the payload."""
    message = F.col("message")
    request_key = F.struct(
        get_string_field(message, IDENTIFIER_PATH).alias("iden_no"),
        get_string_field(message, "event_id").alias("event_id"),
    )
    # The generator blocks predicate pushdown, so downstream filters don't re-extract the fields.
    fields = F.inline(F.array(F.struct(message.isNotNull(), request_key))).alias(
        "readable", "subject"
    )
    return with_json_object(
        repartition_single_file(topic_messages), "payload", "message"
    ).select(*topic_messages.columns, fields)
