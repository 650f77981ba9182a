"""Build outbox messages from requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.functions.payloads import message_name, payload
from reknock.functions.times import format_iso_timestamp
from reknock.policy import REQUEST_KEY, Policy


def build_messages(
    sendable_df: DataFrame, run_time: datetime, policy: Policy, *extra_columns: str
) -> DataFrame:
    """Build one message per request, timestamped ``run_time``, with ``extra_columns`` appended."""
    timestamp = F.lit(format_iso_timestamp(run_time, policy.utc_offset_hours))
    return sendable_df.select(*message_columns(timestamp), *extra_columns)


def message_columns(timestamp: Column) -> list[Column | str]:
    """Return the outbox columns: the request key, ``message_name`` and ``value`` (UTF-8 JSON)."""
    value = payload(timestamp).cast("binary")
    return [*REQUEST_KEY, message_name().alias("message_name"), value.alias("value")]


def deduplicate_by_identifier(sendable_df: DataFrame) -> DataFrame:
    """Keep one request per identifier, with the identifier's request count in ``n_covered``.

    Forced requests take priority because they carry the personal details. Ties are broken by the
    latest creation time, then the lowest event id. Deduplication uses an aggregate, so a hot
    identifier is reduced to one row per task before the shuffle.
    """
    sort_key = F.struct(
        ~F.col("force_create"),
        F.col("created_at").isNull(),
        -F.unix_micros("created_at"),
        F.col("event_id").isNull(),
        "event_id",
    )
    return (
        sendable_df.filter(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(
            F.min_by(F.struct("*"), sort_key).alias("chosen"),
            F.count("*").alias("n_covered"),
        )
        .select("chosen.*", "n_covered")
    )
