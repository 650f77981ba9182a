"""JSON payloads for the create and force-create profile messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reknock.policy import CREATE, FORCE_CREATE

# Placeholder sent to subscribers for a null event or correlation ID.
MISSING_ID = "None"

# Personal detail fields of a force-create message, in serialization order.
PERSON_FIELDS = ("title", "first_name", "last_name", "birth_date")

# JSON paths of the fields common to all messages, and of those specific to force-create messages.
IDENTIFIER_PATH = "event_parameter.profile_value"
COMMON_PATHS = (
    "event_id",
    "event_name",
    "event_timestamp",
    "x_correlation_id",
    IDENTIFIER_PATH,
    "event_parameter.profile_type",
)
FORCED_PATHS = (
    "event_parameter.profile_subtype",
    *(f"event_parameter.profile_force_create_info.{name}" for name in PERSON_FIELDS),
)


def format_id(value: Column) -> Column:
    """Cast an ID to a string for a payload, replacing null with ``MISSING_ID``."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_ID))


def message_name() -> Column:
    """Return the event name for a request's message, or null if ``force_create`` is null."""
    return F.when(F.col("force_create"), FORCE_CREATE).when(
        ~F.col("force_create"), CREATE
    )


def payload(timestamp: Column) -> Column:
    """Build a request's JSON payload with the string ``timestamp``. Null if ``force_create`` is null.

    Null values are serialized, but a create message must omit the force-create fields entirely.
    The two schemas therefore cannot share a struct, and each is serialized separately.
    """
    identifier_fields = [
        F.col("iden_no").alias("profile_value"),
        F.col("iden_type").alias("profile_type"),
    ]
    force_create_fields = [
        F.col("iden_subtype").alias("profile_subtype"),
        F.struct(*PERSON_FIELDS).alias("profile_force_create_info"),
    ]
    is_forced = F.col("force_create")
    return F.when(
        is_forced,
        _build_envelope(
            FORCE_CREATE, timestamp, identifier_fields + force_create_fields
        ),
    ).when(~is_forced, _build_envelope(CREATE, timestamp, identifier_fields))


def _build_envelope(
    event_name: str, timestamp: Column, parameters: list[Column]
) -> Column:
    message = F.struct(
        format_id(F.col("event_id")).alias("event_id"),
        F.lit(event_name).alias("event_name"),
        timestamp.alias("event_timestamp"),
        format_id(F.col("x_correlation_id")).alias("x_correlation_id"),
        F.struct(*parameters).alias("event_parameter"),
    )
    return F.to_json(message, {"ignoreNullFields": "false"})
