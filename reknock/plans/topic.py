"""Decode and validate messages published to the topic.

Redeliveries appear as exact duplicate rows. Payloads are parsed before deduplication, so only the
required fields are shuffled rather than the raw text.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.json_fields import (
    has_field,
    is_null_field,
    get_string_field,
    with_json_object,
)
from reknock.functions.payloads import (
    COMMON_PATHS,
    FORCED_PATHS,
    IDENTIFIER_PATH,
    MISSING_ID,
)
from reknock.functions.times import parse_iso
from reknock.operators.skew import repartition_single_file
from reknock.policy import CREATE, FORCE_CREATE
from reknock.sources.output import write_split_by_column
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace


def decode_topic_messages(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Flatten both message types into the typed ``decoded_messages`` table and return it.

    Values are not cleaned, and missing or non-string fields become null. Messages that are not a
    JSON object are written to ``quarantine/unreadable_messages`` with their raw payload.
    """
    workspace = Workspace(spark, data_dir, **settings)
    messages = decode_messages(
        repartition_single_file(workspace.read("topic_messages"))
    )
    decoded_output, quarantine_output = map(
        workspace.output, ["decoded_messages", "quarantine/unreadable_messages"]
    )
    write_split_by_column(
        messages, "shape", {"object": decoded_output, "unreadable": quarantine_output}
    )
    return decoded_output.read().drop("payload")


def decode_messages(topic_messages: DataFrame) -> DataFrame:
    """Parse and deduplicate messages, adding ``shape``. Only unreadable ones keep their payload."""
    message = F.col("message")
    fields = {
        path.rpartition(".")[2]: get_string_field(message, path)
        for path in COMMON_PATHS + FORCED_PATHS
    }
    fields["event_timestamp"] = parse_iso(fields["event_timestamp"])
    return (
        with_json_object(topic_messages, "payload", "message")
        .select(
            "message_id",
            "published_at",
            *[value.alias(name) for name, value in fields.items()],
            F.when(message.isNull(), "unreadable").otherwise("object").alias("shape"),
            F.when(message.isNull(), F.col("payload")).alias("payload"),
        )
        .distinct()
    )


def validate_topic_messages(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Validate each message against the two message schemas and return its first error or ``ok``.

    Invalid messages are written to ``quarantine/invalid_messages`` with their verdict and raw
    payload.
    """
    workspace = Workspace(spark, data_dir, **settings)
    is_invalid = F.col("verdict") != "ok"
    validated = materialize(
        with_json_object(
            repartition_single_file(workspace.read("topic_messages")),
            "payload",
            "message",
        )
        .withColumn("verdict", verdict(F.col("message")))
        .select(
            "message_id",
            "verdict",
            F.when(is_invalid, F.col("payload")).alias("payload"),
        )
        .distinct()
    )
    workspace.quarantine("invalid_messages", validated.filter(is_invalid))
    return validated.drop("payload")


def verdict(message: Column) -> Column:
    """Return a parsed message's first validation error, or ``ok``.

    A required field with a null value counts as present.
    """

    def has_all_fields(paths: tuple[str, ...]) -> Column:
        return reduce(and_, [has_field(message, path) for path in paths])

    def is_null_or_placeholder(path: str, *placeholders: str) -> Column:
        return is_null_field(message, path) | get_string_field(message, path).isin(
            *placeholders
        )

    event_name = F.coalesce(get_string_field(message, "event_name"), F.lit(""))
    is_complete = has_all_fields(COMMON_PATHS) & (
        (event_name == CREATE) | has_all_fields(FORCED_PATHS)
    )
    return (
        F.when(message.isNull(), "unreadable")
        .when(~event_name.isin(CREATE, FORCE_CREATE), "unknown_name")
        .when(~is_complete, "missing_field")
        .when(is_null_or_placeholder(IDENTIFIER_PATH, ""), "no_identifier")
        .when(is_null_or_placeholder("event_id", "", MISSING_ID), "no_event_id")
        .otherwise("ok")
    )
