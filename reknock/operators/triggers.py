"""Validation of the trigger calls that start a run."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.json_fields import get_string_field, with_json_object
from reknock.policy import Policy


def with_trigger_acceptance(calls: DataFrame, policy: Policy) -> DataFrame:
    """Add ``event_name``, parsed from the raw ``body``, and a non-null ``accepted`` flag.

    ``event_name`` is null unless the body is a single, complete JSON object with a string in that
    top-level field. Malformed bodies are rejected without raising an error.
    """
    return (
        with_json_object(calls, "body", "_call")
        .withColumn("event_name", get_string_field(F.col("_call"), "event_name"))
        .withColumn("accepted", F.col("event_name").eqNullSafe(policy.trigger_name))
        .drop("_call")
    )


def select_accepted_calls(calls: DataFrame, policy: Policy) -> DataFrame:
    """Return ``trigger_id`` and ``clock`` (epoch microseconds) of accepted calls, oldest first."""
    return (
        with_trigger_acceptance(calls, policy)
        .filter("accepted")
        .select("trigger_id", F.unix_micros("received_at").alias("clock"))
        .orderBy("clock", "trigger_id")
    )


def make_run_id(trigger_id: int) -> str:
    """Return the run ID for a logged trigger call."""
    return f"trigger-{trigger_id}"


def build_scheduled_call_body(policy: Policy) -> str:
    """Build the JSON body that the scheduler sends to trigger a run."""
    return json.dumps({"event_name": policy.trigger_name}, separators=(",", ":"))


def should_start_run(
    spark: SparkSession, body: str | bytes | None, policy: Policy
) -> bool:
    """Return whether a single call's body triggers a run."""
    call_df = spark.range(1, numPartitions=1).select(
        F.lit(body).cast("string").alias("body")
    )
    return with_trigger_acceptance(call_df, policy).first()["accepted"]
