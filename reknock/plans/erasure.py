"""Erase PII that is no longer needed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.json_fields import (
    is_object_field,
    get_string_field,
    with_json_object,
)
from reknock.functions.payloads import IDENTIFIER_PATH, PERSON_FIELDS
from reknock.operators.rows import union_with_source, update_where
from reknock.operators.skew import with_exists_flag, repartition_single_file
from reknock.policy import REQUEST_KEY
from reknock.session import run_concurrently
from reknock.sources.output import count_where
from reknock.sources.workspace import Workspace

_PII_PATH = "event_parameter.profile_force_create_info"


def erase_served_details(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Erase the names and birth dates of people who already have a profile.

    Rewrites the queue, dead letters and topic messages, and returns all their rows with an
    ``erased`` flag. Erased row counts and the number of unparseable payloads are written to
    ``reports/erasure``. Inputs, earlier queue snapshots and outboxes are not modified.
    """
    workspace = Workspace(spark, data_dir, **settings)
    profile_index = workspace.read("profile_index")
    tables = {
        "requests": (workspace.queue, erase_from_rows),
        "dead_letters": (workspace.dead_letters, erase_from_rows),
        "topic_messages": (workspace.topic_messages, erase_from_payloads),
    }
    workspace.dead_letters.create()
    writes = []
    for table, erase in tables.values():
        rows = erase(repartition_single_file(table.read()), profile_index)
        counts = {
            c: count_where(F.col(c))
            for c in ("_erased", "_unreadable")
            if c in rows.columns
        }
        writes.append(partial(table.replace, rows, figures=counts))
    outputs = dict(zip(tables, run_concurrently(spark, *writes)))
    workspace.report(
        "erasure",
        **{name: output.summary["_erased"] for name, output in outputs.items()},
        unreadable_payloads=outputs["topic_messages"].summary["_unreadable"],
    )

    saved_dfs = {name: output.read() for name, output in outputs.items()}
    saved_dfs["topic_messages"] = _with_payload_fields(saved_dfs["topic_messages"])
    output_columns = [*REQUEST_KEY, *PERSON_FIELDS, "_erased"]
    return (
        union_with_source(
            **{name: rows.select(output_columns) for name, rows in saved_dfs.items()}
        )
        .select(F.col("source").alias("table_name"), *output_columns)
        .withColumnRenamed("_erased", "erased")
    )


def erase_from_rows(rows: DataFrame, profile_index: DataFrame) -> DataFrame:
    """Null out PII in requests or dead letters with an indexed identifier, adding ``_erased``."""
    flagged = with_exists_flag(rows, profile_index, ["iden_no"], "_erased")
    return update_where(
        flagged, F.col("_erased"), dict.fromkeys(PERSON_FIELDS, F.lit(None))
    )


def erase_from_payloads(messages: DataFrame, profile_index: DataFrame) -> DataFrame:
    """Redact PII in payloads with an indexed identifier, adding ``_erased`` and ``_unreadable``.

    Redacted payloads are re-serialized with all other fields intact. The rest keep their exact text.
    """
    document = F.col("_document")
    identifier = F.when(
        is_object_field(document, _PII_PATH),
        get_string_field(document, IDENTIFIER_PATH),
    )
    redacted_payload = F.to_json(_redact_pii(document, _PII_PATH.split(".")))
    parsed = (
        with_json_object(messages, "payload", "_document")
        .withColumns({"_subject": identifier, "_unreadable": document.isNull()})
        .withColumn("_blanked", F.when(F.col("_subject").isNotNull(), redacted_payload))
        .drop("_document")
    )
    indexed_ids = profile_index.select(F.col("iden_no").alias("_subject"))
    flagged = with_exists_flag(parsed, indexed_ids, ["_subject"], "_erased")
    erased = update_where(flagged, F.col("_erased"), {"payload": F.col("_blanked")})
    return erased.drop("_subject", "_blanked")


def _redact_pii(document: Column, path: Sequence[str]) -> Column:
    """Return ``document`` with the PII fields of the nested object at ``path`` set to null."""

    def redact_field(name: Column, value: Column) -> Column:
        if path:
            return F.when(name == path[0], _redact_pii(value, path[1:])).otherwise(
                value
            )
        return F.when(~name.isin(*PERSON_FIELDS), value)

    fields = document.try_cast("map<string, variant>")
    return F.to_variant_object(F.transform_values(fields, redact_field))


def _with_payload_fields(messages: DataFrame) -> DataFrame:
    paths = {"iden_no": IDENTIFIER_PATH, "event_id": "event_id"}
    paths |= {name: f"{_PII_PATH}.{name}" for name in PERSON_FIELDS}
    fields = {
        name: get_string_field(F.col("_document"), path) for name, path in paths.items()
    }
    return with_json_object(messages, "payload", "_document").withColumns(fields)
