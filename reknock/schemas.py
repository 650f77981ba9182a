"""Declared schemas of the input tables.

``REQUESTS_SCHEMA`` and ``PROFILE_INDEX_SCHEMA`` list only the columns that a run requires. Both
tables may have others, such as the ``created_at`` that reports read. Every job preserves the
queue's extra columns.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INTEGER = LongType()
_FLAG = BooleanType()
_INSTANT = TimestampType()

# A request's event and person attributes, shared with the request feed and dead letters.
_DESCRIPTIVE_FIELDS = {
    "iden_no": _TEXT,
    "event_id": _TEXT,
    "event_name": _TEXT,
    "x_correlation_id": _TEXT,
    "iden_type": _TEXT,
    "iden_subtype": _TEXT,
    "title": _TEXT,
    "first_name": _TEXT,
    "last_name": _TEXT,
    "birth_date": _TEXT,
}

# Columns propagated from the feed to the queue and on to the dead-letter table.
REQUEST_CONTENT_COLUMNS = (*_DESCRIPTIVE_FIELDS, "force_create")


def _build_nullable_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


REQUESTS_SCHEMA = _build_nullable_schema(
    **_DESCRIPTIVE_FIELDS,
    profile_status=_TEXT,
    retry_count=_INTEGER,
    force_create=_FLAG,
    updated_at=_INSTANT,
)
PROFILE_INDEX_SCHEMA = _build_nullable_schema(iden_no=_TEXT)
DEAD_LETTERS_SCHEMA = _build_nullable_schema(
    **_DESCRIPTIVE_FIELDS,
    profile_status=_TEXT,
    max_retry_count=_INTEGER,
    force_create=_FLAG,
    created_at=_INSTANT,
    updated_at=_INSTANT,
)

# Logs and feeds: append-only tables written by other systems and read in batch or streaming mode.
LOG_SCHEMAS = {
    "send_log": _build_nullable_schema(
        attempt_id=_INTEGER,
        attempted_at=_INSTANT,
        iden_no=_TEXT,
        event_id=_TEXT,
        message_name=_TEXT,
        delivered=_FLAG,
        message_id=_INTEGER,
        latency_ms=_INTEGER,
        error_text=_TEXT,
    ),
    "topic_messages": _build_nullable_schema(
        message_id=_INTEGER, published_at=_INSTANT, payload=_TEXT
    ),
    "request_feed": _build_nullable_schema(
        arrival_id=_INTEGER,
        received_at=_INSTANT,
        **_DESCRIPTIVE_FIELDS,
        force_create=_FLAG,
        created_at=_INSTANT,
    ),
    "index_feed": _build_nullable_schema(
        entry_id=_INTEGER,
        received_at=_INSTANT,
        iden_no=_TEXT,
        iden_type=_TEXT,
        profile_id=_INTEGER,
        created_at=_INSTANT,
    ),
    "run_triggers": _build_nullable_schema(
        trigger_id=_INTEGER, received_at=_INSTANT, body=_TEXT
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` listing any expected columns missing or mistyped in ``actual``."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
