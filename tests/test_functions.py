import json
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reknock.functions import times
from reknock.functions.json_fields import has_field, get_string_field, with_json_object
from reknock.functions.text import normal_identifier
from reknock.operators.spelling import with_parsed_birth_date, with_deletion_hashes
from reknock.plans.topic import verdict
from tests.compare import to_records

# Synthetic JSON inputs covering malformed documents and edge cases.
JSON_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "17",
        '"x"',
        "{}",
        "[]",
        "{",
        '{"a":{"b":"x"}',
        "{'a':{'b':'x'}}",
    ),
    *('{"a":{"b":"x"}}', ' \t\r\n{"a" : {"b":"x"}}\n', '[{"a":{"b":"x"}}]', '﻿{"a":1}'),
    *(
        '{"a":{"b":"x"}} ok',
        '{"a":{"b":"x"}}{}',
        '{"a":{"b":"x"}},1',
        '{"a":{"b":"x"}}]',
        "{},1]",
    ),
    *(
        '{"a":{"b":"x"},}',
        '{"a":{"b":"x"},"n":NaN}',
        '{"a":{"b":"x"},"n":01}',
        '{"a":{"b":"\t"}}',
    ),
    *(
        '{"a":{"b":null}}',
        '{"a":{"b":1}}',
        '{"a":{"b":true}}',
        '{"a":{"b":["x"]}}',
        '{"a":null}',
    ),
    *(
        '{"A":{"b":"x"}}',
        '{"a.b":"x"}',
        '{"a":"{\\"b\\":\\"x\\"}"}',
        '{"a":[{"b":"x"}]}',
    ),
    *('{"a":{"b":"x","b":"y"}}', '{"a":{"b":"x","b":1}}', '{"a":{"b":"x"},"a":{}}'),
    *(
        '{"a":1,"z":{"k":1,"k":2},"a":{"b":"y"}}',
        '{"\\u0061":{"b":"\\u0e01\\ud83c\\udf3c\\n"}}',
    ),
    *(
        '{"a":{"b":"x"},"n":1e999}',
        json.dumps({"filler": "z" * 100_000, "a": {"b": "late"}}),
    ),
]


def evaluate(spark, values, expression):
    df = spark.createDataFrame(pa.table({"x": values}))
    return [
        row["y"] for row in to_records(df.select(expression(F.col("x")).alias("y")))
    ]


def parse_json_strictly(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        document = None
    inner = document.get("a") if isinstance(document, dict) else None
    present = isinstance(inner, dict) and "b" in inner
    return {
        "text": text,
        "readable": isinstance(document, dict),
        "present": present,
        "value": inner["b"] if present and isinstance(inner["b"], str) else None,
    }


def test_json_parsing_matches_strict_python_parser(spark):
    document = F.col("document")
    texts_df = spark.createDataFrame(pa.table({"text": JSON_TEXTS}))
    parsed_df = with_json_object(texts_df, "text", "document").select(
        "text",
        document.isNotNull().alias("readable"),
        has_field(document, "a.b").alias("present"),
        get_string_field(document, "a.b").alias("value"),
    )
    assert to_records(parsed_df) == [parse_json_strictly(text) for text in JSON_TEXTS]


def test_verdict_returns_first_validation_error(spark):
    identity = {"profile_value": "A", "profile_type": None}
    valid_message = {
        "event_id": "e",
        "event_name": "profile.create",
        "event_parameter": identity,
    }
    valid_message |= {"event_timestamp": None, "x_correlation_id": None}
    empty_identity = identity | {"profile_value": ""}
    cases = [
        ("ok", valid_message),
        (
            "ok",
            valid_message
            | {"event_id": 7, "event_parameter": identity | {"profile_value": 0}},
        ),
        ("unreadable", [valid_message]),
        ("unknown_name", {"event_name": ["profile.create"]}),
        (
            "missing_field",
            valid_message | {"event_name": "profile.force_create", "event_id": None},
        ),
        ("missing_field", valid_message | {"event_parameter": None}),
        (
            "no_identifier",
            valid_message | {"event_parameter": empty_identity, "event_id": ""},
        ),
        ("no_event_id", valid_message | {"event_id": "None"}),
    ]
    texts_df = spark.createDataFrame(
        pa.table({"text": [json.dumps(case) for _, case in cases]})
    )
    verdicts_df = with_json_object(texts_df, "text", "message").select(
        verdict(F.col("message"))
    )
    assert [row[0] for row in verdicts_df.collect()] == [
        expected for expected, _ in cases
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("offset", [7, -5])
def test_time_functions_ignore_session_time_zone(
    spark, configure, session_zone, offset
):
    configure({"spark.sql.session.timeZone": session_zone})
    timestamps = [
        datetime(2024, 3, 9, 19, 30, tzinfo=UTC),
        datetime(2023, 11, 5, 6, 30, 0, 120_000, tzinfo=UTC),
        datetime(2023, 11, 30, 16, 59, 59, 999_999, tzinfo=UTC),
        datetime(2023, 11, 30, 17, tzinfo=UTC),
        datetime(1899, 12, 31, 16, 59, 59, 1, tzinfo=UTC),
    ]
    local_timestamps = [
        ts.astimezone(timezone(timedelta(hours=offset))) for ts in timestamps
    ]

    def apply_time_functions(ts):
        return F.struct(
            times.to_local_iso_string(ts, offset).alias("text"),
            times.parse_iso(times.to_local_iso_string(ts, offset)).alias("parsed"),
            times.local_date(ts, offset).alias("day"),
            times.local_month(ts, offset).alias("month"),
            times.add_hours(ts, 720).alias("later"),
        )

    assert [
        tuple(row.values()) for row in evaluate(spark, timestamps, apply_time_functions)
    ] == [
        (
            ts.isoformat(timespec="microseconds"),
            ts,
            ts.date(),
            f"{ts:%Y-%m}",
            ts + timedelta(30),
        )
        for ts in local_timestamps
    ]


def test_parse_iso_returns_null_for_invalid_or_naive_timestamps(spark):
    day = "2024-02-23"
    texts = [
        f"{day}T12:00:00",
        f"{day} 12:00:00Z",
        f"{day}T24:00:00Z",
        f"{day}T12:00:00.1234567Z",
    ]
    texts += [f"{day}T12:00:00Z\n", f"{day}T12:00:00+0700", f"{day}T12:00:00.Z"]
    texts += ["2023-02-29T12:00:00Z"]
    assert evaluate(spark, texts, times.parse_iso) == [None] * len(texts)


def test_parse_day_accepts_only_valid_dates(spark):
    texts = [
        "2024-02-29",
        "1582-10-10",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "2024-02-29\n",
    ]
    expected = [date(2024, 2, 29), date(1582, 10, 10), *[None] * 5]
    assert evaluate(spark, [*texts, None], times.parse_day) == expected


def test_identifier_normalization_changes_only_specified_characters(spark):
    texts = [" n-๑๒\t3 ", "é ß_\n", "-"]
    assert evaluate(spark, texts, normal_identifier) == ["N123", "é ß_\n", ""]


def test_deletion_hashes_drop_whole_code_points_and_are_distinct(spark):
    hashes_df = with_deletion_hashes(
        spark.createDataFrame(pa.table({"x": ["aa🌼b"]})), "x", "form"
    )
    actual = [row["form"] for row in to_records(hashes_df)]
    assert actual == evaluate(spark, ["aa🌼b", "a🌼b", "aab", "aa🌼"], F.xxhash64)


def test_parses_birth_dates_in_all_supported_formats(spark):
    expected = {
        " 1990-05-04 ": date(1990, 5, 4),
        "1990-05-04T23:59:59": date(1990, 5, 4),
        "04/05/1990": date(1990, 5, 4),
        "04/05/2533": date(1990, 5, 4),
        "2543-02-29": date(2000, 2, 29),
        **dict.fromkeys(
            ["2544-02-29", "31/04/1990", "4/5/1990", "0000-00-00", "2533", "", None]
        ),
    }
    raw_df = spark.createDataFrame(pa.table({"birth_date": list(expected)}))
    parsed_rows = to_records(with_parsed_birth_date(raw_df, "day"))
    assert {row["birth_date"]: row["day"] for row in parsed_rows} == expected


def test_parse_day_matches_python_for_all_month_day_combinations(spark):
    def try_parse_date(text: str) -> date | None:
        with suppress(ValueError):
            return date.fromisoformat(text)

    texts = [
        f"{y}-{m:02d}-{d:02d}"
        for y in (1900, 2000)
        for m in range(14)
        for d in range(33)
    ]
    assert evaluate(spark, texts, times.parse_day) == list(map(try_parse_date, texts))
