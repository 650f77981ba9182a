"""Test data builders. All people, identifiers and malformed payloads are synthetic."""

import json
import os
import random
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reknock.policy import (
    CREATE,
    FAILED,
    FORCE_CREATE,
    PENDING,
    SUCCESS,
    SIMULATION_CLOCK,
)
from reknock.schemas import DEAD_LETTERS_SCHEMA, LOG_SCHEMAS, REQUESTS_SCHEMA

CLOCK = SIMULATION_CLOCK
OLD_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
TRIGGER_BODY = '{"event_name":"COMPAREGRADE"}'

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in LOG_SCHEMAS.items()}
SCHEMAS["dead_letters"] = to_arrow_schema(DEAD_LETTERS_SCHEMA)
SCHEMAS["requests"] = to_arrow_schema(REQUESTS_SCHEMA).append(
    SCHEMAS["dead_letters"].field("created_at")
)
SCHEMAS["profile_index"] = pa.schema(list(SCHEMAS["index_feed"])[2:])


def request(
    iden_no, event_id, status=PENDING, retries=0, forced=False, **overrides
) -> dict:
    return {
        "iden_no": iden_no,
        "event_id": event_id,
        "event_name": "grade",
        "x_correlation_id": "c1",
        "iden_type": "PASSPORT",
        "iden_subtype": None,
        "title": "คุณ",
        "first_name": "Test",
        "last_name": "Person",
        "birth_date": "1990-01-31",
        "profile_status": status,
        "retry_count": retries,
        "force_create": forced,
        "updated_at": OLD_TIMESTAMP,
        "created_at": OLD_TIMESTAMP,
        **overrides,
    }


def dead_letter(iden_no, event_id, **overrides) -> dict:
    return request(iden_no, event_id, FAILED, max_retry_count=5, **overrides)


def make_links(*identifiers) -> list[dict]:
    return [{"iden_no": identifier} for identifier in identifiers]


def write_tables(
    folder: Path, n_files: int = 1, **tables: list[dict] | pa.Table
) -> str:
    """Append rows to ``folder/NAME.parquet``, setting file mtimes so a stream reads them in order."""
    for name, rows in tables.items():
        table = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, SCHEMAS[name])
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        rows_per_file = -(-len(table) // n_files)
        for part in range(n_files):
            file_index = len(list(table_dir.iterdir()))
            path = table_dir / f"part-{file_index:03d}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
            mtime = time.time() - 1000 + file_index
            os.utime(path, (mtime, mtime))
    return str(folder)


def make_adversarial_tables(seed: int, n: int = 600) -> dict[str, list[dict]]:
    """Generate all input tables from low-cardinality edge-case values, skewed by hot keys and duplicates."""
    generator = _RandomRowGenerator(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows += [rows[0]] * (len(rows) // 3) + generator.sample(rows, len(rows) // 10)
        generator.shuffle(rows)
        return rows

    def assign_arrival_order(rows: list[dict], id_column: str) -> list[dict]:
        for i, row in enumerate(rows):
            row.update({id_column: i - 3, "received_at": generator.arrival()})
        return sorted(rows, key=lambda row: (row["received_at"], row[id_column]))

    hot_key = {"iden_no": "HOT", "event_id": "e-hot"}
    hot_request = request(**hot_key, retries=4, forced=True)
    edge_case_bodies = [
        None,
        "",
        "{}",
        "[]",
        TRIGGER_BODY.lower(),
        TRIGGER_BODY + " ok",
        TRIGGER_BODY[:-1],
    ]
    triggers = [{"body": body} for body in [TRIGGER_BODY] * 3 + edge_case_bodies]
    return {
        "requests": add_duplicates(
            [hot_request, *(generator.request() for _ in range(n))]
        ),
        "profile_index": add_duplicates([generator.link() for _ in range(n // 8)]),
        "dead_letters": add_duplicates(
            [dead_letter(**hot_key), *(generator.request() for _ in range(n // 4))]
        ),
        "send_log": [
            generator.send(i) | (hot_key if i % 3 == 0 else {}) for i in range(n)
        ],
        "topic_messages": add_duplicates([generator.message(i) for i in range(n // 2)]),
        "request_feed": assign_arrival_order(
            [generator.request() for _ in range(n // 2)], "arrival_id"
        ),
        "index_feed": assign_arrival_order(
            [generator.link("HOT") for _ in range(n // 8)], "entry_id"
        ),
        "run_triggers": assign_arrival_order(triggers, "trigger_id"),
    }


class _RandomRowGenerator(random.Random):
    # Local day and month boundaries, the simulation clock, and times around New York DST transitions.
    _MOMENTS = (
        datetime(2023, 11, 30, 17, tzinfo=UTC),
        datetime(2023, 11, 1, tzinfo=UTC),
        datetime(2023, 11, 5, 5, 30, tzinfo=UTC),
        datetime(2023, 11, 5, 6, 30, tzinfo=UTC),
        datetime(2023, 3, 11, 19, 30, tzinfo=UTC),
        CLOCK,
    )
    _STATUSES = (*[PENDING] * 6, SUCCESS, SUCCESS, FAILED, None, PENDING + " ")
    _NAMES = (
        None,
        "",
        "  ",
        "Ann",
        " ann ",
        "ÉVA",
        "éva",
        'a"b\\c',
        "two\nlines\x01",
        "สมชาย🌼",
    )
    _BIRTH_DATES = (
        *(
            None,
            "",
            " ",
            "1990-01-31",
            "1990-01-31\n",
            " 1990-01-31",
            "1990-1-31",
            "31/01/1990",
        ),
        *(
            "2023-02-29",
            "0000-01-01",
            "0001-01-01",
            "2024-02-23",
            "2024-02-24",
            "๑๙๙๐-๐๑-๓๑",
        ),
    )

    def one(self, *values):
        return self.choice(values)

    def moment(self) -> datetime:
        micros = self.one(0, 0, -1, 1, 30_000_000, 600_000_000, 1_200_000_001)
        return self.one(*self._MOMENTS) + timedelta(
            self.one(0, 0, 0, -1, -40), 0, micros
        )

    def maybe_moment(self) -> datetime | None:
        return self.moment() if self.random() < 0.85 else None

    def arrival(self) -> datetime:
        return CLOCK + timedelta(
            self.one(0, 10, 30, 40, 70, 130, 160), 0, self.one(0, 0, 1)
        )

    def identifier(self) -> str | None:
        edge_case_id = self.one(
            None, "", "-", "None", "id๑", "I D-2", "ID3\t", "I🌼4", "ID🌼", "DI5"
        )
        return self.one("HOT", "HOT", edge_case_id, *[f"ID{self.randrange(70)}"] * 3)

    def event(self) -> str | None:
        return self.one(
            None, "", "None", "é", "￿", "🌼", *[f"e{self.randrange(4)}"] * 6
        )

    def kind(self) -> str | None:
        return self.one(None, "PASSPORT", "passport", "MOBILE", "MOBILE")

    def request(self) -> dict:
        return {
            "iden_no": self.identifier(),
            "event_id": self.event(),
            "event_name": self.one(None, "grade"),
            "x_correlation_id": self.one(None, "", "c1", "c1", "c2"),
            "iden_type": self.kind(),
            "iden_subtype": self.one(None, "XA"),
            "title": self.one(None, "คุณ"),
            "first_name": self.one(*self._NAMES),
            "last_name": self.one(*self._NAMES, "long" * 2000),
            "birth_date": self.one(*self._BIRTH_DATES),
            "profile_status": self.one(*self._STATUSES),
            "retry_count": self.one(None, -(2**63), -2, 0, 1, 2, 3, 4, 5, 5, 5, 6),
            "max_retry_count": self.one(None, 5),
            "force_create": self.one(None, True, True, False, False),
            "updated_at": self.maybe_moment(),
            "created_at": self.maybe_moment(),
        }

    def link(self, *extra_ids: str) -> dict:
        return {
            "iden_no": self.one(
                None, "", " id7", *extra_ids, *[f"ID{self.randrange(30)}"] * 9
            ),
            "iden_type": self.kind(),
            "profile_id": self.one(None, *[self.randrange(-5, 70)] * 6),
            "created_at": self.maybe_moment(),
        }

    def send(self, row_index: int) -> dict:
        return {
            "attempt_id": row_index - 3,
            "attempted_at": self.moment(),
            "iden_no": self.identifier(),
            "event_id": self.event(),
            "message_name": self.one(None, CREATE, FORCE_CREATE),
            "delivered": self.random() < 0.55,
            "message_id": self.one(None, 0, *[self.randrange(350)] * 3),
            "latency_ms": self.one(None, self.randrange(-5, 900)),
            "error_text": self.one(None, "", f"no answer in {self.randrange(99)} ms"),
        }

    def message(self, message_id: int) -> dict:
        def maybe_corrupt(fields: dict) -> dict:
            name = self.choice(list(fields))
            without_field = {key: value for key, value in fields.items() if key != name}
            return self.one(
                *[fields] * 6,
                without_field,
                fields | {name: self.one(None, 7, [], "{}")},
            )

        first_name = self.one(*self._NAMES)
        person = {
            "title": None,
            "first_name": first_name,
            "last_name": "",
            "birth_date": "",
        }
        event_parameter = {
            "profile_value": self.identifier(),
            "profile_type": self.kind(),
            "profile_subtype": None,
            "profile_force_create_info": maybe_corrupt(person),
        }
        time_text = self.one(
            "05T01:30:00", "05T01:30:00.12", "31T01:30:00", "05 01:30:00"
        )
        fields = {
            "event_id": self.event(),
            "event_name": self.one(CREATE, FORCE_CREATE, FORCE_CREATE, CREATE.upper()),
            "event_timestamp": "2023-11-"
            + time_text
            + self.one("+07:00", "-04:30", "Z", ""),
            "x_correlation_id": "None",
            "event_parameter": maybe_corrupt(event_parameter),
        }
        json_text = json.dumps(
            maybe_corrupt(fields), ensure_ascii=self.one(True, False)
        )
        hot_key_payload = (
            '{"event_id":"e-hot","event_parameter":{"profile_value":"HOT"}}'
        )
        malformed_payload = self.one(
            None, "", json_text[:-1], json_text + "x", f"[{json_text}]"
        )
        payload = self.one(
            *[json_text] * 4, hot_key_payload, hot_key_payload, malformed_payload
        )
        return {
            "message_id": message_id,
            "published_at": self.moment(),
            "payload": payload,
        }
