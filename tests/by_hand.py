"""Row-by-row Python reference implementation of a run, used to verify the Spark jobs."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from reknock.policy import PENDING, SUCCESS


@dataclass
class QueueByHand:
    requests: list[dict]
    identifiers: set[str]
    dead_letters: list[dict]
    messages: list[dict] = field(default_factory=list)

    @classmethod
    def of(cls, tables: dict[str, list[dict]]) -> "QueueByHand":
        queue = cls([], set(), list(tables["dead_letters"]))
        queue.add(tables["requests"], tables["profile_index"])
        return queue

    def add(self, requests: list[dict], index_entries: list[dict]) -> None:
        self.requests += [
            row | {"messages": 0, "dead_lettered_at": None} for row in requests
        ]
        self.identifiers |= {entry["iden_no"] for entry in index_entries} - {None}

    def run(self, clock: datetime) -> None:
        dead_letter_keys = {
            (row["iden_no"], row["event_id"]) for row in self.dead_letters
        }
        for row in self.requests:
            key = (row["iden_no"], row["event_id"])
            if row["iden_no"] in self.identifiers and row["event_id"] is not None:
                row.update(
                    profile_status=SUCCESS, updated_at=clock + timedelta(hours=7)
                )
            elif row["profile_status"] != PENDING or row["retry_count"] is None:
                continue
            elif row["retry_count"] < 5:
                row.update(retry_count=row["retry_count"] + 1, updated_at=clock)
                if row["force_create"] is not None:
                    row["messages"] += 1
                    self.messages.append(row | {"sent_at": clock})
            elif row["retry_count"] == 5 and (
                None in key or key not in dead_letter_keys
            ):
                row["dead_lettered_at"] = row["dead_lettered_at"] or clock
                self.dead_letters.append(row | {"created_at": clock})
