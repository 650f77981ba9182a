from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reknock.llm.mixing import (
    MAX_PERIOD,
    earliest_deadline_first,
    mix_sources,
    select_mixed_documents,
    schedule_blocks,
    tempered_weights,
    weights_to_shares,
)
from tests.compare import to_multiset, to_records
from tests.llm.made_up import document, edge_case_documents, prose, table

SOURCES = ["web"] * 600 + ["books"] * 90 + [None] * 70 + ["code"] * 40
ROWS = [
    document(n, prose(n, 1 + n % 9), source=source) for n, source in enumerate(SOURCES)
]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_its_share(shares):
    slots = earliest_deadline_first(shares)
    period = sum(shares)
    assert sorted(sum(slots, [])) == list(range(period))
    for share, source_slots in zip(shares, slots):
        for elapsed in range(period + 1):
            assert (
                abs(
                    sum(slot < elapsed for slot in source_slots)
                    - Fraction(share * elapsed, period)
                )
                < 1
            )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 90)), min_size=1, max_size=8)
)
def test_schedule_blocks_matches_periodic_schedule(sources):
    shares, n_blocks = map(list, zip(*sources))
    slots = earliest_deadline_first(shares)

    def get_periodic_slot(source: int, block: int) -> int:
        n_periods, offset = divmod(block, shares[source])
        return n_periods * sum(shares) + slots[source][offset]

    end_slot = min(get_periodic_slot(source, n) for source, n in enumerate(n_blocks))
    blocks = list(schedule_blocks(shares, n_blocks))
    assert (
        len({row[:2] for row in blocks})
        == len({row[4] for row in blocks})
        == sum(n_blocks)
    )
    for source, block, release, deadline, slot, in_mix in blocks:
        assert release <= slot < deadline
        assert in_mix == (get_periodic_slot(source, block) < end_slot)
        assert slot == get_periodic_slot(source, block) if in_mix else slot > end_slot


def test_converts_weights_to_integer_shares():
    assert weights_to_shares({"a": 0.5, "b": 0.3, None: 0.2, "c": 0}) == {
        "a": 5,
        "b": 3,
        None: 2,
    }
    assert (
        MAX_PERIOD - 2
        <= sum(weights_to_shares({"a": 2**0.5, "b": 1}).values())
        <= MAX_PERIOD
    )
    assert tempered_weights({"a": 400, "b": 40, "c": 30, "d": 20, "e": 10}) == dict(
        a=200, b=40, c=30, d=20, e=10
    )
    with pytest.raises(ValueError):
        weights_to_shares({"a": -1})


def test_mix_matches_sequential_reference_scheduler(spark):
    weights = {"books": Fraction(3, 10), "web": Fraction(5, 10), None: Fraction(2, 10)}
    available_counts = Counter(SOURCES)
    scheduled_counts = Counter()
    expected = []
    while True:
        released = [
            s for s in weights if scheduled_counts[s] // weights[s] <= len(expected)
        ]
        source = min(
            released, key=lambda s: -(-(scheduled_counts[s] + 1) // weights[s])
        )
        if scheduled_counts[source] == available_counts[source]:
            break
        expected.append((len(expected), source, scheduled_counts[source]))
        scheduled_counts[source] += 1

    mixed_df = mix_sources(
        table(spark, ROWS), weights | {"absent": 9}, F.lit(1), block_size=1
    )
    rows = to_records(mixed_df.select("doc_id", "source", "mix.*"))
    assert to_multiset(rows, "doc_id") == to_multiset(ROWS, "doc_id")
    assert (
        sorted((r["slot"], r["source"], r["block"]) for r in rows if r["selected"])
        == expected
    )
    assert all(
        r["release"] <= r["slot"] < r["deadline"] for r in rows if r["source"] != "code"
    )
    assert {r["slot"] for r in rows if r["source"] == "code"} == {None}


def test_source_with_share_below_one_is_still_scheduled(spark, monkeypatch):
    monkeypatch.setattr("reknock.llm.mixing.MAX_PERIOD", 20)
    weights = {"web": 89, "books": 10, "code": 1}
    assert weights_to_shares(weights) == {
        "web": Fraction(89, 5),
        "books": 2,
        "code": Fraction(1, 5),
    }

    mixed_df = mix_sources(table(spark, ROWS), weights, F.lit(1), block_size=1)
    rows = to_records(mixed_df.select("source", "mix.*").filter("selected"))
    assert Counter(row["source"] for row in rows) == {
        "web": 600,
        "books": 68,
        "code": 6,
    }
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    rates = {row["source"]: row["weight"] for row in rows}
    scheduled_counts = Counter()
    source_by_slot = {row["slot"]: row["source"] for row in rows}
    assert len(source_by_slot) == len(rows) and rates["code"] == 0.01
    for slot in range(max(source_by_slot) + 1):
        scheduled_counts[source_by_slot.get(slot)] += 1
        assert all(
            abs(scheduled_counts[source] - rate * (slot + 1)) < 1
            for source, rate in rates.items()
        )


def test_small_sources_are_fully_selected_when_corpus_exceeds_max_period(
    spark, monkeypatch
):
    def collect_selected_rows() -> list[dict]:
        mixed_df = mix_sources(table(spark, ROWS), size=F.lit(1), block_size=1)
        return to_records(
            mixed_df.select("doc_id", "source", "mix.*").filter("selected")
        )

    baseline_rows = collect_selected_rows()
    monkeypatch.setattr("reknock.llm.mixing.MAX_PERIOD", 26)
    rows = collect_selected_rows()
    scheduled_counts = Counter(row["source"] for row in rows)
    assert (
        scheduled_counts["books"],
        scheduled_counts[None],
        scheduled_counts["code"],
    ) == (90, 70, 40)
    assert to_multiset(rows, *rows[0]) == to_multiset(baseline_rows, *rows[0])


def test_byte_blocks_cover_each_source_without_gaps(spark):
    documents_df = table(spark, [*ROWS, *edge_case_documents()])
    mixed_df = mix_sources(documents_df, block_size=200)
    assert sorted(mixed_df.columns) == sorted(documents_df.columns)
    rows = to_records(mixed_df.select("doc_id", "text", "source", "mix.*"))
    bytes_by_source = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert (row["offset"], row["block"]) == (
            bytes_by_source[row["source"]],
            row["offset"] // 200,
        )
        bytes_by_source[row["source"]] += max(1, len((row["text"] or "").encode()))
    assert len(rows) == len(ROWS) + len(edge_case_documents())
    assert {row["source"] for row in rows if not row["selected"]} == {"web"}

    selected_df = select_mixed_documents(documents_df, block_size=200)
    expected_rows = sorted(
        (r for r in rows if r["selected"]), key=lambda r: (r["slot"], r["offset"])
    )
    assert selected_df.columns == documents_df.columns
    assert [(r.doc_id, r.mix) for r in selected_df.collect()] == [
        (r["doc_id"], "extra") for r in expected_rows
    ]
