"""Test audits and reports against hand-computed results. All inputs are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

from reknock.audits.dead_letters import dead_letter_timeline, triage_dead_letters
from reknock.audits.errors import send_outages
from reknock.audits.inputs import (
    conflicting_person_details,
    validate_force_create_details,
)
from reknock.audits.queue import (
    identifier_type_mismatches,
    merge_conflict_keys,
    stranded_requests,
)
from reknock.audits.schedule import feed_lag_report, trigger_schedule_audit
from reknock.audits.sends import delivery_topic_audit, send_failure_streaks
from reknock.matching.identifiers import normalized_identifier_matches
from reknock.matching.profiles import linked_profile_groups
from reknock.plans.steps import candidate_dead_letter_keys, gate_triggers
from reknock.policy import CREATE, FAILED, SUCCESS
from reknock.reports.backlog import (
    backlog_rollup,
    correlation_progress,
    forecast_dead_letters,
)
from reknock.reports.conversion import (
    attribute_profiles_to_sends,
    retry_conversion_funnel,
    sends_after_profile,
)
from reknock.reports.waiting import daily_waiting_identifiers, time_to_profile_curve
from tests.compare import to_multiset
from tests.made_up import (
    CLOCK,
    OLD_TIMESTAMP,
    TRIGGER_BODY,
    dead_letter,
    make_links,
    request,
)


def day(n: float) -> datetime:
    return OLD_TIMESTAMP + timedelta(n)


def second(n: int) -> datetime:
    return OLD_TIMESTAMP + timedelta(seconds=n)


def profile(iden_no: str, created_at: datetime) -> dict:
    return {"iden_no": iden_no, "created_at": created_at}


def log(*sends: tuple) -> list[dict]:
    columns = ("attempted_at", "iden_no", "event_id", "delivered")
    return [
        {"attempt_id": n, "message_name": CREATE, **dict(zip(columns, send))}
        for n, send in enumerate(sends)
    ]


def to_unit_counts(*rows: tuple) -> dict:
    return dict.fromkeys(rows, 1)


def test_outage_merges_adjacent_windows_with_failure_rate_over_25_percent(
    spark, tables
):
    sends = log(
        (second(5), "A", "e", False),
        (second(10), "B", "e", True),
        (second(35), "A", "e", False),
        (second(40), "C", None, False),
        *[(second(60 + n), "D", "e", n > 0) for n in range(4)],
        (second(95), "E", "e", False),
    )
    assert to_multiset(send_outages(spark, tables(send_log=sends))) == to_unit_counts(
        (second(5), second(40), 4, 3, 1), (second(95), second(95), 1, 1, 1)
    )


def test_delivery_ends_failure_streak(spark, tables):
    outcomes = [False, False, True, False, True, False, False, False]
    sends = log(
        *[(day(n), "A", "e", delivered) for n, delivered in enumerate(outcomes)]
    )
    streaks_df = send_failure_streaks(spark, tables(send_log=sends))
    assert to_multiset(
        streaks_df, "first_at", "last_at", "n_failures", "recovered"
    ) == to_unit_counts((day(0), day(1), 2, True), (day(5), day(7), 3, False))


def test_only_deliveries_after_first_profile_link_are_redundant(spark, tables):
    sends = log(
        (day(2), "A", "e", True),
        (day(3), "A", "e", True),
        (day(4), "A", None, True),
        (day(5), "A", "e", False),
        (day(30.75), "B", "e", True),
    )
    data_dir = tables(
        send_log=sends, profile_index=[profile("A", day(2)), profile("A", day(9))]
    )
    assert to_multiset(sends_after_profile(spark, data_dir)) == to_unit_counts(
        ("2024-01", CREATE, 3, 2, 1, 1), ("2024-02", CREATE, 1, 0, 0, 0)
    )


def test_profile_is_attributed_to_last_prior_delivery(spark, tables):
    data_dir = tables(
        requests=[request("A", "e"), request("B", "e")],
        profile_index=[
            profile("A", day(4)),
            profile("B", day(1)),
            profile("C", day(1)),
        ],
        send_log=log(
            *[(day(n), "A", "e", n != 3) for n in (1, 2, 3, 5)],
            (day(1), "D", "e", True),
        ),
    )
    attributed_df = attribute_profiles_to_sends(spark, data_dir)
    assert to_multiset(
        attributed_df, "iden_no", "n_prior_sends", "attempted_at"
    ) == to_unit_counts(("A", 2, day(2)), ("B", 0, None))
    funnel_df = retry_conversion_funnel(spark, data_dir)
    assert to_multiset(
        funnel_df, "send_no", "n_sends", "n_converted"
    ) == to_unit_counts((1, 2, 0), (2, 1, 1), (3, 1, 0))


def test_feed_row_arriving_just_after_run_counts_as_missed(spark, tables):
    run_at = datetime(2024, 2, 23, 5, tzinfo=UTC)
    event_time = run_at - timedelta(hours=1)
    arrivals = [
        (event_time, run_at),
        (event_time, run_at + timedelta(seconds=1)),
        (None, run_at),
    ]
    feed = [
        {"arrival_id": n, "created_at": created_at, "received_at": received_at}
        for n, (created_at, received_at) in enumerate(arrivals)
    ]
    report_df = feed_lag_report(spark, tables(request_feed=feed, index_feed=[]))
    assert to_multiset(report_df) == to_unit_counts(
        ("request_feed", "2024-02", 3, 1, 1, 1, 3601.0)
    )


def test_months_without_accepted_triggers_are_missed_runs(spark, tables):
    triggers = [
        (22, TRIGGER_BODY),
        (80, "{}"),
        (110, TRIGGER_BODY),
        (111, TRIGGER_BODY),
    ]
    rows = [
        {"trigger_id": n, "received_at": day(n), "body": body} for n, body in triggers
    ]
    audit_df = trigger_schedule_audit(spark, tables(run_triggers=rows))
    assert to_multiset(audit_df, "run_month", "n_calls", "verdict") == to_unit_counts(
        ("2024-01", 1, "once"),
        ("2024-02", 0, "missed"),
        ("2024-03", 1, "missed"),
        ("2024-04", 2, "repeated"),
    )


def test_stranded_request_reports_first_matching_reason(spark, tables):
    requests = [
        request("A", "e", "waiting", retries=None),
        request("B", "e", retries=None),
        request("C", None, retries=6),
        request("KNOWN", None),
        request("D", "e", forced=None),
        request("KNOWN", "e", retries=6),
        request("E", "e", FAILED, retries=6),
        request("F", "e"),
    ]
    stranded_df = stranded_requests(
        spark, tables(requests=requests, profile_index=make_links("KNOWN"))
    )
    assert to_multiset(stranded_df, "iden_no", "reason") == to_unit_counts(
        ("A", "unknown_status"),
        ("B", "no_counter"),
        ("C", "over_limit"),
        ("KNOWN", "no_key"),
        ("D", "no_flag"),
    )


def test_reports_duplicate_links_and_identifier_type_mismatches(spark, tables):
    links = [("A", "MOBILE")] * 3 + [("B", "PASSPORT")]
    data_dir = tables(
        requests=[request(iden_no, "e") for iden_no in "AABCC"],
        profile_index=[
            {"iden_no": iden_no, "iden_type": iden_type} for iden_no, iden_type in links
        ],
    )
    assert to_multiset(merge_conflict_keys(spark, data_dir)) == to_unit_counts(
        ("A", "e", 2, 3, 6)
    )
    assert to_multiset(identifier_type_mismatches(spark, data_dir)) == to_unit_counts(
        ("A", "PASSPORT", "MOBILE", 2)
    )


def test_triage_classifies_dead_letters_by_request_state(spark, tables):
    data_dir = tables(
        dead_letters=[dead_letter(iden_no, "e") for iden_no in (*"ABCDE", None)],
        requests=[
            request("C", "e"),
            request("D", "e", retries=5),
            request("E", "e", FAILED),
        ],
        profile_index=make_links("A"),
    )
    assert to_multiset(
        triage_dead_letters(spark, data_dir), "iden_no", "finding"
    ) == to_unit_counts(
        ("A", "recovered"),
        ("B", "orphan"),
        ("C", "retrying"),
        ("D", "exhausted"),
        ("E", "inactive"),
        (None, "no_key"),
    )


def test_timeline_orders_failure_before_delivery_on_timestamp_tie(spark, tables):
    data_dir = tables(
        requests=[request("A", "e"), request("B", "e")],
        send_log=log((day(1), "A", "e", True), (day(1), "A", "e", False)),
        dead_letters=[dead_letter("A", "e", created_at=day(2))],
        profile_index=[profile("A", day(3))],
    )
    expected_kinds = [
        "queued",
        "send_failed",
        "sent",
        "dead_lettered",
        "profile_created",
    ]
    timeline_df = dead_letter_timeline(spark, data_dir)
    assert to_multiset(timeline_df, "step_no", "kind") == to_unit_counts(
        *enumerate(expected_kinds, 1)
    )


def test_backlog_excludes_identifiers_with_profiles(spark, tables):
    data_dir = tables(
        requests=[
            request("A", "e", retries=4, created_at=CLOCK - timedelta(1)),
            request("B", "e", retries=5, created_at=CLOCK - timedelta(4)),
            request("C", "e", SUCCESS, retries=5),
            *[request("KNOWN", "e", retries=5)] * 2,
        ],
        profile_index=make_links("KNOWN"),
        dead_letters=[dead_letter("B", "e")],
    )
    assert to_multiset(
        backlog_rollup(spark, data_dir), "depth", "n_requests", "median_age_days"
    ) == to_unit_counts((0, 2, 2.5), (1, 2, 2.5), (2, 2, 2.5), (3, 1, 1.0), (3, 1, 4.0))
    assert to_multiset(correlation_progress(spark, data_dir)) == to_unit_counts(
        ("c1", 5, 3, 1, 1, OLD_TIMESTAMP)
    )
    assert to_multiset(forecast_dead_letters(spark, data_dir)) == to_unit_counts(
        (0, 1, 1.0), (1, 1, 0.25), *[(runs_ahead, 0, 0.0) for runs_ahead in range(2, 6)]
    )


def test_waiting_identifiers_remain_in_risk_set(spark, tables):
    data_dir = tables(
        requests=[request(iden_no, "e") for iden_no in "AABCD"],
        profile_index=[profile("A", day(-5)), profile("B", day(2))],
    )
    assert to_multiset(daily_waiting_identifiers(spark, data_dir)) == to_unit_counts(
        (date(2024, 1, 1), 4, 1, 3),
        (date(2024, 1, 2), 0, 0, 3),
        (date(2024, 1, 3), 0, 1, 2),
    )
    assert to_multiset(time_to_profile_curve(spark, data_dir)) == to_unit_counts(
        ("2024-01", 0, 4, 1, 0.75), ("2024-01", 2, 3, 1, 0.5)
    )


def test_reconciles_send_log_with_topic_messages(spark, tables):
    payload_a = json.dumps({"event_id": "e", "event_parameter": {"profile_value": "A"}})
    sends = log(
        *[(day(0), iden_no, "e", True) for iden_no in "ABCD"],
        (day(-200), "E", "e", True),
    )
    data_dir = tables(
        send_log=[send | {"message_id": send["attempt_id"]} for send in sends],
        topic_messages=[
            {"message_id": n, "published_at": day(0), "payload": payload}
            for n, payload in {
                0: payload_a,
                1: payload_a,
                2: payload_a[:-1],
                9: payload_a,
            }.items()
        ],
    )
    assert to_multiset(
        delivery_topic_audit(spark, data_dir), "message_id", "finding"
    ) == to_unit_counts(
        (1, "wrong_payload"), (2, "unreadable"), (3, "lost"), (9, "unlogged")
    )


def test_only_forced_requests_require_valid_and_consistent_details(spark, tables):
    data_dir = tables(
        requests=[
            request("A", "e1", forced=True),
            request("A", "e2", forced=True, first_name=" TEST ", last_name=" "),
            request("B", "e3", forced=True, birth_date="2023-02-29"),
            request("B", "e4", forced=True, birth_date="2533-01-31"),
            request("B", "e5", first_name=None),
        ]
    )
    problems_df = validate_force_create_details(spark, data_dir)
    assert to_multiset(problems_df, "event_id", "problem") == to_unit_counts(
        ("e2", "missing"), ("e3", "not_a_date"), ("e4", "in_future")
    )
    assert to_multiset(conflicting_person_details(spark, data_dir)) == to_unit_counts(
        ("B", 2, 1, 1, 2)
    )


def test_normalized_matching_applies_only_to_waiting_identifiers(spark, tables):
    requests = [request(iden_no, "e") for iden_no in (" a-๑", " a-๑", "A1", "-")]
    data_dir = tables(
        requests=requests, profile_index=make_links("A1", "a1", "A2", " ")
    )
    assert to_multiset(
        normalized_identifier_matches(spark, data_dir)
    ) == to_unit_counts((" a-๑", "A1", "A1", 2), (" a-๑", "a1", "A1", 2))


def test_profile_linking_is_transitive_and_ignores_empty_identifiers(spark, tables):
    profile_ids = {"A": (3, 2), "B": (2, 1), "": (4, 5), None: (1, 4)}
    index = [
        {"iden_no": iden_no, "profile_id": n}
        for iden_no, ids in profile_ids.items()
        for n in ids
    ]
    assert to_multiset(
        linked_profile_groups(spark, tables(profile_index=index))
    ) == to_unit_counts((1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1))


def test_candidate_key_columns_can_match_different_requests(spark, tables):
    data_dir = tables(
        requests=[
            request("A", "x", retries=5),
            request("B", "y", retries=5),
            request("C", "x"),
        ],
        dead_letters=[dead_letter(*key) for key in ("Ax", "Ax", "Ay", "Cx")],
        profile_index=[],
    )
    assert to_multiset(candidate_dead_letter_keys(spark, data_dir)) == to_unit_counts(
        ("A", "x", 2, True), ("A", "y", 1, False)
    )


def test_accepts_only_well_formed_trigger_with_exact_name(spark, tables):
    bodies = [TRIGGER_BODY, TRIGGER_BODY.lower(), TRIGGER_BODY + " ok", None]
    triggers = [
        {"trigger_id": n, "received_at": CLOCK, "body": b} for n, b in enumerate(bodies)
    ]
    result_df = gate_triggers(spark, tables(run_triggers=triggers))
    assert to_multiset(result_df, "trigger_id", "accepted") == to_unit_counts(
        *[(n, n == 0) for n in range(4)]
    )
