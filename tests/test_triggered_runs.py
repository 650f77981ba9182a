from datetime import timedelta

from reknock.streaming.triggers import stream_triggered_cycles
from tests.compare import to_multiset
from tests.made_up import CLOCK, TRIGGER_BODY, dead_letter, make_links, request
from tests.plans import run_with_plans, find_shuffled_scans


def test_triggered_runs_shuffle_only_keys(spark, tables, as_if_large):
    exhausted_requests = [
        request(iden_no, "e1", retries=5) for iden_no in [*"BC", *"DE" * 12, None]
    ]
    data_dir = tables(
        requests=[request("A", "e1"), *exhausted_requests],
        profile_index=make_links("A"),
        dead_letters=[dead_letter(iden_no, "e1") for iden_no in ("B", "D", None)],
        run_triggers=[
            {"trigger_id": n, "received_at": CLOCK + timedelta(n), "body": TRIGGER_BODY}
            for n in range(2)
        ],
    )
    runs_df, plans = run_with_plans(lambda: stream_triggered_cycles(spark, data_dir))

    counts = to_multiset(runs_df, "trigger_id", "newly_resolved", "new_dead_letters")
    assert counts == {(0, 1, 14): 1, (1, 0, 1): 1}
    shuffled_scans = "".join(
        scan for plan in plans for scan in find_shuffled_scans(plan)
    )
    assert "event_id" in shuffled_scans and "first_name" not in shuffled_scans
