import random
from itertools import product

from reknock.audits.errors import NO_ERROR_TEXT, cluster_send_errors
from reknock.matching.identifiers import one_edit_identifier_matches
from tests.compare import to_multiset, to_records, run_sql
from tests.made_up import CLOCK, make_links, request


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_matches_agree_with_brute_force(spark, tables):
    identifiers = [
        "".join(letters) for n in range(1, 5) for letters in product("aA🌼", repeat=n)
    ]
    identifiers += ["x" * 3000 + "1", "x" * 3000 + "2", "x" * 2999 + "2"]
    pending_ids = identifiers[::2]
    indexed_ids = identifiers[1::2]
    data_dir = tables(
        requests=[request(iden_no, "e1") for iden_no in [*pending_ids, "", None]],
        profile_index=make_links(*indexed_ids, "", None),
    )
    expected = {
        (a, b, 1): 1
        for a in pending_ids
        for b in indexed_ids
        if is_one_edit_apart(a, b)
    }
    assert to_multiset(one_edit_identifier_matches(spark, data_dir)) == expected


def test_matches_typos_across_adjacent_lengths(spark, tables):
    rng, typo_to_id = random.Random(1), {}
    for length in range(28, 38):
        indexed_id = "".join(rng.choices("0123456789ก🌼", k=length))
        for replacement in ("", "x", "x" + indexed_id[9]):
            typo_to_id[indexed_id[:9] + replacement + indexed_id[10:]] = indexed_id
    requests = [request(typo, "e1") for typo in typo_to_id]
    data_dir = tables(
        requests=requests, profile_index=make_links(*set(typo_to_id.values()))
    )
    expected = {(typo, indexed_id, 1): 1 for typo, indexed_id in typo_to_id.items()}
    assert to_multiset(one_edit_identifier_matches(spark, data_dir)) == expected


def test_matches_typo_in_very_long_identifier(spark, tables):
    indexed_id = "".join(random.Random(0).choices("0123456789ก🌼", k=200_000))
    typo = indexed_id[:150_000] + "x" + indexed_id[150_001:]
    data_dir = tables(
        requests=[request(typo, "e1")],
        profile_index=make_links(indexed_id, indexed_id[2:]),
    )
    assert to_multiset(one_edit_identifier_matches(spark, data_dir)) == {
        (typo, indexed_id, 1): 1
    }


def test_clusters_errors_by_message_template(spark, tables):
    # The hostnames and stack traces are synthetic.
    causes = {
        "link to <host> dropped on channel <value>": [
            "link to broker-10.mq.invalid dropped on channel 3251",
            "link to spare.mq.invalid:9092 dropped on channel 7",
            "link to 192.0.2.7:9092  dropped on channel 7",
        ],
        "lease <value> ran out <value> s ago": [
            "lease 1d62 ran out 13 s ago",
            "lease 2102 ran out 0.5 s ago",
            "lease face ran out 2 s ago",
        ],
        "sender crashed": [
            "sender crashed",
            "sender crashed" + "\n  at relay.py line 21" * 5000,
        ],
        "KeyError: gone": [
            'Traceback (most recent call last):\n  File "a.py", line 1\nKeyError: gone'
        ],
        "bad feed": ["bad feed"],
        NO_ERROR_TEXT: [None, "", " \n"],
    }
    error_texts = [text for examples in causes.values() for text in examples]
    sends = [
        {"attempted_at": CLOCK, "delivered": False, "error_text": text}
        for text in error_texts
    ]
    sends.append(
        {"attempted_at": CLOCK, "delivered": True, "error_text": "not a failure"}
    )

    clusters_df = cluster_send_errors(spark, tables(send_log=sends))
    assert to_multiset(clusters_df, "run_month", "cause", "n_failures") == {
        ("2024-02", cause, len(examples)): 1 for cause, examples in causes.items()
    }


def test_all_failed_sends_in_sample_cluster_into_few_causes(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    clusters = to_records(cluster_send_errors(spark, data_dir))
    (expected,) = to_records(
        run_sql(data_dir, "SELECT count(*) AS n FROM send_log WHERE NOT delivered")
    )
    assert sum(row["n_failures"] for row in clusters) == expected["n"]
    assert 3 <= len({row["cause"] for row in clusters}) <= 10
