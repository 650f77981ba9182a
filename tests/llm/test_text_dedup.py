import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reknock.llm.arrays import mix
from reknock.llm.bag_minhash import (
    Bags,
    build_shingle_bags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from reknock.llm.text_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import to_multiset
from tests.llm.made_up import (
    document,
    replace_words,
    connected_components,
    edge_case_documents,
    prose,
    table,
)
from tests.plans import run_with_plans, find_unscalable_operators


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def jaccard_similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / max((a | b).total(), 1)


def make_near_duplicate_texts() -> list[str]:
    """Build many near-threshold pairs, a transitive chain, a shared passage and a large duplicate group."""
    rng = random.Random(0)
    base = prose(1, 80)
    chain = prose(2, 200)
    passage = prose(3, 60)
    texts = [
        replace_words(base, *rng.sample(range(80), rng.randint(1, 3)))
        for _ in range(90)
    ]
    texts += [replace_words(chain, *range(0, 18 * n, 6)) for n in range(11)]
    texts += [f"{passage} {prose(100 + n, 3 + n)}" for n in range(30)]
    texts += [prose(4, 30)] * 60 + [prose(4, 30).upper().replace(" ", "\n ")]
    texts += ["ka lo " * 20, "ka lo " * 22, "ka lo " * 60, "ka lo", "ka lo", "lo ka"]
    texts += [prose(5, 14), " ".join(prose(5, 14).split()[:12])]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "a, b",
    [
        ([1] * 30 + [0] * 10, [0] * 10 + [1] * 30),
        ([3], [7]),
        ([5, 1, 100, 0], [6, 9, 37, 20]),
        ([1_000_000, 1], [600_000, 300_000]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(a, b):
    n_trials = 300
    n_slots = 64
    weights = np.array([a, b])
    elements = mix(np.arange(1, n_trials * len(a) + 1, dtype=np.uint64)).reshape(
        n_trials, 1, -1
    )
    elements, weights = np.broadcast_arrays(elements, weights)
    bags = Bags(
        elements[weights > 0], weights[weights > 0], (weights > 0).sum(axis=2).ravel()
    )
    signatures = compute_signatures(bags, n_slots)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(exact, abs=0.015)
    assert estimates.var() == pytest.approx(exact * (1 - exact) / n_slots, rel=0.3)


def test_pairwise_weighted_jaccard_is_exact():
    texts = make_near_duplicate_texts()[:80]
    shingle_counts = list(map(shingles, texts))
    expected = [
        [jaccard_similarity(a, b) for a in shingle_counts] for b in shingle_counts
    ]
    assert (
        pairwise_weighted_jaccard(build_shingle_bags(pa.array(texts), 5)).tolist()
        == expected
    )


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, as_if_large):
    rows = [
        *(document(n, text) for n, text in enumerate(make_near_duplicate_texts())),
        *edge_case_documents(),
    ]
    short_rows = [row for row in rows if row["doc_id"] not in (None, -6)]
    shingle_counts = {row["doc_id"]: shingles(row["text"] or "") for row in short_rows}
    pairs = combinations(shingle_counts, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if jaccard_similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    expected = connected_components(list(shingle_counts), edges) | {-6: -6, 1_000: -6}
    rows.append(
        document(
            1_000, replace_words(edge_case_documents()[5]["text"], *range(0, 2_000, 2))
        )
    )

    groups_df, plans = run_with_plans(
        lambda: near_duplicate_groups(
            table(spark, rows), MinHashConfig(block_documents=7)
        )
    )
    assert sorted(groups_df.collect()) == sorted(
        (n, group_id, n == group_id) for n, group_id in expected.items()
    )
    assert not find_unscalable_operators(plans)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        document(3, text),
        document(2, replace_words(text, 7)),
        document(4, text),
        *edge_case_documents(),
    ]
    documents = table(spark, rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert to_multiset(deduped_df, "doc_id", "rank") == {
        (n, "extra"): 1 for n in (None, 2, *range(-8, 0))
    }
