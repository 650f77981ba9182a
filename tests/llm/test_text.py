import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reknock.llm.arrays import rebatch_by_group
from reknock.llm.text import (
    SPLIT_ON_WHITESPACE,
    SPLIT_KEEP_SYMBOLS,
    SPLIT_DROP_SYMBOLS,
    split_words,
)

PATTERNS = {
    SPLIT_ON_WHITESPACE: r"\S+",
    SPLIT_DROP_SYMBOLS: r"\w+",
    SPLIT_KEEP_SYMBOLS: r"\w+|[^\w\s]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé7Я中 \n .“!🙂\x00", max_size=40), min_size=1, max_size=5),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_matches_regex_and_hashes_consistently(texts, rule):
    words = split_words(pa.array(["skipped", *texts])[1:], rule)
    expected = [re.findall(PATTERNS[rule], text.lower()) for text in texts]
    spans = zip(words.starts, words.starts + words.lengths)
    actual = [words.data[start:stop].tobytes().decode() for start, stop in spans]
    assert actual == sum(expected, [])
    assert words.per_text.tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_rebatch_never_splits_a_group_across_batches():
    keys = np.repeat(np.arange(6), [1, 7, 2, 2, 1, 3])
    for batch_size in range(1, 9):
        batches = pa.table({"key": keys}).to_batches(batch_size)
        batch_keys = [
            batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
        ]
        assert sum(batch_keys, []) == keys.tolist()
        assert all(batch_keys) and sum(len(set(batch)) for batch in batch_keys) == 6
