"""Tokenization of text into token ids on Spark executors."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from reknock.llm.arrays import (
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from reknock.llm.text import slice_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_ENCODE_BATCH_SIZE = 2**22
_WORDS_PER_CALL = 64
_MAX_CACHE_BYTES = 2**25
# Uncached words are encoded in batches, each followed by this delimiter, which no word can contain.
_WORD_END = " \n"
# Latin letters with an optional trailing period or comma.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"

# A tokenizer is assumed to ignore whitespace if it encodes this text the same whole as word by word.
_PROBE_TEXT = (
    " Let's  see:\tthe 2nd (or 33rd)\r\nword, café ́a\x0b\x0c. . 's \n\nTHE end "
)


class TokenEncoder:
    """A broadcast tokenizer, so executors do not need access to the tokenizer file.

    Args:
        path: Path to a ``tokenizers`` file on the driver. Defaults to
            ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
        end_id: The end-of-sequence token id appended to every document.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = 2
    ) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self.end_id = end_id
        # Workers reuse broadcast values across tasks, so the word cache stored here is reused too.
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def max_id(self) -> int:
        return max(self.end_id, self._lexicon().max_id)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each batch of texts."""
        for batch in slice_texts(texts, _ENCODE_BATCH_SIZE):
            ids, offsets = self._lexicon().encode(batch)
            yield np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    def _lexicon(self) -> "Lexicon":
        worker_state = self._shared.value
        if "lexicon" not in worker_state:
            worker_state["lexicon"] = Lexicon(worker_state["definition"])
        return worker_state["lexicon"]


class Lexicon:
    """A tokenizer with a size-bounded cache of token ids per word.

    Most words in a corpus are repeats, and a cache lookup is several times faster than encoding.
    Whitespace-sensitive tokenizers bypass the cache and encode whole texts instead.
    """

    def __init__(self, definition: str, max_bytes: int = _MAX_CACHE_BYTES) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        vocabulary = tokenizer.get_vocab()
        self.max_id = max(vocabulary.values())
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._is_ending = np.zeros(self.max_id + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._is_ending[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._by_word = np.array_equal(
            self._whole([_PROBE_TEXT])[0], self._whole(_PROBE_TEXT.split())[0]
        )
        if self._by_word:
            tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        if not self._by_word:
            return self._whole(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, offsets = unpack_binary_column(
            self._look_up(words.dictionary).take(words.indices), "<u4"
        )
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._words.nbytes > self._max_bytes:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, encoding and caching any cache misses."""
        cache_indices = np.full(len(words) + 1, -1)
        query_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices[query_indices] = np.arange(len(self._words), dtype=np.int32)
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._by_endings(plain_words), self._by_marks(other_words)]
        )
        return self._ids.take(cache_indices[:-1])

    def _by_endings(self, words: pa.Array) -> pa.Array:
        """Encode plain words, splitting on end-of-word tokens where possible.

        This needs no delimiters, which cuts the cost by a third.
        """
        ids = self._joined(words, " ")
        boundaries = np.append(0, np.flatnonzero(self._is_ending[ids]) + 1)
        has_punctuation = pc.match_substring_regex(words, "[.,]$").to_numpy(
            zero_copy_only=False
        )
        end_counts = lengths_to_offsets(1 + has_punctuation)
        return (
            pack_binary_column(ids, boundaries[end_counts])
            if end_counts[-1] == len(boundaries) - 1
            else self._by_marks(words)
        )

    def _by_marks(self, words: pa.Array) -> pa.Array:
        ids = self._joined(words, _WORD_END)
        is_delimiter = ids == self._tokenizer.token_to_id(_WORD_END)
        return pack_binary_column(
            ids[~is_delimiter],
            np.append(0, np.flatnonzero(is_delimiter) - np.arange(len(words))),
        )

    def _joined(self, words: pa.Array, delimiter: str) -> np.ndarray:
        texts = words.to_numpy(zero_copy_only=False)
        batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        return self._whole([delimiter.join([*batch, ""]) for batch in batches])[0]

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids_per_text = [encode([text])[0].ids for text in texts]
        return np.fromiter(
            chain.from_iterable(ids_per_text), "<u4"
        ), lengths_to_offsets(list(map(len, ids_per_text)))
