"""Language identification using prediction by partial matching (PPM).

Each language has an immutable context tree of byte n-gram counts aggregated over the whole corpus.
A text is assigned the language whose tree compresses it best (Teahan and Harper, "Using
compression-based language models for text categorization", 2003). Escape probabilities use method C
with exclusions, so code lengths correspond to a true probability distribution over the 256 bytes.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.llm.arrays import find, lengths_to_offsets, concat_ranges, row_sums
from reknock.llm.text import (
    SLICE_BYTES,
    sliding_uint64_windows,
    lower_case_bytes,
    per_text,
    slice_texts,
    sanitize_text,
)
from reknock.sources.scratch import pinned, create_scratch_dir

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_COUNT_BATCH_SIZE = 2**21
# Bytes of text scored per scan of a stored tree.
_SCORING_SCAN_SIZE = 2**22


class _TreeLevel(NamedTuple):
    """Statistics for the contexts of one length and their n-grams (context plus next byte)."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # For each context, the total count of its successor bytes in the next shorter context.
    # These bytes are excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """Immutable PPM statistics for one language.

    An n-gram is a little-endian integer packing ``order`` context bytes and the following byte.
    ``ngram_counts`` holds the sorted n-grams and their counts for each context length, from 0 up.
    """

    def __init__(self, ngram_counts: Sequence[tuple[np.ndarray, np.ndarray]]) -> None:
        self.order = len(ngram_counts) - 1
        self.depths: list[_TreeLevel] = []
        for length, (ngrams, counts) in enumerate(ngram_counts):
            contexts, context_idx = np.unique(
                ngrams & (256**length - 1), return_inverse=True
            )
            excluded = np.zeros(len(contexts))
            if length:
                parent_level = self.depths[-1]
                parent_counts = parent_level.counts[
                    parent_level.grams.searchsorted(ngrams >> 8)
                ]
                excluded = np.bincount(context_idx, parent_counts)
            totals = np.bincount(context_idx, counts)
            escapes = np.bincount(context_idx)
            self.depths.append(
                _TreeLevel(ngrams, counts, contexts, totals, escapes, excluded)
            )

    @classmethod
    def from_longest(cls, order: int, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a tree from a language's highest-order n-grams, aggregating the lower orders."""
        ngram_counts = []
        for length in range(order + 1):
            uniques, inverse = np.unique(
                _truncate_context(ngrams, order, length), return_inverse=True
            )
            ngram_counts.append((uniques, np.bincount(inverse, counts)))
        return cls(ngram_counts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self.depths))):
            truncated = _truncate_context(ngrams[pending], self.order, length)
            context_idx, has_context = find(
                level.contexts, truncated & (256**length - 1)
            )
            ngram_idx, has_ngram = find(level.grams, truncated)
            escapes = level.escapes[context_idx]
            symbol_counts = np.where(has_ngram, level.counts[ngram_idx], escapes)
            total_counts = level.totals[context_idx] + escapes - excluded
            bits[pending] += np.where(
                has_context, np.log2(total_counts / symbol_counts), 0
            )
            excluded = np.where(has_context, level.excluded[context_idx], 0)
            pending = pending[~has_ngram]
            excluded = excluded[~has_ngram]
        bits[pending] += np.log2(256 - len(self.depths[0].grams))
        return bits


@dataclass(frozen=True)
class StoredTree:
    """A context tree too large to send to tasks, stored as Parquet in the scratch directory."""

    order: int
    uri: str

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the same code lengths as the full tree, loading only these n-grams' contexts."""
        # Every tree contains the start-of-text context, so including it keeps all levels non-empty.
        queries = np.append(ngrams, int.from_bytes(b" " * self.order))
        lengths = range(self.order + 1)
        contexts = [
            _truncate_context(queries, self.order, n) % 256**n + 256**n for n in lengths
        ]
        table = ds.dataset(self.uri).to_table(
            filter=pc.field("context").isin(pc.unique(np.concatenate(contexts))),
            batch_readahead=1,
            fragment_readahead=1,
            use_threads=False,
        )
        levels = [
            table.filter(pc.field("length") == n).sort_by("gram") for n in lengths
        ]
        tree = ContextTree(
            [(level["gram"].to_numpy(), level["n"].to_numpy()) for level in levels]
        )
        return tree.code_lengths(ngrams)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, held in memory (``trees``) or on disk (``stored``)."""

    order: int
    trees: dict[str, ContextTree]
    stored: dict[str, StoredTree] = field(default_factory=dict)

    @property
    def languages(self) -> list[str]:
        """The sorted names of all languages in the model."""
        return sorted([*self.trees, *self.stored])

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for the full text.

        ``score`` is the language's posterior probability under a uniform prior. Ties are broken by
        language name. If the text is null or contains no letters, or the model is empty, the result
        is ``und`` with score 0 and null ``bits_per_byte``.
        """
        schema = "struct<lang_pred: string, score: double, bits_per_byte: double>"
        batch_bytes = _SCORING_SCAN_SIZE if self.stored else SLICE_BYTES
        return per_text(self._predict, text, schema, batch_bytes)

    def _predict(self, texts: pa.Array) -> pa.Array:
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        uniques = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        languages = self.languages
        trees = self.trees | self.stored
        bits = np.zeros((max(1, len(languages)), len(texts)))
        for lang_idx, lang in enumerate(languages):
            bits[lang_idx] = row_sums(
                trees[lang].code_lengths(uniques)[inverse], offsets
            )

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_known = has_letter & bool(languages)
        min_bits = bits.min(axis=0)
        labels = pa.array([*languages, UNDETERMINED])
        columns = [
            labels.take(np.where(is_known, bits.argmin(axis=0), len(languages))),
            pa.array(is_known / np.exp2(min_bits - bits).sum(axis=0)),
            pa.array(min_bits / np.maximum(np.diff(offsets), 1), mask=~is_known),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def fit_language_model(
    documents: DataFrame, order: int = 3, max_grams: int = 4_000_000
) -> LanguageModel:
    """Fit a model by counting byte n-grams in the ``text`` of rows with a non-null ``lang``.

    Counting is case-insensitive and includes duplicate rows. An empty DataFrame produces a model
    with no languages.

    Args:
        order: Maximum context length, from 1 to 6 bytes.
        max_grams: Maximum number of n-grams sent to each task. This does not affect results: trees
            that do not fit are kept in full in the shared scratch directory until the application
            ends, and tasks read the rows they need through Arrow's file systems.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be from 1 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slice_texts(texts, _COUNT_BATCH_SIZE):
                    ngrams, n = np.unique(
                        _extract_ngrams(chunk, order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": ngrams, "n": n}
                    )

    ngram_counts_df = (
        documents.filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .mapInArrow(count_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    with pinned(ngram_counts_df) as counts_df:
        sizes = (
            counts_df.groupBy("lang")
            .count()
            .orderBy("count", "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(sizes) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} values of lang")
        n_in_memory = sum(
            total <= max_grams for total in accumulate(size for _, size in sizes)
        )
        languages = [lang for lang, _ in sizes]
        in_memory_counts = counts_df.filter(
            F.col("lang").isin(languages[:n_in_memory])
        ).toArrow()
        stored_trees = _store_trees(counts_df, languages[n_in_memory:], order)
    trees = {}
    for lang in sorted(languages[:n_in_memory]):
        table = in_memory_counts.filter(pc.equal(in_memory_counts["lang"], lang))
        trees[lang] = ContextTree.from_longest(
            order, table["gram"].to_numpy(), table["n"].to_numpy()
        )
    return LanguageModel(order, trees, stored_trees)


def keep_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Filter to rows confidently classified as one of ``languages``, leaving columns unchanged.

    ``languages`` defaults to all languages in the model. Texts that are null, empty or contain no
    letters are dropped. Texts that even the best tree cannot compress to ``max_bits_per_byte`` are
    treated as an unknown language and also dropped.
    """
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = model.predict()
    return documents.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _store_trees(
    counts_df: DataFrame, languages: list[str], order: int
) -> dict[str, StoredTree]:
    """Aggregate these languages' counts per context length and write them partitioned by tree."""
    if not languages:
        return {}
    aggregated_df = (
        counts_df.filter(F.col("lang").isin(languages))
        .withColumn("tree", F.array_position(F.lit(languages), F.col("lang")))
        .withColumn("length", F.explode(F.lit(list(range(order + 1)))))
        .withColumn("gram", F.expr(f"shiftright(gram, 8 * ({order} - length))"))
        .groupBy("tree", "length", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # A leading sentinel bit distinguishes contexts of different lengths.
    sentinel = F.expr("shiftleft(1L, 8 * length)")
    trees_dir = create_scratch_dir(counts_df.sparkSession, "languages") / "trees"
    trees_dir.write_rows(
        aggregated_df.withColumn("context", F.col("gram") % sentinel + sentinel), "tree"
    )
    return {
        lang: StoredTree(order, (trees_dir / f"tree={tree_id}").uri)
        for tree_id, lang in enumerate(languages, 1)
    }


def _truncate_context(ngrams: np.ndarray, order: int, length: int) -> np.ndarray:
    return ngrams >> 8 * (order - length)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and per-text offsets, left-padding with spaces."""
    data, offsets = lower_case_bytes(texts, b" " * order)
    lengths = np.diff(offsets) - order
    ngrams = sliding_uint64_windows(data)[concat_ranges(offsets[:-1], lengths)].view(
        np.int64
    )
    return ngrams & (256 ** (order + 1) - 1), lengths_to_offsets(lengths)
