"""Synthetic documents and embeddings for tests, including edge cases found in real tables."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "ra", "so", "vi"],
    "bb": ["sch", "ün", "ber", "ach", "keit", "zu", "ge", "öl"],
    "cc": ["при", "ве", "то", "на", "ст", "ко", "ли", "ду"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score label rank key row size lot slot offset block mix group bucket tile cost n x id "
    "found sequence start tie task shard node cells sketch fingerprint n_links kept _rank _mix"
).split()


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the word at each of ``positions`` replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def document(doc_id: int | None, text: str | None, lang="aa", source="web") -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def edge_case_documents() -> list[dict]:
    """Return rows covering nulls in each column, texts with no words, a long text and a duplicate."""
    return [
        document(-1, None),
        document(-2, ""),
        document(-3, " \n\t "),
        document(-4, "12 345 !!! ..."),
        document(-5, prose(-5_000, 30), lang=None, source=None),
        document(-6, prose(-6_000, 120_000)),
        document(-7, prose(-7_000, 30)),
        document(-7, prose(-7_000, 30)),
        document(-8, "Ka\x00lo İ 🙂 café <|endoftext|> it's ΟΔΟΣ", lang=None),
        document(None, prose(-9_000, 30)),
    ]


def invalid_vectors(dim: int) -> list[dict]:
    """Return rows whose embedding is null, empty, all zeros, or has a null or non-finite element."""
    ones = [1.0] * (dim - 1)
    embeddings = [
        None,
        [],
        [0.0] * dim,
        *([x, *ones] for x in (None, np.nan, np.inf, -np.inf)),
    ]
    return [
        {"vec_id": -20 * n, "embedding": v} for n, v in enumerate(embeddings, start=1)
    ]


def table(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with an extra column per conflicting name."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def make_label_table(
    spark: SparkSession, column: str, labels: list[tuple]
) -> DataFrame:
    rows = [{"doc_id": doc_id, column: label} for doc_id, label in labels]
    return table(spark, rows, pa.schema({"doc_id": pa.int64(), column: pa.int32()}))


def connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_ids = {node: node for node in ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
