"""Shared corpus helpers: fold assignment, labelled sampling and connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.llm.text import sanitize_text
from reknock.operators.components import connected_components
from reknock.operators.skew import lookup_join
from reknock.sources.scratch import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of up to ``max_examples`` distinct ``(text, label)`` pairs.

    Only labels that are 0 or 1 and match an existing document are used. For a duplicate ``doc_id``
    the maximum label and maximum text are taken. Identical examples are deduplicated so that a
    page crawled many times does not dominate training.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).try_cast("double").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
        .select("text", "label")
        .distinct()
    )


def find_connected_groups(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to ``group``, the minimum node in its component."""
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("group"))
    return materialize(
        lookup_join(components, materialize(min_nodes), ["component"]).select(
            "node", "group"
        )
    )
