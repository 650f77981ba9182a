"""Helpers to deduplicate, pad and normalize embeddings for the vector operators."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with a null ``embedding`` if it has no valid one.

    An embedding is invalid if it is null, empty or all zeros, or has a null or non-finite
    component. Duplicate ids keep their minimum valid embedding. Rows with a null id are dropped.
    """
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_null = F.exists("embedding", lambda component: component.isNull())
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~has_null
    return (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.when(is_valid, F.col("embedding"))).alias("embedding"))
    )


def get_count_and_max_dim(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of non-null embeddings and their maximum dimension."""
    n_vectors, max_dim = vectors.agg(
        F.count("embedding"), F.max(F.array_size("embedding"))
    ).first()
    return n_vectors, max_dim or 0


def pad_embedding(dim: int) -> Column:
    """Right-pad the ``embedding`` column with zeros to length ``dim``."""
    zeros = F.array_repeat(F.lit(0).cast("float"), dim - F.array_size("embedding"))
    return F.concat("embedding", zeros)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows as float64, and their norms up to a common scale factor."""
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    scaled = vectors / max_abs[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / norms[:, None], norms * (max_abs / max_abs.max())
