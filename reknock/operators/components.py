"""Connected components by randomised contraction.

Each node merges into the node with the minimum hash among itself and its neighbours. This shrinks
the graph by a constant factor per step regardless of topology, so a long chain needs no more steps
than a star (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
The first step ranks by node id instead, which immediately collapses stars centred on a minimum id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.operators.skew import lookup_join
from reknock.sources.scratch import materialize

# At this many edges (4 MB), finishing in a single task is faster than another contraction step.
_SINGLE_TASK_MAX_EDGES = 250_000


def connected_components(
    edges: DataFrame, single_task_max_edges: int = _SINGLE_TASK_MAX_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for each bigint node of the edges ``(a, b)``.

    Each component is labelled with the id of one of its nodes. Self-loops are ignored.
    """
    edges = materialize(_canonicalize_edges(edges))
    merge_history: list[DataFrame] = []
    while edges.count() > single_task_max_edges:
        merges = materialize(_choose_merges(edges, step=len(merge_history)))
        edges = materialize(
            _canonicalize_edges(
                _apply_merges(
                    _apply_merges(edges, "a", merges), "b", merges, origin=edges
                )
            )
        )
        merge_history.append(merges)

    labels = edges.coalesce(1).mapInArrow(
        _label_small_graph, "node bigint, component bigint"
    )
    for merges in reversed(merge_history):
        labels = _apply_merges(merges, "component", materialize(labels))
    return materialize(labels)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_merges(edges: DataFrame, step: int) -> DataFrame:
    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(step), column) if step else F.col(column)

    merge_candidate = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), merge_candidate.alias("offer")
        )
        .groupBy("node")
        .agg(F.min_by("offer", rank("offer")).alias("component"))
    )


def _apply_merges(
    df: DataFrame, column: str, merges: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    targets = merges.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    joined = lookup_join(df, targets, [column], origin=origin)
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label connected components in memory with a vectorized union-find.

    Attaches each root to its minimum neighbouring root and compresses paths, repeating until no
    edge connects two different roots.
    """
    edge_batches = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_batches), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
