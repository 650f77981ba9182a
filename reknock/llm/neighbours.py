"""Approximate nearest neighbour search by inner product, using one graph index per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
Queries are replicated to every shard in blocks, and the per-shard results are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reknock.llm.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from reknock.llm.graph import Graph, build_edges
from reknock.llm.vectors import (
    get_count_and_max_dim,
    normalize_vectors,
    pad_embedding,
    deduplicate_embeddings,
)
from reknock.sources.scratch import materialize

# Larger shards make queries cheaper, while smaller shards increase build parallelism. Shard size
# therefore scales with the square root of the row count, up to a cap on total vector components.
_ROWS_PER_ROOT = 20
_MAX_SHARD_COMPONENTS = 2**23

_N_CALIBRATION_QUERIES = 32
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index.

    ``nodes`` has the columns ``shard``, ``node``, ``embedding``, ``vec_ids`` (the ids that share
    the embedding) and ``edges``.
    """

    nodes: DataFrame
    n_shards: int
    width: int


def build_index(
    embeddings: DataFrame,
    degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
    shard_rows: int | None = None,
) -> GraphIndex:
    """Build a graph index over every valid ``embedding``.

    See ``deduplicate_embeddings`` for the validity rules and the handling of null and duplicate
    ids. Identical vectors within a shard share one node, and shorter vectors are zero-padded.

    Args:
        degree: Number of edges kept per node after pruning.
        beam_width: Beam width of the searches that generate candidate edges.
        alpha: Pruning relaxation factor. A value of 1 keeps the fewest edges.
        shard_rows: Approximate number of vectors per shard. Derived from the table size by default.
    """
    n_vectors, dim = get_count_and_max_dim(embeddings)
    max_shard_rows = _MAX_SHARD_COMPONENTS // max(dim, degree)
    shard_rows = (
        shard_rows or min(_ROWS_PER_ROOT * math.isqrt(n_vectors), max_shard_rows) + 1
    )
    n_shards = max(1, math.ceil(n_vectors / shard_rows))
    vectors_df = _select_valid_embeddings(embeddings, dim).withColumn(
        "task", _hash_bucket(n_shards)
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        unique_vectors, first_indices, inverse = np.unique(
            list_array_to_matrix(shard["embedding"]),
            return_index=True,
            return_inverse=True,
            axis=0,
        )
        order = mix(ids[first_indices].view(np.uint64)).argsort()
        unit_vectors, _ = normalize_vectors(unique_vectors[order])
        edges = build_edges(unit_vectors.astype(np.float32), degree, beam_width, alpha)
        ids_per_vector = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(inverse)),
            ids[inverse.argsort(kind="stable")],
        )
        return pa.table(
            {
                "shard": shard["task"][: len(order)],
                "node": np.arange(len(order), dtype=np.int32),
                "embedding": matrix_to_list_array(unique_vectors[order]),
                "vec_ids": ids_per_vector.take(order),
                "edges": matrix_to_list_array(edges.astype(np.int32)),
            }
        )

    schema = (
        f"shard int, node int, embedding {dict(vectors_df.dtypes)['embedding']}, "
        "vec_ids array<bigint>, edges array<int>"
    )
    return GraphIndex(
        materialize(
            _group_per_task(vectors_df, n_shards).applyInArrow(
                build_shard_graph, schema
            )
        ),
        n_shards,
        dim,
    )


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` has the
    same columns as the indexed table, and a query never matches its own ``vec_id``. ``score`` is
    the double-precision inner product, with ties broken by the smaller id. Invalid queries produce
    no rows, and an empty index gives an empty result. Other columns are ignored.

    Args:
        recall: Target recall. Each task increases its beam width until a sample of its queries
            reaches this recall against a brute-force search of its shard.
        block_rows: Approximate number of queries per task.
    """
    n_queries, dim = get_count_and_max_dim(queries)
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    dim = max(dim, index.width)

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search_group(table: pa.Table) -> pa.Table:
        return _search_shard(table, k, recall)

    nodes_df = index.nodes.withColumn("embedding", pad_embedding(dim))
    queries_df = _select_valid_embeddings(queries, dim).withColumn(
        "block", _hash_bucket(n_blocks)
    )
    tasks_df = (
        nodes_df.withColumn("block", explode_range(n_blocks))
        .unionByName(
            queries_df.withColumn("shard", explode_range(index.n_shards)),
            allowMissingColumns=True,
        )
        .withColumn("task", F.col("block") * index.n_shards + F.col("shard"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _group_per_task(tasks_df, n_blocks * index.n_shards)
        .applyInArrow(search_group, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _select_valid_embeddings(embeddings: DataFrame, dim: int) -> DataFrame:
    valid_df = deduplicate_embeddings(embeddings).filter(F.col("embedding").isNotNull())
    return valid_df.withColumn("embedding", pad_embedding(dim))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")


def _group_per_task(df: DataFrame, n_tasks: int) -> GroupedData:
    """Put each group in its own partition, since its compute cost is high relative to its size."""
    return df.repartitionById(n_tasks, "task").groupBy("task")


def _search_shard(table: pa.Table, k: int, recall: float) -> pa.Table:
    """Return the top ``k`` vectors in one shard for each query in one block."""
    nodes = table.filter(pc.is_valid(table["node"])).sort_by("node")
    query_rows = table.filter(pc.is_null(table["node"])).sort_by("vec_id")
    result_fields = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
    results = [pa.schema(result_fields).empty_table()]
    if not len(nodes) or not len(query_rows):
        return results[0]

    vectors = list_array_to_matrix(nodes["embedding"])
    ids_per_node = nodes["vec_ids"].combine_chunks()
    unit_vectors, norms = (
        array.astype(np.float32) for array in normalize_vectors(vectors)
    )
    graph = Graph(
        unit_vectors, norms, list_array_to_matrix(nodes["edges"]).astype(np.int64)
    )
    query_ids = query_rows["vec_id"].to_numpy()
    queries = list_array_to_matrix(query_rows["embedding"])
    unit_queries = normalize_vectors(queries)[0].astype(np.float32)
    beam_width = _tune_beam_width(
        graph,
        unit_queries[:: len(unit_queries) // _N_CALIBRATION_QUERIES + 1],
        k + 1,
        recall,
    )
    for start in range(0, len(unit_queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        # Single precision can misorder near ties, so rerank more than k candidates exactly.
        candidates = graph.search(unit_queries[batch], beam_width)[0][:, : 2 * (k + 1)]
        results.append(
            _rerank_top_k(
                query_ids[batch], queries[batch], candidates, vectors, ids_per_node, k
            )
        )
    return pa.concat_tables(results)


def _tune_beam_width(
    graph: Graph, unit_queries: np.ndarray, k: int, recall: float
) -> int:
    """Increase the beam width until it reaches ``recall`` against brute force, and return it."""
    n_nodes = len(graph.edges)
    scores = (unit_queries @ graph.directions.T) * graph.lengths
    ground_truth = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    beam_width = 3 * k
    while beam_width < n_nodes:
        candidates = graph.search(unit_queries, beam_width)[0][:, : 2 * k]
        if (ground_truth[:, :, None] == candidates[:, None, :]).any(
            axis=2
        ).mean() >= recall:
            break
        beam_width += beam_width // 2
    return min(beam_width, n_nodes)


def _rerank_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    ids_per_node: pa.ListArray,
    k: int,
) -> pa.Table:
    """Score each query's candidate nodes exactly and return the top ``k`` of their vector ids."""
    scores = np.column_stack(
        [
            (queries * vectors[column].astype(np.float64)).sum(axis=1)
            for column in candidates.T
        ]
    )
    offsets = ids_per_node.offsets.to_numpy()
    n_ids = np.minimum(offsets[candidates + 1] - offsets[candidates], k + 1).ravel()
    ids = ids_per_node.values.to_numpy()[
        concat_ranges(offsets[candidates].ravel(), n_ids)
    ]
    query_indices = lengths_to_row_indices(n_ids) // candidates.shape[1]
    scores = np.repeat(scores, n_ids)
    order = np.lexsort((ids, -scores, query_indices))
    order = order[ids[order] != query_ids[query_indices[order]]]
    order = order[concat_ranges(0, np.bincount(query_indices[order])) < k]
    top_k = {
        "query_id": query_ids[query_indices[order]],
        "vec_id": ids[order],
        "score": scores[order],
    }
    return pa.table(top_k)
