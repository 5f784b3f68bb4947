"""Approximate nearest neighbour search by inner product, with one small-world graph per shard.

The index is an ordinary table with one row per graph node, so it can be persisted and reused.
Every query searches every shard's graph, and the per-shard results are merged by exact score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm import arrays, vector_search
from matchform.llm.small_world import BATCH, FREE, SmallWorld
from matchform.session import repartition_across_cores

SHARD_ROWS = 8_192
BLOCK_ROWS = 4_096

_INDEX_SCHEMA = (
    "dims int, shard int, degree int, node int, "
    "vec_ids array<long>, embedding array<double>, neighbours array<int>"
)


def build_index(
    vectors: DataFrame,
    degree: int = 16,
    beam_width: int = 64,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Index every row's `vec_id` and `embedding`, in shards of about `shard_rows` rows.

    Each node stores its `neighbours` for all layers in one flat array. Identical vectors in a shard
    share a node, so duplicates cannot fill up the neighbour lists. Rows with a null id or a null,
    empty, zero or non-finite vector are dropped, ids are deduplicated, and other columns are
    ignored. The result is lazy, so persist it before searching.
    """
    if degree < 2:
        raise ValueError("A node needs a degree of at least 2")

    def build_shard_index(shard: pa.Table) -> pa.Table:
        ids, embeddings = vector_search.deduplicate_by_id(shard)
        _, first_indices, inverse = np.unique(
            embeddings, axis=0, return_index=True, return_inverse=True
        )
        uniform_draws = (arrays.splitmix64(ids[first_indices]) + 1.0) / 2**64
        order = np.argsort(uniform_draws, kind="stable")
        levels = (-np.log(uniform_draws[order]) / np.log(degree)).astype(np.int64)
        points = embeddings[first_indices[order]]
        row_to_node = np.argsort(order)[inverse.ravel()]
        graph = SmallWorld.build(points, levels, degree, beam_width)
        vec_ids = ids[np.argsort(row_to_node, kind="stable")]
        n_nodes, dims = points.shape
        return pa.table(
            {
                "dims": shard["dims"][:n_nodes].combine_chunks(),
                "shard": shard["shard"][:n_nodes].combine_chunks(),
                "degree": np.full(n_nodes, degree, np.int32),
                "node": np.arange(n_nodes, dtype=np.int32),
                "vec_ids": arrays.to_list_array(
                    vec_ids, arrays.lengths_to_offsets(np.bincount(row_to_node))
                ),
                "embedding": arrays.to_list_array(
                    points.ravel(), dims * np.arange(n_nodes + 1)
                ),
                "neighbours": arrays.to_list_array(graph.links, graph.offsets),
            }
        )

    shards, _ = vector_search.assign_hash_buckets(
        _filter_nonzero_vectors(vectors), "shard", shard_rows
    )
    return (
        repartition_across_cores(shards, "dims", "shard")
        .groupBy("dims", "shard")
        .applyInArrow(build_shard_index, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller id. A larger `beam_width` improves recall. Queries are filtered and deduplicated as in
    `build_index`. A query never matches its own id or a vector of a different dimension, and may
    return no results.
    """

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = (
            _search_shard(shard, query_block, k, max(beam_width, k + 1))
            if len(shard) * len(query_block)
            else []
        )
        return vector_search.to_results_table(results, pa.float64())

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    return vector_search.search_shards(
        index, n_shards, _filter_nonzero_vectors(queries), search_block, k, block_rows
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vector_search.filter_valid_vectors(vectors, "double")
    return valid_vectors.filter(F.exists("embedding", lambda value: value != 0))


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> list[tuple]:
    shard = shard.sort_by("node")
    points = vector_search.to_matrix(shard)
    degree = shard["degree"][0].as_py()
    graph = SmallWorld(points, *arrays.flatten_lists(shard["neighbours"]), degree)
    vec_ids, vec_id_offsets = arrays.flatten_lists(shard["vec_ids"])
    query_ids, queries = vector_search.deduplicate_by_id(query_block)

    results = []
    for start in range(0, len(queries), BATCH):
        beams = graph.search(queries[start : start + BATCH], beam_width)
        query_indices = start + np.nonzero(beams != FREE)[0]
        nodes = beams[beams != FREE]
        scores = np.concatenate(
            [
                (points[beam[beam != FREE]] * q).sum(axis=1)
                for beam, q in zip(beams, queries[start:])
            ]
        )
        # A node's ids are sorted. Take k + 1 because one of them may be the query's own id.
        counts = np.minimum(np.diff(vec_id_offsets)[nodes], k + 1)
        ids = vec_ids[arrays.concat_ranges(vec_id_offsets[nodes], counts)]
        candidates = (
            np.repeat(query_ids[query_indices], counts),
            ids,
            np.repeat(scores, counts),
        )
        candidates = [column[candidates[0] != ids] for column in candidates]
        top_k = vector_search.top_k_per_query(*candidates, k)
        results.append(tuple(column[top_k] for column in candidates))
    return results
