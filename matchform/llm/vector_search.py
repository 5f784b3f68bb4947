"""Shared helpers for exact and approximate vector search: sharding, query blocks and merging.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each
(shard, block) pair is one unit of work and emits only its top `k` rows per query.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm import arrays
from matchform.session import repartition_across_cores

# Searches one shard for one block of queries, and returns `query_id`, `vec_id` and `score`.
ShardSearch = Callable[[pa.Table, pa.Table], pa.Table]

_CELL_KEYS = ("dims", "shard", "block")


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, infinite or NaN elements."""
    all_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Return `vec_id`, `embedding` and `dims` for rows with a non-null id and a finite vector."""
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    ).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{element_type}>"),
        F.size("embedding").alias("dims"),
    )


def assign_hash_buckets(
    vectors: DataFrame, bucket_col: str, bucket_rows: int
) -> tuple[DataFrame, int]:
    """Add `bucket_col` by hashing each row's id, so identical vectors are spread out too."""
    n_buckets = max(1, -(-vectors.count() // bucket_rows))
    return (
        vectors.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
        ),
        n_buckets,
    )


def search_shards(
    shards: DataFrame,
    n_shards: int,
    queries: DataFrame,
    search: ShardSearch,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top `k` across shards: `query_id`, 1-based `rank`, `vec_id`, `score`."""
    if k < 1:
        raise ValueError("k must be at least 1")
    blocks, n_blocks = assign_hash_buckets(queries, "block", block_rows)

    def replicate_and_group(df: DataFrame, bucket_col: str, n_buckets: int):
        replicated = df.withColumn(
            bucket_col, F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
        return repartition_across_cores(replicated, *_CELL_KEYS).groupBy(*_CELL_KEYS)

    score_type = queries.schema["embedding"].dataType.elementType.simpleString()
    candidates = (
        replicate_and_group(shards, "block", n_blocks)
        .cogroup(replicate_and_group(blocks, "shard", n_shards))
        .applyInArrow(search, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def to_matrix(table: pa.Table) -> np.ndarray:
    return arrays.flatten_lists(table["embedding"])[0].reshape(len(table), -1)


def deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = np.asarray(table["vec_id"])
    vectors = to_matrix(table)
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort([*vectors.T[::-1], ids]) if has_duplicates else np.argsort(ids)
    order = order[arrays.is_run_start(ids[order])]
    return ids[order], vectors[order]


def top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores in rank order. Smaller ids win ties."""
    order = np.lexsort((-ids, scores, -queries))[::-1]
    rank = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
    return order[rank < k]


def to_results_table(results: list[tuple], score_type: pa.DataType) -> pa.Table:
    """Build a results table from tuples of (query ids, vector ids, scores) arrays."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    batches = [pa.record_batch(list(result), schema=schema) for result in results]
    return pa.Table.from_batches(batches, schema)
