"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Each shard keeps one sorted list of rows per dimension. A query scans a list in descending order for
a positive component and in ascending order for a negative one, fully scoring each row it visits.
The values at the current depth give an upper bound on the scores of unvisited rows, so the scan
stops once that bound is below the k-th best score. The savings depend on the data: low-dimensional
or sparse queries visit a small fraction of the rows, while dense random vectors visit almost all.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from matchform.llm import vector_search

SHARD_ROWS = 8_192
BLOCK_ROWS = 8_192

_QUERY_BATCH_SIZE = 128
_NOT_FOUND = -1


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. If both hold integers,
    scores are exact integers, and an error is raised if they could overflow 64 bits.

    A query never matches its own id or a vector of a different length. Ties go to the smaller id.
    Rows with a null id or a null, empty or non-finite vector are dropped, and ids are deduplicated.
    A query with fewer than `k` candidates returns all of them, which may be none.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    is_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)
    element_type, score_type = (
        ("long", pa.int64()) if is_integral else ("double", pa.float64())
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if len(shard) and len(block):
            index, (ids, query_vectors) = SortedLists(
                shard
            ), vector_search.deduplicate_by_id(block)
            for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                results.append(index.top_k(ids[batch], query_vectors[batch], k))
        return vector_search.to_results_table(results, score_type)

    vectors, queries = (
        vector_search.filter_valid_vectors(df, element_type)
        for df in (vectors, queries)
    )
    shards, n_shards = vector_search.assign_hash_buckets(vectors, "shard", shard_rows)
    return vector_search.search_shards(
        shards, n_shards, queries, search_shard, k, block_rows
    )


class SortedLists:
    """A shard's rows sorted descending per dimension. `n_scored` counts scored row-query pairs."""

    def __init__(self, shard: pa.Table):
        self.ids, self.vectors = vector_search.deduplicate_by_id(shard)
        self.rows = np.argsort(self.vectors, axis=0)[::-1]
        self.values = np.take_along_axis(self.vectors, self.rows, axis=0)
        self.n_scored = 0
        self._longest = np.linalg.norm(self.vectors, axis=1).max()

    def top_k(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and scores of each query's top `k` matches.

        All queries are scanned together, and the scan depth doubles on each iteration.
        """
        n_rows = len(self.ids)
        exact_type = self._exact_type(queries)
        min_score = np.iinfo(np.int64).min if queries.dtype.kind == "i" else -np.inf
        best_rows = np.full((len(queries), k), _NOT_FOUND)
        best_scores = np.full((len(queries), k), min_score, queries.dtype)
        visited = np.equal.outer(self.ids, query_ids)
        scan_mask = np.hstack([queries >= 0, queries < 0]) & np.tile(
            _active_dimensions(queries), 2
        )

        depth = 0
        while scan_mask.any() and depth < n_rows:
            prev_depth = depth
            depth = min(n_rows, max(k, 2 * depth))
            rows, accessed = self._sorted_access(prev_depth, depth, scan_mask)
            is_new = accessed & ~visited[rows]
            needs_scoring = is_new.any(axis=1)
            rows = rows[needs_scoring]
            is_new = is_new[needs_scoring]
            visited[rows] |= is_new
            self.n_scored += int(is_new.sum())

            scores = self.vectors[rows].astype(exact_type) @ queries.T.astype(
                exact_type
            )
            row, query = np.nonzero(is_new & (scores >= best_scores[:, -1]))
            all_queries = np.concatenate([np.repeat(np.arange(len(queries)), k), query])
            all_rows = np.concatenate([best_rows.ravel(), rows[row]])
            all_scores = np.append(
                best_scores, scores[row, query].astype(queries.dtype)
            )
            top_idx = vector_search.top_k_per_query(
                all_queries, all_rows, all_scores, k
            ).reshape(-1, k)
            best_rows = all_rows[top_idx]
            best_scores = all_scores[top_idx]

            # Compare strictly: a row tied with the k-th score could still win the id tie-break.
            frontier = np.where(
                queries > 0, self.values[depth - 1], self.values[n_rows - depth]
            )
            scan_mask[(queries * frontier).sum(axis=1) < best_scores[:, -1]] = False

        query, rank = np.nonzero(best_rows != _NOT_FOUND)
        return (
            query_ids[query],
            self.ids[best_rows[query, rank]],
            best_scores[query, rank],
        )

    def _sorted_access(
        self, start: int, end: int, scan_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the rows between two depths of any list, and a mask of the queries reading each."""
        entries = np.hstack([self.rows[start:end], self.rows[::-1][start:end]])
        in_list = np.zeros((len(self.ids), entries.shape[1]), bool)
        in_list[entries, np.arange(entries.shape[1])] = True
        rows = np.flatnonzero(in_list.any(axis=1))
        return (
            rows,
            in_list[rows].astype(np.float32) @ scan_mask.T.astype(np.float32) > 0,
        )

    def _exact_type(self, queries: np.ndarray) -> type:
        """Choose the dtype for computing scores.

        Doubles multiply much faster than integers and are exact for integers below 53 bits.
        """
        score_bound = (
            self._longest
            * np.linalg.norm(queries, axis=1).max()
            * queries.shape[1] ** 0.5
        )
        if queries.dtype.kind != "i" or score_bound < 2**52:
            return np.float64
        if score_bound >= 2**63:
            raise OverflowError(
                "Inner products of these vectors may not fit into 64 bits"
            )
        return np.int64


def _active_dimensions(queries: np.ndarray) -> np.ndarray:
    """Return a mask of the dimensions to scan. A zero query ties on every row, so it scans all."""
    return (queries != 0) | ~queries.any(axis=1, keepdims=True)
