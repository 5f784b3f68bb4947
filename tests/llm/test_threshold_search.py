import duckdb
import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import definitions, queries
from matchform.llm.threshold_search import SortedLists, exact_top_k
from tests.llm.support import brute_force_top_k, vectors, with_conflicting_columns


def build_sorted_lists(matrix: np.ndarray) -> SortedLists:
    return SortedLists(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": matrix.tolist()})
    )


@pytest.mark.parametrize("seed", range(40))
def test_single_shard_matches_brute_force_with_ties(seed):
    rng = np.random.default_rng(seed)
    n_rows, dims, k = rng.integers(1, (120, 5, 8))
    matrix = rng.integers(-3, 4, (n_rows, dims))
    actual = build_sorted_lists(matrix).top_k(np.arange(n_rows), matrix, k)
    expected = brute_force_top_k(matrix, range(n_rows), k)
    assert list(zip(*actual)) == [
        (query, row, score) for query, _, row, score in expected
    ]


def test_search_terminates_early_in_low_dimensions():
    matrix = np.random.default_rng(1).normal(size=(8_000, 3))
    index = build_sorted_lists(matrix)
    _, ids, _ = index.top_k(np.arange(50), matrix[:50], 5)
    assert ids.tolist() == [
        row for _, _, row, _ in brute_force_top_k(matrix, range(50), 5)
    ]
    assert index.n_scored < 0.2 * 50 * len(matrix)


def test_large_integer_scores_are_exact_or_raise_overflow():
    matrix = np.array([[2**30 + 1, 1], [2**30, 1], [2**30, 2]])
    _, ids, scores = build_sorted_lists(matrix).top_k(np.arange(1), matrix[:1], 2)
    assert (ids.tolist(), scores.tolist()) == (
        [2, 1],
        [2**60 + 2**30 + 2, 2**60 + 2**30 + 1],
    )
    with pytest.raises(OverflowError):
        build_sorted_lists(matrix << 10).top_k(np.arange(1), matrix[:1], 2)


def test_handles_many_duplicate_vectors_across_shards_and_blocks(
    spark, many_partitions
):
    matrix = np.random.default_rng(2).integers(-50, 50, (600, 8))
    matrix[::3] = matrix[0]
    df = vectors(spark, enumerate(matrix), "int")
    actual = exact_top_k(
        df, df.filter("vec_id % 10 = 0"), 5, shard_rows=70, block_rows=25
    )
    assert sorted(actual.collect()) == brute_force_top_k(matrix, range(0, 600, 10), 5)


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    valid = [
        (1, [1.0, 2.0]),
        (2, [0.5, 0.0]),
        (2, [0.5, 0.0]),
        (3, [0.0, 0.0]),
        (4, [9.0]),
    ]
    rows = [*valid, (None, [5.0, 5.0]), *enumerate(invalid, 5)]
    df = with_conflicting_columns(
        vectors(spark, rows), "dims", "block", "rank", "query_id"
    )
    assert sorted(exact_top_k(df, df.filter("vec_id != 2"), 5).collect()) == [
        (1, 1, 2, 0.5),
        (1, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert exact_top_k(df.limit(0), df, 5).collect() == []
    assert exact_top_k(df, df.limit(0), 5).collect() == []


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(definitions.TOP_INNER_PRODUCTS).fetchall()
    assert sorted(queries.top_inner_products(spark, sample).collect()) == sorted(
        expected
    )
