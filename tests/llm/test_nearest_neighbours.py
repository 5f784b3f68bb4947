import numpy as np
import pytest

from matchform.llm import queries
from matchform.llm.nearest_neighbours import build_index, search_index
from matchform.llm.small_world import FREE, SmallWorld
from matchform.llm.threshold_search import exact_top_k
from matchform.llm.vector_search import recall
from matchform.sources.scratch import materialize
from tests.llm.support import (
    brute_force_top_k,
    stored,
    vectors,
    with_conflicting_columns,
)


def points(kind: str, n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(n_rows, 64))
    if kind == "clustered":
        matrix = (
            0.05 * matrix + rng.normal(size=(20, 64))[rng.integers(20, size=n_rows)]
        )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return (
        matrix * rng.lognormal(0, 0.5, (n_rows, 1)) if kind == "any length" else matrix
    )


@pytest.mark.parametrize("kind", ["uniform", "clustered", "any length"])
def test_single_graph_reaches_90_percent_recall(kind):
    matrix = points(kind, 4_000)
    levels = np.repeat([2, 1, 0], [15, 235, 3_750])
    graph = SmallWorld.build(matrix, levels, degree=16, beam=64)
    candidates = graph.search(matrix[-100:], 128)
    exact = brute_force_top_k(matrix, range(3_900, 4_000), 20)
    assert (
        np.mean([row in candidates[query - 3_900] for query, _, row, _ in exact]) >= 0.9
    )

    for node in (0, 100, 3_999):
        node_links = graph.links[graph.offsets[node] : graph.offsets[node + 1]]
        for layer, slots in enumerate(
            np.split(node_links, range(32, len(node_links), 16))
        ):
            neighbours = slots[slots != FREE]
            assert (
                node not in neighbours and len(set(neighbours)) == len(neighbours) > 0
            )
            assert (levels[neighbours] >= layer).all()


def test_merges_shard_results_with_many_duplicate_vectors(spark, many_partitions):
    matrix = points("uniform", 1_500)
    matrix[::3] = matrix[0]
    df = vectors(spark, enumerate(matrix))
    query_df = df.filter("vec_id % 20 = 0")
    index = materialize(build_index(df, shard_rows=400))
    assert sorted(n for node in index.collect() for n in node.vec_ids) == list(
        range(1_500)
    )
    actual = materialize(search_index(index, query_df, 10, block_rows=30))
    assert recall(actual, exact_top_k(df, query_df, 10)) >= 0.95
    assert recall(actual.filter("rank <= 5"), actual) == 0.5
    duplicate_neighbours = actual.filter("query_id = 0").orderBy("rank").collect()
    assert [row.vec_id for row in duplicate_neighbours] == list(range(3, 33, 3))


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid = [
        (1, [1.0, 2.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [1e100, 0.0]),
        (4, [9.0]),
    ]
    rows = [*valid, (None, [5.0, 5.0]), *enumerate(invalid, 5)]
    df = with_conflicting_columns(
        vectors(spark, rows), "dims", "block", "node", "query_id"
    )
    index = materialize(build_index(df))
    assert sorted(search_index(index, df.filter("vec_id != 3"), 20).collect()) == [
        (1, 1, 3, 1e100),
        (1, 2, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 3, -1e100),
    ]
    assert search_index(index, df.limit(0), 20).collect() == []
    assert search_index(build_index(df.limit(0)), df, 20).collect() == []


def test_query_has_high_recall_and_exact_scores(spark, sample):
    rows = sorted(stored(sample, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    exact = brute_force_top_k(matrix, range(0, len(matrix), 20), 20)
    actual = sorted(queries.nearest_vectors(spark, sample).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)
    scores = [matrix[row.query_id] @ matrix[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(scores, abs=1e-14)
