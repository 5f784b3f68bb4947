import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchform.llm import arrays, definitions, jaccard_join, queries
from matchform.llm.prefix_tree import PrefixTree, WeightedSets
from matchform.llm.shingles import ShingleSets
from tests.llm.support import (
    brute_force_clusters,
    documents,
    brute_force_similar_pairs,
    generate_text,
    shingle_set,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [*" \t\n\v\xa0\0aAÉé", " b ", "a long word" * 3, "abcdefgh"]


def generate_near_duplicates(seed: int, n_texts: int) -> list[str]:
    """Generate texts by lightly editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed + n, rng.randint(8, 70)).split() for n in range(5)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def build_prefix_tree(token_sets: list, weights: np.ndarray) -> PrefixTree:
    token_lists = [sorted(tokens) for tokens in token_sets]
    sizes = np.array([weights[tokens].sum() for tokens in token_lists])
    offsets = arrays.lengths_to_offsets(list(map(len, token_lists)))
    sets = WeightedSets(np.concatenate(token_lists), offsets, weights, sizes)
    return PrefixTree(sets, np.arange(len(token_lists)))


@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed = ShingleSets.of(pa.array(texts, pa.string()), 3)
    actual = [set(hashes) for hashes in np.split(hashed.shingles, hashed.offsets[1:-1])]
    raw = [shingle_set(text, 3) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, raw))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in raw for b in raw
    ]


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1), st.integers(1, 100)
)
def test_prefix_tree_matches_brute_force(token_sets, percent):
    weights = np.array([1, 3, 1, 2, 1, 1, 5, 1])
    tree = build_prefix_tree(token_sets, weights)
    matches = tree.matches(np.arange(len(token_sets)), percent)
    assert {(set_id, *hit) for set_id, *hits in matches for hit in zip(*hits)} == {
        (i, j, weights[list(a & b)].sum())
        for i, a in enumerate(token_sets)
        for j, b in enumerate(token_sets)
        if tree.sets.sizes[i] <= tree.sets.sizes[j]
        and 100 * weights[list(a & b)].sum() >= percent * weights[list(a | b)].sum()
    }


def test_prefix_tree_prunes_subtrees_that_cannot_match():
    shared_prefix_sets = [[*range(10), 20 + n] for n in range(50)]
    tree = build_prefix_tree([range(10, 21), *shared_prefix_sets], np.ones(70, int))
    assert [set_id for set_id, _, _ in tree.matches(np.array([0]), 75)] == [0]
    assert tree.n_visits == 2


@pytest.mark.parametrize(
    ("width", "percent", "block_tokens"), [(5, 75, 400), (2, 60, 100_000)]
)
def test_clusters_match_brute_force(
    spark, many_partitions, width, percent, block_tokens
):
    texts = generate_near_duplicates(percent, 300)
    df = documents(spark, texts)
    actual = jaccard_join.cluster_near_duplicates(df, width, percent, block_tokens)
    assert sorted(actual.collect()) == brute_force_clusters(texts, width, percent)


def test_clusters_skewed_data_across_many_blocks(spark, many_partitions):
    words = generate_text(1, 80).split()
    edited = [
        " ".join([*words[: n % 70], f"edit{n}", *words[n % 70 + n % 7 :]])
        for n in range(99)
    ]
    texts = [*edited, *generate_near_duplicates(3, 198)]
    actual = jaccard_join.cluster_near_duplicates(
        documents(spark, texts), block_tokens=500
    )
    assert sorted(actual.collect()) == brute_force_clusters(texts)


def test_finds_each_similar_pair_once_with_small_blocks(spark):
    texts = generate_near_duplicates(75, 400)
    sets = list(map(shingle_set, texts))
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets, 50)
        if sets.index(sets[a]) == a and sets.index(sets[b]) == b
    ]
    actual = jaccard_join.find_similar_pairs(
        documents(spark, texts), percent=50, block_tokens=400
    )
    assert len(expected) > 100 and sorted(actual.collect()) == expected


def test_link_counts_include_exact_duplicates(spark):
    texts = [*generate_near_duplicates(75, 150), None, None]
    sets = list(map(shingle_set, texts))
    counts = Counter(
        doc_id for pair in brute_force_similar_pairs(sets, 75) for doc_id in pair
    )
    expected = [(n, sets.index(s) if s else n, counts[n]) for n, s in enumerate(sets)]
    assert (
        sorted(jaccard_join.count_links(documents(spark, texts)).collect()) == expected
    )


def test_clustering_handles_threshold_boundary_edge_cases_and_long_texts(spark):
    long_text = generate_text(1, 200_000)
    expected = {
        (0, "a b c d e f g"): (3, 0),
        (1, "A b\tc d e f g h"): (4, 0),
        (2, "a b c d e f"): (2, 2),
        (3, "É x"): (1, 3),
        (4, "é x"): (1, 4),
        (5, " é  X "): (1, 4),
        (6, None): (0, 6),
        (7, " "): (0, 7),
        (8, " "): (0, 8),
        (9, long_text): (199_996, 9),
        (10, f"{long_text} end"): (199_997, 9),
        (11, f"{long_text} {generate_text(2, 70_000)}"): (269_996, 11),
    }
    edge_cases = [(None, "é x"), (1, "A b\tc d e f g h"), (2, "another text")]
    base_df = table(spark, [(*row, None) for row in [*expected, *edge_cases]])
    df = with_conflicting_columns(base_df, "component_id", "set_id", "set")
    actual = jaccard_join.cluster_near_duplicates(df).collect()
    assert sorted(actual) == [
        (doc_id, *result) for (doc_id, _), result in expected.items()
    ]


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    expected = [
        (1, first),
        (2, second),
        (4, third),
        (5, None),
        (6, " "),
        (6, " "),
        (None, first),
    ]
    duplicates = [
        (1, first),
        (1, first),
        (2, f"{first} end"),
        (3, f"{second} end"),
        (7, third),
    ]
    base_df = table(spark, [(*row, None) for row in duplicates + expected])
    df = with_conflicting_columns(base_df, "is_first", "component_id")
    actual = jaccard_join.drop_near_duplicates(df)
    assert actual.dtypes == df.dtypes
    assert Counter(map(tuple, actual.select("doc_id", "text").collect())) == Counter(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = conn.sql(definitions.NEAR_DUPLICATES).fetchall()
    assert sorted(queries.near_duplicates(spark, sample).collect()) == sorted(expected)
