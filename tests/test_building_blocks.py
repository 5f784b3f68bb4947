"""Test the skew-handling operators against plain Python reference implementations."""

import random
from itertools import groupby
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchform.operators import elo, ordering, partitioning, pools, trailing
from matchform.operators.keyed import get_latest_per_key
from matchform.queries.catalog import get_all_queries
from tests.support import by_hand
from tests.support.compare import assert_same_rows, defined
from tests.support.feeds import day, make_df, table

# One group holds most of the rows and so spans several partitions.
SKEWED_ROWS = [("hot" if i % 4 else f"g{i % 12}", i * 37 % 200) for i in range(200)]


def test_positions_are_consecutive_across_partitions(spark, many_partitions):
    df = make_df(spark, "g string, n int", SKEWED_ROWS)
    global_positions = ordering.with_position(df, ["n"]).collect()
    assert [row[1:] for row in global_positions] == [
        (n, n + 1, 200) for n in range(200)
    ]

    expected = []
    for _, members in groupby(sorted(SKEWED_ROWS), key=lambda row: row[0]):
        members = list(members)
        expected += [
            (*row, position, len(members)) for position, row in enumerate(members, 1)
        ]
    assert (
        sorted(map(tuple, ordering.with_position(df, ["n"], ["g"]).collect()))
        == expected
    )


@pytest.mark.parametrize("block_rows", [2, 7])
def test_bounded_window_spans_block_boundaries(spark, many_partitions, block_rows):
    def collect_previous_three(window):
        return {"before": F.collect_list("n").over(window.rowsBetween(-3, -1))}

    df = make_df(spark, "g string, n int", SKEWED_ROWS)
    actual_df = ordering.with_bounded_window(
        df, ["n"], ["g"], 3, collect_previous_three, block_rows
    )
    expected = [
        {
            "g": g,
            "n": n,
            "before": sorted(m for h, m in SKEWED_ROWS if h == g and m < n)[-3:],
        }
        for g, n in SKEWED_ROWS
    ]
    assert_same_rows(actual_df, expected)


def test_rank_ties_within_tolerance_are_not_transitive(spark, many_partitions):
    levels = [None, 0.0, 0.25, 0.5, 0.75, 1.0, 3.0]
    rows = [(g, n, levels[n % 7]) for g, n in SKEWED_ROWS]
    ranked_df = ordering.with_tolerant_rank(
        make_df(spark, "g string, n int, value double", rows), "value", 0.5, "n", ["g"]
    )

    def rank(group, value):
        group_values = [
            other for g, _, other in rows if g == group and other is not None
        ]
        return (
            None
            if value is None
            else 1 + sum(other > value + 0.5 for other in group_values)
        )

    expected = [
        {"g": g, "n": n, "value": value, "rank": rank(g, value)} for g, n, value in rows
    ]
    assert_same_rows(ranked_df, expected)


GAMES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("aab"),
        st.integers(0, 4),
        st.none() | st.integers(-8, 8).map(float),
        st.booleans(),
    ),
    min_size=12,
    max_size=40,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(games=GAMES_STRATEGY, length=st.integers(1, 4), selective=st.booleans())
def test_lookbacks_use_only_latest_eligible_games_from_prior_days(
    spark, games, length, selective
):
    games_table = table(
        "game_id bigint, who string, match_date date, x double, played boolean",
        [
            (i, key, day(offset), x, played)
            for i, (key, offset, x, played) in enumerate(games)
        ],
    )
    expected = []
    for row in games_table.to_pylist():
        prior_games = sorted(
            (other["match_date"], other["game_id"], other["x"])
            for other in games_table.to_pylist()
            if other["who"] == row["who"]
            and other["match_date"] < row["match_date"]
            and (other["played"] or not selective)
        )[-length:]
        values = [x for *_, x in prior_games if x is not None]
        expected.append(
            row
            | {"n_prior": len(prior_games), "mean": fmean(values) if values else None}
        )

    is_eligible = F.col("played") if selective else None
    lookback = trailing.Lookback(length, {"mean": F.avg("x")}, counted=is_eligible)
    for operator in (trailing.with_lookbacks, trailing.with_lookbacks_in_place):
        assert_same_rows(
            operator(spark.createDataFrame(games_table), ["who"], lookback), expected
        )


@pytest.mark.parametrize("name", ["team_form", "match_features"])
@pytest.mark.parametrize("window", [0, -1])
def test_non_positive_window_raises(spark, messy, name, window):
    with pytest.raises(ValueError, match="at least one game"):
        get_all_queries()[name](spark, messy, window=window)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "k int, at int, x int",
        [(1, 1, 5), (1, 2, None), (1, 2, None), (2, 0, 7)],
    )
    assert sorted(map(tuple, get_latest_per_key(df, ["k"], ["at"]).collect())) == [
        (1, 2, None),
        (2, 0, 7),
    ]


@pytest.mark.parametrize(
    "name, hot_key_rows",
    [
        ("player_form", 45),
        ("player_venue_splits", 45),
        ("player_season_rates", 45),
        ("minutes_weighted_stats", 15),
        ("teammate_correlations", 15),
        ("xg_timeline", 6),
        ("xg_source_agreement", 12),
        ("point_in_time_features", 0),
        ("point_in_time_features", 60),
        ("venue_lineup_edge", 45),
    ],
)
def test_hot_key_path_matches_sql_definition(
    spark, messy, many_partitions, monkeypatch, name, hot_key_rows
):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", hot_key_rows)
    assert_same_rows(get_all_queries()[name](spark, messy), defined(name, messy))


@pytest.mark.parametrize("max_broadcast_keys", [0, 10])
def test_hot_key_is_spread_across_partitions(
    spark, many_partitions, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    df = make_df(
        spark, "k int, id int", [(n if n % 3 else 0, n) for n in range(60_000)]
    )
    result_df = partitioning.per_key(
        df, ["k"], lambda part: part.groupBy("k", "id").count()
    )
    counts_df = (
        result_df.withColumn("task", F.spark_partition_id())
        .where("k = 0")
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000


@pytest.mark.parametrize("max_links_per_task", [0, 40, 10_000])
def test_pools_are_connected_components_of_chain_and_star_graphs(
    spark, max_links_per_task
):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(150)]
    star = [("s", f"s{i}") for i in range(50)]
    games_df = make_df(
        spark, "home_team string, away_team string", [*chain, *star, ("p1", "p2")] * 2
    )
    actual = pools.find_pools(games_df, max_links_per_task).collect()
    assert len(actual) == len({row.team for row in actual}) == 151 + 51 + 2
    assert (
        len({row.pool for row in actual})
        == len({(row.team[0], row.pool) for row in actual})
        == 3
    )


@pytest.mark.parametrize("max_matches_per_task", [6, 1_000])
def test_elo_ratings_are_independent_of_pool_chunk_size(spark, max_matches_per_task):
    rng = random.Random(3)
    pairs = [
        (offset, *rng.sample("abcdef", 2))
        for offset in [0] * 9 + [1, 1, 1, 4, 4, 5, 5, 5]
    ]
    pairs += [(0, "x", "y"), (5, "y", "x"), (5, "a", "a")]
    matches_df = make_df(
        spark,
        "match_id string, match_date date, home_team string, away_team string, result string",
        [
            (
                f"m{i}",
                day(offset),
                home,
                away,
                rng.choice(["H", "H", "D", "A", "A", None]),
            )
            for i, (offset, home, away) in enumerate(pairs)
        ],
    )
    expected = by_hand.compute_elo_ratings(matches_df.toPandas())
    assert_same_rows(elo.elo_ratings(matches_df, max_matches_per_task), expected)
