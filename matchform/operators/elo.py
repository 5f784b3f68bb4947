"""Elo ratings through the whole match history.

A rating depends on all earlier results in its pool, so pools are replayed day by day, each in a
task of its own. A pool with too many matches for one task has its period cut in two. Fewer games
link fewer teams, so each half falls into smaller pools, and the later half starts from the ratings
at which the earlier one ended. A single day needs no replay at all. Every path is exact.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.forecasts import value_for_result, has_result
from matchform.operators.pools import find_pools
from matchform.operators.sides import SIDES, join_sides, explode_sides
from matchform.session import repartition_across_cores
from matchform.sources.scratch import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0
HOME_SCORES = (1.0, 0.5, 0.0)
MAX_MATCHES_PER_TASK = 500_000


def elo_ratings(
    matches: DataFrame, max_matches_per_task: int = MAX_MATCHES_PER_TASK
) -> DataFrame:
    """Both teams' ratings at the start of each match's day, and the home side's expected score."""
    games = matches.filter(
        has_result() & (F.col("home_team") != F.col("away_team"))
    ).select(
        "match_id",
        "match_date",
        "home_team",
        "away_team",
        value_for_result(HOME_SCORES).alias("home_score"),
        *(F.lit(INITIAL_RATING).alias(f"{side}_elo") for side in SIDES),
    )
    expected = expected_score(F.col("home_elo"), F.col("away_elo")).alias(
        "home_expected"
    )
    return _rate_period(materialize(games), max_matches_per_task).select(
        "match_id", "match_date", "home_elo", "away_elo", expected
    )


def expected_score(home_elo, away_elo):
    """The home side's expected score, for columns and arrays alike."""
    return 1 / (1 + 10.0 ** ((away_elo - home_elo) / SCALE))


def _rate_period(games: DataFrame, limit: int) -> DataFrame:
    """Advance the ratings in `games` from the start of their period to the start of each day."""
    pools = find_pools(games).withColumnRenamed("team", "home_team")
    pooled = games.join(pools, "home_team")
    periods = pooled.groupBy("pool").agg(
        F.count("*").alias("n_matches"),
        F.min("match_date").alias("first_day"),
        F.max("match_date").alias("last_day"),
    )
    oversized = periods.filter(F.col("n_matches") > limit)
    first_day, last_day = oversized.agg(F.min("first_day"), F.max("last_day")).first()
    if first_day is None:
        return _replay_pools(pooled)

    oversized = materialize(oversized)
    large = materialize(pooled.join(oversized, "pool", "left_semi").drop("pool"))
    small = _replay_pools(pooled.join(oversized, "pool", "left_anti"))
    return small.unionByName(_rate_in_halves(large, first_day, last_day, limit))


def _rate_in_halves(
    games: DataFrame, first_day: date, last_day: date, limit: int
) -> DataFrame:
    if first_day == last_day:
        return games
    is_early = F.col("match_date") <= first_day + (last_day - first_day) // 2
    early = materialize(_rate_period(games.filter(is_early), limit))
    late = materialize(_apply_rating_changes(early, games.filter(~is_early)))
    return early.unionByName(_rate_period(late, limit))


def _apply_rating_changes(rated: DataFrame, games: DataFrame) -> DataFrame:
    """Move the ratings in `games` on by what their teams won and lost in the `rated` games."""
    surprise = F.col("home_score") - expected_score(
        F.col("home_elo"), F.col("away_elo")
    )
    changes = explode_sides(
        lambda side, _: {
            "team": F.col(f"{side}_team"),
            "gain": (K_FACTOR if side == "home" else -K_FACTOR) * surprise,
        }
    )
    gains = materialize(
        rated.select(changes).groupBy("team").agg(F.sum("gain").alias("gain"))
    )
    moved = {
        f"{side}_elo": F.col(f"{side}_elo") + F.zeroifnull(f"{side}_gain")
        for side in SIDES
    }
    return join_sides(games, gains, on=()).withColumns(moved).select(*games.columns)


def _replay_pools(pooled: DataFrame) -> DataFrame:
    return (
        repartition_across_cores(pooled, "pool")
        .groupBy("pool")
        .applyInArrow(_replay_pool, pooled.schema)
        .drop("pool")
    )


def _replay_pool(pool: pa.Table) -> pa.Table:
    """Play one pool's matches in date order. The changes of a day take effect at its end."""
    pool = pool.sort_by([("match_date", "ascending"), ("match_id", "ascending")])
    names = pa.concat_arrays([*pool["home_team"].chunks, *pool["away_team"].chunks])
    teams = names.dictionary_encode()
    home, away = teams.indices.to_numpy().reshape(2, -1)
    home_elo, away_elo = (pool[f"{side}_elo"].to_numpy().copy() for side in SIDES)
    ratings = np.empty(len(teams.dictionary))
    ratings[home], ratings[away] = home_elo, away_elo

    scores = pool["home_score"].to_numpy()
    _, starts = np.unique(pool["match_date"].to_numpy(), return_index=True)
    for day in map(slice, starts, [*starts[1:], None]):
        home_elo[day], away_elo[day] = ratings[home[day]], ratings[away[day]]
        gain = K_FACTOR * (scores[day] - expected_score(home_elo[day], away_elo[day]))
        np.add.at(ratings, home[day], gain)
        np.subtract.at(ratings, away[day], gain)
    columns = {name: pool[name] for name in pool.column_names}
    return pa.table(columns | {"home_elo": home_elo, "away_elo": away_elo})
