"""Derive per-team game rows from the schedule feed, which resends a game whenever it changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.values import finite_or_null, is_finite, match_day
from matchform.operators.keyed import get_latest_per_key
from matchform.operators.sides import explode_sides
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize


def get_latest_games(schedule: DataFrame) -> DataFrame:
    """Return the latest fetch of each game, even if an earlier fetch was more complete."""
    return get_latest_per_key(schedule, ["game_id"], ["fetched_at"])


def find_game_ids_in_scope(schedule: DataFrame, scope: Column) -> DataFrame:
    """Return ids of games with any fetch matching `scope`. The filter is pushed down to the scan."""
    return schedule.filter(scope).select("game_id").distinct()


def get_latest_games_in_scope(schedule: DataFrame, scope: Column) -> DataFrame:
    """Return the `get_latest_games` rows matching `scope`, without shuffling unrelated games.

    Filtering before deduplicating would be wrong: a later fetch may move a game out of scope.
    """
    game_ids = materialize(find_game_ids_in_scope(schedule, scope))
    return get_latest_games(
        materialize(schedule.join(game_ids, "game_id", "left_semi"))
    ).filter(scope)


def normalize_fetches(schedule: DataFrame) -> DataFrame:
    """Add `match_date` to every row and replace NaN or infinite xG with null."""
    return schedule.select(
        "game_id",
        *SEASON_KEY,
        "kickoff",
        _match_date(),
        "home_team",
        "away_team",
        *(
            finite_or_null(F.col(column)).alias(column)
            for column in ("home_xg", "away_xg")
        ),
        "is_result",
        "fetched_at",
    )


def filter_played_games(games: DataFrame) -> DataFrame:
    """Keep the played games that have a date, two distinct teams and finite xG for both sides."""
    has_xg = is_finite(F.col("home_xg")) & is_finite(F.col("away_xg"))
    return games.filter(F.col("is_result") & _is_fixture() & has_xg)


def filter_upcoming_fixtures(games: DataFrame) -> DataFrame:
    """Keep the unplayed games that have a date and two distinct teams."""
    return games.filter(~F.col("is_result") & _is_fixture()).select(
        "game_id", _match_date(), "home_team", "away_team"
    )


def team_xg(games: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each played game into one row per team. `games` must have one row per game."""
    side_rows = explode_sides(
        lambda side, other_side: {
            "team": F.col(f"{side}_team"),
            "opponent": F.col(f"{other_side}_team"),
            "is_home": F.lit(side == "home"),
            "xg_for": F.col(f"{side}_xg"),
            "xg_against": F.col(f"{other_side}_xg"),
        }
    )
    return filter_played_games(games).select(
        "game_id", *SEASON_KEY, _match_date(), side_rows, *passthrough_columns
    )


def filter_by_teams(team_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Keep the rows whose team appears in `teams`.

    The result is materialized because the join may leave it partitioned by team. Downstream steps
    would reuse that and process all of a hot team's games in one task without reducing them first.
    """
    distinct_teams = materialize(teams.select("team").distinct())
    return materialize(team_rows.join(distinct_teams, "team", "left_semi"))


def _match_date() -> Column:
    return match_day(F.col("kickoff")).alias("match_date")


def _is_fixture() -> Column:
    return F.col("kickoff").isNotNull() & (F.col("home_team") != F.col("away_team"))
