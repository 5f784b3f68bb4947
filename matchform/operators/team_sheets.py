"""Team sheets (the players a team lists on a match date): validation and expected line-ups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators import lineups, players
from matchform.operators.form import DEFAULT_WINDOW
from matchform.operators.partitioning import per_key
from matchform.operators.sides import (
    SIDES,
    join_sides,
    explode_sides,
    get_match_team_days,
)
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize, materialize_all

_SHEET_KEY = ["team", "match_date"]
_COUNT_COLUMNS = ["n_listed", "n_starters", "n_games"]


def find_invalid_sheets(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Return sides that fail validation, with the first `fault`, for league-seasons in the feed."""
    appearances, covered_seasons = materialize_all(
        players.current_appearances(feed).select(
            *_SHEET_KEY, "game_id", "player_id", "is_home", "is_starter"
        ),
        feed.select(*SEASON_KEY).distinct(),
    )
    side_rows = explode_sides(
        lambda side, _: {"side": F.lit(side), "team": F.col(f"{side}_team")}
    )
    sides = matches.join(covered_seasons, list(SEASON_KEY), "left_semi").select(
        "match_id", "match_date", side_rows
    )
    on_wrong_side = F.when(F.col("side") == "home", F.col("any_away")).otherwise(
        F.col("any_home")
    )
    failure_reason = (
        F.when(F.col("n_listed") == 0, "no_sheet")
        .when(F.col("n_games") > 1, "several_games")
        .when(on_wrong_side, "wrong_side")
        .when(F.col("any_shared"), "shared_player")
        .when(F.col("n_starters") != lineups.STARTERS_PER_TEAM, "not_eleven")
    )
    side_summaries = sides.join(
        _summarize_sheets(appearances), _SHEET_KEY, "left"
    ).fillna(0, _COUNT_COLUMNS)
    validated = side_summaries.select(
        "match_id", "side", "team", failure_reason.alias("fault"), *_COUNT_COLUMNS
    )
    return validated.filter(F.col("fault").isNotNull())


def compute_expected_edges(
    fixtures: DataFrame, feed: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute line-up edges for unplayed fixtures, assuming each team reuses its latest prior sheet.

    `<side>_sheet_id` is that sheet's game id. Player form is computed as of the fixture date.
    """
    valid_appearances = per_key(feed, ["game_id"], players.current_appearances)
    fixtures, appearances = materialize_all(
        fixtures, valid_appearances.drop(*SEASON_KEY, "player_role", "is_home")
    )
    sheets = materialize(_get_latest_sheets(get_match_team_days(fixtures), appearances))
    sheet_game_ids = materialize(
        sheets.select(F.col("sheet_id").alias("game_id")).distinct()
    )
    squads = appearances.join(sheet_game_ids, "game_id", "left_semi").select(
        "team",
        F.col("match_date").alias("sheet_date"),
        F.col("game_id").alias("sheet_id"),
        "player_id",
        "is_starter",
    )
    sheet_players = sheets.join(squads, ["team", "sheet_date", "sheet_id"])
    expected_lineups = materialize(
        sheet_players.select(*_SHEET_KEY, "player_id", "is_starter")
    )
    strength = lineups.compute_lineup_strength(
        players.with_form_as_of(expected_lineups, appearances, window), expected_lineups
    )
    sides = materialize(sheets.join(strength, _SHEET_KEY))
    return join_sides(fixtures, sides).select(
        "game_id",
        "match_date",
        *(f"{side}_sheet_id" for side in SIDES),
        *lineups.edges(),
    )


def _summarize_sheets(appearances: DataFrame) -> DataFrame:
    player_date_key = ["player_id", "match_date"]
    multi_team_flags = appearances.groupBy(*player_date_key).agg(
        (F.min("team") < F.max("team")).alias("is_shared")
    )
    return (
        appearances.join(
            materialize(multi_team_flags.filter("is_shared")), player_date_key, "left"
        )
        .groupBy(*_SHEET_KEY)
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if("is_starter").alias("n_starters"),
            F.count_distinct("game_id").alias("n_games"),
            F.bool_or("is_home").alias("any_home"),
            F.bool_or(~F.col("is_home")).alias("any_away"),
            F.bool_or("is_shared").alias("any_shared"),
        )
    )


def _get_latest_sheets(team_days: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return the latest prior sheet per team and date. The date count bounds each window partition."""
    sheet = F.struct(
        F.col("match_date").alias("sheet_date"), F.max("game_id").alias("sheet_id")
    )
    sheet_history = appearances.groupBy(*_SHEET_KEY).agg(sheet.alias("sheet"))
    prior_dates_window = (
        Window.partitionBy("team")
        .orderBy(F.unix_date("match_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        sheet_history.unionByName(team_days, allowMissingColumns=True)
        .withColumn("latest", F.max("sheet").over(prior_dates_window))
        .filter(F.col("sheet").isNull() & F.col("latest").isNotNull())
        .select(*_SHEET_KEY, "latest.*")
    )
