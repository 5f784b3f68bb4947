"""Team history views for tracing a feature back to its source games."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators import reconcile
from matchform.operators.form import DEFAULT_WINDOW, days_with_form, xg_margin
from matchform.operators.ordering import with_position, with_bounded_window
from matchform.operators.sides import explode_sides
from matchform.operators.trailing import GAME_ORDER
from matchform.sources.scratch import materialize

GAMES_PER_CHUNK = 100


def previous_margin(team_xg: DataFrame) -> DataFrame:
    """Return each team row's xG margin, the previous game's margin and the days between them."""
    margins = team_xg.select(
        "game_id", "team", "match_date", xg_margin().alias("margin")
    )
    return with_bounded_window(
        margins,
        GAME_ORDER,
        ["team"],
        depth=1,
        columns=lambda window_spec: {
            "previous_margin": F.lag("margin").over(window_spec),
            "days_since": F.datediff(
                "match_date", F.lag("match_date").over(window_spec)
            ),
        },
    )


def find_contributing_games(
    results: DataFrame, team_xg: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the games in each side's form for matches with a form gap; `recency` 1 is newest."""
    game = F.struct(
        F.col("match_date").alias("game_date"), "game_id", xg_margin().alias("margin")
    )
    team_days = days_with_form(team_xg, window, games=F.collect_list(game))
    sides = _explode_sides_with_form(
        reconcile.link_xg(results, team_days), "n_prior", "games"
    )
    exploded = sides.select(
        "*", F.posexplode(F.sort_array("games", asc=False)).alias("age", "game")
    )
    return exploded.select(
        "match_id",
        "side",
        (F.col("age") + 1).alias("recency"),
        "team",
        "game.game_id",
        "game.game_date",
        "game.margin",
    )


def prior_history(results: DataFrame, team_xg: DataFrame) -> DataFrame:
    """Aggregate all of each side's prior games for every match that has a form gap.

    Running sums over daily team totals avoid joining each match to every earlier game.
    """
    team_days = reconcile.aggregate_team_days(
        team_xg,
        F.count("*").alias("n_games"),
        F.sum("xg_for").alias("total_for"),
        F.sum("xg_against").alias("total_against"),
    )
    prior_window = (
        Window.partitionBy("team")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_earlier = F.sum("n_games").over(prior_window)
    aggregates = {
        "n_earlier": n_earlier,
        "first_date": F.min("match_date").over(prior_window),
        "last_date": F.max("match_date").over(prior_window),
        "mean_xg_for": F.sum("total_for").over(prior_window) / n_earlier,
        "mean_xg_against": F.sum("total_against").over(prior_window) / n_earlier,
    }
    return _explode_sides_with_form(
        reconcile.link_xg(results, team_days.withColumns(aggregates)), *aggregates
    )


def team_histories(team_xg: DataFrame) -> DataFrame:
    """Return one row per team with all its games in a date-ordered array.

    Row size grows with the team's history. This export is for inspection; no feature needs it.
    """
    return team_xg.groupBy("team").agg(*_history_aggregates())


def build_team_history_chunks(
    team_xg: DataFrame, chunk_size: int = GAMES_PER_CHUNK
) -> DataFrame:
    """Return team histories in chunks of up to `chunk_size` games, with a 1-based `chunk_no`.

    Unlike `team_histories`, row and task sizes are bounded, so this works at any scale.
    """
    games = materialize(team_xg.select("team", *GAME_ORDER, "xg_for", "xg_against"))
    chunk_no = F.ceil(F.col("position") / chunk_size).alias("chunk_no")
    return (
        with_position(games, GAME_ORDER, ["team"])
        .groupBy("team", chunk_no)
        .agg(*_history_aggregates())
    )


def _history_aggregates() -> list[Column]:
    game = F.struct(*GAME_ORDER, "xg_for", "xg_against")
    return [
        F.count("*").alias("n_games"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.sort_array(F.collect_list(game)).alias("history"),
    ]


def _explode_sides_with_form(
    linked: DataFrame, count_column: str, *extra_columns: str
) -> DataFrame:
    """Unpivot the given columns to one row per side, for matches where both teams have history."""
    matches_with_form = reconcile.filter_matched(linked).filter(
        (F.col(f"home_{count_column}") > 0) & (F.col(f"away_{count_column}") > 0)
    )

    def build_side_columns(side: str, _other_side: str) -> dict[str, Column]:
        side_columns = {
            name: F.col(f"{side}_{name}")
            for name in ("team", count_column, *extra_columns)
        }
        return {"side": F.lit(side), **side_columns}

    return matches_with_form.select("match_id", explode_sides(build_side_columns))
