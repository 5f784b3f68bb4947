"""Team form: the rolling mean xG margin over a team's most recent games before a given date.

`scope` lists additional partition columns. It is empty by default, so form carries across leagues
and seasons. Pass league and season to reset form for each league-season.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators import reconcile
from matchform.operators.keyed import first_rows
from matchform.operators.leakage import with_leakage_check
from matchform.operators.sides import home_minus_away, join_sides, explode_sides
from matchform.operators.trailing import (
    GAME_ORDER,
    Lookback,
    before_each_day,
    validate_window_length,
)

DEFAULT_WINDOW = 5
SWEEP_WINDOWS = (1, 3, 5, 10, 20)


def feature_name(window: int = DEFAULT_WINDOW) -> str:
    return f"xg_diff_{window}"


def xg_margin() -> Column:
    return F.col("xg_for") - F.col("xg_against")


def days_with_form(
    team_xg: DataFrame,
    window: int = DEFAULT_WINDOW,
    scope: Sequence[str] = (),
    counted: Column | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per team and match date with that day's xG and prior form (`xg_diff_roll`).

    Use in place of `reconcile.aggregate_team_days` to fetch both xG and form in one join per side.
    `extra_aggs` adds named aggregates over the same window.
    """
    aggs = {
        "xg_diff_roll": F.avg(xg_margin()),
        "last_prior_date": F.max("match_date"),
        **extra_aggs,
    }
    team_days = _days_with_lookbacks(
        team_xg, [Lookback(window, aggs, counted=counted)], scope
    )
    return with_leakage_check(team_days, F.col("xg_diff_roll"))


def team_form(
    team_xg: DataFrame, window: int = DEFAULT_WINDOW, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each team's form before each of its match dates. Only one prior game is required."""
    team_days = days_with_form(team_xg, window, scope)
    return team_days.select(*scope, "team", "match_date", "n_prior", "xg_diff_roll")


def link_form(
    results: DataFrame,
    team_xg: DataFrame,
    window: int = DEFAULT_WINDOW,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join results to both teams' xG and form using `reconcile.link_xg`."""
    return reconcile.link_xg(results, days_with_form(team_xg, window, scope), scope)


def match_features(linked: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Build the match table with home-minus-away form from the output of `link_form`."""
    return reconcile.filter_matched(linked).select(
        *reconcile.MATCH_COLUMNS, _form_gap(window)
    )


def with_form_gap(
    matches: DataFrame, team_xg: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Add home-minus-away form to a DataFrame of played matches, preserving its columns."""
    with_form = join_sides(matches, team_form(team_xg, window))
    return with_form.select(*matches.columns, _form_gap(window))


def window_sweep(
    results: DataFrame, team_xg: DataFrame, windows: Sequence[int] = SWEEP_WINDOWS
) -> DataFrame:
    """Build the match table with a form difference per window length, using a single sort."""
    lookbacks = [
        Lookback(
            window, {feature_name(window): F.avg(xg_margin())}, size=f"n_prior_{window}"
        )
        for window in windows
    ]
    linked = reconcile.link_xg(results, _days_with_lookbacks(team_xg, lookbacks))
    form_diffs = (
        home_minus_away(name).alias(name) for name in map(feature_name, windows)
    )
    return reconcile.filter_matched(linked).select(
        *reconcile.MATCH_COLUMNS, *form_diffs
    )


def fixture_form(
    fixtures: DataFrame, team_xg: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute both teams' form as of the date of each unplayed fixture.

    Fixtures are unioned into the team histories as placeholder rows, which receive the rolling
    aggregates but do not count toward the window.
    """
    fixture_rows = fixtures.select(
        "game_id",
        "match_date",
        explode_sides(lambda side, _: {"team": F.col(f"{side}_team")}),
    )
    history = team_xg.unionByName(fixture_rows, allowMissingColumns=True)
    team_days = days_with_form(history, window, counted=F.col("xg_for").isNotNull())
    return join_sides(fixtures, team_days).select(
        *fixtures.columns,
        F.col("home_xg_diff_roll").alias("home_form"),
        F.col("away_xg_diff_roll").alias("away_form"),
        _form_gap(window),
    )


def current_form(team_xg: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return each team's form after its latest game, with its game count and last match date."""
    newest_first = [F.desc(column) for column in GAME_ORDER]
    recent_games = first_rows(
        team_xg, ["team"], newest_first, validate_window_length(window)
    )
    form = recent_games.groupBy("team").agg(
        F.max("match_date").alias("last_date"), F.avg(xg_margin()).alias("current_form")
    )
    return team_xg.groupBy("team").agg(F.count("*").alias("n_games")).join(form, "team")


def _days_with_lookbacks(
    team_xg: DataFrame, lookbacks: Sequence[Lookback], scope: Sequence[str] = ()
) -> DataFrame:
    games = team_xg.select(*scope, "team", *GAME_ORDER, "xg_for", "xg_against")
    return before_each_day(games, [*scope, "team"], *lookbacks)


def _form_gap(window: int) -> Column:
    return home_minus_away("xg_diff_roll").alias(feature_name(window))
