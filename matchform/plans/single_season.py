"""Notebook helpers for processing one league-season step by step. Each step fails fast.

results = load_results(feeds, "2022-2023")
team_xg = load_team_xg(feeds, "2022-2023")
matches = join_feeds(results, team_xg, feeds.read("team_aliases"))
features = add_form(matches, team_xg, window=5)
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.errors import RejectedFileError
from matchform.operators import form, gates, reconcile
from matchform.operators.downloads import get_earliest_downloads
from matchform.plans.stages import Stages
from matchform.sources import season_csv
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import materialize

DEFAULT_LEAGUE = "ENG-Premier League"


def load_results(feeds: Feeds, season: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Load typed results and odds from the league-season's earliest download."""
    download_df = get_earliest_downloads(
        feeds.read("result_files").filter(_is_season(league, season))
    )
    parsed_df = materialize(season_csv.parse_files(download_df))
    validation_row = season_csv.validate_files(parsed_df).first()
    if reason := validation_row.reason if validation_row else "no file":
        raise RejectedFileError(f"{league} {season}: {reason}")
    return season_csv.select_typed_lines(parsed_df).drop("file_id")


def load_team_xg(feeds: Feeds, season: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Load each team's xG for and against in every played game, sorted by date and team."""
    team_xg = materialize(Stages(feeds).team_xg_in(_is_season(league, season)))
    return team_xg.orderBy("match_date", "team", "game_id")


def join_feeds(
    results_df: DataFrame,
    team_xg: DataFrame,
    aliases_df: DataFrame,
    check_pairing: bool = False,
) -> DataFrame:
    """Build the match table. Raises on unmapped names, then results without xG, then leakage.

    Leakage is checked this early because two games on the same date make a team's xG ambiguous.
    `check_pairing` also requires the xG feed to have both teams in the same game.
    """
    gates.require_names_mapped(results_df, aliases_df)
    canonical_df = reconcile.with_canonical_names(results_df, aliases_df)
    linked_df = materialize(
        reconcile.link_xg(canonical_df, reconcile.aggregate_team_days(team_xg))
    )
    gates.require_join_complete(linked_df)
    gates.require_no_leakage(team_xg)
    if check_pairing:
        gates.require_consistent_pairing(linked_df)
    return reconcile.matches(linked_df)


def add_form(
    matches_df: DataFrame, team_xg: DataFrame, window: int = form.DEFAULT_WINDOW
) -> DataFrame:
    """Add the `xg_diff_<window>` column. Raises if a team has two games on the same date."""
    gates.require_no_leakage(team_xg, window)
    return form.with_form_gap(matches_df, team_xg, window)


def _is_season(league: str, season: str) -> Column:
    return (F.col("league") == league) & (F.col("season") == season)
