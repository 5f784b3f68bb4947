"""Data-quality gates.

Each gate returns a DataFrame of violations, which is empty when the check passes. The matching
`require_*` function is the strict mode: it raises with the violation count and a few examples,
and collects only those examples to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F

from matchform.errors import (
    LeakageError,
    LineupError,
    PairingError,
    UnmappedNamesError,
    UnmatchedResultsError,
)
from matchform.operators import reconcile
from matchform.operators.form import DEFAULT_WINDOW, team_form, xg_margin
from matchform.operators.keyed import get_earliest_per_key, first_rows
from matchform.operators.ordering import with_position, with_bounded_window
from matchform.operators.schedule import filter_by_teams
from matchform.operators.sides import SIDES, side_without
from matchform.operators.trailing import GAME_ORDER, validate_window_length
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize, new_report_path

MAX_ERROR_EXAMPLES = 5
MAX_NAMES_IN_MESSAGE = 1000


def unmapped_names(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return team names missing from the alias table, with their row counts and date ranges."""
    names = F.explode(F.array_distinct(F.array("home_team", "away_team")))
    name_stats = (
        results.select("match_date", names.alias("feed_name"))
        .groupBy("feed_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )
    return name_stats.join(aliases, "feed_name", "left_anti")


def unmapped_rows(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return result rows that have an unmapped team, with raw feed names and `unknown_side`."""
    unmapped = reconcile.with_canonical_names(results, aliases).filter(
        ~reconcile.names_are_known()
    )
    return unmapped.select(
        *_source_columns(), side_without("team").alias("unknown_side")
    )


def build_unmapped_name_report(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the unmapped names with their sort position and an `is_canonical` flag."""
    canonical = aliases.select("canonical_name").distinct()
    unmapped = unmapped_names(results, aliases)
    flagged = unmapped.join(
        canonical, F.col("feed_name") == F.col("canonical_name"), "left"
    ).select(
        *unmapped.columns, F.col("canonical_name").isNotNull().alias("is_canonical")
    )
    return with_position(flagged, ["feed_name"]).select(
        *flagged.columns, F.col("position").alias("sort_position")
    )


def require_names_mapped(results: DataFrame, aliases: DataFrame) -> None:
    """Raise `UnmappedNamesError` if any team name is missing from the alias table.

    The message lists up to `MAX_NAMES_IN_MESSAGE` names in sorted order. The full list is written
    to Parquet, and the error includes its path.
    """
    unmapped = unmapped_names(results, aliases)
    count, examples = _count_and_sample(unmapped, ["feed_name"], MAX_NAMES_IN_MESSAGE)
    if count:
        report_path = new_report_path(results.sparkSession, "unmapped-names")
        unmapped.orderBy("feed_name").write.parquet(report_path)
        names = [row.feed_name for row in examples]
        suffix = f" and {count - len(names)} more" if count > len(names) else ""
        raise UnmappedNamesError(f"{names}{suffix}", report_path)


def find_unmatched_rows(linked: DataFrame) -> DataFrame:
    """Return result rows that did not join to xG, with raw feed names and `missing_side`."""
    missing_side = side_without("xg").alias("missing_side")
    return reconcile.filter_unmatched(linked).select(*_source_columns(), missing_side)


def summarize_unmatched_rows(
    linked: DataFrame, max_examples: int = MAX_ERROR_EXAMPLES
) -> DataFrame:
    """Return the unmatched row count and the first `max_examples` rows per league-season."""
    unmatched = materialize(find_unmatched_rows(linked))
    counts = unmatched.groupBy(*SEASON_KEY).agg(F.count("*").alias("n_unmatched"))
    examples = first_rows(unmatched, SEASON_KEY, ["match_date", "row_id"], max_examples)
    return examples.join(counts, list(SEASON_KEY)).select(
        *SEASON_KEY,
        F.col("row_no").alias("example_no"),
        *unmatched.drop(*SEASON_KEY).columns,
        "n_unmatched",
    )


def require_join_complete(linked: DataFrame) -> None:
    """Raise if any result did not join to xG. Games with xG but no result are allowed."""
    example_columns = ["match_date", "home_feed_name", "away_feed_name"]
    count, examples = _count_and_sample(
        reconcile.filter_unmatched(linked), example_columns
    )
    if count:
        details = "; ".join(f"{day} {home} v {away}" for day, home, away in examples)
        raise UnmatchedResultsError(
            f"{count} results found no xG, starting with: {details}"
        )


def find_pairing_errors(linked: DataFrame) -> DataFrame:
    """Return joined matches whose xG rows come from different games or swap home and away."""
    error_type = F.when(
        F.col("home_game_id") != F.col("away_game_id"), "different_games"
    ).when(~F.col("home_is_home"), "sides_reversed")
    checked = reconcile.filter_matched(linked).select(
        "match_id",
        error_type.alias("fault"),
        "home_game_id",
        "away_game_id",
        "away_xg",
        F.col("home_xg_against").alias("away_xg_check"),
    )
    return checked.filter(F.col("fault").isNotNull())


def require_consistent_pairing(linked: DataFrame) -> None:
    """Raise `PairingError` if `find_pairing_errors` returns any rows."""
    count, examples = _count_and_sample(
        find_pairing_errors(linked), ["match_id", "fault"]
    )
    if count:
        details = "; ".join(
            f"{match_id} ({error_type})" for match_id, error_type in examples
        )
        raise PairingError(f"The xG feed pairs {count} matches differently: {details}")


def find_games_without_history(team_xg: DataFrame) -> DataFrame:
    """Return rows on a team's first match date that would get a feature from a row-based window.

    This happens when the game is not the first row for either team.
    """
    team_games = materialize(
        team_xg.select("game_id", "team", "match_date", "opponent")
    )
    first_games = materialize(
        get_earliest_per_key(team_games.drop("opponent"), ["team"], GAME_ORDER)
    )
    first_day_games = team_games.join(first_games, ["team", "match_date"], "left_semi")
    later_games = with_position(first_day_games, ["game_id"], ["team"]).filter(
        F.col("position") > 1
    )
    opponent_first_games = first_games.withColumnRenamed("team", "opponent")
    return later_games.join(
        opponent_first_games, ["opponent", "game_id"], "left_anti"
    ).select(*team_games.columns, (F.col("position") - 1).alias("n_preceding"))


def require_history(team_xg: DataFrame) -> None:
    """Raise `LeakageError`, listing games and teams, if `find_games_without_history` finds any."""
    _raise_on_leakage(
        find_games_without_history(team_xg), "would get form without an earlier day"
    )


def find_same_day_leaks(team_xg: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return team rows whose row-based window has a same-day game, with leaky and safe form."""
    team_games = materialize(
        team_xg.select("game_id", "team", "match_date", "xg_for", "xg_against")
    )
    multi_game_days = (
        team_games.groupBy("team", "match_date").count().filter(F.col("count") > 1)
    )
    candidates = filter_by_teams(team_games, multi_game_days)

    def build_audit_columns(window_spec: WindowSpec) -> dict[str, Column]:
        lookback_window = window_spec.rowsBetween(-window, -1)
        return {
            "days": F.collect_list("match_date").over(lookback_window),
            "leaky_form": F.avg(xg_margin()).over(lookback_window),
        }

    n_leaking = F.size(F.filter("days", lambda day: day == F.col("match_date")))
    audited = with_bounded_window(
        candidates,
        GAME_ORDER,
        ["team"],
        validate_window_length(window),
        build_audit_columns,
    )
    leaks = audited.withColumn("n_leaking", n_leaking).filter(F.col("n_leaking") > 0)
    safe_form = team_form(candidates, window).withColumnRenamed(
        "xg_diff_roll", "safe_form"
    )
    return leaks.join(safe_form, ["team", "match_date"]).select(
        "game_id", "team", "match_date", "n_leaking", "leaky_form", "safe_form"
    )


def require_no_leakage(team_xg: DataFrame, window: int = DEFAULT_WINDOW) -> None:
    """Raise `LeakageError`, listing games and teams, if `find_same_day_leaks` finds any."""
    _raise_on_leakage(
        find_same_day_leaks(team_xg, window), "follow another game on the same day"
    )


def require_valid_team_sheets(invalid_sheets: DataFrame) -> None:
    """Raise `LineupError` if the output of `find_invalid_sheets` has any rows."""
    count, examples = _count_and_sample(invalid_sheets, ["match_id", "side", "fault"])
    if count:
        details = "; ".join(
            f"{match_id} {side} ({error_type})"
            for match_id, side, error_type in examples
        )
        raise LineupError(f"{count} sides have a faulty line-up: {details}")


def _source_columns() -> list[str | Column]:
    feed_names = (F.col(f"{side}_feed_name").alias(f"{side}_team") for side in SIDES)
    return ["row_id", *SEASON_KEY, "match_date", *feed_names]


def _raise_on_leakage(violations: DataFrame, reason: str) -> None:
    count, examples = _count_and_sample(violations, ["match_date", "game_id", "team"])
    if count:
        details = "; ".join(
            f"{team} in game {game_id} on {day}" for day, game_id, team in examples
        )
        raise LeakageError(f"{count} team rows {reason}: {details}")


def _count_and_sample(
    violations: DataFrame, columns: Sequence[str], limit: int = MAX_ERROR_EXAMPLES
) -> tuple[int, list[Row]]:
    """Return the violation count and the first `limit` rows, ordered by `columns`."""
    examples = violations.select(*columns).orderBy(*columns).take(limit)
    return (violations.count() if len(examples) == limit else len(examples)), examples
