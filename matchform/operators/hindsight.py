"""Point-in-time team form, excluding xG that arrived or was revised on or after the match date.

Each fetch of a game is a version that is valid for a date range. For most teams, the versions and
match dates are collected into one row in a single shuffle, and then filtered for each date.

That would be quadratic for a hot key, so those teams use a segment tree: the calendar is split
into aligned segments of 1, 2, 4, ... days. A validity range decomposes into a few segments, a date
falls in one segment per level, and only the latest games in a segment are needed. Each step
therefore holds at most one window of games per key, at the cost of about a dozen copies per row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.values import subtract_with_tolerance
from matchform.operators import schedule
from matchform.operators.form import DEFAULT_WINDOW, feature_name, xg_margin
from matchform.operators.keyed import first_rows, get_latest_per_key
from matchform.operators.leakage import with_leakage_check
from matchform.operators.partitioning import per_key
from matchform.operators.sides import SIDES, join_sides, get_match_team_days
from matchform.operators.trailing import GAME_ORDER, validate_window_length
from matchform.sources.scratch import materialize

# Feature differences up to this size are treated as floating-point rounding error.
HINDSIGHT_TOLERANCE = 1e-9

_TEAM_DAY_KEY = ["team", "match_date"]
_SEGMENT_KEY = ["team", "level", "stretch"]


def build_team_xg_versions(fetches: DataFrame) -> DataFrame:
    """Build versioned `team_xg` rows from the last fetch of each game on each day.

    A version is valid from `known_after` (exclusive), the later of the match and fetch dates, to
    `known_until` (inclusive), the date of the next fetch or null if there is none.
    """
    dated_fetches = fetches.withColumn("fetch_day", F.to_date("fetched_at"))
    next_fetch_day = F.lead("fetch_day").over(
        Window.partitionBy("game_id").orderBy("fetch_day")
    )
    versions = get_latest_per_key(
        dated_fetches, ["game_id", "fetch_day"], ["fetched_at"]
    )
    versions = versions.withColumn("known_until", next_fetch_day)
    team_versions = schedule.team_xg(versions, "fetch_day", "known_until")
    return team_versions.withColumn(
        "known_after", F.greatest("match_date", "fetch_day")
    )


def compute_point_in_time_features(
    features: DataFrame, fetches: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each match's form gap from data fetched before its date, setting `uses_hindsight`
    where the feature table differs. `features` is read several times, so materialize it first.
    """
    first, last = features.agg(F.min("match_date"), F.max("match_date")).first()
    first, last = first or date.max, last or date.max
    form = _compute_point_in_time_form(
        get_match_team_days(features),
        build_team_xg_versions(fetches),
        first,
        last,
        window,
    )

    as_of_gap = subtract_with_tolerance(F.col("home_form"), F.col("away_form"))
    final_gap = F.col(feature_name(window))
    differs = F.coalesce(
        F.abs(as_of_gap - final_gap) > HINDSIGHT_TOLERANCE,
        ~as_of_gap.eqNullSafe(final_gap),
    )
    return join_sides(features, form).select(
        "match_id",
        "match_date",
        *(F.zeroifnull(f"{side}_n").cast("int").alias(f"n_{side}") for side in SIDES),
        as_of_gap.alias(f"known_{feature_name(window)}"),
        differs.alias("uses_hindsight"),
    )


def _compute_point_in_time_form(
    days: DataFrame, rows: DataFrame, first: date, last: date, window: int
) -> DataFrame:
    """Compute `form` and the window's game count `n` for each team and date in `days`."""
    validate_window_length(window)
    margin = xg_margin().alias("margin")
    games = rows.select("team", *GAME_ORDER, margin, "known_after", "known_until")
    form = per_key(
        materialize(games.unionByName(days, allowMissingColumns=True)),
        ["team"],
        lambda timeline: _aggregate_windows(_build_windows_by_team(timeline, window)),
        for_hot_keys=lambda timeline: _aggregate_windows(
            _build_windows_by_segment(timeline, first, last, window)
        ),
    )
    return materialize(with_leakage_check(form, F.col("form")))


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_TEAM_DAY_KEY).agg(
        F.count("*").alias("n"),
        F.avg("game.margin").alias("form"),
        F.max("game.known_after").alias("last_prior_date"),
    )


def _build_windows_by_team(timeline: DataFrame, window: int) -> DataFrame:
    """Return one row per team, match date and `game` in that date's lookback window."""
    game = F.struct(*GAME_ORDER, "margin", "known_after", "known_until")
    teams = timeline.groupBy("team").agg(
        F.sort_array(F.collect_list(F.when(_is_game(), game)), asc=False).alias(
            "newest_first"
        ),
        F.collect_list(F.when(~_is_game(), F.col("match_date"))).alias("days"),
    )

    def build_window_as_of(day: Column) -> Column:
        def is_valid_version(version: Column) -> Column:
            return (version["known_after"] < day) & (
                day <= F.coalesce(version["known_until"], day)
            )

        latest_games = F.slice(F.filter("newest_first", is_valid_version), 1, window)
        return F.struct(day.alias("match_date"), latest_games.alias("games"))

    windows = teams.select(
        "team", F.inline_outer(F.transform("days", build_window_as_of))
    )
    return windows.select(*_TEAM_DAY_KEY, F.explode("games").alias("game"))


def _build_windows_by_segment(
    timeline: DataFrame, first: date, last: date, window: int
) -> DataFrame:
    """Build the same windows as `_build_windows_by_team`, using a segment tree for hot keys."""
    versions = timeline.filter(_is_game())
    days = timeline.filter(~_is_game()).select(*_TEAM_DAY_KEY)
    max_level = (last - first).days.bit_length()
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level")
    segment_length = F.pow(2, "level")

    def get_next_day_offset(column: str) -> Column:
        offset = F.least(F.datediff(column, F.lit(first)) + 1, F.lit(2**max_level))
        return F.greatest(offset, F.lit(0))

    # Of the segments inside a range, only the first and last can lack a parent also inside it.
    low = F.ceil(get_next_day_offset("known_after") / segment_length)
    high = F.floor(get_next_day_offset("known_until") / segment_length)
    boundary_segments = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    game = F.struct(*GAME_ORDER, "margin", "known_after").alias("game")
    segment_games = (
        versions.select("*", levels)
        .filter(low < high)
        .select("team", "level", F.explode(boundary_segments).alias("stretch"), game)
    )
    latest_games = first_rows(
        segment_games, _SEGMENT_KEY, [F.desc("game")], validate_window_length(window)
    ).drop("row_no")

    segment_index = F.floor(F.datediff("match_date", F.lit(first)) / segment_length)
    candidates = (
        days.select("*", levels)
        .withColumn("stretch", segment_index)
        .join(latest_games, _SEGMENT_KEY)
    )
    return first_rows(candidates, _TEAM_DAY_KEY, [F.desc("game")], window)


def _is_game() -> Column:
    """Return whether a timeline row is a game version rather than a date to compute form for."""
    return F.col("known_after").isNotNull()
