"""Player statistics: feed validation and pre-match rolling form.

This is the largest feed. The operators take it raw so that deduplicating to the latest fetch can
share a shuffle with the downstream transformation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.values import FLOAT_TOLERANCE, non_negative_or_null
from matchform.operators import partitioning
from matchform.operators.form import DEFAULT_WINDOW
from matchform.operators.keyed import get_latest_per_key
from matchform.operators.ordering import with_tolerant_rank
from matchform.operators.partitioning import per_key
from matchform.operators.trailing import (
    Lookback,
    before_each_day,
    with_lookbacks,
    with_lookbacks_in_place,
)
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize

# Feed column -> short name used in derived columns such as `form_passes`.
STATISTICS = {
    "xg": "xg",
    "progressive_passes": "passes",
    "pressures": "pressures",
    "defensive_actions": "defence",
}
FORM_COLUMNS = tuple(f"form_{short_name}" for short_name in STATISTICS.values())
REQUIRED_VALUES = ("match_date", "team", "is_home", "is_starter", "minutes_played")
MAX_MINUTES = 130
SKETCH_BITS = 14


def validate_appearances(feed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest fetch per player and game, with a rejection `reason` (null if valid).

    `within` lists columns that are constant across a game's fetches and may partition the feed.
    """
    reason = F.coalesce(
        *(
            F.when(F.col(column).isNull(), f"missing_{column}")
            for column in REQUIRED_VALUES
        ),
        F.when(
            ~F.col("minutes_played").between(0, MAX_MINUTES), "minutes_out_of_range"
        ),
    )
    latest = get_latest_per_key(feed, [*within, "game_id", "player_id"], ["fetched_at"])
    return latest.withColumn("reason", reason)


def validate_appearances_by_season(feed: DataFrame) -> DataFrame:
    """Run `validate_appearances` with the output evenly range-partitioned by league and season.

    Most games need one shuffle. Only games that are hot keys or appear in multiple league-seasons
    need a separate shuffle for deduplication.
    """
    key_differs = (F.min(name) < F.max(name) for name in SEASON_KEY)
    row_counts = feed.groupBy("game_id", *SEASON_KEY).count()
    agg_exprs = F.sum("count").alias("n_rows"), F.greatest(*key_differs).alias(
        "has_moved"
    )
    game_stats = materialize(row_counts.groupBy("game_id").agg(*agg_exprs))
    is_hot_or_moved = F.col("has_moved") | (F.col("n_rows") > partitioning.HOT_KEY_ROWS)
    hot_or_moved_ids = materialize(game_stats.filter(is_hot_or_moved).select("game_id"))
    n_partitions = partitioning.estimate_num_partitions(
        feed.sparkSession, game_stats.agg(F.sum("n_rows")).first()[0] or 0
    )

    regular_rows = feed.join(hot_or_moved_ids, "game_id", "left_anti")
    regular_rows = validate_appearances(
        regular_rows.repartitionByRange(n_partitions, *SEASON_KEY, "game_id"),
        SEASON_KEY,
    )
    hot_or_moved_rows = validate_appearances(
        feed.join(hot_or_moved_ids, "game_id", "left_semi")
    )
    return regular_rows.unionByName(
        hot_or_moved_rows.repartitionByRange(*SEASON_KEY, "game_id", "player_id")
    )


def filter_valid_appearances(validated: DataFrame) -> DataFrame:
    """Keep the rows that passed validation. Unknown statistics become null, never 0."""
    cleaned_stats = {name: non_negative_or_null(F.col(name)) for name in STATISTICS}
    return (
        validated.filter(F.col("reason").isNull())
        .withColumns(cleaned_stats)
        .drop("fetched_at", "reason")
    )


def current_appearances(feed: DataFrame) -> DataFrame:
    """Return one valid row per player and game."""
    return filter_valid_appearances(validate_appearances(feed))


def get_starters(feed: DataFrame) -> DataFrame:
    """Return the starting players for each team and match date."""
    appearances = per_key(feed, ["game_id"], current_appearances)
    return appearances.filter("is_starter").select("team", "match_date", "player_id")


def minutes_weighted_stats(feed: DataFrame) -> DataFrame:
    """Average player statistics per game and team, weighted by minutes played."""
    minutes = F.col("minutes_played")
    weighted_means = (
        F.try_divide(
            F.sum(F.col(name).cast("double") * minutes), _sum_minutes_with_stat(name)
        ).alias(f"weighted_{short_name}")
        for name, short_name in STATISTICS.items()
    )
    return _validate_and_aggregate(
        feed,
        ["game_id", "team"],
        F.min("match_date").alias("match_date"),
        F.count_if(_has_played()).alias("n_played"),
        F.sum(minutes).alias("total_minutes"),
        *weighted_means,
    )


def compute_team_stat_form(
    weighted_stats: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each team's rolling mean of minutes-weighted statistics before each game."""
    return with_lookbacks(
        weighted_stats, ["team"], build_team_stat_lookback(window)
    ).select("game_id", "team", "match_date", "n_prior", *FORM_COLUMNS)


def build_team_stat_lookback(window: int) -> Lookback:
    """Build a lookback that averages the `minutes_weighted_stats` columns into `FORM_COLUMNS`."""
    means = (F.avg(f"weighted_{short_name}") for short_name in STATISTICS.values())
    return Lookback(window, dict(zip(FORM_COLUMNS, means)))


def player_form(feed: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Compute each listed player's rolling mean statistics over prior games actually played.

    Form carries over between clubs. `last_prior_date` is the latest match date in the window.
    """
    lookback = _form_lookback(window)
    return _with_player_lookbacks(feed, lookback).select(
        "game_id",
        "player_id",
        "match_date",
        "team",
        "is_starter",
        "n_prior",
        *lookback.measures,
    )


def with_form_as_of(
    queries: DataFrame, appearances: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Add the `player_form` measures for each row's `player_id` as of an arbitrary `match_date`.

    Query rows are unioned with the player history. They read the window but do not count toward it.
    """
    player_date_key = ["player_id", "match_date"]
    lookback = _form_lookback(window)
    played = appearances.filter(_has_played()).select(
        *player_date_key, "game_id", "minutes_played", *STATISTICS
    )
    query_rows = queries.dropna(subset=player_date_key).select(
        *player_date_key,
        F.lit(0).alias("minutes_played"),
        F.struct(*queries.columns).alias("asked"),
    )
    with_form = per_key(
        played.unionByName(query_rows, allowMissingColumns=True),
        player_date_key[:1],
        lambda history: with_lookbacks_in_place(history, player_date_key[:1], lookback),
        for_hot_keys=lambda history: with_lookbacks(
            history, player_date_key[:1], lookback
        ),
    )
    return with_form.filter(F.col("asked").isNotNull()).select(
        "asked.*", *lookback.measures
    )


def compute_venue_splits(feed: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Compute each player's pre-match xG form at home, away, and for the game's own venue."""
    form_columns = ("home_form_xg", "away_form_xg", "venue_form_xg")
    columns = ("game_id", "player_id", "is_home", "n_home", "n_away", *form_columns)
    return with_venue_form(feed, window).select(*columns)


def with_venue_form(feed: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return valid rows with the `compute_venue_splits` columns and the venue's `last_venue_date`.

    The `player_form` measures share the same shuffle and cost nothing unless selected.
    """
    is_home = F.col("is_home")

    def build_venue_lookback(venue: str, is_at_venue: Column) -> Lookback:
        measures = {
            f"{venue}_form_xg": F.avg("xg"),
            f"{venue}_latest": F.max("match_date"),
        }
        return Lookback(window, measures, f"n_{venue}", _has_played() & is_at_venue)

    def select_by_venue(measure: str) -> Column:
        return F.when(is_home, F.col(f"home_{measure}")).otherwise(
            F.col(f"away_{measure}")
        )

    venue_lookbacks = build_venue_lookback("home", is_home), build_venue_lookback(
        "away", ~is_home
    )
    with_form = _with_player_lookbacks(feed, _form_lookback(window), *venue_lookbacks)
    return with_form.withColumns(
        {
            "venue_form_xg": select_by_venue("form_xg"),
            "last_venue_date": select_by_venue("latest"),
        }
    )


def compute_season_rates(feed: DataFrame) -> DataFrame:
    """Compute each player's per-90 statistics and xG rank within each league-season."""
    per_90 = (
        F.try_divide(90.0 * F.sum(name), _sum_minutes_with_stat(name)).alias(
            f"{short_name}_per90"
        )
        for name, short_name in STATISTICS.items()
    )
    totals = (
        F.count("*").alias("n_games"),
        F.sum("minutes_played").alias("total_minutes"),
    )
    rates = _validate_and_aggregate(
        feed, ["player_id", *SEASON_KEY], *totals, *per_90, among=_has_played()
    )
    rates = materialize(rates.select(*SEASON_KEY, *rates.drop(*SEASON_KEY).columns))
    ranked = with_tolerant_rank(
        rates, "xg_per90", FLOAT_TOLERANCE, "player_id", SEASON_KEY
    )
    return ranked.withColumnRenamed("rank", "xg_rank")


def teammate_correlations(feed: DataFrame) -> DataFrame:
    """Compute the correlation over ordered pairs of starting teammates, per league and statistic.

    Pairs are never materialized. A side of n players with mean m and sum of squared deviations s
    has n(n-1) pairs. Around the overall mean M they add n(n-1)(m-M)^2 to both the covariance and
    the variance, plus -s to the covariance and (n-1)s to the variance.
    """
    moments = [
        F.struct(
            F.lit(name).alias("statistic"),
            F.count(name).alias("n"),
            F.avg(name).alias("mean"),
            (F.var_pop(name) * F.count(name)).alias("squares"),
            F.min(name).cast("double").alias("low"),
            F.max(name).cast("double").alias("high"),
        )
        for name in STATISTICS
    ]
    side_key = ["game_id", "team", "league"]
    side_moments = _validate_and_aggregate(
        feed, side_key, F.array(*moments).alias("moments"), among=F.col("is_starter")
    )

    n = F.col("n")
    mean = F.col("mean")
    ss_within = F.col("squares")
    n_pairs = n * (n - 1)
    ss_between = F.sum(n_pairs * mean * mean) - F.sum(n_pairs * mean) ** 2 / F.sum(
        n_pairs
    )
    correlation = F.try_divide(
        ss_between - F.sum(ss_within), ss_between + F.sum((n - 1) * ss_within)
    )
    return (
        side_moments.select("league", F.inline("moments"))
        .filter(n > 1)
        .groupBy("league", "statistic")
        .agg(
            F.sum(n_pairs).alias("n_pairs"),
            F.when(F.min("low") < F.max("high"), correlation).alias("correlation"),
        )
    )


def estimate_coverage(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct players and games (about 1% error), per league and overall.

    The total merges the leagues' HyperLogLog sketches, so the feed is read once.
    """
    sketch_columns = {"approx_players": "player_id", "approx_games": "game_id"}
    by_league = feed.groupBy("league").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    total = by_league.agg(
        F.lit("all").alias("league"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    combined = by_league.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumn("is_total", F.lit(True))
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in sketch_columns)
    return combined.select("is_total", "league", "n_rows", *estimates)


def _validate_and_aggregate(
    feed: DataFrame,
    group: Sequence[str],
    *agg_exprs: Column,
    among: Column | None = None,
) -> DataFrame:
    """Validate and aggregate the feed in a single shuffle on the first grouping column."""

    def aggregate(df: DataFrame) -> DataFrame:
        df = current_appearances(df)
        return (
            (df if among is None else df.filter(among)).groupBy(*group).agg(*agg_exprs)
        )

    return per_key(feed, group[:1], aggregate)


def _with_player_lookbacks(feed: DataFrame, *lookbacks: Lookback) -> DataFrame:
    player_key = ["player_id"]
    return per_key(
        feed.drop(*SEASON_KEY, "player_role"),
        player_key,
        lambda df: with_lookbacks_in_place(
            current_appearances(df), player_key, *lookbacks
        ),
        for_hot_keys=lambda df: with_lookbacks(
            current_appearances(df), player_key, *lookbacks
        ),
    )


def _form_lookback(window: int) -> Lookback:
    means = dict(zip(FORM_COLUMNS, map(F.avg, STATISTICS)))
    return Lookback(
        window, means | {"last_prior_date": F.max("match_date")}, counted=_has_played()
    )


def _has_played() -> Column:
    return F.col("minutes_played") > 0


def _sum_minutes_with_stat(statistic: str) -> Column:
    """Sum minutes played over the rows where the statistic is not null."""
    return F.sum(F.when(F.col(statistic).isNotNull(), F.col("minutes_played")))
