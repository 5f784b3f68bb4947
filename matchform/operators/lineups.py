"""Line-up features aggregated from individual player form."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.forecasts import has_result
from matchform.functions.values import subtract_with_tolerance
from matchform.operators.leakage import with_leakage_check
from matchform.operators.partitioning import per_key
from matchform.operators.players import (
    FORM_COLUMNS,
    STATISTICS,
    build_team_stat_lookback,
)
from matchform.operators.sides import SIDES, home_minus_away, join_sides, explode_sides
from matchform.operators.splits import with_holdout
from matchform.operators.trailing import before_each_day
from matchform.sources.scratch import materialize

_LINEUP_METRICS = (*STATISTICS.values(), "depth")
PLAYER_FEATURES = tuple(f"{metric}_edge" for metric in _LINEUP_METRICS)
AGGREGATE_FEATURES = tuple(f"team_{stat}_edge" for stat in STATISTICS.values())
VENUE_FEATURE = "venue_edge"
STARTERS_PER_TEAM = 11


def squad_depth(player_form: DataFrame) -> DataFrame:
    """Compute the mean prior xG of starters and bench, and their difference, per game and team."""
    is_starter = F.col("is_starter")
    squad_stats = player_form.groupBy("game_id", "team").agg(
        F.count_if(is_starter).alias("n_starters"),
        F.count_if(~is_starter).alias("n_bench"),
        _mean_form("xg", is_starter).alias("starter_quality"),
        _mean_form("xg", ~is_starter).alias("bench_quality"),
    )
    return squad_stats.withColumn(
        "depth_gap",
        subtract_with_tolerance(F.col("starter_quality"), F.col("bench_quality")),
    )


def compute_lineup_strength(
    player_form: DataFrame, lineup_entries: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute mean starter form per statistic and the starter-bench xG gap, per team and date.

    `lineup_entries` holds the rows that form was computed for and is only used to detect hot keys.
    `extra_aggregates` are evaluated over the same players.
    """
    is_starter = F.col("is_starter")
    aggregates = (
        *(
            _mean_form(stat, is_starter).alias(f"lineup_{stat}")
            for stat in STATISTICS.values()
        ),
        subtract_with_tolerance(
            _mean_form("xg", is_starter), _mean_form("xg", ~is_starter)
        ).alias("lineup_depth"),
        F.max("last_prior_date").alias("last_prior_date"),
        *extra_aggregates,
    )
    # The input is partitioned by player, with teammates in different tasks, so partial aggregation
    # would only widen the rows. A player's rows for one year compress well when shuffled together.
    team_year_key = ["team", "year"]
    year = F.year("match_date")
    team_days = per_key(
        player_form.withColumn("year", year),
        team_year_key,
        lambda df: df.groupBy(*team_year_key, "match_date")
        .agg(*aggregates)
        .drop("year"),
        counted=lineup_entries.withColumn("year", year),
    )
    return with_leakage_check(
        team_days, F.coalesce(*(f"lineup_{metric}" for metric in _LINEUP_METRICS))
    )


def compute_strength_with_venue(
    venue_form: DataFrame, lineup_entries: DataFrame
) -> DataFrame:
    """Compute line-up strength plus the starters' mean venue form and its non-null count `n`."""
    starter_form, last_venue_date = (
        F.when(F.col("is_starter"), F.col(name))
        for name in ("venue_form_xg", "last_venue_date")
    )
    team_days = compute_lineup_strength(
        venue_form,
        lineup_entries,
        F.count(starter_form).alias("n"),
        F.avg(starter_form).alias("venue_form"),
        F.max(last_venue_date).alias("latest"),
    )
    return with_leakage_check(
        team_days.withColumnRenamed("latest", "last_prior_date"), F.col("venue_form")
    )


def lineup_features(
    features: DataFrame, strength: DataFrame, team_feature: str
) -> DataFrame:
    """Return matches that have both line-ups, adding `PLAYER_FEATURES`, `is_complete` and `split`.

    A match is complete when it has a valid result, the team feature and every player feature.
    """
    not_null_checks = (
        F.col(name).isNotNull() for name in (team_feature, *PLAYER_FEATURES)
    )
    matches = join_sides(features, strength, how="inner").select(
        *features.columns, *edges()
    )
    return with_holdout(
        matches.withColumn("is_complete", reduce(and_, not_null_checks, has_result()))
    )


def edges() -> list[Column]:
    """Return the `PLAYER_FEATURES` columns: home minus away line-up strength for each metric."""
    return [
        subtract_with_tolerance(
            F.col(f"home_lineup_{metric}"), F.col(f"away_lineup_{metric}")
        ).alias(name)
        for name, metric in zip(PLAYER_FEATURES, _LINEUP_METRICS)
    ]


def with_venue_edge(matches: DataFrame, strength: DataFrame) -> DataFrame:
    """Add `venue_edge` and both sides' venue form from `compute_strength_with_venue` output."""
    form_columns = [F.col(f"{side}_venue_form") for side in SIDES]
    return join_sides(
        matches, strength.select("team", "match_date", "n", "venue_form")
    ).select(
        *matches.columns,
        *(F.zeroifnull(f"{side}_n").alias(f"n_{side}") for side in SIDES),
        *form_columns,
        subtract_with_tolerance(*form_columns).alias(VENUE_FEATURE),
    )


def with_team_aggregates(
    matches: DataFrame, weighted_stats: DataFrame, window: int
) -> DataFrame:
    """Add the home-minus-away difference in each minutes-weighted statistic over recent games.

    These features use player statistics but no information about the upcoming line-up.
    """
    team_days = before_each_day(
        weighted_stats, ["team"], build_team_stat_lookback(window)
    )
    form = materialize(team_days.select("team", "match_date", *FORM_COLUMNS))
    diffs = (
        home_minus_away(column).alias(name)
        for column, name in zip(FORM_COLUMNS, AGGREGATE_FEATURES)
    )
    return join_sides(matches, form).select(*matches.columns, *diffs)


def encode_starters(matches: DataFrame, starters: DataFrame) -> DataFrame:
    """Return one row per match and starter, with `sign` 1 for home and -1 for away.

    A player listed for both teams nets to zero and is dropped.
    """
    sides = matches.select(
        "match_id",
        "match_date",
        explode_sides(
            lambda side, _: {
                "team": F.col(f"{side}_team"),
                "sign": F.lit(1.0 if side == "home" else -1.0),
            }
        ),
    )
    # Co-locate each match's starters so the long match ID compresses well in shuffles and files.
    return (
        sides.join(starters, ["team", "match_date"])
        .repartition("match_id")
        .groupBy("match_id", "player_id")
        .agg(F.signum(F.min("sign") + F.max("sign")).alias("sign"))
        .filter(F.col("sign") != 0)
    )


def _mean_form(statistic: str, condition: Column) -> Column:
    return F.avg(F.when(condition, F.col(f"form_{statistic}")))
