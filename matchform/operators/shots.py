"""Live shot feed: xG timelines, per-period totals, and reconciliation with the other feeds."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.partitioning import per_key
from matchform.operators.players import current_appearances
from matchform.sources.scratch import materialize

PERIOD_MINUTES = 15
LAST_PERIOD = 6
MAX_XG_SPREAD = 0.25 + 1e-9

_GAME_KEY = ("game_id",)
_SIDE_KEY = ("game_id", "team")

# A team's xG against is the game total minus its own xG. Doubles quantized to this step add and
# subtract exactly, so the difference never decreases and is zero until another team has a shot.
_XG_QUANTIZATION_STEP = 2.0**-44


def get_valid_shots(feed: DataFrame) -> DataFrame:
    """Return deduplicated shots that have a team and an xG in [0, 1]. Supports streaming input."""
    valid = feed.filter(F.col("team").isNotNull() & F.col("xg").between(0, 1))
    is_goal = F.col("shot_outcome").eqNullSafe("goal").alias("is_goal")
    shots = valid.select("shot_id", *_SIDE_KEY, "match_minute", "xg", is_goal)
    # Rows with the same id are exact duplicates, so streaming state only needs the id. A batch
    # can hash-aggregate whole rows, whereas deduplicating by id would require a sort.
    return shots.dropDuplicates(["shot_id"]) if feed.isStreaming else shots.distinct()


def xg_timeline(feed: DataFrame) -> DataFrame:
    """Compute cumulative xG for, xG against and goals per game, team and minute with a shot."""
    game_window = Window.partitionBy("game_id").orderBy("match_minute")

    def accumulate_with_window(df: DataFrame) -> DataFrame:
        return _with_running_totals(_aggregate_by_minute(df)).withColumn(
            "all_xg", F.sum("exact_xg").over(game_window)
        )

    def accumulate_with_join(df: DataFrame) -> DataFrame:
        minute_totals = materialize(_aggregate_by_minute(df))
        minute_key = ["game_id", "match_minute"]
        all_xg = F.sum(F.sum("exact_xg")).over(game_window).alias("all_xg")
        return _with_running_totals(minute_totals).join(
            minute_totals.groupBy(*minute_key).agg(all_xg), minute_key
        )

    return per_key(
        feed, _GAME_KEY, accumulate_with_window, for_hot_keys=accumulate_with_join
    ).select(
        *_SIDE_KEY,
        "match_minute",
        "n_shots",
        "minute_xg",
        "running_xg",
        (F.col("all_xg") - F.col("own_xg")).alias("running_xg_against"),
        "running_goals",
    )


def aggregate_by_period(shots: DataFrame) -> DataFrame:
    """Aggregate shots per game, team and 15-minute period. The last covers all minutes after 75."""
    unclamped_period = F.ceil(F.col("match_minute") / PERIOD_MINUTES)
    period_no = F.least(
        F.greatest(unclamped_period, F.lit(1)), F.lit(LAST_PERIOD)
    ).cast("int")
    return (
        _filter_valid_minutes(shots)
        .groupBy(*_SIDE_KEY, period_no.alias("period_no"))
        .agg(
            F.count("*").alias("n_shots"),
            F.sum("xg").alias("period_xg"),
            F.max("xg").alias("best_chance"),
            F.count_if("is_goal").alias("n_goals"),
        )
    )


def compare_xg_sources(
    team_xg: DataFrame, player_feed: DataFrame, shot_feed: DataFrame
) -> DataFrame:
    """Compare each side's xG across the team, player and shot feeds and flag discrepancies.

    The three sets of totals are unioned and aggregated to avoid two outer joins.
    """

    def sum_xg_by_side(df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("xg").isNotNull())
            .groupBy(*_SIDE_KEY)
            .agg(F.sum("xg").alias("xg"))
        )

    sources = {
        "schedule_xg": team_xg.withColumnRenamed("xg_for", "xg"),
        "player_xg": per_key(
            player_feed, _GAME_KEY, lambda df: sum_xg_by_side(current_appearances(df))
        ),
        "shot_xg": per_key(
            shot_feed, _GAME_KEY, lambda df: sum_xg_by_side(get_valid_shots(df))
        ),
    }
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.select(*_SIDE_KEY, F.col("xg").alias(name))
            for name, df in sources.items()
        ),
    )
    totals = combined.groupBy(*_SIDE_KEY).agg(
        *(F.sum(name).alias(name) for name in sources)
    )
    n_sources = F.size(F.array_compact(F.array(*sources)))
    status = (
        F.when(n_sources == 1, "single_source")
        .when(F.greatest(*sources) - F.least(*sources) > MAX_XG_SPREAD, "disagree")
        .otherwise("agree")
    )
    return totals.withColumns({"n_sources": n_sources, "status": status})


def _aggregate_by_minute(feed: DataFrame) -> DataFrame:
    return (
        _filter_valid_minutes(get_valid_shots(feed))
        .groupBy(*_SIDE_KEY, "match_minute")
        .agg(
            F.count("*").alias("n_shots"),
            F.sum("xg").alias("minute_xg"),
            (F.rint(F.sum("xg") / _XG_QUANTIZATION_STEP) * _XG_QUANTIZATION_STEP).alias(
                "exact_xg"
            ),
            F.count_if("is_goal").alias("n_goals"),
        )
    )


def _with_running_totals(minute_totals: DataFrame) -> DataFrame:
    side_window = Window.partitionBy(*_SIDE_KEY).orderBy("match_minute")
    source_columns = {
        "running_xg": "minute_xg",
        "own_xg": "exact_xg",
        "running_goals": "n_goals",
    }
    return minute_totals.withColumns(
        {
            name: F.sum(column).over(side_window)
            for name, column in source_columns.items()
        }
    )


def _filter_valid_minutes(shots: DataFrame) -> DataFrame:
    return shots.filter(F.col("match_minute") >= 0)
