"""Streaming jobs for expected goals (xG): live shots, team form and joining games to results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators import form, reconcile, shots
from matchform.operators.sides import SIDES
from matchform.operators.trailing import validate_window_length
from matchform.plans.incremental import GameState, MatchState
from matchform.session import ROCKSDB_STATE_CONFIG, configured
from matchform.sources.feeds import Feeds
from matchform.sources.tables import Table
from matchform.streaming.runner import LiveTable, TriggerConfig, start

# Batch join status -> provisional status used while more rows may still arrive.
LIVE_STATUS_MAP = {"no_xg": "waiting", "ambiguous_xg": "ambiguous"}


def follow_shots(
    feeds: Feeds, output: str, pace: TriggerConfig = TriggerConfig()
) -> LiveTable:
    """Maintain each team's shots, xG and goals per 15-minute period in `period_xg`.

    Shot IDs and totals are held on disk in the RocksDB state store, regardless of the session's
    configured provider. The query emits full totals, not increments.
    """
    totals_table = Table(
        feeds.spark, f"{output}/period_xg", key=["game_id", "team", "period_no"]
    )
    totals_df = shots.aggregate_by_period(
        shots.get_valid_shots(feeds.stream("shots", pace.files_per_batch))
    )
    with configured(feeds.spark, ROCKSDB_STATE_CONFIG):
        query = start(
            totals_df,
            totals_table.replace,
            f"{output}/checkpoints/period_xg",
            pace,
            "update",
        )
    return LiveTable(query, totals_table)


def follow_team_form(
    feeds: Feeds,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    window: int = form.DEFAULT_WINDOW,
) -> LiveTable:
    """Maintain each team's form after its latest game in `current_form`.

    The full history is stored because retracting a game brings an older one back into the window.
    """
    validate_window_length(window)
    state = GameState(feeds.spark, f"{output}/current_form_state")
    form_table = Table(feeds.spark, f"{output}/current_form", key=["team"])

    def merge_batch(batch_df: DataFrame) -> None:
        update = state.prepare(batch_df)
        affected_teams_df = update.changed().select("team").distinct()
        form_table.replace(
            form.current_form(update.histories(affected_teams_df), window),
            clear=affected_teams_df,
        )
        update.commit()

    schedule_df = feeds.stream("xg_schedule", pace.files_per_batch)
    return LiveTable(
        start(schedule_df, merge_batch, f"{output}/checkpoints/current_form", pace),
        form_table,
    )


def follow_matches(
    feeds: Feeds, output: str, pace: TriggerConfig = TriggerConfig()
) -> LiveTable:
    """Maintain each match's xG join status (waiting, ambiguous or joined) in `live_matches`.

    A stream-stream join cannot retract a row when a game is updated or removed. The two feeds are
    therefore unioned into one stream and merged into stored state, and affected matches rejoined.
    """
    state = MatchState(
        feeds.spark, f"{output}/live_matches_state", feeds.read("team_aliases")
    )
    matches_table = Table(feeds.spark, f"{output}/live_matches", key=["match_id"])
    sources = ("results_raw", "xg_schedule")

    def merge_batch(batch_df: DataFrame) -> None:
        update = state.prepare(
            *(
                batch_df.filter(F.col(feed).isNotNull()).select(f"{feed}.*")
                for feed in sources
            )
        )
        linked_df = reconcile.link_xg(
            update.candidates, reconcile.aggregate_team_days(update.team_xg)
        )
        matches_table.replace(_build_live_view(linked_df))
        update.commit()

    results_df, schedule_df = (
        feeds.stream(feed, pace.files_per_batch).select(F.struct("*").alias(feed))
        for feed in sources
    )
    combined_df = results_df.unionByName(schedule_df, allowMissingColumns=True)
    return LiveTable(
        start(combined_df, merge_batch, f"{output}/checkpoints/live_matches", pace),
        matches_table,
    )


def _build_live_view(linked_df: DataFrame) -> DataFrame:
    is_joined = F.col("status") == "joined"
    xg_columns = (
        F.when(is_joined, F.col(f"{side}_xg")).alias(f"{side}_xg") for side in SIDES
    )
    view_df = linked_df.select("match_id", "row_id", "result", "status", *xg_columns)
    return view_df.replace(LIVE_STATUS_MAP, subset=["status"])
