"""Incremental updates of match-level tables.

A new result record affects only its own match. A new, revised or voided game affects both teams'
matches from that date onward. Only those matches are recomputed, using only their teams' games.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import form, reconcile, results, schedule
from matchform.operators.leakage import raising_leakage_errors
from matchform.operators.sides import join_sides
from matchform.operators.trailing import validate_window_length
from matchform.plans.merges import Revision
from matchform.session import run_concurrently
from matchform.sources.scratch import materialize
from matchform.sources.tables import Table

# Floating-point differences within this tolerance are not reported as changes.
CHANGE_TOLERANCE = 1e-9

# Match tables are partitioned by month. The match ID includes the match date.
_MATCH_KEY = ["match_date", "match_id"]
_BY_MONTH = ["match_date"]


@dataclass(frozen=True)
class GameUpdate:
    """Pending changes to a `GameState` from new fetches."""

    games: Revision
    by_team: Table

    def changed(self) -> DataFrame:
        """Return the old and new team rows of every changed game."""
        return schedule.team_xg(self.games.both_versions())

    def histories(self, teams_df: DataFrame) -> DataFrame:
        """Return the post-update team rows for at least the teams in `teams_df`."""
        incoming_df = schedule.team_xg(self.games.incoming)
        if not self.by_team.version():
            return incoming_df
        unchanged_df = self.by_team.read_near(teams_df).join(
            self.games.incoming, "game_id", "left_anti"
        )
        return schedule.filter_by_teams(incoming_df.unionByName(unchanged_df), teams_df)

    def commit(self) -> None:
        superseded_df = schedule.team_xg(self.games.displaced())
        self.by_team.replace(schedule.team_xg(self.games.incoming), clear=superseded_df)
        self.games.commit()


class GameState:
    """The latest fetch of each game, stored by ID to detect changes and by team to compute form."""

    def __init__(self, spark: SparkSession, path: str):
        self._games = Table(spark, path, ["game_id"], partition_by=["game_id"])
        self._by_team = Table(
            spark, f"{path}_by_team", ["team", "game_id"], partition_by=["team"]
        )
        if self._games.version() and not self._by_team.version():
            self._by_team.write(schedule.team_xg(self._games.read()))

    def prepare(self, fetches_df: DataFrame) -> GameUpdate:
        return GameUpdate(
            Revision.of(self._games, fetches_df, ["fetched_at"]), self._by_team
        )


@dataclass(frozen=True)
class MatchUpdate:
    """Post-update view of the candidate matches affected by a batch and all their teams' games."""

    candidates: DataFrame
    team_xg: DataFrame
    deliveries: Revision
    games: GameUpdate

    def commit(self) -> None:
        """Commit the batch to the state tables. Call this after updating the derived tables."""
        run_concurrently(
            self.candidates.sparkSession, self.deliveries.commit, self.games.commit
        )


class MatchState:
    """The latest result record of each match and the latest fetch of each game.

    Team names are canonicalized on ingestion, so the state is tied to one alias table version.
    """

    def __init__(self, spark: SparkSession, state_dir: str, aliases_df: DataFrame):
        self._aliases = aliases_df
        self._candidates = Table(
            spark, f"{state_dir}/candidates", _MATCH_KEY, _BY_MONTH
        )
        self._games = GameState(spark, f"{state_dir}/games")

    def prepare(self, raw_results_df: DataFrame, fetches_df: DataFrame) -> MatchUpdate:
        """Find the matches affected by new rows from both feeds, without modifying the state."""
        canonical_df = reconcile.with_canonical_names(
            results.parse_valid_records(raw_results_df), self._aliases
        )
        mapped_df = canonical_df.filter(reconcile.names_are_known())
        results_revision, game_update = run_concurrently(
            self._candidates.spark,
            partial(Revision.of, self._candidates, mapped_df, results.ARRIVAL_ORDER),
            partial(self._games.prepare, fetches_df),
        )
        affected_df = results_revision.incoming
        if self._candidates.version():
            dependent_df = self._following(game_update.changed()).join(
                affected_df, "match_id", "left_anti"
            )
            affected_df = materialize(affected_df.unionByName(dependent_df))
        teams_df = affected_df.select(
            F.explode(F.array("home_team", "away_team")).alias("team")
        )
        return MatchUpdate(
            affected_df, game_update.histories(teams_df), results_revision, game_update
        )

    def _following(self, changed_df: DataFrame) -> DataFrame:
        """Return stored candidates dated on or after either team's earliest changed game."""
        first_change_df = materialize(
            changed_df.groupBy("team").agg(F.min("match_date").alias("since"))
        )
        candidates_df = self._candidates.read_since(
            first_change_df.agg(F.min("since")).first()[0] or date.max
        )
        joined_df = join_sides(candidates_df, first_change_df, on=())
        return joined_df.filter(
            F.col("match_date") >= F.least("home_since", "away_since")
        ).select(*candidates_df.columns)


class FeatureStore:
    """Maintains the `current_features` table incrementally, one batch at a time.

    `feature_changes` is its change log, keyed by `load_id`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        aliases_df: DataFrame,
        window: int = form.DEFAULT_WINDOW,
    ):
        self.features = Table(
            spark, f"{output}/current_features", _MATCH_KEY, _BY_MONTH
        )
        self.changes = Table(
            spark, f"{output}/feature_changes", ["load_id"], ["load_id"]
        )
        self._state = MatchState(spark, f"{output}/feature_state", aliases_df)
        self._window = validate_window_length(window)

    def apply(
        self,
        raw_results_df: DataFrame,
        fetches_df: DataFrame,
        load_id: str | None = None,
    ) -> DataFrame:
        """Merge new rows from both feeds and return the resulting inserts, updates and deletes.

        The merge is idempotent, so a failed batch can be retried. If `load_id` is given, the
        change log is written first, and a retry does not overwrite it.
        """
        update = self._state.prepare(raw_results_df, fetches_df)
        linked_df = form.link_form(update.candidates, update.team_xg, self._window)
        with raising_leakage_errors():
            new_df = materialize(form.match_features(linked_df, self._window))
        is_initial_load = not self.features.version()
        old_df = (
            new_df.limit(0)
            if is_initial_load
            else self.features.read_matching(update.candidates)
        )
        changes_df = _diff_features(old_df, new_df, form.feature_name(self._window))
        if load_id is not None:
            audit_columns = {
                "load_id": F.lit(load_id),
                "applied_at": F.current_timestamp(),
            }
            self.changes.insert_missing(
                materialize(changes_df.withColumns(audit_columns))
            )
            changes_df = self.changes.read(load_id=load_id).drop(*audit_columns)
        self.features.replace(
            new_df, clear=update.candidates.join(new_df, "match_id", "left_anti")
        )
        update.commit()
        return changes_df


def _diff_features(old_df: DataFrame, new_df: DataFrame, feature: str) -> DataFrame:
    def has_changed(name: str, data_type: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        is_different = ~old_value.eqNullSafe(new_value)
        if data_type == "double":
            return F.coalesce(
                F.abs(new_value - old_value) > CHANGE_TOLERANCE, is_different
            )
        return is_different

    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(reduce(or_, (has_changed(*column) for column in new_df.dtypes)), "update")
    )
    joined_df = old_df.select("match_id", F.struct("*").alias("old")).join(
        new_df.select("match_id", F.struct("*").alias("new")), "match_id", "full"
    )
    return joined_df.select(
        "match_id",
        change_type.alias("change_type"),
        F.col("old")[feature].alias(f"old_{feature}"),
        F.col("new")[feature].alias(f"new_{feature}"),
    ).filter(F.col("change_type").isNotNull())
