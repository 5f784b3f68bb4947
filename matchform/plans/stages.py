"""Pipeline stages derived from the raw feeds and shared by jobs and queries."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from matchform.functions.forecasts import PRICES
from matchform.operators import (
    elo,
    form,
    lineups,
    players,
    reconcile,
    results,
    schedule,
    splits,
)
from matchform.operators.leakage import raising_leakage_errors
from matchform.operators.sides import home_minus_away
from matchform.operators.trailing import validate_window_length
from matchform.session import run_concurrently
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import materialize

# Non-feature match columns required by the models.
MODEL_COLUMNS = ("match_id", "match_date", "result", *PRICES)


@dataclass(frozen=True)
class Stages:
    """Pipeline stages for one feed directory and one form window length.

    With `by_venue`, home and away form are computed in the same pass over the player feed.
    """

    feeds: Feeds
    window: int = form.DEFAULT_WINDOW
    by_venue: bool = False

    def __post_init__(self):
        validate_window_length(self.window)

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "Stages":
        return cls(Feeds(spark, data_dir))

    @property
    def feature(self) -> str:
        """The name of the team form feature."""
        return form.feature_name(self.window)

    @property
    def all_features(self) -> tuple[str, ...]:
        """The names of the team form feature and the player features."""
        return (self.feature, *lineups.PLAYER_FEATURES)

    @property
    def candidate_features(self) -> tuple[str, ...]:
        """The names of the features available for selection during model tuning."""
        return (*self.all_features, lineups.VENUE_FEATURE)

    @cached_property
    def aliases(self) -> DataFrame:
        return self.feeds.read("team_aliases")

    @cached_property
    def results_raw(self) -> DataFrame:
        return self.feeds.read("results_raw")

    @cached_property
    def typed_results(self) -> DataFrame:
        """Deduplicated result records that identify a match."""
        return results.typed_results(self.results_raw)

    @cached_property
    def candidates(self) -> DataFrame:
        """The latest result record per match. Selecting it also removes exact duplicates."""
        return reconcile.candidates(
            results.parse_valid_records(self.results_raw), self.aliases
        )

    @cached_property
    def games(self) -> DataFrame:
        """The latest fetch of every game, including unplayed games."""
        return schedule.get_latest_games(self.feeds.read("xg_schedule"))

    @cached_property
    def team_xg(self) -> DataFrame:
        """Team-level xG, with two rows per played game."""
        return schedule.team_xg(self.games)

    def team_xg_in(self, predicate: Column) -> DataFrame:
        """Return `team_xg` filtered by a predicate on league and season."""
        return schedule.team_xg(
            schedule.get_latest_games_in_scope(
                self.feeds.read("xg_schedule"), predicate
            )
        )

    @cached_property
    def linked(self) -> DataFrame:
        """Candidate matches joined to both teams' games on that date, with the join `status`."""
        return reconcile.link_xg(
            self.candidates, reconcile.aggregate_team_days(self.team_xg)
        )

    @cached_property
    def matches(self) -> DataFrame:
        """Candidate matches that joined successfully to the xG feed."""
        return reconcile.matches(self.linked)

    @cached_property
    def linked_with_form(self) -> DataFrame:
        """Like `linked`, with both teams' form."""
        return form.link_form(self.candidates, self.team_xg, self.window)

    @cached_property
    def features(self) -> DataFrame:
        """Matches with the form difference (home minus away)."""
        return form.match_features(self.linked_with_form, self.window)

    @cached_property
    def split_features(self) -> DataFrame:
        """The form feature with result, odds and the holdout `split`, materialized for reuse."""
        return splits.with_holdout(self.features.select(*MODEL_COLUMNS, self.feature))

    @cached_property
    def player_feed(self) -> DataFrame:
        return self.feeds.read("appearances")

    @cached_property
    def player_form(self) -> DataFrame:
        """Every listed player's form before each game."""
        return players.player_form(self.player_feed, self.window)

    @cached_property
    def stored_features(self) -> DataFrame:
        """Materialized `features`, for jobs that read them more than once."""
        return materialize(self.features)

    @cached_property
    def strength(self) -> DataFrame:
        """Materialized lineup form per team and match date."""
        if not self.by_venue:
            return materialize(
                lineups.compute_lineup_strength(self.player_form, self.player_feed)
            )
        venue_form_df = players.with_venue_form(self.player_feed, self.window)
        return materialize(
            lineups.compute_strength_with_venue(venue_form_df, self.player_feed)
        )

    @cached_property
    def lineups(self) -> DataFrame:
        """Team and player features with teams, result, odds and the holdout `split`."""
        with raising_leakage_errors():
            features_df, strength_df = run_concurrently(
                self.feeds.spark, lambda: self.stored_features, lambda: self.strength
            )
            matches_df = features_df.select(
                *MODEL_COLUMNS, "home_team", "away_team", self.feature
            )
            return lineups.lineup_features(matches_df, strength_df, self.feature)

    @cached_property
    def lineups_with_venue(self) -> DataFrame:
        """`lineups` with both teams' venue-specific form and the difference between them."""
        stages = self if self.by_venue else replace(self, by_venue=True)
        return lineups.with_venue_edge(stages.lineups, stages.strength)

    @cached_property
    def lineups_to_tune(self) -> DataFrame:
        """Complete rows of `lineups_with_venue`, with nulls in the venue feature filled with 0."""
        complete_df = self.lineups_with_venue.filter("is_complete")
        return materialize(complete_df.fillna({lineups.VENUE_FEATURE: 0.0}))

    @cached_property
    def lineups_with_elo(self) -> DataFrame:
        """`lineups` for matches with Elo ratings, with home minus away rating as `elo_gap`."""
        features_df = self.stored_features
        lineups_df, ratings_df = run_concurrently(
            self.feeds.spark,
            lambda: self.lineups,
            lambda: materialize(elo.elo_ratings(features_df)),
        )
        elo_gap_df = ratings_df.select(
            "match_id", home_minus_away("elo").alias("elo_gap")
        )
        return lineups_df.join(elo_gap_df, "match_id")

    @cached_property
    def lineups_with_aggregates(self) -> DataFrame:
        """Complete rows of `lineups` with non-null differences in all minutes-weighted team stats."""
        team_stats_df = players.minutes_weighted_stats(self.player_feed)
        enriched_df = lineups.with_team_aggregates(
            self.lineups.filter("is_complete"), team_stats_df, self.window
        )
        return materialize(enriched_df.dropna(subset=list(lineups.AGGREGATE_FEATURES)))
