"""Player statistics, shots, and the line-up features built from them."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import collinearity, lineups, players, shots, splits
from matchform.plans.feed_tables import store_appearances
from matchform.plans.matches import build_lineup_features
from matchform.plans.stages import Stages
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import new_scratch_path


def load_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the latest record per player and game, quarantining rejected rows."""
    return store_appearances(Feeds(spark, data_dir), new_scratch_path(spark)).read()


def approx_player_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and game counts in the raw player feed, per league and overall."""
    return players.estimate_coverage(Stages.at(spark, data_dir).player_feed)


def minutes_weighted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average player statistics per team and game, weighted by minutes played."""
    return players.minutes_weighted_stats(Stages.at(spark, data_dir).player_feed)


def team_stat_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling minutes-weighted statistics over its previous five games."""
    return players.compute_team_stat_form(minutes_weighted_stats(spark, data_dir))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed player's rolling mean statistics over the previous five games played."""
    return Stages.at(spark, data_dir).player_form.drop("last_prior_date")


def player_venue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed player's xG form separately over prior home and away games."""
    return players.compute_venue_splits(Stages.at(spark, data_dir).player_feed)


def squad_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in form between a team's starters and its bench before each game."""
    return lineups.squad_depth(Stages.at(spark, data_dir).player_form)


def player_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's per-90 statistics and xG rank within each league-season."""
    return players.compute_season_rates(Stages.at(spark, data_dir).player_feed)


def teammate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the statistics of starters on the same team, per league."""
    return players.teammate_correlations(Stages.at(spark, data_dir).player_feed)


def lineup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build match features for player-level models: team form and home-away line-up differences."""
    return build_lineup_features(Feeds(spark, data_dir), new_scratch_path(spark)).read()


def venue_lineup_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home starters' prior home form minus the away starters' prior away form."""
    count_cols = ("n_home", "n_away")
    form_cols = ("home_venue_form", "away_venue_form", "venue_edge")
    matches_df = Stages.at(spark, data_dir).lineups_with_venue
    return matches_df.select(
        "match_id", "match_date", "result", "split", *count_cols, *form_cols
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the team and player features on the training set."""
    stages = Stages.at(spark, data_dir)
    train_df = splits.get_training_rows(stages.lineups)
    return collinearity.feature_correlations(train_df, stages.all_features)


def feature_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF) against the other five."""
    stages = Stages.at(spark, data_dir)
    train_df = splits.get_training_rows(stages.lineups).filter("is_complete")
    return collinearity.variance_inflation(train_df, stages.all_features)


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how well they separate match outcomes, and flag the top three."""
    stages = Stages.at(spark, data_dir)
    train_df = splits.get_training_rows(stages.lineups).filter("is_complete")
    return collinearity.rank_by_separation(train_df, stages.all_features)


def xg_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's cumulative xG for and against, and goals, at each minute it shot."""
    return shots.xg_timeline(Feeds(spark, data_dir).read("shots"))


def xg_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the team, player and shot feeds roughly agree on xG per team and game."""
    stages = Stages.at(spark, data_dir)
    return shots.compare_xg_sources(
        stages.team_xg, stages.player_feed, stages.feeds.read("shots")
    )
