"""Temporal splits and model baselines: bookmaker odds and Elo ratings."""

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.forecasts import (
    PROBABILITIES,
    bookmaker_forecast,
    forecast_columns,
    overround,
)
from matchform.operators import elo, evaluation, pools, splits
from matchform.plans.stages import MODEL_COLUMNS, Stages
from matchform.sources.schemas import SEASON_KEY


def implied_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each match's odds to implied probabilities with the bookmaker's margin removed."""
    forecasts_df = Stages.at(spark, data_dir).matches.withColumns(
        forecast_columns(bookmaker_forecast())
    )
    return forecasts_df.select(
        "match_id", overround().alias("overround"), *PROBABILITIES
    )


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the latest 20% of matches as holdout, both overall and within each league-season."""
    matches_df = Stages.at(spark, data_dir).matches.select(
        "match_id", *SEASON_KEY, "match_date"
    )
    return splits.with_holdout(
        splits.with_holdout(matches_df), "season_split", SEASON_KEY
    )


def temporal_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window cross-validation folds over the training matches."""
    matches_df = Stages.at(spark, data_dir).matches.select("match_id", "match_date")
    return splits.build_expanding_folds(
        splits.get_training_rows(splits.with_holdout(matches_df)).drop("split")
    )


def bookmaker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bookmaker log loss, Brier score and accuracy on each league-season's holdout set."""
    matches_df = Stages.at(spark, data_dir).matches.select(*SEASON_KEY, *MODEL_COLUMNS)
    holdout_df = splits.get_holdout_rows(
        splits.with_holdout(matches_df, group=SEASON_KEY)
    )
    return evaluation.bookmaker_scores(holdout_df, SEASON_KEY)


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bookmaker with two naive, team-agnostic baselines on the holdout set."""
    matches_df = Stages.at(spark, data_dir).matches.select(*MODEL_COLUMNS)
    return evaluation.naive_baselines(splits.with_holdout(matches_df))


def bookmaker_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bookmaker's calibration curve: observed frequency per 10% probability bin."""
    matches_df = evaluation.filter_scorable(Stages.at(spark, data_dir).matches)
    return evaluation.reliability_curve(matches_df, bookmaker_forecast())


def bookmaker_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bookmaker's confusion matrix, which shows how rarely a draw is the favourite."""
    matches_df = evaluation.filter_scorable(Stages.at(spark, data_dir).matches)
    return evaluation.confusion_matrix(matches_df, evaluation.favourite())


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' pre-match Elo ratings for every match with a valid result."""
    return elo.elo_ratings(Stages.at(spark, data_dir).matches)


def team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the connected components of teams linked by games.

    Ratings and form are only comparable within a component.
    """
    return pools.team_pools(Stages.at(spark, data_dir).team_xg)
