"""Streaming queries, each run until it has processed all available files in its feeds."""

from pyspark.sql import DataFrame, SparkSession

from matchform.plans.season_files import SeasonResults
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import new_scratch_path
from matchform.streaming import results, xg


def stream_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league-season's latest valid file, with result counts by outcome."""
    output_path = new_scratch_path(spark)
    results.follow_season_files(Feeds(spark, data_dir), output_path).wait()
    return SeasonResults(spark, output_path).summary()


def stream_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each match, including late-arriving data."""
    return (
        results.follow_results(Feeds(spark, data_dir), new_scratch_path(spark))
        .wait()
        .read()
    )


def stream_bookmaker_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bookmaker log-loss and Brier score per league and month, applying corrections."""
    stream = results.follow_bookmaker_loss(
        Feeds(spark, data_dir), new_scratch_path(spark)
    )
    return stream.wait().read()


def stream_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's join status: waiting for xG, ambiguous or joined."""
    return (
        xg.follow_matches(Feeds(spark, data_dir), new_scratch_path(spark)).wait().read()
    )


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form after its latest game, applying revisions and cancellations."""
    return (
        xg.follow_team_form(Feeds(spark, data_dir), new_scratch_path(spark))
        .wait()
        .read()
    )


def stream_live_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's shots, xG, best chance and goals in 15-minute windows."""
    return (
        xg.follow_shots(Feeds(spark, data_dir), new_scratch_path(spark)).wait().read()
    )
