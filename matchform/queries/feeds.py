"""Queries that parse and upsert the results and schedule feeds, and join them into matches."""

from pyspark.sql import DataFrame, SparkSession

from matchform.plans import feed_tables, matches
from matchform.queries.loads import INITIAL_LOAD_CUTOFF, split_at_cutoff
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import new_scratch_path


def typed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated result records that identify a match, and quarantine the rest."""
    feeds = Feeds(spark, data_dir)
    return feed_tables.store_typed_results(
        feeds, new_scratch_path(spark), partition_by=()
    ).read()


def scan_league_season(
    spark: SparkSession,
    data_dir: str,
    league: str = "OPEN-Regional Conference",
    season: str = "2022-2023",
) -> DataFrame:
    """Read one league-season of the stored typed results using partition pruning."""
    table = feed_tables.store_typed_results(
        Feeds(spark, data_dir), new_scratch_path(spark)
    )
    return table.read(league=league, season=season)


def upsert_results(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Upsert two loads and return each match's latest record and version count."""
    initial_df, incremental_df = split_at_cutoff(
        Feeds(spark, data_dir).read("results_raw"), "received_at", cutoff
    )
    output_path = new_scratch_path(spark)
    feed_tables.merge_results(initial_df, output_path)
    return feed_tables.merge_results(incremental_df, output_path).read()


def upsert_schedule(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Upsert two loads and return each game's latest record and fetch count."""
    initial_df, incremental_df = split_at_cutoff(
        Feeds(spark, data_dir).read("xg_schedule"), "fetched_at", cutoff
    )
    output_path = new_scratch_path(spark)
    feed_tables.merge_schedule(initial_df, output_path)
    return feed_tables.merge_schedule(incremental_df, output_path).read()


def team_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per played game, with that team's xG for and against."""
    return feed_tables.store_team_xg(
        Feeds(spark, data_dir), new_scratch_path(spark)
    ).read()


def sorted_team_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the team xG rows by date, team and game, and export them in that order."""
    return feed_tables.export_sorted_team_xg(
        Feeds(spark, data_dir), new_scratch_path(spark)
    ).read()


def reconcile_matches(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join each match's latest result and odds to both teams' xG, using canonical team names."""
    return matches.build_matches(
        Feeds(spark, data_dir), new_scratch_path(spark), strict
    ).read()


def rejected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result records excluded from the matches table, with the rejection reason."""
    quarantine = matches.quarantine_results(
        Feeds(spark, data_dir), new_scratch_path(spark)
    )
    return quarantine.read().select("row_id", "league", "season", "reason")
