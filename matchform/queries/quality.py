"""Data quality queries. Each gate returns its violations, or raises on them if `strict` is set."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import diagnostics, gates, reconcile, results, team_sheets
from matchform.plans.stages import Stages
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import materialize


def gate_names_mapped(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the team names in the results feed that have no alias, in sorted order."""
    stages = Stages.at(spark, data_dir)
    if strict:
        gates.require_names_mapped(stages.typed_results, stages.aliases)
    return gates.build_unmapped_name_report(stages.typed_results, stages.aliases)


def gate_join_complete(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count results with no matching xG per league-season, listing the first five as examples."""
    linked_df = Stages.at(spark, data_dir).linked
    if strict:
        gates.require_join_complete(linked_df)
    return gates.summarize_unmatched_rows(linked_df)


def gate_pairing(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Find matches whose two xG rows come from different games or have home and away swapped."""
    linked_df = Stages.at(spark, data_dir).linked
    if strict:
        gates.require_consistent_pairing(linked_df)
    return gates.find_pairing_errors(linked_df)


def gate_has_history(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find games where a row-based window would produce a feature on a team's first match date."""
    team_xg_df = Stages.at(spark, data_dir).team_xg
    if strict:
        gates.require_history(team_xg_df)
    return gates.find_games_without_history(team_xg_df)


def gate_no_leakage(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find team rows where a row-based window would leak a same-day game, with leak-free form."""
    team_xg_df = Stages.at(spark, data_dir).team_xg
    if strict:
        gates.require_no_leakage(team_xg_df)
    return gates.find_same_day_leaks(team_xg_df)


def gate_lineups(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Find missing, duplicated or inconsistent line-ups for each side of each match."""
    stages = Stages.at(spark, data_dir)
    violations_df = team_sheets.find_invalid_sheets(stages.matches, stages.player_feed)
    if strict:
        gates.require_valid_team_sheets(violations_df)
    return violations_df


def unmapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result record with an unmapped team name, and which side is unmapped."""
    stages = Stages.at(spark, data_dir)
    return gates.unmapped_rows(stages.typed_results, stages.aliases)


def unmatched_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results with no matching xG; the join gate lists only five per league-season."""
    return gates.find_unmatched_rows(Stages.at(spark, data_dir).linked)


def odds_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records with invalid results or odds, and the bookmaker margin, per league-season."""
    return results.audit_prices_and_results(Feeds(spark, data_dir).read("results_raw"))


def team_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List canonical names and slugs, flagging missing or stale aliases and slug collisions."""
    feeds = Feeds(spark, data_dir)
    return diagnostics.team_slugs(feeds.read("team_aliases"), feeds.read("xg_schedule"))


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical team for each unmapped name by matching on opponent and date."""
    stages = Stages.at(spark, data_dir)
    return diagnostics.alias_suggestions(
        stages.typed_results, stages.aliases, stages.team_xg
    )


def near_miss_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that fail the xG join only because the dates differ by up to three days."""
    stages = Stages.at(spark, data_dir)
    team_xg_df = materialize(stages.team_xg)
    linked_df = reconcile.link_xg(
        stages.candidates, reconcile.aggregate_team_days(team_xg_df)
    )
    return diagnostics.near_miss_games(linked_df, team_xg_df)
