"""Feature pipeline from landed files to evaluation, with an independent run per league-season.

All runs share one set of Spark jobs. A run that fails a quality gate is reported and publishes
nothing; the other runs continue.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.models.experiments import evaluate_seasons
from matchform.operators import form, reconcile
from matchform.operators.downloads import get_earliest_downloads
from matchform.operators.leakage import raising_leakage_errors
from matchform.plans.stages import Stages
from matchform.session import run_concurrently
from matchform.sources import season_csv
from matchform.sources.feeds import Feeds
from matchform.sources.landing import LandingZone
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize, materialize_all
from matchform.sources.tables import Table


@dataclass(frozen=True)
class SeasonRunStore:
    """The published features and a report of each run's `status`, `reason` and row counts."""

    features: Table
    report: Table


def run_seasons(
    feeds: Feeds,
    output: str,
    leagues: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None,
    window: int = form.DEFAULT_WINDOW,
) -> SeasonRunStore:
    """Build validated features for the given leagues and seasons (default: all that have a file).

    Writes `landing`, `season_features` and `season_report`. Each run overwrites only its own rows
    in both tables, so it is safe to rerun after a failure or a feed correction.
    """
    spark, stages = feeds.spark, Stages(feeds, window)

    predicate = F.lit(True)
    for column, values in zip(SEASON_KEY, (leagues, seasons)):
        predicate = (
            predicate
            if values is None
            else predicate & F.col(column).isin(list(values))
        )

    def parse_landed_files() -> DataFrame:
        downloads_df = get_earliest_downloads(
            feeds.read("result_files").filter(predicate)
        )
        landed_df = LandingZone(spark, f"{output}/landing").land(downloads_df)
        return materialize(season_csv.parse_files(landed_df))

    def load_selected_team_xg() -> DataFrame:
        if leagues is None and seasons is None:
            return materialize(stages.team_xg)
        return materialize(stages.team_xg_in(predicate))

    parsed_df, team_xg_df = run_concurrently(
        spark, parse_landed_files, load_selected_team_xg
    )
    results_df = reconcile.with_canonical_names(
        season_csv.select_typed_lines(parsed_df), stages.aliases
    )
    linked_df, validation_df, team_counts_df = materialize_all(
        form.link_form(results_df, team_xg_df, window, scope=SEASON_KEY),
        season_csv.validate_files(parsed_df),
        _count_team_rows(team_xg_df),
    )
    report_df = materialize(
        _apply_quality_gates(validation_df, _count_results(linked_df), team_counts_df)
    )

    passed_df = linked_df.join(
        report_df.filter(F.col("status") == "ok"), list(SEASON_KEY), "left_semi"
    )
    store = SeasonRunStore(
        Table(
            spark, f"{output}/season_features", key=SEASON_KEY, partition_by=SEASON_KEY
        ),
        Table(spark, f"{output}/season_report", key=SEASON_KEY),
    )
    with raising_leakage_errors():
        store.features.replace(form.match_features(passed_df, window), clear=report_df)
    store.report.replace(report_df)
    return store


def run_season_evaluation(
    feeds: Feeds,
    output: str,
    leagues: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None,
    window: int = form.DEFAULT_WINDOW,
) -> Table:
    """Build features, then evaluate one model per published league-season against the bookmaker.

    Writes `season_comparison` in addition to the outputs of `run_seasons`.
    """
    features_df = run_seasons(feeds, output, leagues, seasons, window).features.read()
    comparison_df = evaluate_seasons(features_df, form.feature_name(window))
    return Table(feeds.spark, f"{output}/season_comparison").write(comparison_df)


def _count_results(linked_df: DataFrame) -> DataFrame:
    has_form = (
        F.col("home_xg_diff_roll").isNotNull() & F.col("away_xg_diff_roll").isNotNull()
    )
    return linked_df.groupBy(*SEASON_KEY).agg(
        F.count("*").alias("n_results"),
        F.count_if(~reconcile.names_are_known()).alias("n_unmapped"),
        F.count_if(F.col("status") == "no_xg").alias("n_unmatched"),
        F.count_if(has_form).alias("n_with_form"),
    )


def _count_team_rows(team_xg_df: DataFrame) -> DataFrame:
    daily_counts_df = team_xg_df.groupBy(*SEASON_KEY, "team", "match_date").count()
    return daily_counts_df.groupBy(*SEASON_KEY).agg(
        F.sum("count").alias("n_team_rows"),
        F.count_if(F.col("count") > 1).alias("n_crowded_days"),
    )


def _apply_quality_gates(
    validation_df: DataFrame, result_counts_df: DataFrame, team_counts_df: DataFrame
) -> DataFrame:
    """Apply the quality gates in order: file validity, name mapping, join completeness, leakage."""
    gates = {
        "unmapped_names": (
            "n_unmapped",
            "results with a missing or unknown team name: %d",
        ),
        "unmatched": ("n_unmatched", "results without xG for both teams: %d"),
        "leakage": ("n_crowded_days", "days on which a team has several games: %d"),
    }
    status = F.when(F.col("reason").isNotNull(), "bad_file")
    reason = F.when(F.col("reason").isNotNull(), F.col("reason"))
    for name, (count_column, message_template) in gates.items():
        status = status.when(F.col(count_column) > 0, name)
        reason = reason.when(
            F.col(count_column) > 0, F.format_string(message_template, count_column)
        )

    join_keys = list(SEASON_KEY)
    runs_df = validation_df.join(result_counts_df, join_keys, "left").join(
        team_counts_df, join_keys, "left"
    )
    report_df = runs_df.fillna(0).withColumns(
        {"status": status.otherwise("ok"), "reason": reason}
    )
    is_loaded = (F.col("status") != "bad_file").cast("bigint")
    is_published = (F.col("status") == "ok").cast("bigint")
    return report_df.select(
        *SEASON_KEY,
        "file_id",
        "status",
        "reason",
        (is_loaded * F.col("n_results")).alias("n_results"),
        "n_team_rows",
        (is_published * F.col("n_results")).alias("n_matches"),
        (is_published * F.col("n_with_form")).alias("n_features"),
    )
