"""Team form, the feature table built on it, and views for inspecting both."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import form, history, reconcile, reports, schedule
from matchform.plans.incremental import FeatureStore
from matchform.plans.matches import build_features, build_known_features
from matchform.plans.stages import Stages
from matchform.queries.loads import INITIAL_LOAD_CUTOFF, split_at_cutoff
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import materialize, materialize_all, new_scratch_path


def team_form(
    spark: SparkSession, data_dir: str, window: int = form.DEFAULT_WINDOW
) -> DataFrame:
    """Compute each team's rolling mean xG margin over the games before each of its match dates."""
    return form.team_form(Stages.at(spark, data_dir).team_xg, window)


def match_features(
    spark: SparkSession, data_dir: str, window: int = form.DEFAULT_WINDOW
) -> DataFrame:
    """Compute home form minus away form for each match, using only prior games."""
    return build_features(
        Feeds(spark, data_dir), new_scratch_path(spark), window
    ).read()


def incremental_features(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Return the inserts, updates and deletes an incremental load applies to the feature table."""
    feeds = Feeds(spark, data_dir)
    store = FeatureStore(spark, new_scratch_path(spark), feeds.read("team_aliases"))
    initial_dfs, incremental_dfs = zip(
        split_at_cutoff(feeds.read("results_raw"), "received_at", cutoff),
        split_at_cutoff(feeds.read("xg_schedule"), "fetched_at", cutoff),
    )
    store.apply(*initial_dfs)
    return store.apply(*incremental_dfs)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's form feature as known before the match date, flagging later changes."""
    return build_known_features(Feeds(spark, data_dir), new_scratch_path(spark)).read()


def form_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's form feature for windows of 1, 3, 5, 10 and 20 games."""
    stages = Stages.at(spark, data_dir)
    sweep_df = form.window_sweep(stages.candidates, stages.team_xg)
    return sweep_df.select("match_id", *map(form.feature_name, form.SWEEP_WINDOWS))


def upcoming_fixture_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' form as of the date of each unplayed fixture."""
    games_df = materialize(Stages.at(spark, data_dir).games)
    return form.fixture_form(
        schedule.filter_upcoming_fixtures(games_df), schedule.team_xg(games_df)
    )


def previous_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's xG margin per game alongside the margin from its previous game."""
    return history.previous_margin(Stages.at(spark, data_dir).team_xg)


def contributing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior games that contribute to each feature value, per side, most recent first."""
    stages = Stages.at(spark, data_dir)
    return history.find_contributing_games(stages.candidates, stages.team_xg)


def prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all prior games of each team in each match that has a feature value."""
    stages = Stages.at(spark, data_dir)
    return history.prior_history(stages.candidates, stages.team_xg)


def team_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team with all its games in date order."""
    return history.team_histories(Stages.at(spark, data_dir).team_xg)


def team_history_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's games in date order, in numbered chunks of at most 100."""
    return history.build_team_history_chunks(Stages.at(spark, data_dir).team_xg)


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of each pipeline stage from feeds to features, as a smoke test."""
    stages = Stages.at(spark, data_dir)
    candidates_df, team_xg_df = materialize_all(stages.candidates, stages.team_xg)
    linked_df = reconcile.link_xg(
        candidates_df, reconcile.aggregate_team_days(team_xg_df)
    )
    stage_dfs = {
        "typed_results": stages.typed_results,
        "team_xg": team_xg_df,
        "reconcile_matches": reconcile.matches(linked_df),
        "team_form": form.team_form(team_xg_df),
        "match_features": form.match_features(
            form.link_form(candidates_df, team_xg_df)
        ),
    }
    return reports.stage_shapes(stage_dfs, features=["xg_diff_roll", stages.feature])


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches with a feature value, and with a full five-game window, per league-season."""
    stages = Stages.at(spark, data_dir)
    return reports.feature_coverage(stages.linked_with_form, stages.window)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature coverage, mean, spread and exact quartiles, per league-season and overall."""
    stages = Stages.at(spark, data_dir)
    return reports.feature_summary(stages.features, stages.feature)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature quantiles per season to monitor drift."""
    stages = Stages.at(spark, data_dir)
    return reports.compute_feature_drift(stages.features, stages.feature)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 matches of each league-season."""
    stages = Stages.at(spark, data_dir)
    return reports.preview_features(stages.features, stages.feature)


def latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 matches with a feature value in each league-season, oldest first."""
    stages = Stages.at(spark, data_dir)
    return reports.latest_form(stages.features, stages.feature)
