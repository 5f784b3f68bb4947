"""Jobs that join the live feeds into match and feature tables across all leagues and seasons."""

from matchform.operators import form, gates, hindsight, reconcile
from matchform.operators.leakage import raising_leakage_errors
from matchform.plans.stages import Stages
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import materialize
from matchform.sources.tables import Table, write_all


def build_matches(feeds: Feeds, output: str, strict: bool = False) -> Table:
    """Write `matches`, and `rejected_results` for records that did not produce a match.

    In `strict` mode, raise before writing if a team name is unmapped or a result has no xG.
    """
    stages = Stages(feeds)
    if strict:
        gates.require_names_mapped(stages.typed_results, stages.aliases)
    linked_df = materialize(stages.linked)
    if strict:
        gates.require_join_complete(linked_df)

    matches_table = Table(feeds.spark, f"{output}/matches")
    rejected_table = Table(feeds.spark, f"{output}/rejected_results")
    write_all(
        {
            matches_table: reconcile.matches(linked_df),
            rejected_table: reconcile.find_rejected_records(
                stages.results_raw, stages.aliases, linked_df
            ),
        }
    )
    return matches_table


def quarantine_results(feeds: Feeds, output: str) -> Table:
    """Write only `rejected_results`: each rejected record with its raw values and the reason."""
    stages = Stages(feeds)
    rejected_df = reconcile.find_rejected_records(
        stages.results_raw, stages.aliases, stages.linked
    )
    return Table(feeds.spark, f"{output}/rejected_results").write(rejected_df)


def build_features(
    feeds: Feeds, output: str, window: int = form.DEFAULT_WINDOW
) -> Table:
    """Write `features`: every match with `xg_diff_<window>`. On leakage, fail without publishing."""
    with raising_leakage_errors():
        return Table(feeds.spark, f"{output}/features").write(
            Stages(feeds, window).features
        )


def build_known_features(
    feeds: Feeds, output: str, window: int = form.DEFAULT_WINDOW
) -> Table:
    """Write `known_features`: point-in-time form differences from xG known before the match date."""
    with raising_leakage_errors():
        features_df = Stages(feeds, window).stored_features
        point_in_time_df = hindsight.compute_point_in_time_features(
            features_df, feeds.read("xg_schedule"), window
        )
        return Table(feeds.spark, f"{output}/known_features").write(point_in_time_df)


def build_lineup_features(
    feeds: Feeds, output: str, window: int = form.DEFAULT_WINDOW
) -> Table:
    """Write `lineup_features`: team and lineup form per match. Fail on leakage."""
    stages = Stages(feeds, window)
    features_df = stages.lineups.select(
        "match_id", "match_date", "result", *stages.all_features, "is_complete", "split"
    )
    return Table(feeds.spark, f"{output}/lineup_features").write(features_df)


def check_feeds(feeds: Feeds, window: int = form.DEFAULT_WINDOW) -> None:
    """Run strict quality gates on results and xG: names, join, pairing, history and leakage."""
    stages = Stages(feeds, window)
    gates.require_names_mapped(stages.typed_results, stages.aliases)
    team_xg_df = materialize(stages.team_xg)
    linked_df = materialize(
        reconcile.link_xg(stages.candidates, reconcile.aggregate_team_days(team_xg_df))
    )
    gates.require_join_complete(linked_df)
    gates.require_consistent_pairing(linked_df)
    gates.require_history(team_xg_df)
    gates.require_no_leakage(team_xg_df, window)
