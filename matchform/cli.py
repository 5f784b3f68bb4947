"""Command-line interface: `python -m matchform <job> --feeds FOLDER --output FOLDER`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from matchform.errors import DataError, raising_schema_errors
from matchform.operators.form import DEFAULT_WINDOW
from matchform.plans import feed_tables, forecasting, matches, season_files, season_runs
from matchform.plans.incremental import FeatureStore
from matchform.plans.leaderboard import rank_forecasters
from matchform.queries.catalog import get_all_queries
from matchform.session import build_session
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import scratch_scope
from matchform.sources.tables import Table
from matchform.streaming import results, xg
from matchform.streaming.runner import LiveTable, TriggerConfig


def ingest_files(feeds: Feeds, output: str) -> None:
    """Add the first download of each new league-season to `raw_files`."""
    season_files.store_first_downloads(feeds.read("result_files"), output)


def load_seasons(feeds: Feeds, output: str) -> None:
    """Load `results` from the first download of each league-season."""
    season_files.SeasonResults(feeds.spark, output).load(feeds.read("result_files"))


def refresh_seasons(feeds: Feeds, output: str) -> None:
    """Refresh each league-season in `results` from its latest valid download."""
    season_files.SeasonResults(feeds.spark, output).refresh(feeds.read("result_files"))


def merge_results(feeds: Feeds, output: str) -> None:
    """Merge a batch from the results feed into `result_versions`."""
    feed_tables.merge_results(feeds.read("results_raw"), output)


def merge_schedule(feeds: Feeds, output: str) -> None:
    """Merge a batch from the schedule feed into `schedule_versions`."""
    feed_tables.merge_schedule(feeds.read("xg_schedule"), output)


def update_features(feeds: Feeds, output: str, window: int) -> None:
    """Apply a batch from both feeds to `current_features` and log changes in `feature_changes`."""
    store = FeatureStore(feeds.spark, output, feeds.read("team_aliases"), window)
    sources = ("results_raw", "xg_schedule")
    store.apply(*map(feeds.read, sources), load_id=feeds.fingerprint(sources))


def show_query(feeds: Feeds, name: str, rows: int) -> None:
    """Print the first rows of a query."""
    get_all_queries()[name](feeds.spark, feeds.folder).show(rows, truncate=False)


def save_query(feeds: Feeds, name: str, output: str) -> None:
    """Write the result of a query as a table of the same name."""
    Table(feeds.spark, f"{output}/{name}").write(
        get_all_queries()[name](feeds.spark, feeds.folder)
    )


JOBS: dict[str, Callable] = {
    "season-features": season_runs.run_seasons,
    "season-evaluation": season_runs.run_season_evaluation,
    "ingest-files": ingest_files,
    "load-seasons": load_seasons,
    "refresh-seasons": refresh_seasons,
    "store-results": feed_tables.store_typed_results,
    "store-team-xg": feed_tables.store_team_xg,
    "export-team-xg": feed_tables.export_sorted_team_xg,
    "store-appearances": feed_tables.store_appearances,
    "merge-results": merge_results,
    "merge-schedule": merge_schedule,
    "check": matches.check_feeds,
    "matches": matches.build_matches,
    "features": matches.build_features,
    "update-features": update_features,
    "known-features": matches.build_known_features,
    "lineup-features": matches.build_lineup_features,
    "evaluate": forecasting.evaluate_pooled,
    "forecast-upcoming": forecasting.forecast_upcoming,
    "compare-models": forecasting.compare_players_and_teams,
    "compare-boosting": forecasting.compare_boosting_and_aggregates,
    "boosted-model": forecasting.forecast_with_boosting,
    "player-effects": forecasting.forecast_from_starters,
    "tuned-model": forecasting.forecast_with_tuning,
    "forecast-lineups": forecasting.forecast_expected_lineups,
    "leaderboard": rank_forecasters,
    "follow-files": results.follow_season_files,
    "follow-results": results.follow_results,
    "follow-bookmaker": results.follow_bookmaker_loss,
    "follow-matches": xg.follow_matches,
    "follow-form": xg.follow_team_form,
    "follow-shots": xg.follow_shots,
    "show": show_query,
    "save": save_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="matchform", description="Soccer match analytics."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        params = inspect.signature(job).parameters
        add_arg = commands.add_parser(
            name, help=doc.splitlines()[0], description=doc
        ).add_argument
        add_arg("--feeds", required=True, help="folder that holds the feeds")
        add_arg(
            "--local-cores", type=int, help="run on this machine with this many cores"
        )
        if "name" in params:
            add_arg(
                "name",
                choices=get_all_queries(),
                metavar="query",
                help="one of %(choices)s",
            )
        else:
            add_arg(
                "--builtin-lookups",
                action="store_true",
                help="for missing aliases and codes",
            )
        if "rows" in params:
            add_arg("--rows", type=int, default=20, help="how many rows to print")
        if "output" in params:
            add_arg(
                "--output",
                required=True,
                help="folder for the tables that the job writes",
            )
        if "window" in params:
            add_arg(
                "--window",
                type=int,
                default=DEFAULT_WINDOW,
                help="games in the form window",
            )
        if "leagues" in params:
            add_arg(
                "--league",
                dest="leagues",
                action="append",
                help="repeatable; default: all",
            )
            add_arg(
                "--season",
                dest="seasons",
                action="append",
                help="repeatable; default: all",
            )
        if "strict" in params:
            add_arg(
                "--strict",
                action="store_true",
                help="stop on unknown names and missing xG",
            )
        if "pace" in params:
            add_arg(
                "--interval",
                help="keep running, with a batch every '1 minute' or the like",
            )
            add_arg(
                "--files-per-batch", type=int, help="most files of a feed in one batch"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status, which is 1 if data is missing or invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "window", DEFAULT_WINDOW) < 1:
        parser.error("--window must be at least 1")
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    spark = build_session(f"matchform {args.job}", args.local_cores)

    job_kwargs = {name: value for name, value in vars(args).items() if name in params}
    job_kwargs["feeds"] = Feeds(
        spark, args.feeds, getattr(args, "builtin_lookups", False)
    )
    if "pace" in params:
        job_kwargs["pace"] = TriggerConfig(args.interval, args.files_per_batch)
    try:
        with scratch_scope(spark), raising_schema_errors():
            job_result = job(**job_kwargs)
            if isinstance(job_result, LiveTable):
                job_result.wait()
    except (DataError, FileNotFoundError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
