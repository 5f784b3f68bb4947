"""Downloaded season files, and the runs that build each league-season's features from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import downloads
from matchform.operators.form import DEFAULT_WINDOW
from matchform.plans import season_files, season_runs
from matchform.queries.loads import INITIAL_LOAD_CUTOFF, split_at_cutoff
from matchform.sources.feeds import Feeds
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import new_scratch_path


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each load request with its feed path, cache name and whether it still needs fetching."""
    feeds = Feeds(spark, data_dir)
    return downloads.source_manifest(
        feeds.read("load_requests"),
        feeds.read("league_codes"),
        feeds.read("result_files"),
    )


def scan_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of every downloaded CSV as strings, resolving columns by header name."""
    files_df = Feeds(spark, data_dir).read("result_files")
    return season_files.scan_files(files_df, new_scratch_path(spark))


def result_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit downloads for missing columns, invalid dates and duplicates of the previous file."""
    return downloads.audit_downloads(Feeds(spark, data_dir).read("result_files"))


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed results and odds from each league-season's first download, if it is valid."""
    store = season_files.SeasonResults(spark, new_scratch_path(spark))
    store.load(Feeds(spark, data_dir).read("result_files"))
    return store.results.read().drop("file_id")


def refresh_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each league-season from its first to its latest valid file and return the results."""
    files_df = Feeds(spark, data_dir).read("result_files")
    store = season_files.SeasonResults(spark, new_scratch_path(spark))
    store.refresh(downloads.get_earliest_downloads(files_df))
    store.refresh(files_df)
    return store.results.read()


def ingest_once(
    spark: SparkSession, data_dir: str, cutoff: str = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Report a write-once raw store's files and skip counts after an initial and a full load."""
    files_df = Feeds(spark, data_dir).read("result_files")
    output_path = new_scratch_path(spark)
    initial_df, _ = split_at_cutoff(files_df, "fetched_at", cutoff)
    season_files.store_first_downloads(initial_df, output_path)
    stored_df = season_files.store_first_downloads(files_df, output_path).read()
    checksums_df = stored_df.select(
        *SEASON_KEY,
        "file_id",
        "fetched_at",
        F.length("file_bytes").cast("bigint").alias("n_bytes"),
        F.sha2("file_bytes", 256).alias("content_sha256"),
    )
    skip_counts_df = files_df.groupBy(*SEASON_KEY).agg(
        (F.count("*") - 1).alias("n_skipped")
    )
    return checksums_df.join(skip_counts_df, list(SEASON_KEY))


def season_features(
    spark: SparkSession,
    data_dir: str,
    leagues: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Build features for league-seasons that pass all quality gates, resetting form in each."""
    feeds = Feeds(spark, data_dir)
    output_path = new_scratch_path(spark)
    return season_runs.run_seasons(
        feeds, output_path, leagues, seasons, window
    ).features.read()


def season_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each league-season's failed quality gate, if any, and its row counts per stage."""
    runs = season_runs.run_seasons(Feeds(spark, data_dir), new_scratch_path(spark))
    return runs.report.read().drop("reason")


def season_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each league-season's form model against the bookmaker on its last 20% of matches."""
    return season_runs.run_season_evaluation(
        Feeds(spark, data_dir), new_scratch_path(spark)
    ).read()
