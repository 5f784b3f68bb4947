"""Request manifests and download audits for season files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.naming import cache_name, feed_path, season_code
from matchform.operators.keyed import get_earliest_per_key
from matchform.operators.ordering import with_bounded_window
from matchform.sources import season_csv
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize

FETCH_ORDER = ("fetched_at", "file_id")


def get_earliest_downloads(files: DataFrame) -> DataFrame:
    """Return the earliest download per league-season, which is the one a fetch-once cache keeps."""
    return get_earliest_per_key(files, SEASON_KEY, FETCH_ORDER)


def source_manifest(
    requests: DataFrame, league_codes: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each request's status (invalid, cached or to fetch), feed path and cache name."""
    cached = materialize(
        files.select(*SEASON_KEY, F.lit(True).alias("is_cached")).distinct()
    )
    league = F.col("league")
    season = F.col("season")
    league_code = F.col("league_code")
    resolved = requests.join(league_codes, "league", "left").join(
        cached, list(SEASON_KEY), "left"
    )
    error_status = F.when(league_code.isNull(), "unknown_league").when(
        season_code(season).isNull(), "bad_season"
    )
    cache_status = F.when(F.col("is_cached"), "cached").otherwise("to_fetch")
    return resolved.select(
        "request_id",
        "league_code",
        season_code(season).alias("season_code"),
        F.coalesce(error_status, cache_status).alias("status"),
        feed_path(season, league_code).alias("feed_path"),
        F.when(error_status.isNull(), cache_name(league, season)).alias("cache_name"),
    )


def audit_downloads(files: DataFrame) -> DataFrame:
    """Validate each download and flag duplicates of the previous one for the same league-season.

    Consecutive downloads are compared by SHA-256 to avoid shuffling the file contents.
    """
    digests = files.select(
        *season_csv.FILE_COLUMNS,
        F.length("file_bytes").cast("bigint").alias("n_bytes"),
        F.sha2("file_bytes", 256).alias("digest"),
    )
    change_flags = with_bounded_window(
        digests,
        FETCH_ORDER,
        SEASON_KEY,
        depth=1,
        columns=lambda window_spec: {
            "is_unchanged": F.lag("digest")
            .over(window_spec)
            .eqNullSafe(F.col("digest"))
        },
    )
    validation_results = season_csv.validate_files(season_csv.parse_files(files))
    return validation_results.join(change_flags, list(season_csv.FILE_COLUMNS)).select(
        "file_id",
        *SEASON_KEY,
        "n_bytes",
        "missing_columns",
        "n_lines",
        "n_bad_dates",
        F.col("reason").isNull().alias("is_usable"),
        "is_unchanged",
    )
