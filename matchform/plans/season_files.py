"""Jobs that land, store, load and refresh downloaded season files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.downloads import FETCH_ORDER, get_earliest_downloads
from matchform.plans.merges import Revision
from matchform.session import run_concurrently
from matchform.sources import season_csv
from matchform.sources.landing import LandingZone
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize
from matchform.sources.tables import Table

# Each league-season partition is only a few kilobytes. Above this many partitions, creating and
# listing the directories takes longer than processing the rows.
MAX_SEASON_FOLDERS = 1000


def scan_files(downloads_df: DataFrame, output: str) -> DataFrame:
    """Write the downloads to the landing zone and return all their rows as text.

    Writes `landing`, and `incomplete_files` for files missing a required column.
    """
    spark = downloads_df.sparkSession
    landed_df = LandingZone(spark, f"{output}/landing").land(downloads_df)
    parsed_df = materialize(season_csv.parse_files(landed_df))
    incomplete_df = parsed_df.filter(F.col("missing_columns") != "")
    Table(spark, f"{output}/incomplete_files", key=["file_id"]).insert_missing(
        incomplete_df.select(*season_csv.FILE_COLUMNS, "missing_columns")
    )
    return season_csv.select_text_lines(parsed_df)


def store_first_downloads(downloads_df: DataFrame, output: str) -> Table:
    """Insert the earliest download of each league-season not already in `raw_files`.

    Raw bytes are preserved even if they cannot be parsed, and stored files are never overwritten.
    """
    raw_table = Table(
        downloads_df.sparkSession,
        f"{output}/raw_files",
        key=SEASON_KEY,
        partition_by=SEASON_KEY,
    )
    return raw_table.insert_missing(get_earliest_downloads(downloads_df))


class SeasonResults:
    """Typed results by league and season, with each league-season loaded from a single file.

    `results` holds the rows, `sources` tracks the source file of each league-season, and
    `rejected_files` lists invalid files with the rejection reason.

    If the initial load has more than `MAX_SEASON_FOLDERS` league-seasons, `results` is partitioned
    by league hash and season, and sorted by league within each partition.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._landing = LandingZone(spark, f"{output}/landing")
        self.results = Table(
            spark, f"{output}/results", key=SEASON_KEY, partition_by=SEASON_KEY
        )
        self.sources = Table(spark, f"{output}/sources", key=SEASON_KEY)
        self.rejected_files = Table(spark, f"{output}/rejected_files", key=["file_id"])

    def load(self, downloads_df: DataFrame) -> None:
        """Land and load the earliest download of each league-season, like a fetch-once cache.

        League-seasons that already have a stored or rejected file are skipped.
        """
        for table in (self.sources, self.rejected_files):
            if table.version():
                processed_seasons_df = materialize(
                    table.read().select(*SEASON_KEY).distinct()
                )
                downloads_df = downloads_df.join(
                    processed_seasons_df, list(SEASON_KEY), "left_anti"
                )
        self.refresh(self._landing.land(get_earliest_downloads(downloads_df)))

    def refresh(self, downloads_df: DataFrame) -> None:
        """Overwrite each league-season that has a valid file newer than the stored one.

        Stored and previously rejected files are not parsed again.
        """
        parsed_df = materialize(
            season_csv.parse_files(self._worth_reading(downloads_df))
        )
        validation_df = materialize(season_csv.validate_files(parsed_df))
        is_valid = F.col("reason").isNull()

        def load_valid_files() -> None:
            valid_df = validation_df.filter(is_valid).select(*season_csv.FILE_COLUMNS)
            revision = Revision.of(self.sources, valid_df, FETCH_ORDER)
            results_df = season_csv.select_typed_lines(parsed_df).join(
                revision.incoming, "file_id", "left_semi"
            )
            if (
                not self.results.version()
                and revision.incoming.count() > MAX_SEASON_FOLDERS
            ):
                self.results.write(results_df, hashed=["league"])
            else:
                self.results.replace(results_df, clear=revision.incoming)
            revision.commit()

        run_concurrently(
            self._spark,
            load_valid_files,
            lambda: self.rejected_files.insert_missing(validation_df.filter(~is_valid)),
        )

    def summary(self) -> DataFrame:
        """Return each league-season's source file, result counts by outcome and latest match date."""
        results_df = self.results.read().select(
            *SEASON_KEY, "file_id", "match_date", "result"
        )
        files_df = self.sources.read().select(*SEASON_KEY, "file_id")
        outcomes = {"n_home": "H", "n_draw": "D", "n_away": "A"}
        return (
            results_df.unionByName(files_df, allowMissingColumns=True)
            .groupBy(*files_df.columns)
            .agg(
                F.count("match_date").alias("n_results"),
                *(
                    F.count_if(F.col("result") == code).alias(name)
                    for name, code in outcomes.items()
                ),
                F.max("match_date").alias("last_date"),
            )
        )

    def _worth_reading(self, downloads_df: DataFrame) -> DataFrame:
        rejected_df = self.rejected_files.read_near(downloads_df)
        stored_df = self.sources.read_near(downloads_df)
        return downloads_df.join(rejected_df, "file_id", "left_anti").join(
            stored_df, "file_id", "left_anti"
        )
