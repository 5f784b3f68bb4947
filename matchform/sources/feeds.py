"""Batch and streaming readers that enforce the declared schemas of the raw feeds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.functions.naming import CACHE_NAME_PATTERN, league_cache_key
from matchform.sources import validation
from matchform.sources.defaults import LOOKUPS
from matchform.sources.folders import Folder, tasks_can_open
from matchform.sources.schemas import FEED_SCHEMAS

FORMATS = ("parquet", "json", "csv")
CACHE_FOLDER = "result_files"


@dataclass(frozen=True)
class Feeds:
    """A folder with one file or subfolder per feed, named `<feed>.parquet`, `.json` or `.csv`.

    Season files may instead be stored under their cache names in a `result_files` subfolder.
    Missing league codes and team aliases fall back to defaults only if `builtin_lookups` is set.
    """

    spark: SparkSession
    folder: str
    builtin_lookups: bool = False

    def read(self, feed: str) -> DataFrame:
        """Read a feed with exactly its declared columns.

        Missing columns raise immediately. Null keys raise lazily, when the row is read.
        """
        if source := self._find(feed):
            return read_feed(self.spark, feed, *source)
        if feed in LOOKUPS and self.builtin_lookups:
            return self.spark.createDataFrame(
                list(LOOKUPS[feed].items()), FEED_SCHEMAS[feed]
            )
        folder = Folder(self.spark, self.folder)
        if feed == "result_files" and folder.holds(CACHE_FOLDER):
            return read_cached_files(
                folder.path(CACHE_FOLDER), self.read("league_codes")
            )
        raise FileNotFoundError(f"{self.folder} holds no feed named {feed}")

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet or JSON feed as a file stream, validating each incoming file."""
        _, file_format = self._find(feed) or (None, None)
        if file_format not in ("parquet", "json"):
            raise FileNotFoundError(
                f"{self.folder} holds no Parquet or JSON feed named {feed}"
            )
        reader = self.spark.readStream.format(file_format).schema(
            self.read(feed).schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams treat a plain path as a directory. A glob also matches a single file.
        df = reader.load(f"{self.folder}/{feed}[.]{file_format}")
        if tasks_can_open(Folder(self.spark, self.folder).uri(f"{feed}.{file_format}")):
            df = validation.with_schema_check(df, feed, file_format)
        return validation.with_not_null_check(df, feed)

    def fingerprint(self, feeds: Sequence[str]) -> str:
        """Return a hash of the path, size and modification time of every file in these feeds."""
        paths = [path for path, _ in filter(None, map(self._find, feeds))]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(F.zeroifnull(digest))).first()[0]

    def _find(self, feed: str) -> tuple[str, str] | None:
        folder = Folder(self.spark, self.folder)
        for file_format in FORMATS:
            if folder.holds(f"{feed}.{file_format}"):
                return folder.path(f"{feed}.{file_format}"), file_format
        return None


def read_feed(spark: SparkSession, feed: str, path: str, file_format: str) -> DataFrame:
    """Read one feed export, resolving columns by name and applying the declared types."""
    schema = StructType.fromDDL(FEED_SCHEMAS[feed])
    if file_format == "csv":
        # An explicit schema would bind CSV columns by position.
        df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    else:
        df = spark.read.format(file_format).schema(schema).load(path)
    validation.require_columns(spark, feed, df.inputFiles(), file_format)
    if file_format == "csv":
        df = df.select(
            *(F.col(field.name).try_cast(field.dataType) for field in schema)
        )
    return validation.with_not_null_check(df, feed)


def read_cached_files(cache_dir: str, league_codes_df: DataFrame) -> DataFrame:
    """Read a directory of cached season files into the `result_files` feed schema.

    League and season are parsed from the file name. For leagues missing from the lookup table,
    underscores in the name are converted back to spaces.
    """
    file_name = F.col("_metadata.file_name")
    files_df = league_codes_df.sparkSession.read.format("binaryFile").load(cache_dir)
    parsed_df = files_df.filter(file_name.rlike(CACHE_NAME_PATTERN)).select(
        F.xxhash64(file_name, "modificationTime").alias("file_id"),
        F.regexp_extract(file_name, CACHE_NAME_PATTERN, 1).alias("spelling"),
        F.regexp_extract(file_name, CACHE_NAME_PATTERN, 2).alias("season"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.col("content").alias("file_bytes"),
    )
    lookup_df = league_codes_df.groupBy(
        league_cache_key(F.col("league")).alias("spelling")
    ).agg(F.min("league").alias("league"))
    league = F.coalesce("league", F.translate("spelling", "_", " ")).alias("league")
    return parsed_df.join(lookup_df, "spelling", "left").select(
        "file_id", league, "season", "fetched_at", "file_bytes"
    )
