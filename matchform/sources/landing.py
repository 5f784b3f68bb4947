"""Landing zone that stores downloaded season files as plain CSV files, one per download."""

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.session import repartition_across_cores
from matchform.sources.folders import Folder, resolve_arrow_filesystem
from matchform.sources.season_csv import FILE_COLUMNS
from matchform.sources.tables import Table

# Runs over a few seasons read only their subfolders. Above this limit, scan the whole folder.
MAX_NAMED_SUBFOLDERS = 1000


class LandingZone:
    """Stores raw files unmodified under `files`, with their metadata in the `catalog` table.

    Spark has no whole-file writer, so tasks write the files directly, each attempt to its own
    subfolder. A file is committed once the catalog lists it, and only successful attempts are
    listed. Orphaned files from lost executors or aborted jobs are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._catalog = Table(spark, self._folder.path("catalog"), key=["file_id"])

    def land(self, downloads: DataFrame) -> DataFrame:
        """Write any new downloads, then read all the given downloads back from the landing zone."""
        new_df = downloads.join(
            self._catalog.read_near(downloads), "file_id", "left_anti"
        )
        new_df = new_df.withColumn("n_bytes", F.length("file_bytes"))
        catalog_schema = new_df.drop("file_bytes").schema.add("landed_as", "string")
        write = partial(_write_files, self._folder.create_subfolder("files"))
        self._catalog.replace(
            repartition_across_cores(new_df, "file_id").mapInArrow(
                write, catalog_schema
            )
        )
        return self._read(self._catalog.read().join(downloads, "file_id", "left_semi"))

    def read(self) -> DataFrame:
        """Read all landed files into the `result_files` feed schema."""
        return self._read(self._catalog.read())

    def _read(self, catalog_df: DataFrame) -> DataFrame:
        subfolders_df = catalog_df.select(
            F.substring_index("landed_as", "/", 1)
        ).distinct()
        subfolders = [
            f"files/{name}" for (name,) in subfolders_df.take(MAX_NAMED_SUBFOLDERS + 1)
        ]
        if not 0 < len(subfolders) <= MAX_NAMED_SUBFOLDERS:
            subfolders = ["files"]
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self._folder.path(name) for name in subfolders]).select(
            F.substring_index("path", "/", -2).alias("landed_as"), "content"
        )
        # The scan skips empty files. Any other missing file indicates data loss.
        content = F.coalesce(
            "content",
            F.when(F.col("n_bytes") == 0, F.lit(b"")),
            F.raise_error(
                F.format_string("The landed file %s is missing", "landed_as")
            ),
        )
        return catalog_df.join(files_df, "landed_as", "left").select(
            *FILE_COLUMNS, content.alias("file_bytes")
        )


def _write_files(
    uri: str, downloads: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each download and yield batches with `file_bytes` replaced by the `landed_as` path."""
    file_system, root = resolve_arrow_filesystem(uri)
    for batch in downloads:
        subfolder = uuid.uuid4().hex
        file_system.create_dir(f"{root}/{subfolder}")
        names = [
            f"{subfolder}/{file_id}.csv" for file_id in batch["file_id"].to_pylist()
        ]
        for name, content in zip(names, batch["file_bytes"]):
            with file_system.open_output_stream(f"{root}/{name}") as file:
                file.write(content.as_buffer())
        yield batch.drop_columns("file_bytes").append_column(
            "landed_as", pa.array(names)
        )
