"""Schema and not-null checks that prevent silent data loss from malformed feed files.

A reader with an explicit schema fills missing columns with nulls. Such a row would be selected as
the latest version of its key and then dropped as incomplete. Every file is therefore checked for
its columns, which needs only its footer or first line, and every row for null identifying fields.
"""

import csv
import io
import json
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.errors import SchemaError, schema_check
from matchform.session import run_concurrently, repartition_across_cores
from matchform.sources.folders import resolve_arrow_filesystem, tasks_can_open
from matchform.sources.schemas import NON_NULLABLE_COLUMNS, column_names

# Checking up to this many files on the driver is faster than launching a Spark job.
MAX_FILES_ON_DRIVER = 8


def require_columns(
    spark: SparkSession, feed: str, files: list[str], file_format: str
) -> None:
    """Raise a `SchemaError` naming the first file that is missing a declared column."""

    def check_with_spark(file: str) -> str | None:
        return _fault(feed, file, _read_columns_with_spark(spark, file, file_format))

    files = sorted(files)
    if files and not tasks_can_open(files[0]):
        errors = run_concurrently(
            spark, *(partial(check_with_spark, file) for file in files)
        )
    elif len(files) <= MAX_FILES_ON_DRIVER:
        errors = (
            _fault(feed, file, _read_columns_with_arrow(file, file_format))
            for file in files
        )
    else:
        files_df = repartition_across_cores(
            spark.createDataFrame(pa.table({"file": files})), "file"
        )
        errors_df = files_df.select(
            _file_schema_error(feed, file_format, F.col("file")).alias("fault")
        )
        errors = errors_df.agg(F.min("fault")).first()
    if error := next(filter(None, errors), None):
        raise SchemaError(error)


def with_schema_check(stream_df: DataFrame, feed: str, file_format: str) -> DataFrame:
    """Add a check that fails the stream when an input file is missing a declared column."""
    error = _file_schema_error(feed, file_format, F.col("_metadata.file_path"))
    checked_df = stream_df.withColumn("_fault", error)
    return checked_df.filter(
        schema_check(F.col("_fault").isNotNull(), F.col("_fault"))
    ).drop("_fault")


def with_not_null_check(rows: DataFrame, feed: str) -> DataFrame:
    """Add a check that fails a file scan on a null ID, arrival time or other non-nullable column.

    The check is a filter, so it needs no extra pass and does not block predicate pushdown.
    """
    null_column = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in NON_NULLABLE_COLUMNS[feed])
    )
    error = F.format_string(
        "%s has a row without a valid %s", "_metadata.file_path", null_column
    )
    return rows.filter(schema_check(null_column.isNotNull(), error))


def _file_schema_error(feed: str, file_format: str, file: Column) -> Column:
    @F.arrow_udf("string")
    def find_schema_errors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        error_cache: dict[str, str | None] = {}
        for files in map(pa.Array.dictionary_encode, batches):
            paths = files.dictionary.to_pylist()
            for path in set(paths) - error_cache.keys():
                error_cache[path] = _fault(
                    feed, path, _read_columns_with_arrow(path, file_format)
                )
            yield pa.array(map(error_cache.get, paths), pa.string()).take(files.indices)

    # Mark as nondeterministic, or later filters could run first and drop all of a file's rows
    # before it is checked.
    return find_schema_errors.asNondeterministic()(file)


def _fault(feed: str, file: str, columns: Iterable[str]) -> str | None:
    """Return an error message listing missing columns, or None if the file is valid or empty."""
    # A partition directory such as `season=2022-2023` supplies that column for the files in it.
    missing, is_empty = [
        name for name in column_names(feed) if f"/{name}=" not in file
    ], True
    for column in columns:
        missing, is_empty = [name for name in missing if name != column.lower()], False
        if not missing:
            return None
    return None if is_empty else f"{file} lacks the columns {missing} of {feed}"


def _read_columns_with_spark(
    spark: SparkSession, file: str, file_format: str
) -> list[str]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).toString()
    return spark.read.format(file_format).option("header", True).load(path).columns


def _read_columns_with_arrow(file: str, file_format: str) -> Iterator[str]:
    """Yield a file's column names. JSON may omit null fields, so yield the keys of every record."""
    file_system, path = resolve_arrow_filesystem(file)
    if file_format == "parquet":
        yield from pq.read_schema(path, filesystem=file_system).names
        return
    with io.TextIOWrapper(
        file_system.open_input_stream(path), "utf-8-sig", "replace"
    ) as text:
        lines = filter(str.strip, text)
        if file_format == "csv":
            yield from next(csv.reader(lines), [])
        else:
            yield from (name for line in lines for name in json.loads(line))
