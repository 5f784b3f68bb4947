"""Merge-on-read Parquet tables with atomic commits.

Overwriting a Parquet directory in place deletes before it writes, so a crash in between loses
data. A `Table` never overwrites files: it consists of a base directory plus patches that hold only
the changed keys, and a change becomes visible once its commit log entry (`note`) is written.
Assumes a single writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.errors import SchemaError, raising_schema_errors
from matchform.session import run_concurrently
from matchform.sources.folders import CommitLog

MAX_PATCHES = 8

# A read that touches more partitions than this gains little from pruning with an IN filter.
MAX_FOLDERS_IN_FILTER = 1000

# High-cardinality columns are partitioned by hash bucket rather than by value.
HASHED_COLUMNS = ("game_id", "team")
NUM_HASH_BUCKETS = 16

# A long-running writer deletes its own superseded data once it is this many commits old.
RETAINED_COMMITS = 100


class Table:
    """A versioned Parquet table. Readers need only the path; metadata is stored with each commit.

    `key` is the upsert key, which may identify one row or a whole league-season. `partition_by`
    creates one partition per value of a string column, or per month of `match_date`. Rows
    partitioned by one of the `HASHED_COLUMNS` are also sorted by it, so lookups can skip most
    Parquet pages. If a key is set, it must include the partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        if key and not set(partition_by) <= set(key):
            raise ValueError(
                f"The key {key} must include the partition columns {partition_by}"
            )
        self.spark = spark
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist yet."""
        return self._log.version()

    def label(self) -> str | None:
        """Return the label of the last write, or None if the table has changed since."""
        note = self._log.latest()
        return note and note["label"]

    def folders(self) -> list[str]:
        """Return the active data directories, base first. Others under `data/` may be expired."""
        return [
            self._log.path(name)
            for name in _get_data_folders(self._log.require_latest())
        ]

    def expire(self, retained: int = RETAINED_COMMITS) -> None:
        """Delete data written by this instance that none of the last `retained` commits uses."""
        if retained < 1:
            raise ValueError("The latest commit must be retained")
        self._log.remove_own(self.version() - retained + 1, _get_data_folders)

    def read(self, **values: object) -> DataFrame:
        """Read the table, filtering rows and pruning partitions by any given column values."""
        note = self._log.require_latest()
        partition_filter = F.lit(True)
        for column in values.keys() & note["partition_by"]:
            partition_value = _partition_value(
                column, F.lit(values[column]), _get_hashed_columns(note)
            )
            partition_filter &= F.col(_folder(column)) == partition_value
        df = self._current(note, partition_filter)
        for column, value in values.items():
            df = df.filter(F.col(column) == value)
        return df

    def read_since(self, day: date) -> DataFrame:
        """Read rows with `match_date` on or after `day`, pruning earlier month partitions."""
        note = self._log.require_latest()
        partition_filter = F.lit(True)
        if "match_date" in note["partition_by"]:
            partition_filter = F.col(_folder("match_date")).cast("date") >= day.replace(
                day=1
            )
        return self._current(note, partition_filter).filter(F.col("match_date") >= day)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` belong to.

        For hash partitions, only rows with the exact column values in `rows` are guaranteed to be
        returned. Before the first write, returns an empty DataFrame with the schema of `rows`.
        """
        note = self._log.latest()
        if note is None:
            return rows.limit(0)
        columns = note["partition_by"]
        if len(columns) == 1 and columns[0] in HASHED_COLUMNS:
            return self._current(note, _build_bucket_filter(columns[0], rows))
        if not columns:
            return self._current(note)
        paths_df = rows.select(F.concat_ws("/", *_partition_columns(note).values()))
        return self._current(
            note, _build_isin_filter(F.concat_ws("/", *map(_folder, columns)), paths_df)
        )

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read rows whose key appears in `rows`. A small key set avoids shuffling the table."""
        return self.read_near(rows).join(
            rows.select(*self.key).distinct(), self.key, "left_semi"
        )

    def write(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        hashed: Sequence[str] = (),
        clustered: bool = False,
    ) -> "Table":
        """Atomically replace the contents of the table with `rows`.

        Partition columns in `hashed` are stored like the `HASHED_COLUMNS`, also in later patches.
        Set `clustered` to skip the shuffle if `rows` is already clustered by the partition columns.
        """
        note = {
            "key": self.key,
            "partition_by": self._partition_by,
            "hashed": list(hashed),
            "schema": rows.schema.jsonValue(),
            "label": label,
        }
        self._rebase(note, rows, follows=self._log.latest(), clustered=clustered)
        return self

    def write_once(self, label: str, build_fn: Callable[[], DataFrame]) -> "Table":
        """Write the result of `build_fn`, unless the latest commit already has this label."""
        return self if self.label() == label else self.write(build_fn(), label)

    def replace(self, rows: DataFrame, clear: DataFrame | None = None) -> "Table":
        """Upsert `rows`, replacing all existing rows with the same keys.

        Existing rows whose key appears in `clear` are deleted, even if `rows` has no replacement.
        Only the change is written, and an empty change creates no commit.
        """
        note = self._log.latest()
        if note is None:
            return self.write(rows)
        if not note["key"]:
            raise ValueError(f"{self._log.root} has no key to replace rows by")
        schema = StructType.fromJson(note["schema"])
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise SchemaError(
                f"{self._log.root} holds {schema.simpleString()}, not {rows.dtypes}"
            )

        patch_df = rows.withColumn("_cleared", F.lit(False))
        if clear is not None:
            tombstones_df = clear.select(*note["key"], F.lit(True).alias("_cleared"))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        patch_name = self._save(note, patch_df)
        if not self._load(note, patch_name).isEmpty():
            self._add_patch(note, patch_name)
        return self

    def insert_missing(self, rows: DataFrame) -> "Table":
        """Insert the rows whose key is not in the table yet."""
        if not self.version():
            return self.write(rows)
        existing_keys_df = self.read_matching(rows).select(*self.key).distinct()
        return self.replace(
            rows.join(existing_keys_df, self.key, "left_anti").select(*rows.columns)
        )

    def _add_patch(self, note: dict, name: str) -> None:
        """Commit a patch. Past `MAX_PATCHES`, compact patches into one, or the base if large."""
        new_note = {**note, "patches": [*note["patches"], name], "label": None}
        if len(new_note["patches"]) <= MAX_PATCHES:
            self._log.commit(new_note, follows=note)
        elif 2 * sum(map(self._log.size_of, new_note["patches"])) < self._log.size_of(
            note["base"]
        ):
            compacted_patch = self._save(note, self._newest_patch_rows(new_note))
            self._log.commit({**new_note, "patches": [compacted_patch]}, follows=note)
        else:
            self._rebase(new_note, self._current(new_note), follows=note)
        self.expire()

    def _rebase(
        self, note: dict, rows: DataFrame, follows: dict | None, clustered: bool = False
    ) -> None:
        base = self._save(note, rows, clustered)
        self._log.commit({**note, "base": base, "patches": []}, follows)

    def _current(
        self, note: dict, partition_filter: Column | str = "true"
    ) -> DataFrame:
        df = self._load(note, note["base"]).filter(partition_filter)
        if note["patches"]:
            changes_df = self._newest_patch_rows(note, partition_filter)
            unchanged_df = df.join(
                changes_df.select(*note["key"]).distinct(), note["key"], "left_anti"
            )
            df = unchanged_df.unionByName(changes_df.filter(~F.col("_cleared")))
        return df.select(*StructType.fromJson(note["schema"]).names)

    def _newest_patch_rows(
        self, note: dict, partition_filter: Column | str = "true"
    ) -> DataFrame:
        patch_dfs = [
            self._load(note, name).filter(partition_filter) for name in note["patches"]
        ]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        changes_df = reduce(
            DataFrame.unionByName,
            (
                patch_df.withColumn("_patch", F.lit(i))
                for i, patch_df in enumerate(patch_dfs)
            ),
        )
        latest_df = changes_df.groupBy(*note["key"]).agg(
            F.max("_patch").alias("_patch")
        )
        return changes_df.join(latest_df, latest_df.columns, "left_semi").drop("_patch")

    def _save(self, note: dict, rows: DataFrame, clustered: bool = False) -> str:
        name = self._log.fresh_name()
        partition_columns = _partition_columns(note)
        rows = rows.withColumns(partition_columns)
        if partition_columns and not clustered:
            # Rebalance to write one file per typical partition and split skewed ones across tasks.
            rows = rows.hint("rebalance", *partition_columns)
        if hashed := [
            column
            for column in note["partition_by"]
            if column in _get_hashed_columns(note)
        ]:
            rows = rows.sortWithinPartitions(*partition_columns, *hashed)
        with raising_schema_errors():
            rows.write.parquet(
                self._log.path(name), partitionBy=list(partition_columns)
            )
        return name

    def _load(self, note: dict, name: str) -> DataFrame:
        schema = StructType.fromJson(note["schema"]).add("_cleared", "boolean")
        for column in note["partition_by"]:
            schema.add(_folder(column), "string")
        return self.spark.read.schema(schema).parquet(self._log.path(name))


def write_all(dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Write independent tables concurrently."""
    spark = next(iter(dfs_by_table)).spark
    run_concurrently(
        spark, *(partial(table.write, df) for table, df in dfs_by_table.items())
    )


def _get_data_folders(note: dict) -> list[str]:
    return [note["base"], *note["patches"]]


def _build_isin_filter(column: Column, values: DataFrame) -> Column:
    """Build an IN filter on `column`, or an always-true filter if there are too many values."""
    distinct_values = [
        value for (value,) in values.distinct().take(MAX_FOLDERS_IN_FILTER)
    ]
    return (
        column.isin(distinct_values)
        if len(distinct_values) < MAX_FOLDERS_IN_FILTER
        else F.lit(True)
    )


def _build_bucket_filter(column: str, rows: DataFrame) -> Column:
    """Like `_build_isin_filter`, but filter on both a hashed column and its hash bucket."""
    pairs_df = rows.select(column, _partition_value(column, F.col(column))).distinct()
    bucket_by_value = dict(pairs_df.take(MAX_FOLDERS_IN_FILTER))
    if len(bucket_by_value) == MAX_FOLDERS_IN_FILTER:
        return F.lit(True)
    return F.col(_folder(column)).isin(*set(bucket_by_value.values())) & F.col(
        column
    ).isin(*bucket_by_value)


def _folder(column: str) -> str:
    return f"{column}_folder"


def _get_hashed_columns(note: dict) -> list[str]:
    return [*HASHED_COLUMNS, *note.get("hashed", ())]


def _partition_columns(note: dict) -> dict[str, Column]:
    return {
        _folder(name): _partition_value(name, F.col(name), _get_hashed_columns(note))
        for name in note["partition_by"]
    }


def _partition_value(
    column: str, value: Column, hashed: Sequence[str] = HASHED_COLUMNS
) -> Column:
    """Derive a partition value: a month, hash bucket or short ASCII slug.

    The original value is preserved in the source column.
    """
    if column == "match_date":
        return F.trunc(value, "month").cast("string")
    if column in hashed:
        return F.pmod(F.xxhash64(value.cast("string")), NUM_HASH_BUCKETS).cast("string")
    encoded_prefix = F.left(F.url_encode(value), F.lit(64))
    return F.concat(encoded_prefix, F.lit("_"), F.hex(F.crc32(value.cast("binary"))))
