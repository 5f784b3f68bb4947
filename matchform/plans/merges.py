"""Batch upserts that keep the latest version of each key.

Batches may arrive out of order, overlap, or be retried after a failure. Existing rows are filtered
to the batch's keys before any other processing, so a small batch shuffles little data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators.keyed import get_latest_per_key
from matchform.sources.scratch import materialize
from matchform.sources.tables import Table


@dataclass(frozen=True)
class Revision:
    """An upsert that has been computed but not yet committed.

    Update derived tables first and call `commit` last. If the job fails in between, the retry
    detects the same changes and repairs the derived tables.

    For a partitioned table, `stored` and anything derived from it cover only affected partitions.
    """

    table: Table
    stored: DataFrame
    incoming: DataFrame

    @classmethod
    def of(cls, table: Table, batch_df: DataFrame, order: Sequence[str]) -> "Revision":
        """Stage each key's latest batch row by `order`, if it is new or newer than the stored row."""
        latest_df = materialize(get_latest_per_key(batch_df, table.key, order))
        stored_df = table.read_near(latest_df)
        if not table.version():
            return cls(table, stored_df, latest_df)

        version = F.struct(*order)
        stored_version = F.col("_held")
        matched_df = stored_df.join(latest_df, table.key, "left_semi")
        joined_df = latest_df.join(
            matched_df.select(*table.key, version.alias("_held")), table.key, "left"
        )
        incoming_df = joined_df.filter(
            stored_version.isNull() | (version > stored_version)
        ).select(*batch_df.columns)
        return cls(table, stored_df, materialize(incoming_df))

    def displaced(self) -> DataFrame:
        """Return the stored rows superseded by incoming rows."""
        return self.stored.join(self.incoming, self.table.key, "left_semi")

    def untouched(self) -> DataFrame:
        """Return the stored rows that remain unchanged."""
        return self.stored.join(self.incoming, self.table.key, "left_anti")

    def both_versions(self) -> DataFrame:
        """Return the old and new versions of every changed row."""
        return self.incoming.unionByName(self.displaced())

    def merged(self) -> DataFrame:
        """Return the stored rows with the upsert applied."""
        return self.incoming.unionByName(self.untouched())

    def commit(self) -> None:
        """Upsert the incoming rows into the table."""
        self.table.replace(self.incoming)


def merge_versions(
    batch_df: DataFrame,
    output_dir: str,
    key: Sequence[str],
    order: Sequence[str],
    summaries: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> Table:
    """Store each key's distinct versions in `history` and its latest in `current`, which is returned.

    `summaries` are aggregates over each key's versions, such as a count, added to `current`.
    They are recomputed from the history, so a retried batch is not double-counted.
    """
    history_table = Table(
        batch_df.sparkSession, f"{output_dir}/history", [*key, *order], partition_by
    )
    current_table = Table(
        batch_df.sparkSession, f"{output_dir}/current", key, partition_by
    )

    def get_latest_records(versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*batch_df.columns), F.struct(*order)).alias(
            "row"
        )
        aggregates = (summary.alias(name) for name, summary in summaries.items())
        return (
            versions_df.groupBy(*key)
            .agg(latest_row, *aggregates)
            .select("row.*", *summaries)
        )

    if not current_table.version():
        return current_table.write(
            get_latest_records(history_table.insert_missing(batch_df.distinct()).read())
        )

    batch_df = materialize(batch_df.distinct())
    keys_df = materialize(batch_df.select(*key).distinct())
    latest_df = get_latest_records(
        history_table.insert_missing(batch_df)
        .read_near(batch_df)
        .join(keys_df, current_table.key, "left_semi")
    )
    return current_table.replace(
        latest_df.subtract(
            current_table.read_matching(batch_df).select(*latest_df.columns)
        )
    )
