"""Top-N row selection per key.

Spark plans a filter on `row_number` as a limit on both sides of the shuffle, so each input
partition shuffles at most N rows per key, regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based `row_no`."""
    row_no = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("row_no", row_no).filter(F.col("row_no") <= limit)


def get_earliest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row when sorted by `order`."""
    return first_rows(rows, key, order, 1).drop("row_no")


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the last row when sorted by `order`."""
    return first_rows(rows, key, [F.desc(column) for column in order], 1).drop("row_no")
