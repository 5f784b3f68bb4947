"""Split a feed into an initial and an incremental load, for queries that replay both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INITIAL_LOAD_CUTOFF = "2023-01-01 00:00:00"


def split_at_cutoff(
    df: DataFrame, timestamp_col: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows by `timestamp_col` into those before the cutoff and those at or after it."""
    is_initial = F.col(timestamp_col) < F.lit(cutoff).cast("timestamp_ntz")
    return df.filter(is_initial), df.filter(~is_initial)
