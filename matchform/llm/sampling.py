"""Deterministic, size-bounded sampling for classifier training, independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def oversampling_rate(target_rows: int, total_rows: int) -> float:
    """Return a sampling rate very likely to yield at least `target_rows`, with little excess."""
    return (target_rows + 6 * target_rows**0.5 + 10) / max(total_rows, 1)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest key hashes. A scan filter keeps the sort small."""
    key_hash = hash_uniform(key)
    candidates = df.filter(key_hash < oversampling_rate(max_rows, df.count()))
    return candidates.orderBy(key_hash).limit(max_rows)
