"""Skew-aware partitioning that reuses one shuffle across several transformations."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# No real player or game approaches this row count, but placeholder IDs or redelivered rows can.
HOT_KEY_ROWS = 10_000

# Above this many hot keys, skip the broadcast and treat every key as hot.
MAX_BROADCAST_KEYS = 100_000

# A task can sort and aggregate this many rows several times over without spilling.
ROWS_PER_TASK = 400_000

Transform = Callable[[DataFrame], DataFrame]


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores, with up to about `ROWS_PER_TASK` rows each.

    Spark relies on a fixed count and compressed sizes, which are poor predictors of task memory.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / (n_cores * ROWS_PER_TASK)))


def per_key(
    rows: DataFrame,
    key: Sequence[str],
    transform: Transform,
    for_hot_keys: Transform | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` with a single shuffle. It must not combine rows from different keys.

    After partitioning by `key`, aggregations and windows on finer keys need no further shuffle.
    That would put each hot key in a single task, so rows are counted per key first. Hot keys use
    Spark's own shuffles, which partially aggregate and distribute them by the finer keys. Pass
    `for_hot_keys` to replace `transform` for them if any step needs a whole key in one task. The
    counts also determine the number of partitions, so task size does not grow with the input.

    If `rows` is expensive to compute, pass `counted` to count instead. It must have at least as
    many rows for each key.
    """
    counted = rows if counted is None else counted
    spark = rows.sparkSession
    for_hot_keys = for_hot_keys or transform
    hot_key = F.when(F.col("count") > HOT_KEY_ROWS, F.struct(*key)).alias("hot_key")
    totals = counted.groupBy(*key).count().groupBy(hot_key).agg(F.sum("count"))
    # Unlike a plain limit, an ordered limit scans all partitions in a single job.
    row_counts = dict(totals.orderBy("hot_key").take(MAX_BROADCAST_KEYS + 2))
    n_partitions = estimate_num_partitions(spark, row_counts.pop(None, 0))
    if not row_counts:
        return transform(rows.repartition(n_partitions, *key))
    if len(row_counts) > MAX_BROADCAST_KEYS:
        return for_hot_keys(rows)
    hot_keys_df = F.broadcast(
        spark.createDataFrame(list(row_counts), rows.select(*key).schema)
    )
    non_skewed_df = transform(
        rows.join(hot_keys_df, list(key), "left_anti").repartition(n_partitions, *key)
    )
    return non_skewed_df.unionByName(
        for_hot_keys(rows.join(hot_keys_df, list(key), "left_semi"))
    )
