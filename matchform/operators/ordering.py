"""Skew-resistant row numbers, ranks and bounded windows.

A standard window processes each group in a single task. These operators use range partitioning
instead, which Spark balances regardless of group size, and derive offsets from partition sizes.
The sort key must be unique within a group, and group columns must not be null.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchform.sources.scratch import materialize_preserving_partitions

BLOCK_ROWS = 10_000


def with_position(
    rows: DataFrame, order: Sequence[str | Column], group: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    If `group` is empty, the output's partitions and rows are also sorted by `order`.
    """
    sort_keys = [*group, *order]
    partitioned = materialize_preserving_partitions(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(*group, "_range").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    with_offsets = (
        _apply_group_offsets(partitioned, partition_stats, group)
        if group
        else _apply_global_offsets(partitioned, partition_stats)
    )
    position = (F.col("_serial") + F.col("_shift") + 1).alias("position")
    return with_offsets.select(*rows.columns, position, "group_size")


def with_bounded_window(
    rows: DataFrame,
    order: Sequence[str],
    group: Sequence[str],
    depth: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    block_size: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window `columns` that look back at most `depth` rows within each sorted group.

    Groups are split into overlapping blocks, each including the `depth` rows that precede it.
    """
    primary_block = F.floor(F.col("position") / block_size)
    last_block = F.floor((F.col("position") + depth) / block_size)
    blocks = with_position(rows, order, group).withColumn(
        "_block", F.explode(F.sequence(primary_block, last_block))
    )
    window_columns = columns(Window.partitionBy(*group, "_block").orderBy("position"))
    return (
        blocks.withColumns(window_columns)
        .filter(F.col("_block") == primary_block)
        .select(*rows.columns, *window_columns)
    )


def with_tolerant_rank(
    rows: DataFrame,
    value_column: str,
    tolerance: float,
    id_column: str,
    group: Sequence[str],
) -> DataFrame:
    """Add `rank`: 1 plus the number of values in the group higher by more than `tolerance`.

    Each row emits a probe at its value plus `tolerance`, and probes and values are sorted together
    in descending order. A probe is preceded only by higher values and earlier probes, so its
    position minus the number of earlier probes is the rank. Null values get a null rank.
    """
    numbered = with_position(rows, [F.desc(value_column), id_column], group)
    with_probes = numbered.select(
        *rows.columns,
        F.col("position").alias("_place"),
        F.explode(F.lit([True, False])).alias("_is_probe"),
    ).withColumn(
        "_level",
        F.col(value_column) + F.when(F.col("_is_probe"), tolerance).otherwise(0.0),
    )
    merged = with_position(
        with_probes, [F.desc("_level"), F.desc("_is_probe"), "_place"], group
    )
    rank = F.when(
        F.col(value_column).isNotNull(), F.col("position") - F.col("_place") + 1
    )
    return merged.filter("_is_probe").select(*rows.columns, rank.alias("rank"))


def _apply_group_offsets(
    partitioned: DataFrame, partition_stats: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add per-group offsets. The window stays small: at most one row per group and partition."""
    running_window = Window.partitionBy(*group).orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        *group,
        "_range",
        (F.sum("_rows").over(running_window) - F.col("_rows") - F.col("_first")).alias(
            "_shift"
        ),
        F.sum("_rows").over(full_window).alias("group_size"),
    )
    return partitioned.join(offsets, [*group, "_range"])


def _apply_global_offsets(
    partitioned: DataFrame, partition_stats: DataFrame
) -> DataFrame:
    """Add global offsets. With one per partition, they fit in an array literal, avoiding a join."""
    sorted_stats = sorted(partition_stats.collect())
    cumulative_counts = [0, *accumulate(size for _, size, _ in sorted_stats)]
    offsets = {
        index: n_preceding - first_id
        for (index, _, first_id), n_preceding in zip(sorted_stats, cumulative_counts)
    }
    lookup = np.array(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    return partitioned.withColumns(
        {
            "_shift": F.get(F.lit(lookup), "_range"),
            "group_size": F.lit(cumulative_counts[-1]).cast("bigint"),
        }
    )
