"""Split matches into training and test sets chronologically, never at random."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.ordering import with_position
from matchform.sources.scratch import materialize

MATCH_ORDER = ("match_date", "match_id")
HOLDOUT_PARTS = 5
NUM_FOLDS = 5


def with_holdout(
    matches: DataFrame, name: str = "split", group: Sequence[str] = ()
) -> DataFrame:
    """Label the last fifth of each group's matches as `test` and the rest as `train`.

    The test size is rounded up: of 14 matches, 3 are test. Daily counts locate the date on which
    the holdout begins, so only the matches on that date need sorting.
    """
    materialized = materialize(matches)
    if group:
        materialized = materialized.join(
            materialize(_find_holdout_boundaries(materialized, group)), list(group)
        )
    else:
        materialized = materialized.withColumn(
            "_first_test", F.struct(*_first_test(materialized))
        )
    split = F.when(F.struct(*MATCH_ORDER) >= F.col("_first_test"), "test").otherwise(
        "train"
    )
    return materialized.select(*matches.columns, split.alias(name))


def get_training_rows(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("split") == "train")


def get_holdout_rows(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("split") == "test")


def with_time_blocks(matches: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Assign each match a chronological `block` from 0 to `n_folds`, of roughly equal sizes.

    A date is never split across blocks. Boundaries come from daily match counts, which are small
    enough to collect at any data volume, and are applied as a few date comparisons.
    """
    daily_counts = sorted(matches.groupBy("match_date").count().collect())
    cumulative_counts = [0, *accumulate(n_matches for _, n_matches in daily_counts)]
    block_end_dates = {
        (n_folds + 1) * n // cumulative_counts[-1]: day
        for (day, _), n in zip(daily_counts, cumulative_counts)
    }
    block_exprs = (
        F.when(F.col("match_date") <= day, block)
        for block, day in block_end_dates.items()
    )
    return matches.withColumn("block", F.coalesce(*block_exprs, F.lit(n_folds)))


def build_expanding_folds(matches: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Return one row per match and `fold` it belongs to, with its `fold_role`.

    Fold k validates on block k and trains on all blocks before it.
    """
    block, fold = F.col("block"), F.col("fold")
    fold_ids = F.sequence(F.greatest(block, F.lit(1)), F.lit(n_folds))
    return (
        with_time_blocks(matches, n_folds)
        .withColumn("fold", F.explode(fold_ids))
        .select(
            "fold",
            *matches.columns,
            F.when(block < fold, "train").otherwise("validate").alias("fold_role"),
        )
    )


def _first_test(matches: DataFrame) -> list[Column]:
    """Return the first test match's date and id as literals. Collects only one count per date."""
    daily_counts = sorted(matches.groupBy("match_date").count().collect())
    n_train = (
        sum(n_matches for _, n_matches in daily_counts)
        * (HOLDOUT_PARTS - 1)
        // HOLDOUT_PARTS
    )
    boundary = dict.fromkeys(MATCH_ORDER)
    for day, n_matches in daily_counts:
        if n_train < n_matches:
            cutoff_matches = matches.filter(F.col("match_date") == day).select(
                *MATCH_ORDER
            )
            ranked = with_position(cutoff_matches, ["match_id"])
            boundary = ranked.filter(F.col("position") == n_train + 1).first()
            break
        n_train -= n_matches
    return [
        F.lit(boundary[key]).cast(matches.schema[key].dataType).alias(key)
        for key in MATCH_ORDER
    ]


def _find_holdout_boundaries(matches: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the date and id of each group's first test match as a `_first_test` struct."""
    group_window = Window.partitionBy(*group)
    n_train = F.floor(
        F.sum("count").over(group_window) * (HOLDOUT_PARTS - 1) / HOLDOUT_PARTS
    )
    n_prior = F.sum("count").over(group_window.orderBy("match_date")) - F.col("count")
    daily_counts = (
        matches.groupBy(*group, "match_date")
        .count()
        .withColumn("skip", n_train - n_prior)
    )
    cutoff_dates = materialize(
        daily_counts.filter(F.col("skip").between(0, F.col("count") - 1))
    )
    cutoff_matches = matches.select(*group, *MATCH_ORDER).join(
        cutoff_dates, [*group, "match_date"]
    )
    return (
        with_position(cutoff_matches, ["match_id"], group)
        .filter(F.col("position") == F.col("skip") + 1)
        .select(*group, F.struct(*MATCH_ORDER).alias("_first_test"))
    )
