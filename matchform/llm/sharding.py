"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair hashes to an exponentially distributed score whose rate is the shard's
weight. A key is assigned to its lowest-scoring shard, so shards receive keys in proportion to their
weights. Scores do not depend on other shards, so adding a shard only moves rows into it, and
removing one only moves its own rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.sampling import hash_uniform
from matchform.operators.ordering import with_position


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for `key`, where shard `i` has `weights[i]`. Weight 0 disables a shard.

    Keys are hashed as strings, so changing the integer type moves no rows. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Shard weights must be finite, not negative and not all zero")
    active_shards = {
        shard: float(weight) for shard, weight in enumerate(weights) if weight
    }

    def score_shard(shard: Column, weight: Column) -> Column:
        score = -F.log(hash_uniform(key.cast("string"), shard)) / weight
        return F.struct(score.alias("amount"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(active_shards)), F.lit(list(active_shards.values())), score_shard
    )
    return F.array_min(scores)["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add each record's `shard` and `slot`, its zero-based row number in the shard in key order.

    Slots are numbered over sorted ranges, so no shard has to fit into one task. Records with equal
    or null keys share a shard and get consecutive slots. Existing `shard` or `slot` columns are
    overwritten and all others are preserved. Empty input produces an empty result.
    """
    wrapped = records.select(
        F.struct("*").alias("record"),
        F.col(key).alias("key"),
        shard_for_key(F.col(key), weights).alias("shard"),
    )
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - 1)
    )
    numbered = with_position(wrapped, ["key"], group=["shard"])
    return numbered.select(record.alias("record")).select("record.*")


def find_moved_records(
    records: DataFrame, key: str, weights: Sequence[float], new_weights: Sequence[float]
) -> DataFrame:
    """Return records reassigned by `new_weights`, with `from_shard` and `to_shard`. No shuffle."""
    shard_columns = {
        "from_shard": shard_for_key(F.col(key), weights),
        "to_shard": shard_for_key(F.col(key), new_weights),
    }
    return records.withColumns(shard_columns).filter(
        F.col("from_shard") != F.col("to_shard")
    )
