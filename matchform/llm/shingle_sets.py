"""Prepare ordered token sets from documents for the Jaccard join, without losing any matches.

1. Deduplicate identical shingle sets, keeping the first document as the representative.
2. Prune sets with too many exclusive shingles to reach the similarity threshold with any other set.
3. Among the remaining sets, drop shingles that occur in only one, and merge shingles that occur in
   exactly the same sets into one weighted token. Order tokens by ascending frequency.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from matchform.llm import arrays
from matchform.llm.memory import with_memory_release
from matchform.llm.shingles import ShingleSets
from matchform.session import get_parallelism
from matchform.sources.scratch import materialize

DIGEST_COLUMNS = ["set_key", "set_check"]

# Target number of shingles a task processes at a time when counting exclusive shingles.
SHINGLES_PER_SHARD = 1 << 20

_SHINGLES_PER_BATCH = 1 << 20
_ZONES = 256


class PreparedSets(NamedTuple):
    """Inputs to the Jaccard join.

    `documents`: every `doc_id` with the `size` and `DIGEST_COLUMNS` of its shingle set.

    `distinct`: one row per digest, with a `set_id`, its `n_rows` and their minimum `doc_id`.

    `ordered`: the candidate sets, with `set_id`, `size` and `tokens`. `homes` holds two MinHash
    values, which similar sets tend to share. `typicality` is high for sets similar to many others.
    """

    documents: DataFrame
    distinct: DataFrame
    ordered: DataFrame


def prepare_sets(documents: DataFrame, width: int, threshold_pct: int) -> PreparedSets:
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "Shingles need a word at least, and percent must lie between 1 and 100"
        )
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    profile = arrays.map_texts(
        F.col("text"),
        partial(_compute_profiles, width),
        "size long, set_key long, set_check long",
    )
    profiles = materialize(
        texts.withColumn("set", profile).select("doc_id", "text_hash", "set.*")
    )
    n_shingles = profiles.agg(F.sum("size")).first()[0] or 0
    exclusive_counts = materialize(
        _count_exclusive_shingles(texts, width, threshold_pct, n_shingles)
    )
    distinct = materialize(_distinct_sets(profiles, exclusive_counts, threshold_pct))

    shingles = arrays.map_texts(
        F.col("text"), partial(_shingle_lists, width), "array<long>"
    )
    candidates = materialize(
        texts.join(distinct.filter("may_link"), ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash"])
        .select("set_id", "size", shingles.alias("shingles"))
    )
    return PreparedSets(
        profiles, distinct, materialize(_ordered_sets(candidates, threshold_pct))
    )


def _compute_profiles(width: int, texts: pa.Array) -> pa.Array:
    sets = ShingleSets.of(texts, width)
    return pa.StructArray.from_arrays(
        [sets.sizes, sets.keys(), sets.checks()], ["size", *DIGEST_COLUMNS]
    )


def _shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    return arrays.to_list_array(*ShingleSets.of(texts, width))


def _count_exclusive_shingles(
    texts: DataFrame, width: int, threshold_pct: int, n_shingles: int
) -> DataFrame:
    """Compute `n_private` per `set_key`, a lower bound on the shingles found in no other set.

    A set can be pruned once over `100 - threshold_pct` percent of its shingles are known to be
    exclusive. For typical text, a hash range of 1.5 times that fraction is enough to show this, so
    only that range is shuffled. Inconclusive cases are resolved later using the full sets.
    """
    n_buckets = min(_ZONES, int(_ZONES * 1.5 * (100 - threshold_pct) / 100) + 1)
    n_shards = n_shingles * n_buckets // _ZONES // SHINGLES_PER_SHARD + 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in arrays.slice_texts(batch["text"]):
                sets = ShingleSets.of(batch["text"][chunk], width)
                postings = np.stack([sets.shingles, np.repeat(sets.keys(), sets.sizes)])
                buffer.append(postings[:, sets.shingles % _ZONES < n_buckets])
                if sum(buffered.shape[1] for buffered in buffer) >= _SHINGLES_PER_BATCH:
                    yield _build_shuffle_batch(*np.hstack(buffer), n_shards)
                    buffer = []
        if buffer:
            yield _build_shuffle_batch(*np.hstack(buffer), n_shards)

    def count_in_shard(shard_postings: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _exclusive_shingle_owners(shard_postings), return_counts=True
        )
        return pa.table(_pack_by_shard(n_shards, {"keys": keys, "counts": counts}))

    def group_by_shard(df: DataFrame) -> GroupedData:
        # Shards are equal in size, so round-robin assignment causes less skew than hashing.
        return df.repartitionById(get_parallelism(df.sparkSession), "shard").groupBy(
            "shard"
        )

    packed_postings = texts.select("text").mapInArrow(
        with_memory_release(emit_postings),
        "shard int, single array<long>, owners array<long>, shared array<long>",
    )
    partial_counts = group_by_shard(packed_postings).applyInArrow(
        count_in_shard, "shard int, keys array<long>, counts array<long>"
    )
    return group_by_shard(partial_counts).applyInArrow(
        _sum_counts, "set_key long, n_private long"
    )


def _split_exclusive_and_shared(
    shingles: np.ndarray, set_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per shingle exclusive to a set, and the shingles shared by several sets."""
    order = np.argsort(shingles)
    starts = np.flatnonzero(arrays.is_run_start(shingles[order]))
    set_keys = set_keys[order]
    is_exclusive = np.minimum.reduceat(set_keys, starts) == np.maximum.reduceat(
        set_keys, starts
    )
    return np.sort(order[starts[is_exclusive]]), shingles[order[starts[~is_exclusive]]]


def _pack_by_shard(n_shards: int, *tables: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Pack tables into one row of lists per shard, which shuffles much faster than a row per value.

    The first column of each table is a hash used as the shard key.
    """
    shard_ids_by_table = [
        next(iter(table.values())) // _ZONES % n_shards for table in tables
    ]
    packed = {
        "shard": np.flatnonzero(np.bincount(np.concatenate(shard_ids_by_table))).astype(
            np.int32
        )
    }
    for table, shard_ids in zip(tables, shard_ids_by_table):
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
        )
        offsets = np.append(
            np.searchsorted(shard_ids[order], packed["shard"]), len(order)
        )
        packed |= {
            name: arrays.to_list_array(column[order], offsets)
            for name, column in table.items()
        }
    return pa.record_batch(packed)


def _build_shuffle_batch(
    shingles: np.ndarray, set_keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build a shuffle batch with shingles deduplicated, so frequent ones do not cause skew."""
    exclusive_indices, shared = _split_exclusive_and_shared(shingles, set_keys)
    exclusive = {
        "single": shingles[exclusive_indices],
        "owners": set_keys[exclusive_indices],
    }
    return _pack_by_shard(n_shards, exclusive, {"shared": shared})


def _exclusive_shingle_owners(shard_postings: pa.Table) -> np.ndarray:
    """Return the set key for each shingle that occurs in exactly one set."""
    shingles, set_keys, shared = (
        arrays.flatten_lists(shard_postings[name])[0]
        for name in ("single", "owners", "shared")
    )
    # Add known shared shingles under two different dummy keys so they never count as exclusive.
    shingles = np.concatenate([shingles, shared, shared])
    set_keys = np.concatenate([set_keys, np.zeros_like(shared), np.ones_like(shared)])
    return set_keys[_split_exclusive_and_shared(shingles, set_keys)[0]]


def _sum_counts(tallies: pa.Table) -> pa.Table:
    keys, counts = (
        arrays.flatten_lists(tallies[name])[0] for name in ("keys", "counts")
    )
    keys, group = np.unique(keys, return_inverse=True)
    return pa.table(
        {"set_key": keys, "n_private": np.bincount(group, counts).astype(np.int64)}
    )


def _distinct_sets(
    profiles: DataFrame, exclusive_counts: DataFrame, threshold_pct: int
) -> DataFrame:
    aggs = F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias(
        "n_rows"
    )
    sets = (
        profiles.filter(F.col("size") > 0).groupBy(*DIGEST_COLUMNS, "size").agg(*aggs)
    )
    max_overlap = F.col("size") - F.coalesce("n_private", F.lit(0))
    # Sets with colliding keys were counted together, so their count cannot be used for pruning.
    has_key_collision = F.count("*").over(Window.partitionBy("set_key")) > 1
    return sets.join(exclusive_counts, "set_key", "left").select(
        F.monotonically_increasing_id().alias("set_id"),
        *DIGEST_COLUMNS,
        "size",
        "n_rows",
        "first.*",
        (
            has_key_collision | (100 * max_overlap >= threshold_pct * F.col("size"))
        ).alias("may_link"),
    )


def _ordered_sets(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Convert candidate sets to lists of weighted tokens, ordered by ascending frequency.

    A token's id is its minimum shingle hash. `remaining` is the total weight from that token on.
    """
    postings = candidates.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"),
        F.xxhash64(F.min("set_id"), F.bit_xor(F.xxhash64("set_id"))).alias("holders"),
    )
    suffix_window = (
        Window.partitionBy("set_id")
        .orderBy(F.desc("n_holders"), F.desc("token"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tokens = (
        postings.join(
            materialize(shingle_stats.filter(F.col("n_holders") > 1)), "shingle"
        )
        .groupBy("set_id", "size", "n_holders", "holders")
        .agg(
            F.min("shingle").alias("token"),
            F.max("shingle").alias("highest"),
            F.count("*").alias("weight"),
        )
        .withColumn("remaining", F.sum("weight").over(suffix_window))
    )
    token_struct = F.struct("n_holders", "token", "weight", "remaining")
    sets = tokens.groupBy("set_id", "size").agg(
        F.sort_array(F.collect_list(token_struct)).alias("tokens"),
        F.array_distinct(F.array(F.min("token"), F.max("highest"))).alias("homes"),
        F.sum(F.col("weight") * F.log("n_holders") / F.col("size")).alias("typicality"),
    )
    return sets.filter(
        100 * F.col("tokens")[0]["remaining"] >= threshold_pct * F.col("size")
    )
