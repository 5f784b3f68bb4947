import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchform.llm import queries, sharding
from tests.llm.support import table, with_conflicting_columns


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = sharding.shard_for_key(F.col("id"), [1, 2, 0, 5])
    sizes = dict(spark.range(80_000).groupBy(shard).count().collect())
    assert sizes == pytest.approx({0: 10_000, 1: 20_000, 3: 50_000}, rel=0.03)


@pytest.mark.parametrize(
    ("new_weights", "column", "shard", "share"),
    [
        ([1, 1, 2, 1], "to_shard", 3, 1 / 5),
        ([1, 0, 2], "from_shard", 1, 1 / 4),
        ([3, 1, 2], "to_shard", 0, 1 / 2 - 1 / 4),
    ],
)
def test_resharding_minimises_data_movement(spark, new_weights, column, shard, share):
    moved_df = sharding.find_moved_records(
        spark.range(40_000), "id", [1, 1, 2], new_weights
    )
    sizes = dict(moved_df.groupBy(column).count().collect())
    assert sizes == pytest.approx({shard: 40_000 * share}, rel=0.04)


def test_int_and_long_keys_map_to_same_shard(spark):
    shards = [
        sharding.shard_for_key(F.col("id").cast(dtype), [1] * 9)
        for dtype in ("int", "long")
    ]
    assert spark.range(500).filter(shards[0] != shards[1]).isEmpty()


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [1, float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        sharding.shard_for_key(F.lit(1), weights)


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark, many_partitions):
    keys = [*range(200), *[7] * 100, None, None]
    df = with_conflicting_columns(
        table(spark, [(key, None, None) for key in keys]), "slot", "a.b"
    )
    sharded_df = sharding.assign_shards(df, "doc_id", [1, 1, 1])
    assert sharded_df.columns == df.columns
    slots_by_shard = defaultdict(list)
    assignments = set()
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        assignments.add((row.doc_id, row.shard, row.position))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (sum(map(len, slots_by_shard.values())), len(assignments)) == (
        len(keys),
        len(set(keys)),
    )
    assert sharding.assign_shards(df.limit(0), "doc_id", [1]).collect() == []


def test_query_returns_size_checksum_and_shard_per_document(spark, tmp_path):
    texts = [None, "", "é🙂", "x" * 3_000_000, *["same"] * 300]
    df = table(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])
    df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.document_shards(spark, str(tmp_path)).collect())
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in actual] == [
        (len(b) + 1, zlib.crc32(b), "key") for b in encoded
    ]
    assert {row.shard for row in actual} == set(range(16))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {16}
