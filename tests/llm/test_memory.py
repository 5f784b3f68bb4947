import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from matchform.llm.memory import BATCH_BYTES, BATCH_BYTES_CONF, use_small_batches

ROW_BYTES = 100_000


def collect_batch_sizes(session, n_rows: int, row_bytes: int) -> list[int]:
    def count_bytes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    text = F.rpad(F.col("id").cast("string"), row_bytes, "x").alias("text")
    sizes = (
        session.range(n_rows, numPartitions=1)
        .select(text)
        .mapInArrow(count_bytes, "size long")
    )
    return [row.size for row in sizes.collect()]


def test_limits_batch_size_without_data_loss(spark):
    session = spark.newSession()
    use_small_batches(session)
    sizes = collect_batch_sizes(session, 200, ROW_BYTES)
    assert sum(sizes) == 200 * ROW_BYTES
    assert max(sizes) <= BATCH_BYTES + ROW_BYTES
    assert collect_batch_sizes(session, 2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "32m")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "32m"
