"""Utilities for reducing executor memory overhead outside the JVM heap.

Python workers are reused across tasks, and both the Arrow and libc allocators retain freed memory.
Unless it is returned to the OS, a worker holds the peak memory of earlier operators through every
later one.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which for full documents reaches hundreds of
    megabytes at Spark's default limit. A row larger than the limit is still sent whole. The setting
    is not restored, because Spark only reads it when a DataFrame is evaluated.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(task: BatchTask) -> BatchTask:
    """Wrap a `mapInArrow` function to release unused memory before and after it runs."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper
