"""Spark session setup for the CLI and tests, and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For streams whose state never expires and may therefore outgrow the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Inputs are small in local mode, so lower the partition size thresholds to use all cores.
LOCAL_SPARK_CONFIG = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "matchform", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or locally with `local_cores` threads.

    These settings do not affect job results, so any other session also works.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_SPARK_CONFIG)
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(
                "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
            )
        )
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count large enough to use all cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by `key_cols` across all cores, for work that is expensive even on small data.

    Without an explicit partition count, adaptive execution would coalesce the small partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *key_cols)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
        return [future.result() for future in futures]
