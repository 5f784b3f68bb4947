"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir`.

They are written to shared storage and not cached, so losing an executor loses none of them.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchform.errors import raising_schema_errors
from matchform.session import run_concurrently, configured
from matchform.sources.folders import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not root:
        root = tempfile.mkdtemp(prefix="matchform-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, inside the active scratch scope if there is one."""
    return f"{_scope.get() or get_shared_root(spark)}/matchform-{uuid.uuid4().hex}"


def new_report_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path outside any scratch scope, for reports that must survive a failure."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    DataFrames that depend on those results cannot be read after the block exits.
    """
    with Folder(spark, get_shared_root(spark)).temporary_subfolder() as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the
    result only if it is small, and can otherwise split skewed keys in a shuffle join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with raising_schema_errors():
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate results.

    Each step's shuffle files are deleted as soon as the step is written, so executor disks only
    need to fit the largest step rather than all steps combined.
    """
    path = new_scratch_path(spark)
    with scratch_scope(spark), configured(spark, _SHUFFLE_CLEANUP_CONFIG):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_preserving_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and the row order within them."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()
