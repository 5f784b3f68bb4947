import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from matchform.session import build_session
from matchform.sources.folders import CommitLog
from matchform.sources.schemas import FEED_SCHEMAS
from tests.support.feeds import land
from tests.support.messy import generate_messy_feeds


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("matchform tests", local_cores=4)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample dataset with four seasons of eleven leagues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    return generate_messy_feeds(seed=1)


@pytest.fixture(scope="session")
def messy(tmp_path_factory, messy_rows) -> str:
    return land(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return land(tmp_path_factory.mktemp("empty"), **dict.fromkeys(FEED_SCHEMAS, []))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def stopped_before_commit():
    """Return a context manager that simulates a crash just before a commit to the given table."""

    @contextmanager
    def simulate_crash(table_name: str):
        original_commit = CommitLog.commit

        def commit_or_fail(log, note, follows):
            if log.root.endswith(f"/{table_name}"):
                raise RuntimeError("simulated stop")
            original_commit(log, note, follows)

        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(CommitLog, "commit", commit_or_fail)
            with pytest.raises(Exception, match="simulated stop"):
                yield

    return simulate_crash


@pytest.fixture
def configure(spark):
    """Override Spark config options for the duration of a test."""
    original_values = {}

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Simulate large inputs by forcing several shuffle partitions and disabling broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
