"""Tests for table storage: atomic commits, patches, and partitioning."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchform.errors import SchemaError
from matchform.sources import tables
from matchform.sources.folders import CommitLog
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.tables import Table
from tests.support.feeds import day, make_df

ID_VALUE_SCHEMA = "id bigint, value string"
SEASON_SCHEMA = "league string, season string, value int"


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_replace_upserts_and_deletes_by_key(spark, output):
    table = Table(spark, output, key=["id"])
    table.write(
        make_df(spark, ID_VALUE_SCHEMA, [(1, "a"), (2, "b"), (2, "c"), (3, "d")])
    )
    table.replace(
        make_df(spark, ID_VALUE_SCHEMA, [(2, None), (4, "e")]), clear=spark.range(2, 4)
    )
    assert content(Table(spark, output).read()) == [(1, "a"), (2, None), (4, "e")]


@pytest.mark.parametrize("base_rows, keeps_base", [(5, False), (20_000, True)])
def test_repeated_replaces_match_dict_model_and_are_compacted(
    spark, output, monkeypatch, base_rows, keeps_base
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    rng = random.Random(0)
    expected = {key: str(rng.random()) for key in range(base_rows)}
    table = Table(spark, output, key=["id"]).write(
        make_df(spark, ID_VALUE_SCHEMA, expected.items())
    )
    base_folder = table.folders()[0]
    for step in range(7):
        deleted_keys = rng.sample(range(8), 2)
        upserts = dict.fromkeys(rng.sample(range(8), 2), f"step {step}")
        table.replace(
            make_df(spark, ID_VALUE_SCHEMA, upserts.items()),
            make_df(spark, "id bigint", zip(deleted_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert content(table.read()) == sorted(expected.items())
        assert len(table.folders()) <= 3
    assert (table.folders()[0] == base_folder) == keeps_base
    assert table.version() == 8


def test_noop_change_creates_no_commit(spark, output):
    df = make_df(spark, ID_VALUE_SCHEMA, [(1, "a")])
    table = Table(spark, output, key=["id"]).insert_missing(df)
    table.replace(df.limit(0)).insert_missing(
        make_df(spark, ID_VALUE_SCHEMA, [(1, "other")])
    )
    assert (table.version(), content(table.read())) == (1, [(1, "a")])


def test_failed_write_leaves_table_unchanged(spark, output):
    table = Table(spark, output, key=["id"]).write(
        make_df(spark, ID_VALUE_SCHEMA, [(1, "a")])
    )
    failing_column = F.when(
        F.col("id") == 900, F.raise_error(F.lit("disk full"))
    ).otherwise("b")
    for write in (table.write, table.replace):
        with pytest.raises(Exception, match="disk full"):
            write(spark.range(1000).withColumn("value", failing_column))
        assert content(table.read()) == [(1, "a")]


def test_reads_have_snapshot_isolation(spark, output):
    table = Table(spark, output, key=["id"]).write(
        make_df(spark, ID_VALUE_SCHEMA, [(1, "a")])
    )
    snapshot_df = table.read()
    table.write(make_df(spark, ID_VALUE_SCHEMA, [(2, "b")]))
    assert content(snapshot_df) == [(1, "a")]


def test_missing_table_or_schema_mismatch_raises(spark, output):
    table = Table(spark, output, key=["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(make_df(spark, ID_VALUE_SCHEMA, []))
    with pytest.raises(SchemaError):
        table.replace(make_df(spark, "id bigint, value int", [(1, 1)]))


def test_conflicting_commit_is_rejected(spark, output):
    log = CommitLog(spark, output)
    log.commit({"by": "first"}, follows=None)
    with pytest.raises(FileExistsError):
        log.commit({"by": "second"}, follows=None)
    assert log.latest() == {"by": "first", "version": 1}


def test_arbitrary_partition_values_round_trip(spark, output):
    leagues = [
        "",
        " ",
        "a/b=c%20",
        "A/B=C%20",
        "División Baja",
        "リーグ" * 100,
        "_x",
        ".x",
        "007",
    ]
    rows = [
        (league, season, 1) for league in leagues for season in ("2022", "2022-01-01")
    ]
    table = Table(spark, output, partition_by=SEASON_KEY).write(
        make_df(spark, SEASON_SCHEMA, rows)
    )
    assert content(table.read()) == sorted(rows)
    for league in leagues[:6]:
        assert content(table.read(league=league, season="2022")) == [
            (league, "2022", 1)
        ]
    assert table.read(league="absent").isEmpty()


def test_season_read_prunes_other_partitions(spark, output):
    table = Table(spark, output, key=SEASON_KEY, partition_by=SEASON_KEY)
    table.write(
        make_df(spark, SEASON_SCHEMA, [("North", "2022", 1), ("South", "2022", 2)])
    )
    table.replace(
        make_df(spark, SEASON_SCHEMA, [("North", "2022", 3), ("South", "2022", 4)])
    )
    for file in Path(output).glob("data/*/league_folder=South*/*/*.parquet"):
        file.write_bytes(b"corrupted on purpose")
    assert content(table.read(league="North", season="2022")) == [("North", "2022", 3)]


def test_key_lookup_prunes_month_partitions(spark, output, monkeypatch):
    def make_dates_df(*day_offsets: int):
        return make_df(
            spark, "match_date date", [(day(offset),) for offset in day_offsets]
        )

    table = Table(spark, output, key=["match_date"], partition_by=["match_date"])
    table.write(make_dates_df(0, 1, 40, 80))
    with monkeypatch.context() as filter_limit_patch:
        filter_limit_patch.setattr(tables, "MAX_FOLDERS_IN_FILTER", 2)
        assert table.read_matching(make_dates_df(0, 40, 80)).count() == 3

    (september_file,) = Path(output).glob(
        "data/*/match_date_folder=2022-09-01/*.parquet"
    )
    september_file.write_bytes(b"corrupted on purpose")
    assert content(table.read_matching(make_dates_df(1, 2, 80))) == [
        (day(1),),
        (day(80),),
    ]
    assert content(table.read_since(day(70))) == [(day(80),)]


def test_expire_deletes_only_unreferenced_folders_written_by_same_instance(
    spark, output
):
    previous_run_folders = (
        Table(spark, output, key=["id"])
        .write(make_df(spark, ID_VALUE_SCHEMA, [(1, "a")]))
        .folders()
    )
    table = Table(spark, output, key=["id"])
    table.write(make_df(spark, ID_VALUE_SCHEMA, [(1, "b")]))
    table.write(make_df(spark, ID_VALUE_SCHEMA, [(1, "c")])).replace(
        make_df(spark, ID_VALUE_SCHEMA, [(2, "d")])
    )
    retained_folders = table.folders()
    snapshot_df = table.read()
    table.write(make_df(spark, ID_VALUE_SCHEMA, [(1, "e")]))

    table.expire(retained=2)
    assert set(map(str, Path(output).glob("data/*"))) == {
        *previous_run_folders,
        *retained_folders,
        *table.folders(),
    }
    assert content(snapshot_df) == [(1, "c"), (2, "d")]
    table.expire(retained=1)
    assert set(map(str, Path(output).glob("data/*"))) == {
        *previous_run_folders,
        *table.folders(),
    }
