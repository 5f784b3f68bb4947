"""Tests for reading feeds and season files, using synthetic and deliberately malformed inputs."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from matchform.errors import SchemaError
from matchform.sources import scratch, season_csv
from matchform.sources.feeds import Feeds
from matchform.sources.folders import Folder
from matchform.sources.landing import LandingZone
from matchform.sources.schemas import FEED_SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.feeds import make_download, make_df, make_game, table

GAMES = [
    make_game(1, 0, 'The "Kiln", Alavés', "Ayr"),
    make_game(2, 7, "Ayr", "Bree", (None, None)),
]


def parse_text_lines(spark, *files) -> list[tuple]:
    parsed_df = season_csv.parse_files(make_df(spark, "result_files", files))
    return [tuple(row)[3:] for row in season_csv.select_text_lines(parsed_df).collect()]


def test_missing_column_or_feed_raises_in_batch_and_stream(spark, tmp_path):
    incomplete_table = table(FEED_SCHEMAS["xg_schedule"], GAMES).drop_columns("away_xg")
    pq.write_table(incomplete_table, tmp_path / "xg_schedule.parquet")
    feeds = Feeds(spark, str(tmp_path))
    for read in (feeds.read, feeds.stream):
        with pytest.raises(SchemaError, match="away_xg"):
            read("xg_schedule")
        with pytest.raises(FileNotFoundError, match="shots"):
            read("shots")


def test_csv_exports_are_read_by_column_name(spark, tmp_path):
    export_pdf = (
        table(FEED_SCHEMAS["xg_schedule"], GAMES)
        .to_pandas()
        .assign(venue="Park")
        .iloc[:, ::-1]
    )
    export_pdf.to_csv(tmp_path / "xg_schedule.csv", index=False)
    assert_same_rows(Feeds(spark, str(tmp_path)).read("xg_schedule"), GAMES)


def test_json_exports_are_read_with_declared_schema(spark, tmp_path):
    lines = (json.dumps(row | {"venue": "Park"}, default=str) for row in GAMES)
    (tmp_path / "xg_schedule.json").write_text("\n".join(lines))
    assert_same_rows(Feeds(spark, str(tmp_path)).read("xg_schedule"), GAMES)


def test_league_and_season_are_parsed_from_cached_file_names(spark, tmp_path):
    cache_dir = tmp_path / "result_files"
    cache_dir.mkdir()
    for name in (
        "footballdata_ESP-La_Liga_2021-2022",
        "footballdata_NEW-Top_Tier_2022",
        "notes",
    ):
        (cache_dir / f"{name}.csv").write_text("Date")
    feeds = Feeds(spark, str(tmp_path), builtin_lookups=True)
    actual = feeds.read("result_files").select("league", "season").collect()
    assert sorted(map(tuple, actual)) == [
        ("ESP-La Liga", "2021-2022"),
        ("NEW-Top Tier", "2022"),
    ]


def test_files_with_different_layouts_are_read_by_header_name(spark):
    standard_file = make_download(1, "6/8/22,Alavés,Ayr,H,2,3,4")
    reordered_file = make_download(
        2,
        "4,15:00,Ayr,Alavés,,H,6/8/22,3,2,A\r",
        header='B365A,Time,AwayTeam,"HomeTeam",,FTR,Date,B365D,B365H,FTR\r',
    )
    reordered_file["file_bytes"] += b"\n"
    assert (
        parse_text_lines(spark, standard_file, reordered_file)
        == [("6/8/22", "Alavés", "Ayr", "H", "2", "3", "4")] * 2
    )


def test_parser_handles_quotes_short_lines_and_blank_lines(spark):
    file = make_download(
        1,
        '"6/8/22","Kiln ""A"", Upper",O"Hara,"",NA, 2 ,\\,surplus',
        "",
        ",,,,,,,only surplus",
        "7/8/22,Ayr",
        "7/8/22,Ayr",
    )
    short_row = ("7/8/22", "Ayr", None, None, None, None, None)
    quoted_row = ("6/8/22", 'Kiln "A", Upper', 'O"Hara', None, "NA", " 2 ", "\\")
    assert parse_text_lines(spark, file) == [quoted_row, short_row, short_row]


def test_unclosed_quote_does_not_affect_next_line(spark):
    file = make_download(1, '6/8/22,"Ayr,Bree,H,2,3,4', "7/8/22,Cobh,Dun,A,2,3,4")
    assert parse_text_lines(spark, file)[1] == (
        "7/8/22",
        "Cobh",
        "Dun",
        "A",
        "2",
        "3",
        "4",
    )


def test_parser_handles_long_fields_and_many_columns(spark):
    long_name = 'a""b,' * 40_000
    extra_columns = [f"Extra{i}" for i in range(3_000)]
    file = make_download(
        1,
        ",".join([*extra_columns, f'6/8/22,"{long_name}",Ayr,H,2,3,4']),
        header=",".join([*extra_columns, *season_csv.REQUIRED_COLUMNS]),
    )
    assert parse_text_lines(spark, file) == [
        ("6/8/22", long_name.replace('""', '"'), "Ayr", "H", "2", "3", "4")
    ]


def test_landing_preserves_bytes_and_is_idempotent(spark, output):
    files = [
        make_download(-1, file_bytes=bytes(range(256))),
        make_download(2, file_bytes=b""),
        make_download(3),
    ]
    zone = LandingZone(spark, output)
    assert_same_rows(zone.land(make_df(spark, "result_files", files[:2])), files[:2])
    assert_same_rows(zone.land(make_df(spark, "result_files", files[1:])), files[1:])
    assert_same_rows(zone.read(), files)
    stored_bytes = sorted(path.read_bytes() for path in Path(output).rglob("*.csv"))
    assert stored_bytes == sorted(file["file_bytes"] for file in files)


def test_uncommitted_landing_is_ignored_on_retry(spark, output, stopped_before_commit):
    zone = LandingZone(spark, output)
    with stopped_before_commit("catalog"):
        zone.land(
            make_df(spark, "result_files", [make_download(1, file_bytes=b"half")])
        )
    assert_same_rows(
        zone.land(make_df(spark, "result_files", [make_download(1)])),
        [make_download(1)],
    )


def test_missing_landed_file_raises_on_read(spark, output):
    zone = LandingZone(spark, output)
    zone.land(make_df(spark, "result_files", [make_download(1)]))
    next(Path(output).rglob("*.csv")).unlink()
    with pytest.raises(Exception, match="1.csv is missing"):
        zone.read().collect()


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3)).inputFiles()[0]
    folder, name = scoped_file.rsplit("/", 1)
    assert not Folder(spark, folder).holds(name)
    assert unscoped_df.count() == 3


def test_scratch_path_on_cluster_requires_session_checkpoint_dir():
    cluster_session = Mock(**{"sparkContext.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert scratch.new_scratch_path(cluster_session).startswith(
        "hdfs:///shared/matchform-"
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)
