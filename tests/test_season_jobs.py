"""Tests for the season file jobs: outputs, restart recovery and idempotency.

The input files are synthetic, and some are intentionally malformed.
"""

from pathlib import Path

import pytest

from matchform.plans import season_files
from matchform.plans.season_files import (
    SeasonResults,
    scan_files,
    store_first_downloads,
)
from matchform.plans.season_runs import run_seasons
from matchform.sources.feeds import Feeds
from matchform.sources.tables import NUM_HASH_BUCKETS, Table
from tests.support.feeds import (
    aliases,
    make_download,
    make_df,
    make_game,
    land,
    make_timestamp,
)

LINES = [f"{6 + offset}/8/2022,Ayr,Bree,H,2,3,4" for offset in range(3)]
ERROR_PAGE = b"<html>404</html>"


def collect_sorted(table: Table, *columns: str) -> list[tuple]:
    return sorted(map(tuple, table.read().select(*columns).collect()), key=repr)


@pytest.fixture
def feeds(spark, tmp_path) -> Feeds:
    """Build one league per run status. Each failing league also violates all later checks."""
    unmapped_line = "9/8/2022,Ayr,Nobody,H,2,3,4"
    unmatched_line = "10/8/2022,Ayr,Bree,H,2,3,4"
    extra_lines = {
        "ok": [],
        "leakage": [],
        "unmatched": [unmatched_line],
        "unmapped_names": [unmatched_line, unmapped_line],
        "bad_file": [unmatched_line, unmapped_line, "TBC,Ayr,Bree,H,2,3,4"],
    }
    files, games = [], []
    for file_id, (league, extra) in enumerate(extra_lines.items()):
        files.append(make_download(file_id, *LINES, *extra, league=league))
        for offset in [0, 1, 2] if league == "ok" else [0, 1, 2, 2]:
            games.append(
                make_game(
                    len(games),
                    offset,
                    "Ayr",
                    "Bree",
                    (1.0 + offset, 0.0),
                    league=league,
                )
            )
    land(
        tmp_path,
        result_files=files,
        xg_schedule=games,
        team_aliases=aliases("Ayr", "Bree"),
    )
    return Feeds(spark, str(tmp_path))


def test_failed_runs_are_reported_and_restart_adds_no_duplicates(
    feeds, output, stopped_before_commit
):
    with stopped_before_commit("season_report"):
        run_seasons(feeds, output)
    runs = run_seasons(feeds, output)
    assert collect_sorted(
        runs.report, "status", "n_results", "n_matches", "reason"
    ) == [
        ("bad_file", 0, 0, "unreadable dates: 1"),
        ("leakage", 3, 0, "days on which a team has several games: 2"),
        ("ok", 3, 3, None),
        ("unmapped_names", 5, 0, "results with a missing or unknown team name: 1"),
        ("unmatched", 4, 0, "results without xG for both teams: 1"),
    ]
    assert collect_sorted(runs.features, "league", "xg_diff_5") == [
        ("ok", 2.0),
        ("ok", 3.0),
        ("ok", None),
    ]
    assert list(
        Path(runs.features.folders()[0]).glob(
            "league_folder=ok*/season_folder=2022-2023*"
        )
    )


def test_run_overwrites_only_its_own_league_season(feeds, output):
    runs = run_seasons(
        feeds, output, leagues=["ok", "leakage"], seasons=["2022-2023"], window=1
    )
    assert collect_sorted(runs.features, "league", "xg_diff_1") == [
        ("ok", 2.0),
        ("ok", 4.0),
        ("ok", None),
    ]

    # Retracting the duplicate fixes one league; retracting a required game breaks the other.
    retracted_games = [
        make_game(n, 0, "Ayr", "Bree", is_result=False, fetched_at=make_timestamp(50))
        for n in (6, 0)
    ]
    land(feeds.folder, xg_schedule=retracted_games)
    run_seasons(feeds, output, leagues=["leakage"], window=1)
    assert collect_sorted(runs.report, "league", "status") == [
        ("leakage", "ok"),
        ("ok", "ok"),
    ]
    run_seasons(feeds, output, leagues=["ok"], window=1)
    assert collect_sorted(runs.report, "league", "status") == [
        ("leakage", "ok"),
        ("ok", "unmatched"),
    ]
    assert collect_sorted(runs.features, "league") == [("leakage",)] * 3


def test_scan_reports_files_with_missing_columns(spark, output):
    files = [
        make_download(1, *LINES),
        make_download(2, *LINES, header="Date,HomeTeam,AwayTeam,FTR,B365D"),
    ]
    assert scan_files(make_df(spark, "result_files", files), output).count() == 3
    report = Table(spark, f"{output}/incomplete_files")
    assert collect_sorted(report, "file_id", "missing_columns") == [(2, "B365H,B365A")]


def test_raw_store_keeps_first_committed_file(spark, output, stopped_before_commit):
    def ingest(*files):
        return store_first_downloads(make_df(spark, "result_files", files), output)

    first_file = make_download(2, file_bytes=ERROR_PAGE)
    next_season_file = make_download(5, *LINES, season="2023-2024")
    with stopped_before_commit("raw_files"):
        ingest(make_download(9, *LINES))
    ingest(first_file, make_download(3, *LINES))
    ingest(make_download(1, *LINES), next_season_file)
    store = ingest(make_download(1, *LINES), next_season_file)
    assert collect_sorted(store, "file_id", "file_bytes") == [
        (2, ERROR_PAGE),
        (5, next_season_file["file_bytes"]),
    ]
    assert store.version() == 2


def test_refresh_fully_overwrites_only_changed_seasons(
    spark, output, stopped_before_commit
):
    files = [
        make_download(1, LINES[0], league="grows"),
        make_download(2, *LINES, league="grows"),
        make_download(3, LINES[0], league="breaks"),
        make_download(4, file_bytes=ERROR_PAGE, league="breaks"),
        make_download(5, LINES[0], league="empties"),
        make_download(6, league="empties"),
        make_download(7, ",Ayr,Bree,H,2,3,4", league="heals"),
        make_download(8, LINES[0], league="heals"),
    ]
    downloads_df = make_df(spark, "result_files", files)
    store = SeasonResults(spark, output)
    store.load(downloads_df)
    with stopped_before_commit("results"):
        store.refresh(downloads_df)
    assert collect_sorted(store.results, "file_id") == [(1,), (3,), (5,)]

    store.refresh(downloads_df)
    store.refresh(downloads_df)
    assert collect_sorted(store.results, "file_id") == [(2,), (2,), (2,), (3,), (8,)]
    assert collect_sorted(store.rejected_files, "file_id", "reason") == [
        (4, "missing columns: Date,HomeTeam,AwayTeam,FTR,B365H,B365D,B365A"),
        (7, "unreadable dates: 1"),
    ]
    _, patch_folder = store.results.folders()
    assert not list(Path(patch_folder).glob("league_folder=breaks*"))


def test_second_load_keeps_first_file_even_if_rejected(spark, output):
    store = SeasonResults(spark, output)
    first_load = [
        make_download(1, LINES[0]),
        make_download(2, league="Broken", file_bytes=ERROR_PAGE),
    ]
    second_load = [
        make_download(3, *LINES),
        make_download(4, *LINES, league="Broken"),
        make_download(5, league="New"),
    ]
    for load in (first_load, second_load):
        store.load(make_df(spark, "result_files", load))
    assert collect_sorted(store.results, "file_id") == [(1,)]
    assert collect_sorted(store.sources, "file_id") == [(1,), (5,)]


def test_leagues_sharing_hash_buckets_are_overwritten_independently(
    spark, output, monkeypatch
):
    monkeypatch.setattr(season_files, "MAX_SEASON_FOLDERS", 10)
    initial_files = [
        make_download(file_id, LINES[0], league=f"L{file_id}") for file_id in range(40)
    ]
    updated_files = [
        make_download(40, *LINES, league="L0"),
        make_download(41, league="L1"),
    ]
    for files in (initial_files, initial_files + updated_files):
        store = SeasonResults(spark, output)
        store.refresh(make_df(spark, "result_files", files))

    base_folder, patch_folder = store.results.folders()
    assert len(list(Path(base_folder).rglob("*.parquet"))) <= NUM_HASH_BUCKETS
    assert {row.league for row in spark.read.parquet(patch_folder).collect()} == {
        "L0",
        "L1",
    }
    assert sorted(collect_sorted(store.results, "file_id")) == [
        (n,) for n in (*range(2, 41), 40, 40)
    ]
    for league, file_ids in {"L0": [40, 40, 40], "L1": [], "L2": [2]}.items():
        assert [
            row.file_id for row in store.results.read(league=league).collect()
        ] == file_ids
