"""Tests that streaming output matches batch results across out-of-order batches and restarts."""

from pathlib import Path

import pytest

from matchform.plans.season_files import SeasonResults
from matchform.session import ROCKSDB_STATE_CONFIG
from matchform.sources.feeds import Feeds
from matchform.sources.tables import Table
from matchform.streaming import results, xg
from matchform.streaming.runner import TriggerConfig
from tests.support.compare import assert_same_rows, defined, to_records
from tests.support.feeds import (
    aliases,
    make_result,
    make_game,
    land,
    make_timestamp,
    make_shot,
)


@pytest.fixture
def replay(spark, messy_rows, tmp_path, output, stopped_before_commit):
    """Replay each feed as three overlapping files, injecting a failure in the second batch."""

    def run(start_stream, sources: list[str], failing_table: str) -> Table:
        feeds = Feeds(spark, land(tmp_path, team_aliases=messy_rows["team_aliases"]))

        def land_slice(step: int, start: int = 0) -> None:
            land(tmp_path, **{feed: messy_rows[feed][start::step] for feed in sources})

        land_slice(2)
        start_stream(feeds, output).wait()
        land_slice(2, start=1)
        with stopped_before_commit(failing_table):
            start_stream(feeds, output).wait()
        land_slice(3)
        return start_stream(feeds, output, TriggerConfig(files_per_batch=1)).wait()

    return run


@pytest.mark.parametrize(
    "follow, sources, stopped_table, expected",
    [
        (xg.follow_shots, ["shots"], "period_xg", "stream_live_xg"),
        (
            xg.follow_team_form,
            ["xg_schedule"],
            "current_form_state",
            "stream_team_form",
        ),
        (
            xg.follow_matches,
            ["results_raw", "xg_schedule"],
            "candidates",
            "stream_match_join",
        ),
        (
            results.follow_bookmaker_loss,
            ["results_raw"],
            "monthly_scores",
            "stream_bookmaker_loss",
        ),
    ],
)
def test_stream_output_matches_batch_result(
    messy, replay, follow, sources, stopped_table, expected
):
    assert_same_rows(
        replay(follow, sources, stopped_table).read(), defined(expected, messy)
    )


def test_results_are_upserted_and_invalid_rows_quarantined_once(
    spark, messy, replay, output
):
    results_table = replay(results.follow_results, ["results_raw"], "live_results")
    assert_same_rows(results_table.read(), defined("stream_results_upsert", messy))
    invalid_df = Table(spark, f"{output}/live_invalid_results").read()
    rejected_rows = to_records(defined("rejected_results", messy))
    assert_same_rows(
        invalid_df.select("row_id", "league", "season", "reason"),
        [row for row in rejected_rows if row["reason"] in ("bad_date", "missing_team")],
    )


def test_each_season_uses_latest_usable_file(spark, messy, replay, output):
    lines_table = replay(results.follow_season_files, ["result_files"], "sources")
    store = SeasonResults(spark, output)
    assert_same_rows(lines_table.read(), defined("refresh_seasons", messy))
    assert_same_rows(store.summary(), defined("stream_result_files", messy))
    audit_rows = to_records(defined("result_file_audit", messy))
    unusable_files = [
        {"file_id": row["file_id"]} for row in audit_rows if not row["is_usable"]
    ]
    assert_same_rows(store.rejected_files.read().select("file_id"), unusable_files)


def test_streaming_join_handles_late_arrival_and_retraction(spark, tmp_path, output):
    land(tmp_path, team_aliases=aliases("Ayr", "Bree"))
    for feed in ("results_raw", "xg_schedule"):
        (tmp_path / f"{feed}.parquet").mkdir()
    stream = xg.follow_matches(
        Feeds(spark, str(tmp_path)), output, TriggerConfig("100 milliseconds")
    )

    def process_batch(**rows_by_feed) -> list[tuple]:
        land(tmp_path, **rows_by_feed)
        stream.query.processAllAvailable()
        return [(row.status, row.home_xg) for row in stream.table.read().collect()]

    try:
        assert process_batch(results_raw=[make_result(1, 0, "Ayr", "Bree")]) == [
            ("waiting", None)
        ]
        assert process_batch(xg_schedule=[make_game(1, 0, "Ayr", "Bree")]) == [
            ("joined", 1.0)
        ]
        retracted_game = make_game(
            1, 0, "Ayr", "Bree", is_result=False, fetched_at=make_timestamp(200)
        )
        assert process_batch(xg_schedule=[retracted_game]) == [("waiting", None)]
    finally:
        stream.query.stop()


def test_retraction_restores_older_game_to_form_window(spark, tmp_path, output):
    games = [
        make_game(0, 0, "Ayr", "Bree", (1.0, 0.0)),
        make_game(1, 7, "Ayr", "Cobh", (2.0, 0.0)),
    ]

    def update_team_form(schedule_rows: list[dict]) -> dict[str, float]:
        feeds = Feeds(spark, land(tmp_path, xg_schedule=schedule_rows))
        form_df = xg.follow_team_form(feeds, output, window=1).wait().read()
        return dict(form_df.select("team", "current_form").collect())

    assert update_team_form(games) == {"Ayr": 2.0, "Bree": -1.0, "Cobh": -2.0}
    retracted_game = games[1] | {"is_result": False, "fetched_at": make_timestamp(200)}
    assert update_team_form([retracted_game]) == {"Ayr": 1.0, "Bree": -1.0}


def test_shot_stream_uses_rocksdb_regardless_of_session_config(
    spark, tmp_path, output, configure
):
    (config_key,) = ROCKSDB_STATE_CONFIG
    configure(
        {config_key: ROCKSDB_STATE_CONFIG[config_key].replace("RocksDB", "HDFSBacked")}
    )
    feeds = Feeds(spark, land(tmp_path, shots=[make_shot(1, "Ayr", 10, 0.5)]))
    xg.follow_shots(feeds, output).wait()
    assert (
        "RocksDBStateStore"
        in Path(output, "checkpoints/period_xg/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(config_key)
