"""Check that bad feed files never cause silent data loss, using synthetic malformed files."""

import json

import pyarrow.parquet as pq
import pytest

from matchform import cli
from matchform.errors import SchemaError
from matchform.plans.feed_tables import store_team_xg
from matchform.sources import validation
from matchform.sources.feeds import Feeds
from matchform.sources.schemas import FEED_SCHEMAS
from matchform.streaming.results import follow_results
from matchform.streaming.runner import TriggerConfig
from tests.support.feeds import make_result, make_game, land, table


def write(path, rows) -> None:
    if path.suffix == ".parquet":
        pq.write_table(rows, path)
    elif path.suffix == ".csv":
        rows.to_pandas().to_csv(path, index=False)
    else:
        path.write_text(
            "\n".join(json.dumps(row, default=str) for row in rows.to_pylist())
        )


@pytest.mark.parametrize("n_sound_files", [1, validation.MAX_FILES_ON_DRIVER + 1])
@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_schema_error_names_file_with_missing_column(
    spark, tmp_path, file_format, n_sound_files
):
    folder = tmp_path / "the feeds" / f"xg_schedule.{file_format}"
    folder.mkdir(parents=True)
    rows = table(FEED_SCHEMAS["xg_schedule"], [make_game(1, 0, "A", "B")])
    feeds = Feeds(spark, str(folder.parent))
    for i in range(n_sound_files):
        write(folder / f"{i}.{file_format}", rows)
    assert feeds.read("xg_schedule").count() == n_sound_files
    write(folder / f"later.{file_format}", rows.drop_columns("home_xg"))
    with pytest.raises(
        SchemaError, match=rf"later.{file_format} lacks the columns \['home_xg'\]"
    ):
        feeds.read("xg_schedule")


def test_files_readable_only_by_spark_are_validated(spark, tmp_path, monkeypatch):
    assert not validation.tasks_can_open("elsewhere://feeds")
    monkeypatch.setattr(validation, "tasks_can_open", lambda uri: False)
    folder = tmp_path / "the feeds"
    feeds = Feeds(spark, land(folder, xg_schedule=[make_game(1, 0, "A", "B")]))
    assert feeds.read("xg_schedule").count() == 1
    write(
        folder / "xg_schedule.parquet" / "later.parquet",
        table("game_id bigint", [(2,)]),
    )
    with pytest.raises(SchemaError, match="later.parquet lacks"):
        feeds.read("xg_schedule")


def test_file_with_missing_column_fails_running_stream(spark, tmp_path, output):
    feeds = Feeds(spark, land(tmp_path, results_raw=[make_result(1, 0, "A", "B")]))
    stream = follow_results(feeds, output, TriggerConfig("100 milliseconds"))
    try:
        stream.query.processAllAvailable()
        correction = table(FEED_SCHEMAS["results_raw"], [make_result(2, 0, "A", "B")])
        write(tmp_path / "later.parquet", correction.drop_columns("ftr"))
        (tmp_path / "later.parquet").rename(
            tmp_path / "results_raw.parquet" / "later.parquet"
        )
        with pytest.raises(
            SchemaError, match=r"later.parquet lacks the columns \['ftr'\]"
        ):
            stream.wait(timeout=120)
    finally:
        stream.query.stop()
    assert [row.result for row in stream.table.read().collect()] == ["H"]


@pytest.mark.parametrize(
    "file_format, column, value",
    [("parquet", "fetched_at", None), ("csv", "game_id", "12b")],
)
def test_null_or_malformed_key_fails_job(
    spark, tmp_path, output, file_format, column, value
):
    schema = FEED_SCHEMAS["xg_schedule"].replace(f"{column} bigint", f"{column} string")
    rows = table(schema, [make_game(1, 0, "A", "B") | {column: value}])
    write(tmp_path / f"xg_schedule.{file_format}", rows)
    with pytest.raises(
        SchemaError, match=f"{file_format} has a row without a valid {column}"
    ):
        store_team_xg(Feeds(spark, str(tmp_path)), output)


def test_builtin_aliases_are_opt_in(spark, tmp_path, output, capsys):
    game_args = (1, 0, "Arsenal", "Fulham")
    land(
        tmp_path,
        results_raw=[make_result(*game_args)],
        xg_schedule=[make_game(*game_args)],
    )
    command = ["features", "--feeds", str(tmp_path), "--output", output]
    assert cli.main(command) == 1
    assert "holds no feed named team_aliases" in capsys.readouterr().err
    assert cli.main([*command, "--builtin-lookups"]) == 0
