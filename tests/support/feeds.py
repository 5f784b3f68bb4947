"""Helpers for building test feeds. All clubs, players, results and prices are synthetic."""

import uuid
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchform.sources.schemas import FEED_SCHEMAS

LEAGUE, SEASON = "ENG-Premier League", "2022-2023"
HEADER = "Date,HomeTeam,AwayTeam,FTR,B365H,B365D,B365A"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date `number` days after the start of the season."""
    return date(2022, 8, 6) + timedelta(days=number)


def make_timestamp(number: int, hour: int = 15) -> datetime:
    return datetime.combine(day(number), time(hour))


def table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a flat DDL schema such as `a int, b string`."""
    fields = (column.split() for column in ddl.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame. `schema` is either a flat DDL string or the name of a feed."""
    schema = FEED_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(table(schema, rows), schema)


def land(folder: Path | str, **feeds: list[dict]) -> str:
    """Atomically add one Parquet file to each named feed, so streams never read a partial file."""
    for feed, rows in feeds.items():
        feed_dir = Path(folder) / f"{feed}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table(FEED_SCHEMAS[feed], rows), feed_dir / "_arriving")
        (feed_dir / "_arriving").rename(feed_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def aliases(*names: str, **alias_map: str) -> list[dict]:
    mapping = {name: name for name in names} | alias_map
    return [
        {"feed_name": alias, "canonical_name": name} for alias, name in mapping.items()
    ]


def make_result(
    row_id: int, on: int, home: str, away: str, result: str = "H", **overrides
) -> dict:
    return {
        "row_id": row_id,
        "league": LEAGUE,
        "season": SEASON,
        "date_text": f"{day(on):%d/%m/%Y}",
        "hometeam": home,
        "awayteam": away,
        "ftr": result,
        "b365h": 1.9,
        "b365d": 3.8,
        "b365a": 3.8,
        "remark": None,
        "received_at": make_timestamp(on, 20),
    } | overrides


def make_game(
    game_id: int, on: int, home: str, away: str, xg=(1.0, 0.5), **overrides
) -> dict:
    return {
        "game_id": game_id,
        "league": LEAGUE,
        "season": SEASON,
        "kickoff": make_timestamp(on),
        "home_team": home,
        "away_team": away,
        "home_xg": xg[0],
        "away_xg": xg[1],
        "is_result": True,
        "fetched_at": make_timestamp(on, 21),
    } | overrides


def listing(game_id: int, player_id: int, on: int, team: str, **overrides) -> dict:
    return {
        "game_id": game_id,
        "player_id": player_id,
        "league": LEAGUE,
        "season": SEASON,
        "match_date": day(on),
        "team": team,
        "is_home": True,
        "is_starter": True,
        "player_role": "MF",
        "minutes_played": 90,
        "xg": 0.1,
        "progressive_passes": 2,
        "pressures": 3,
        "defensive_actions": 4,
        "fetched_at": make_timestamp(on, 22),
    } | overrides


def make_shot(
    shot_id: int, team: str | None, minute: int | None, xg: float, **overrides
) -> dict:
    return {
        "shot_id": shot_id,
        "game_id": 1,
        "league": LEAGUE,
        "kickoff": make_timestamp(0),
        "team": team,
        "player_id": 1,
        "match_minute": minute,
        "xg": xg,
        "shot_outcome": "saved",
        "received_at": make_timestamp(0, 17),
    } | overrides


def make_download(file_id: int, *lines: str, header: str = HEADER, **overrides) -> dict:
    return {
        "file_id": file_id,
        "league": LEAGUE,
        "season": SEASON,
        "fetched_at": make_timestamp(file_id),
        "file_bytes": "\n".join([header, *lines]).encode("latin-1"),
    } | overrides
