"""Feed schemas and the key columns shared across tables."""

SEASON_KEY = ("league", "season")

FEED_SCHEMAS = {
    "league_codes": "league string, league_code string",
    "team_aliases": "feed_name string, canonical_name string",
    "load_requests": "request_id bigint, league string, season string, requested_at timestamp_ntz",
    "result_files": """
        file_id bigint, league string, season string, fetched_at timestamp_ntz, file_bytes binary
    """,
    "results_raw": """
        row_id bigint, league string, season string, date_text string,
        hometeam string, awayteam string, ftr string, b365h double, b365d double, b365a double,
        remark string, received_at timestamp_ntz
    """,
    "xg_schedule": """
        game_id bigint, league string, season string, kickoff timestamp_ntz,
        home_team string, away_team string, home_xg double, away_xg double,
        is_result boolean, fetched_at timestamp_ntz
    """,
    "appearances": """
        game_id bigint, player_id bigint, league string, season string, match_date date,
        team string, is_home boolean, is_starter boolean, player_role string, minutes_played int,
        xg double, progressive_passes int, pressures int, defensive_actions int,
        fetched_at timestamp_ntz
    """,
    "shots": """
        shot_id bigint, game_id bigint, league string, kickoff timestamp_ntz, team string,
        player_id bigint, match_minute int, xg double, shot_outcome string,
        received_at timestamp_ntz
    """,
}

# Key and ingestion timestamp columns. A null in any of them is an error.
NON_NULLABLE_COLUMNS = {
    "league_codes": ("league", "league_code"),
    "team_aliases": ("feed_name", "canonical_name"),
    "load_requests": ("request_id", "requested_at"),
    "result_files": ("file_id", *SEASON_KEY, "fetched_at"),
    "results_raw": ("row_id", *SEASON_KEY, "received_at"),
    "xg_schedule": ("game_id", *SEASON_KEY, "fetched_at"),
    "appearances": ("game_id", "player_id", *SEASON_KEY, "fetched_at"),
    "shots": ("shot_id", "game_id", "league", "received_at"),
}


def column_names(feed: str) -> list[str]:
    return [column.split()[0] for column in FEED_SCHEMAS[feed].split(",")]
