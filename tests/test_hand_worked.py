"""Tests for ties, nulls and boundaries on small synthetic feeds with hand-computed results."""

import math

import pytest

from matchform.errors import LineupError
from matchform.queries.catalog import get_all_queries
from tests.support.compare import assert_same_rows
from tests.support.feeds import (
    LEAGUE,
    SEASON,
    aliases,
    day,
    make_result,
    make_game,
    land,
    listing,
    make_timestamp,
    make_shot,
)

NAN = float("nan")


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that compares query output with expected rows, on all or given columns."""

    def assert_query_rows(
        query_name: str, expected: list[tuple], *columns: str
    ) -> None:
        df = get_all_queries()[query_name](spark, str(tmp_path)).select(*columns or "*")
        assert_same_rows(
            df, [dict(zip(df.columns, row, strict=True)) for row in expected]
        )

    return assert_query_rows


def make_played_game_feeds(*games: tuple) -> dict[str, list[dict]]:
    """Build alias, result and xG feeds from (day, home team, away team, home xG margin) tuples."""
    return {
        "team_aliases": aliases(*{team for _, *teams, _ in games for team in teams}),
        "results_raw": [
            make_result(n, *fixture) for n, (*fixture, _) in enumerate(games)
        ],
        "xg_schedule": [
            make_game(n, *fixture, (xg, 0.0)) for n, (*fixture, xg) in enumerate(games)
        ],
    }


def test_unmapped_names_and_alias_suggestions(check, tmp_path):
    results = [
        (1, 0, "Ayr", "X"),
        (2, 1, "X", "Ayr"),
        (3, 2, "Ayr", "Y"),
        (4, 3, "X", "Y"),
    ]
    games = [(1, 0, "Ayr", "bree"), (2, 1, "Cobh", "Ayr"), (3, 2, "Dun", "Ayr")]
    land(
        tmp_path,
        team_aliases=aliases("Ayr"),
        results_raw=[make_result(*row) for row in results * 2],
        xg_schedule=[make_game(*row) for row in games],
    )
    check("alias_suggestions", [("X", "Cobh", 1, 2)])
    unmapped_sides = [(1, "away"), (2, "home"), (3, "away"), (4, "both")]
    check("unmapped_rows", unmapped_sides, "row_id", "unknown_side")


def test_unmatched_results_and_near_misses(check, tmp_path):
    results = [
        (1, 10, "A", "B"),
        (2, 20, "A", "B"),
        (3, 30, "A", "B"),
        (4, 40, "A", "B"),
    ]
    day_offsets = {1: 12, 3: 8, 2: 8, 4: 23, 5: 34}
    games = [
        make_game(game_id, offset, "A", "B") for game_id, offset in day_offsets.items()
    ]
    games += [
        make_game(6, 41, "B", "A"),
        make_game(7, 40, "A", "C"),
        make_game(8, 30, "C", "B"),
    ]
    raw_results = [make_result(*row) for row in results]
    land(
        tmp_path,
        team_aliases=aliases("A", "B"),
        results_raw=raw_results,
        xg_schedule=games,
    )
    nearest_games = [(day(10), 2, -2), (day(20), 4, 3)]
    check("near_miss_games", nearest_games, "match_date", "game_id", "days_off")
    missing_sides = [(1, "both"), (2, "both"), (3, "home"), (4, "away")]
    check("unmatched_matches", missing_sides, "row_id", "missing_side")


def test_histories_with_two_games_on_one_day(check, tmp_path):
    day_offsets = [0, 1, 2, 3, 5, 5]
    feeds = make_played_game_feeds(
        *((offset, "A", "B", n + 1.0) for n, offset in enumerate(day_offsets)),
        (9, "A", "B", 0.5),
    )
    land(tmp_path, **feeds | {"results_raw": feeds["results_raw"][::6]})
    margins = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 0.5]
    home_rows = list(zip(range(7), margins, [None, *margins], [None, 1, 1, 1, 2, 0, 4]))
    away_rows = [
        (n, -margin, previous and -previous, gap)
        for n, margin, previous, gap in home_rows
    ]
    check(
        "previous_margin",
        home_rows + away_rows,
        "game_id",
        "margin",
        "previous_margin",
        "days_since",
    )

    window_rows = [
        (side, rank, 6 - rank) for side in ("home", "away") for rank in range(1, 6)
    ]
    check("contributing_rows", window_rows, "side", "recency", "game_id")
    check(
        "prior_history",
        [
            ("2022-08-15_a_b", "home", "A", 6, day(0), day(5), 3.5, 0.0),
            ("2022-08-15_a_b", "away", "B", 6, day(0), day(5), 0.0, 3.5),
        ],
    )

    def make_history(xg_column: str, zero_column: str) -> list[dict]:
        games = zip(map(day, [*day_offsets, 9]), range(7), margins)
        return [
            {"match_date": date, "game_id": n, xg_column: xg, zero_column: 0}
            for date, n, xg in games
        ]

    histories = {
        "A": make_history("xg_for", "xg_against"),
        "B": make_history("xg_against", "xg_for"),
    }
    check(
        "team_histories",
        [(team, 7, day(0), day(9), games) for team, games in histories.items()],
    )
    check("feature_coverage", [(LEAGUE, SEASON, 2, 1, 1)])
    check(
        "stage_shapes",
        [
            ("typed_results", 2, 11, None),
            ("team_xg", 14, 9, None),
            ("reconcile_matches", 2, 12, None),
            ("team_form", 12, 4, 10),
            ("match_features", 2, 13, 1),
        ],
    )


def test_quartiles_are_interpolated(check, tmp_path):
    games = [
        (offset, f"H{diff}", f"A{diff}", diff / 2)
        for diff in (1, 2, 3, 10)
        for offset in (0, 1)
    ]
    land(tmp_path, **make_played_game_feeds(*games))
    stats = (8, 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0)
    check(
        "feature_summary",
        [(False, LEAGUE, SEASON, *stats), (True, "all", "all", *stats)],
    )


def test_previews_break_date_ties_by_match_id(check, tmp_path):
    land(
        tmp_path,
        **make_played_game_feeds(
            *((offset, home, f"{home}2", 1.0) for offset in range(8) for home in "CAB")
        ),
    )
    sorted_rows = [
        (day(offset), home, 2.0 if offset else None)
        for offset in range(8)
        for home in "ABC"
    ]
    columns = ("row_no", "match_date", "home_team", "xg_diff_5")
    check(
        "feature_preview",
        [(n, *row) for n, row in enumerate(sorted_rows[:10], 1)],
        *columns,
    )
    check(
        "latest_form", [(n, *row) for n, row in enumerate(sorted_rows[4:], 1)], *columns
    )


def test_odds_of_one_are_invalid_and_infinite_odds_are_missing(check, tmp_path):
    overrides = [
        {"b365h": 1.0},
        {"b365h": math.inf, "b365d": 0.5},
        {"ftr": "h"},
        {"b365h": 3.8},
    ]
    rows = [
        make_result(n, 0, "A", "B", **override) for n, override in enumerate(overrides)
    ]
    land(tmp_path, results_raw=rows * 2)
    check(
        "odds_result_audit",
        [(LEAGUE, SEASON, 4, 1, 1, 1, 2, 3 / 3.8, 3.5 / 3.8, 4 / 3.8)],
    )


def test_naive_forecast_training_includes_matches_without_odds(check, tmp_path):
    feeds = make_played_game_feeds(*((offset, "A", "B", 1.0) for offset in range(6)))
    for row, result, odds in zip(
        feeds["results_raw"], "HDDxAH", (None, 2.0, 2.0, 2.0, 0.0, 1.9)
    ):
        row |= {"ftr": result, "b365h": odds}
    land(tmp_path, **feeds)
    check(
        "forecast_comparison",
        [
            ("bookmaker", 1, math.log(2), 0.375, 1.0, False),
            ("frequency", 1, math.log(3), 8 / 9, 0.0, True),
            ("uniform", 1, math.log(3), 2 / 3, 1.0, True),
        ],
    )


def test_player_aggregates_skip_missing_values(check, tmp_path):
    first_game_rows = [
        listing(1, 1, 0, "A", xg=0.25, progressive_passes=None, pressures=None),
        listing(1, 2, 0, "A", xg=0.75, minutes_played=60, pressures=-1),
        listing(
            1, 3, 0, "A", xg=1.5, minutes_played=30, pressures=None, is_starter=False
        ),
        listing(1, 4, 0, "A", xg=9.0, minutes_played=0, is_starter=False),
        listing(1, 5, 0, "B", xg=NAN),
    ]
    land(tmp_path, appearances=first_game_rows)
    check(
        "minutes_weighted_stats",
        [
            (1, "A", day(0), 3, 180, 0.625, 2.0, None, 4.0),
            (1, "B", day(0), 1, 90, None, 2.0, 3.0, 4.0),
        ],
    )
    correlations = [(LEAGUE, "xg", 2, -1.0), (LEAGUE, "defensive_actions", 2, None)]
    check("teammate_correlations", correlations)
    land(
        tmp_path,
        appearances=[
            row | {"game_id": 2, "match_date": day(7)} for row in first_game_rows[:4]
        ],
    )
    first_game_depth = [
        (1, "A", 2, 2, None, None, None),
        (1, "B", 1, 0, None, None, None),
    ]
    check("squad_depth", [*first_game_depth, (2, "A", 2, 2, 0.5, 1.5, -1.0)])


def test_same_minute_shots_and_source_agreement_at_tolerance(check, tmp_path):
    shots = [
        *[make_shot(1, "A", 10, 0.5, shot_outcome="goal")] * 2,
        make_shot(2, "A", 10, 0.25, shot_outcome="Goal"),
        make_shot(3, "B", 10, 1.0),
        make_shot(4, "B", 0, 0.0),
        make_shot(5, "A", None, 0.5),
        make_shot(6, "A", 20, NAN),
        make_shot(7, "A", 30, 1.5),
        make_shot(8, None, 40, 0.5),
    ]
    appearances = [listing(1, 1, 0, "A", xg=None), listing(1, 2, 0, "C", xg=0.5)]
    land(
        tmp_path,
        shots=shots,
        appearances=appearances,
        xg_schedule=[make_game(1, 0, "A", "B", (1.0, 0.74))],
    )
    check(
        "xg_timeline",
        [
            (1, "A", 10, 2, 0.75, 0.75, 1.0, 1),
            (1, "B", 0, 1, 0.0, 0.0, 0.0, 0),
            (1, "B", 10, 1, 1.0, 1.0, 0.75, 0),
        ],
    )
    check(
        "xg_source_agreement",
        [
            (1, "A", 1.0, None, 1.25, 2, "agree"),
            (1, "B", 0.74, None, 1.0, 2, "disagree"),
            (1, "C", None, 0.5, None, 1, "single_source"),
        ],
    )


def test_fetch_is_effective_from_next_midnight_until_superseded(check, tmp_path):
    feeds = make_played_game_feeds(
        *((offset, "A", "B", 0.0) for offset in (1, 2, 3, 4, 5))
    )
    late_fetches = [
        row | {"fetched_at": make_timestamp(99)} for row in feeds["xg_schedule"]
    ]
    versions = [
        make_game(9, 0, "A", "B", (1.0, 0.0), fetched_at=make_timestamp(1, hour=0)),
        make_game(9, 0, "A", "B", (7.0, 0.0), fetched_at=make_timestamp(3, hour=1)),
        make_game(9, 0, "A", "B", (2.0, 0.0), fetched_at=make_timestamp(3, hour=2)),
        make_game(9, 0, "A", "B", is_result=False, fetched_at=make_timestamp(4)),
    ]
    land(tmp_path, **feeds | {"xg_schedule": late_fetches + versions})
    as_of_values = [
        (0, None, False),
        (1, 2.0, True),
        (1, 2.0, True),
        (1, 4.0, True),
        (0, None, True),
    ]
    expected = [(day(offset), *row) for offset, row in enumerate(as_of_values, 1)]
    columns = ("match_date", "n_home", "known_xg_diff_5", "uses_hindsight")
    check("point_in_time_features", expected, *columns)


def test_venue_form_does_not_fall_back_to_other_venue(check, tmp_path):
    fixtures = [(0, "A", "B"), (1, "B", "A"), (2, "A", "B")]
    appearances = [
        listing(
            offset,
            player_id,
            offset,
            team,
            is_home=team == home,
            xg=(offset + 1.0) / player_id,
        )
        for offset, home, _ in fixtures
        for player_id, team in ((1, "A"), (4, "B"))
    ]
    land(
        tmp_path,
        appearances=appearances,
        **make_played_game_feeds(*((*fixture, 1.0) for fixture in fixtures)),
    )
    expected = [(day(0), 0, None), (day(1), 0, None), (day(2), 1, 0.75)]
    check("venue_lineup_edge", expected, "match_date", "n_home", "venue_edge")


def test_lineup_validation_reports_first_violation_per_side(spark, check, tmp_path):
    def make_lineup(
        offset: int, team: str, first_player_id: int, **overrides
    ) -> list[dict]:
        return [
            listing(offset, first_player_id + n, offset, team, **overrides)
            for n in range(11)
        ]

    appearances = [
        *make_lineup(0, "A", 0),
        *make_lineup(1, "A", 0),
        listing(9, 50, 1, "A", is_home=False),
    ]
    appearances += [
        *make_lineup(1, "B", 20),
        *make_lineup(2, "A", 0),
        *make_lineup(2, "B", 20, is_home=False)[1:],
    ]
    feeds = make_played_game_feeds(*((offset, "A", "B", 1.0) for offset in range(4)))
    feeds["results_raw"][3]["season"] = "2023-2024"
    land(tmp_path, appearances=[*appearances, listing(8, 0, 2, "C")], **feeds)
    check(
        "gate_lineups",
        [
            ("2022-08-06_a_b", "away", "B", "no_sheet", 0, 0, 0),
            ("2022-08-07_a_b", "home", "A", "several_games", 12, 12, 2),
            ("2022-08-07_a_b", "away", "B", "wrong_side", 11, 11, 1),
            ("2022-08-08_a_b", "home", "A", "shared_player", 11, 11, 1),
            ("2022-08-08_a_b", "away", "B", "not_eleven", 10, 10, 1),
        ],
    )
    with pytest.raises(LineupError, match=r"^5 sides .* away \(no_sheet\)"):
        get_all_queries()["gate_lineups"](spark, str(tmp_path), strict=True)
