"""Small, random, synthetic feeds with deliberately injected data quality faults of every kind.

Using few clubs and dates forces key collisions: teams play twice a day, ids repeat, and timestamps
tie. One club, one player and one game are hot keys with far more rows than the others.
"""

import math
import random
from datetime import timedelta

from tests.support.feeds import (
    aliases,
    day,
    make_result,
    make_download,
    make_game,
    make_timestamp,
)

HOT_KEY_CLUB = "Nott'm Vale"
LEAGUES = {
    "OPEN-Regional Conference": [
        HOT_KEY_CLUB,
        "Ärnö Town",
        "St. Ives, Upper",
        "zulu",
        "Zulu",
        "Éire",
    ],
    "ÑA/Liga = 100%": ["Łuvna", "O’Hara", 'The "Kiln"', "Ayr", "Bree", "Cobh"],
    "": ["Dun", "Esk", "Fal", "Gos"],
}
SEASONS = ("2022-2023", "2023")
CLUB_ALIASES = {
    "Luvna": "Łuvna",
    "OHara": "O’Hara",
    "Nottm": HOT_KEY_CLUB,
    "Old Vale": "Nottm Vale",
}

BAD_DATES = (
    None,
    "",
    "TBC",
    "2022-08-06",
    "31/02/2023",
    "6/8/202",
    "06/08/2022\t",
    "1/1/0000",
)
BAD_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0, 1.0)
BAD_PRICE_TEXTS = (
    "",
    '"2,10"',
    "NaN",
    "2d",
    "1e999",
    " 2.5 ",
    "#N/A",
    '"3.5"',
    "-2",
    "0",
)


def generate_messy_feeds(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    games = list(_games(rng))
    clubs = [club for members in LEAGUES.values() for club in members]
    feeds = {
        "results_raw": list(_generate_results(rng, games)),
        "xg_schedule": list(_generate_fetches(rng, games)),
        "appearances": list(_generate_appearances(rng, games)),
        "shots": list(_generate_shots(rng, games)),
    }
    for rows in feeds.values():
        rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
        rng.shuffle(rows)
    return feeds | {
        "team_aliases": aliases(
            *sorted(set(clubs) - {"Łuvna", "Éire"}), **CLUB_ALIASES
        ),
        "league_codes": [
            {"league": name, "league_code": f"L{len(name)}"} for name in LEAGUES
        ],
        "load_requests": list(_generate_requests(rng)),
        "result_files": list(_generate_downloads(rng, games)),
    }


def _inject_faults(rng: random.Random, row: dict, rate: float, **faults) -> dict:
    cols_to_corrupt = [name for name in faults if rng.random() < rate]
    return row | {name: rng.choice(faults[name]) for name in cols_to_corrupt}


def _is_clean_season(row: dict) -> bool:
    """Return whether this league-season is kept clean so that some runs pass the quality gates."""
    return row["league"] != next(iter(LEAGUES)) and row["season"] == SEASONS[0]


def _games(rng: random.Random):
    ids = iter(rng.sample(range(1, 10_000), 2_000))
    for league, clubs in LEAGUES.items():
        for day_offset in range(0, 420, 7):
            shuffled_clubs = rng.sample(clubs, len(clubs))
            season_key = {"league": league, "season": SEASONS[day_offset // 280]}
            pairs = list(zip(shuffled_clubs[::2], shuffled_clubs[1::2]))
            if not _is_clean_season(season_key) and (
                day_offset == 0 or rng.random() < 0.15
            ):
                n_extra_games = 8 if day_offset % 3 == 0 else 1
                pairs += [(clubs[0], rng.choice(clubs)) for _ in range(n_extra_games)]
            for home, away in pairs:
                xg = [
                    rng.randrange(12) / 4 + clubs.index(club) / 8
                    for club in (home, away)
                ]
                noisy_xg_diff = xg[0] - xg[1] + rng.gauss(0, 1)
                result = (
                    "H" if noisy_xg_diff > 0.5 else "A" if noisy_xg_diff < -0.5 else "D"
                )
                yield make_game(next(ids), day_offset, home, away, xg, **season_key) | {
                    "on": day_offset,
                    "result": result,
                }


def _generate_fetches(rng: random.Random, games: list[dict]):
    for game in games:
        for hours in rng.sample((-300, 0, 5, 3000), rng.choice((1, 1, 2, 3))):
            fetch = game | {"fetched_at": game["fetched_at"] + timedelta(hours=hours)}
            yield _inject_faults(
                rng,
                fetch | {"home_xg": fetch["home_xg"] + (hours > 0) / 16},
                0 if _is_clean_season(game) else 0.03,
                kickoff=[
                    None,
                    *(make_timestamp(game["on"] + days, 23) for days in (-3, -1, 1, 4)),
                ],
                home_team=[None, game["away_team"], game["home_team"].lower()],
                home_xg=BAD_NUMBERS,
                away_xg=BAD_NUMBERS,
                is_result=[None, False, False, False],
            )


def _choose_feed_name(rng: random.Random, club: str) -> str:
    feed_names = {
        "Łuvna": "Luvna",
        "O’Hara": "OHara",
        HOT_KEY_CLUB: rng.choice(("Nottm", HOT_KEY_CLUB)),
    }
    return feed_names.get(club, club)


def _generate_results(rng: random.Random, games: list[dict]):
    ids = iter(rng.sample(range(1, 10_000), 5_000))
    for game in games:
        for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2, 3))):
            date = day(game["on"])
            teams = [
                _choose_feed_name(rng, game[side])
                for side in ("home_team", "away_team")
            ]
            row = make_result(
                next(ids),
                game["on"],
                *(teams[::-1] if rng.random() < 0.03 else teams),
                game["result"],
                league=game["league"],
                season=game["season"],
                date_text=rng.choice(
                    (f"{date:%d/%m/%Y}", f" {date.day}/{date.month}/{date:%y} ")
                ),
                received_at=make_timestamp(game["on"] + rng.choice((0, 0, 0, 1, 150))),
                **{f"b365{side}": rng.choice((2.0, 2.5, 3.0, 5.0)) for side in "hda"},
            )
            yield _inject_faults(
                rng,
                row,
                0.03,
                league=list(LEAGUES),
                date_text=BAD_DATES,
                hometeam=[None, "", " Ayr", "ayr", "Łuvna", "Old Vale", teams[1]],
                awayteam=[None, "TBD", "\U0001d538", "Ａ"],
                ftr=[None, "", "h", "ABD"],
                b365h=BAD_NUMBERS,
                b365a=[*BAD_NUMBERS, 1e30],
                remark=["x" * 2_000],
            )


def _generate_appearances(rng: random.Random, games: list[dict]):
    clubs = [club for members in LEAGUES.values() for club in members]
    for game in rng.sample(games, len(games) * 9 // 10):
        lineup = {}
        for side in ("home", "away"):
            club = game[f"{side}_team"]
            for shirt_number in (*rng.sample(range(1, 8), 5), 0):
                player_id = shirt_number and clubs.index(club) * 6 + shirt_number
                lineup[player_id] = {"team": club, "is_home": side == "home"}
        for player_id, team_fields in lineup.items():
            for hour in rng.sample((18, 19, 20), rng.choice((1, 1, 1, 2))):
                row = {name: game[name] for name in ("game_id", "league", "season")} | {
                    "player_id": player_id,
                    "match_date": day(game["on"]),
                    "is_starter": rng.random() < 0.65,
                    "player_role": rng.choice(("GK", "FW", None)),
                    "minutes_played": rng.choice((0, 10, 30, 90, 90, 130)),
                    "xg": rng.choice((0.0, 0.1, 0.2, 0.3)),
                    "progressive_passes": rng.randrange(6),
                    "pressures": 7 if game["league"] == "" else rng.randrange(20),
                    "defensive_actions": rng.randrange(9),
                    "fetched_at": make_timestamp(game["on"], hour),
                }
                yield _inject_faults(
                    rng,
                    row | team_fields,
                    0.02,
                    **dict.fromkeys(
                        ("match_date", "team", "is_home", "is_starter"), [None]
                    ),
                    minutes_played=[None, -1, 131, 900],
                    xg=BAD_NUMBERS,
                    progressive_passes=[None, -1],
                    pressures=[None, -1],
                )


def _generate_shots(rng: random.Random, games: list[dict]):
    for shot_id in range(1_500):
        game = games[0] if shot_id % 3 == 0 else rng.choice(games[:200])
        row = {name: game[name] for name in ("game_id", "league", "kickoff")} | {
            "shot_id": shot_id,
            "team": game[rng.choice(("home_team", "away_team"))],
            "match_minute": rng.randrange(96),
            "xg": rng.randrange(11) / 10,
            "shot_outcome": rng.choice(("goal", "saved", "Goal", None)),
            "received_at": make_timestamp(game["on"] + rng.choice((0, 0, 40))),
        }
        yield _inject_faults(
            rng,
            row,
            0.04,
            team=[None, "Third Side"],
            match_minute=[None, -1, 200],
            xg=[*BAD_NUMBERS, 1.5],
        )


def _generate_requests(rng: random.Random):
    seasons = (
        *SEASONS,
        None,
        "",
        "-",
        "2023-",
        "1-2",
        "2021-2022-2023",
        "22/23",
        "1999-2000",
    )
    leagues = (*LEAGUES, None, "open-regional conference")
    for request_id in range(150):
        yield {
            "request_id": request_id,
            "league": rng.choice(leagues),
            "season": rng.choice(seasons),
            "requested_at": make_timestamp(request_id),
        }


def _generate_downloads(rng: random.Random, games: list[dict]):
    ids = iter(rng.sample(range(1, 300), 100))
    for league in LEAGUES:
        for season in (*SEASONS, "1999-2000", "none"):
            season_games = [
                row
                for row in games
                if (row["league"], row["season"]) == (league, season)
            ]
            season_key = {"league": league, "season": season}
            for version in range(rng.randint(2, 4)):
                content = _generate_season_file(
                    rng,
                    (
                        season_games[: rng.choice((len(season_games), 9))]
                        if version
                        else season_games
                    ),
                )
                if rng.random() < (0 if version == 0 and season_games else 0.5):
                    content = rng.choice(
                        (
                            b"",
                            b"<html>\n404",
                            content + b"\nTBC,x,x,x,x,x,x,x,x,x",
                            content[8:],
                        )
                    )
                fetched_at = make_timestamp(
                    rng.choice((100, 200, 200))
                    if version
                    else 50 + 99 * (not season_games)
                )
                for _ in range(rng.choice((1, 1, 2))):
                    yield make_download(
                        next(ids),
                        **season_key,
                        fetched_at=fetched_at,
                        file_bytes=content,
                    )


def _generate_season_file(rng: random.Random, games: list[dict]) -> bytes:
    columns = [
        "Date",
        "HomeTeam",
        "AwayTeam",
        "FTR",
        "B365H",
        "B365D",
        "B365A",
        "Venue",
        "",
    ]
    columns[:5] = rng.sample(columns[:5], 5)
    lines = [",".join([*columns, "FTR"]), "", ",,,,,"]
    for game in games:
        home, away = (
            _choose_feed_name(rng, game[side]) for side in ("home_team", "away_team")
        )
        values = {
            "Date": f"{day(game['on']):%d/%m/%y}",
            "HomeTeam": '"{}"'.format(home.replace('"', '""')),
            "AwayTeam": '"{}"'.format(away.replace('"', '""')),
            "FTR": game["result"],
            "Venue": '"A ""Lane"", north"',
        } | {f"B365{side}": rng.choice(("2", "2.5", "3.25")) for side in "HDA"}
        values = _inject_faults(
            rng, values, 0.1, B365D=BAD_PRICE_TEXTS, FTR=("", '""', "NA", " H")
        )
        fields = [values.get(name, "") for name in columns] + ["X", "surplus"]
        lines.append(",".join(fields[: rng.choice((6, 9, 10, 10, 10, 10, 10, 10, 11))]))
    if games and games[0]["league"] == "":
        lines.append(lines[-1])
    return rng.choice(("\n", "\r\n")).join(lines).encode("latin-1")
