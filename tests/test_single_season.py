"""End-to-end tests from cached CSV to features on a synthetic league with hand-computed results."""

import math
from datetime import date

import pytest

from matchform import errors
from matchform.operators import evaluation, form, splits
from matchform.plans.single_season import (
    add_form,
    join_feeds,
    load_results,
    load_team_xg,
)
from matchform.sources.defaults import TEAM_ALIASES
from matchform.sources.feeds import Feeds
from tests.support.feeds import (
    HEADER,
    SEASON,
    day,
    make_df,
    make_game,
    land,
    make_timestamp,
)

# week, home, away, result, (home xG, away xG), and the expected feature for windows of 5 and 2
LEAGUE_MATCHES = [
    (0, "Arsenal", "Man City", "H", (1.5, 0.5), None, None),
    (0, "Nott'm Forest", "Wolves", "D", (1.0, 1.25), None, None),
    (1, "Man City", "Nott'm Forest", "H", (3.0, 0.5), -0.75, -0.75),
    (1, "Wolves", "Arsenal", "A", (0.75, 1.75), -0.75, -0.75),
    (2, "Arsenal", "Nott'm Forest", "H", (2.0, 1.0), 2.375, 2.375),
    (2, "Man City", "Wolves", "H", (2.25, 0.25), 1.125, 1.125),
    (3, "Man City", "Arsenal", "D", (1.0, 1.0), 1 / 6, 1.25),
    (3, "Wolves", "Nott'm Forest", "A", (1.5, 0.5), 1 / 3, 0.25),
    (4, "Arsenal", "Wolves", "H", (2.5, 0.5), 1.1875, 1.0),
    (4, "Nott'm Forest", "Man City", "A", (0.25, 2.25), -2.0625, -2.0),
    (5, "Nott'm Forest", "Arsenal", "H", (1.25, 0.75), -2.35, -2.5),
    (5, "Wolves", "Man City", "D", (1.0, 1.5), -1.85, -1.5),
    (6, "Arsenal", "Man City", "A", (0.5, 2.0), -0.7, -0.5),
    (6, "Nott'm Forest", "Wolves", "D", (1.0, 1.0), -0.3, 0.5),
]


class SeasonFixture:
    """The league's results and xG feeds, which tests can modify before computing features."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.lines, self.games = [], []
        for game_id, (week, home, away, result, xg, *_) in enumerate(LEAGUE_MATCHES):
            self.lines.append(
                f"{day(7 * week):%d/%m/%Y},{home},{away},{result},1.9,3.8,3.8"
            )
            self.games.append(
                make_game(game_id, 7 * week, TEAM_ALIASES[home], TEAM_ALIASES[away], xg)
            )

    def feeds(self) -> Feeds:
        cache_folder = self.folder / "result_files"
        cache_folder.mkdir()
        file_name = f"footballdata_ENG-Premier_League_{SEASON}.csv"
        (cache_folder / file_name).write_text(
            "\n".join([HEADER, *self.lines]), encoding="latin-1"
        )
        return Feeds(
            self.spark, land(self.folder, xg_schedule=self.games), builtin_lookups=True
        )

    def features(self, window=5, **join_options):
        feeds = self.feeds()
        results_df = load_results(feeds, SEASON)
        team_xg = load_team_xg(feeds, SEASON)
        matches_df = join_feeds(
            results_df, team_xg, feeds.read("team_aliases"), **join_options
        )
        return add_form(matches_df, team_xg, window).orderBy("match_id")


@pytest.fixture
def season(spark, tmp_path) -> SeasonFixture:
    return SeasonFixture(spark, tmp_path)


@pytest.mark.parametrize("window, column", [(5, 5), (2, 6)])
def test_features_match_hand_computed_values(season, window, column):
    season.games[0]["kickoff"] = make_timestamp(0, 23)
    season.games.append(
        make_game(99, 3, "Arsenal", "Everton", (9.0, 0.0), is_result=False)
    )
    rows = season.features(window).collect()
    expected = [match[column] for match in LEAGUE_MATCHES]
    assert [row[f"xg_diff_{window}"] for row in rows] == pytest.approx(expected)
    assert [(row.home_xg, row.away_xg) for row in rows] == [
        match[4] for match in LEAGUE_MATCHES
    ]
    assert rows[1].match_id == "2022-08-06_nottingham_forest_wolverhampton_wanderers"


def test_bookmaker_scores_and_holdout_match_hand_computed_values(season):
    matches_df = splits.with_holdout(season.features())
    scores = evaluation.bookmaker_scores(matches_df, group=[]).first()
    assert tuple(scores) == pytest.approx((14, 1.089231, 0.660714, 0.428571), abs=1e-6)
    holdout_rows = (
        splits.get_holdout_rows(matches_df).select("match_date", "home_team").collect()
    )
    assert sorted(map(tuple, holdout_rows)) == [
        (date(2022, 9, 10), "Wolverhampton Wanderers"),
        (date(2022, 9, 17), "Arsenal"),
        (date(2022, 9, 17), "Nottingham Forest"),
    ]


def test_game_missing_from_results_still_counts_towards_form(season):
    del season.lines[0]
    expected = [match[5] for match in LEAGUE_MATCHES[1:]]
    assert [row.xg_diff_5 for row in season.features().collect()] == pytest.approx(
        expected
    )


def test_unmapped_names_are_sorted_and_reported_before_join_errors(season):
    season.lines += [
        "24/09/22,arsenal,Wolves,H,2,3,4",
        "25/09/22,Manchester City,Luton,H,2,3,4",
    ]
    with pytest.raises(ValueError, match=r"\['Luton', 'Manchester City', 'arsenal'\]$"):
        season.features()


@pytest.mark.parametrize(
    "change",
    [{"kickoff": make_timestamp(1)}, {"away_xg": math.nan}, {"is_result": None}],
)
def test_result_without_xg_fails_the_join(season, change):
    season.games[0] |= change
    with pytest.raises(
        errors.UnmatchedResultsError, match="^1 .*2022-08-06 Arsenal v Man City$"
    ):
        season.features()


def test_unmatched_error_reports_total_count_and_five_examples(season):
    del season.games[:8]
    with pytest.raises(errors.UnmatchedResultsError, match="^8 results") as exc_info:
        season.features()
    assert str(exc_info.value).count(" v ") == 5


def test_duplicate_game_fails_leakage_check(season):
    season.games.append(season.games[4] | {"game_id": 99})
    with pytest.raises(AssertionError, match="Arsenal in game 99 on 2022-08-20"):
        season.features()


@pytest.mark.parametrize("check_pairing", [False, True])
def test_swapped_opponents_join_unless_pairing_is_checked(season, check_pairing):
    first, second = season.games[:2]
    first["away_team"], second["away_team"] = second["away_team"], first["away_team"]
    if check_pairing:
        with pytest.raises(errors.PairingError, match="pairs 2 matches differently"):
            season.features(check_pairing=True)
    else:
        assert season.features().count() == len(LEAGUE_MATCHES)


def test_invalid_date_or_missing_file_is_rejected(season):
    season.lines.append("2022-09-24,Arsenal,Wolves,H,2,3,4")
    feeds = season.feeds()
    with pytest.raises(errors.RejectedFileError, match="unreadable dates: 1"):
        load_results(feeds, SEASON)
    with pytest.raises(errors.RejectedFileError, match="no file"):
        load_results(feeds, "2021-2022")


def test_null_margin_counts_towards_window_size_but_not_average(spark):
    schema = (
        "game_id bigint, team string, match_date date, xg_for double, xg_against double"
    )
    games = [
        (offset, "Arsenal", day(offset), xg, 0.0)
        for offset, xg in enumerate([5.0, 1.0, None, 2.0, 0.0])
    ]
    form_df = form.team_form(make_df(spark, schema, games), window=2).orderBy(
        "match_date"
    )
    assert [row.xg_diff_roll for row in form_df.collect()] == [None, 5.0, 3.0, 1.0, 2.0]


def test_game_league_comes_from_latest_fetch(season):
    moved_out, moved_in = season.games[:2]
    season.games += [
        moved_out | {"league": "ENG-Championship", "fetched_at": make_timestamp(99)},
        moved_in | {"league": "ENG-Championship", "fetched_at": make_timestamp(-9)},
    ]
    feeds = season.feeds()
    assert {row.game_id for row in load_team_xg(feeds, SEASON).collect()} == set(
        range(1, 14)
    )
    assert {
        row.game_id for row in load_team_xg(feeds, SEASON, "ENG-Championship").collect()
    } == {0}
