"""Tests for invariants that hold on any input, chiefly that features never leak future data."""

import pytest

from matchform.plans.stages import Stages
from matchform.queries import features, players
from tests.support.compare import assert_same_rows, defined, to_records
from tests.support.feeds import day, land

TODAY = day(140)


def select_through_today(rows, columns: list[str]) -> list[dict]:
    filtered_rows = (row for row in to_records(rows) if row["match_date"] <= TODAY)
    return [
        {name: row[name] for name in ["match_id", *columns]} for row in filtered_rows
    ]


def test_same_day_and_future_data_do_not_affect_features(
    spark, messy, messy_rows, tmp_path
):
    def triple_future_values(row: dict, event_date, *columns: str) -> dict:
        is_future = event_date is not None and event_date >= TODAY
        return row | {
            name: row[name] and 3 * row[name] for name in columns if is_future
        }

    modified_feeds = {
        "xg_schedule": [
            triple_future_values(
                row, row["kickoff"] and row["kickoff"].date(), "home_xg"
            )
            for row in messy_rows["xg_schedule"]
        ],
        "appearances": [
            triple_future_values(row, row["match_date"], "xg", "pressures")
            for row in messy_rows["appearances"]
        ],
    }
    original = defined("lineup_features", messy)
    modified = players.lineup_features(
        spark, land(tmp_path, **messy_rows | modified_feeds)
    ).toArrow()
    columns = ["xg_diff_5", "xg_edge", "pressures_edge", "depth_edge"]
    assert_same_rows(
        select_through_today(modified, columns), select_through_today(original, columns)
    )
    with pytest.raises(AssertionError):
        assert_same_rows(modified, original)


def test_swapping_home_and_away_negates_the_feature(spark, messy, messy_rows, tmp_path):
    swapped_results = [
        row | {"hometeam": row["awayteam"], "awayteam": row["hometeam"]}
        for row in messy_rows["results_raw"]
    ]
    swapped_df = Stages.at(
        spark, land(tmp_path, **messy_rows | {"results_raw": swapped_results})
    ).features
    restored_df = swapped_df.selectExpr(
        "match_date",
        "away_team AS home_team",
        "home_team AS away_team",
        "-xg_diff_5 AS xg_diff_5",
    )
    assert_same_rows(
        restored_df, defined("match_features", messy).select(restored_df.columns)
    )


def test_features_are_independent_of_time_zone_ansi_mode_and_partitioning(
    spark, messy, configure, many_partitions
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": False,
        }
    )
    assert_same_rows(
        features.match_features(spark, messy), defined("match_features", messy)
    )
    assert_same_rows(
        features.feature_summary(spark, messy), defined("feature_summary", messy)
    )
