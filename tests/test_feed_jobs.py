"""Jobs on the running feeds: what they write, their strict modes, and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform import cli, errors
from matchform.operators import form, gates, leakage, players
from matchform.plans import feed_tables, matches
from matchform.plans.incremental import FeatureStore, GameState
from matchform.queries import features, quality
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import scratch_scope
from matchform.sources.tables import Table
from tests.support.compare import assert_same_rows, defined, to_records
from tests.support.feeds import (
    aliases,
    day,
    make_result,
    make_df,
    make_game,
    land,
    make_timestamp,
    table,
)


def make_overlapping_loads(spark, feed: str, rows: list[dict]) -> list[DataFrame]:
    """Three loads in no order of time that together hold every row, many of them twice."""
    shuffled = random.Random(0).sample(rows, len(rows))
    return [
        make_df(spark, feed, load)
        for load in (shuffled[::2], shuffled[::3], shuffled[1::2])
    ]


@pytest.mark.parametrize(
    "merge, feed, expected",
    [
        (feed_tables.merge_results, "results_raw", "upsert_results"),
        (feed_tables.merge_schedule, "xg_schedule", "upsert_schedule"),
    ],
)
def test_merges_do_not_depend_on_the_loads(
    spark, messy, messy_rows, output, stopped_before_commit, merge, feed, expected
):
    first, second, third = make_overlapping_loads(spark, feed, messy_rows[feed])
    current = merge(first, output)
    before = to_records(current.read())
    with stopped_before_commit("current"):
        merge(second, output)
    assert_same_rows(current.read(), before)

    for load in (second, third, first):
        merge(load, output)
    assert_same_rows(current.read(), defined(expected, messy))
    assert current.version() == 3


def test_the_feature_store_ends_equal_to_a_full_build(
    spark, messy, messy_rows, output, stopped_before_commit
):
    store = FeatureStore(spark, output, Feeds(spark, messy).read("team_aliases"))
    deliveries, fetches = (
        make_overlapping_loads(spark, feed, messy_rows[feed])
        for feed in ("results_raw", "xg_schedule")
    )
    first, second, third = zip(deliveries, fetches)
    store.apply(*first)
    for load, stopped_table in ((second, "current_features"), (third, "games")):
        with stopped_before_commit(stopped_table):
            store.apply(*load)
        store.apply(*load)
    assert_same_rows(store.features.read(), defined("match_features", messy))

    version = store.features.version()
    assert store.apply(*second).isEmpty()
    assert store.features.version() == version


def test_a_struck_out_game_touches_only_its_teams_later_matches(spark, output):
    pairs = [
        (on, *teams) for on in range(3) for teams in (("Ayr", "Bree"), ("Cobh", "Dun"))
    ]
    known = make_df(spark, "team_aliases", aliases("Ayr", "Bree", "Cobh", "Dun"))
    store = FeatureStore(spark, output, known)
    store.apply(
        make_df(
            spark,
            "results_raw",
            [make_result(n, *pair) for n, pair in enumerate(pairs)],
        ),
        make_df(
            spark,
            "xg_schedule",
            [make_game(n, *pair, (n, 0.0)) for n, pair in enumerate(pairs)],
        ),
    )
    struck_out = make_game(2, *pairs[2], is_result=False, fetched_at=make_timestamp(90))
    no_results = make_df(spark, "results_raw", [])
    changes = store.apply(no_results, make_df(spark, "xg_schedule", [struck_out]))
    assert sorted(map(tuple, changes.collect())) == [
        ("2022-08-07_ayr_bree", "delete", 0.0, None),
        ("2022-08-08_ayr_bree", "update", 2.0, 0.0),
    ]
    assert spark.read.parquet(store.features.folders()[-1]).count() == 2


def test_reported_changes_are_the_difference_of_two_full_builds(
    spark, messy, messy_rows, tmp_path
):
    cutoff = datetime(2023, 1, 1)
    earlier = land(
        tmp_path,
        team_aliases=messy_rows["team_aliases"],
        results_raw=[
            row for row in messy_rows["results_raw"] if row["received_at"] < cutoff
        ],
        xg_schedule=[
            row for row in messy_rows["xg_schedule"] if row["fetched_at"] < cutoff
        ],
    )
    before, after = (
        {row["match_id"]: row for row in to_records(defined("match_features", folder))}
        for folder in (earlier, messy)
    )
    expected = [
        {
            "match_id": match_id,
            "change_type": "update" if old and new else "insert" if new else "delete",
            "old_xg_diff_5": old.get("xg_diff_5"),
            "new_xg_diff_5": new.get("xg_diff_5"),
        }
        for match_id in before | after
        for old, new in [(before.get(match_id, {}), after.get(match_id, {}))]
        if old != pytest.approx(new, abs=1e-9)
    ]
    assert {row["change_type"] for row in expected} == {"insert", "update", "delete"}
    assert_same_rows(features.incremental_features(spark, messy), expected)


def test_exported_files_hold_the_rows_in_name_order(
    spark, messy, output, many_partitions
):
    (folder,) = feed_tables.export_sorted_team_xg(Feeds(spark, messy), output).folders()
    parts = sorted(Path(folder).glob("*.parquet"))
    rows = [row for part in parts for row in pq.read_table(part).to_pylist()]
    assert len(parts) > 1
    assert rows == to_records(defined("sorted_team_xg", messy).sort_by("sort_position"))


def test_quarantines_hold_the_original_rows_and_the_reason(
    spark, messy, messy_rows, output
):
    feeds = Feeds(spark, messy)
    matches.build_matches(feeds, output)
    feed_tables.store_typed_results(feeds, output)
    delivered = {row["row_id"]: row for row in messy_rows["results_raw"]}
    reasons = to_records(defined("rejected_results", messy))
    rejected = [delivered[row["row_id"]] | row for row in reasons]
    invalid = [row for row in rejected if row["reason"] in ("bad_date", "missing_team")]
    assert len({row["reason"] for row in rejected}) == 6
    assert_same_rows(Table(spark, f"{output}/rejected_results").read(), rejected)
    assert_same_rows(Table(spark, f"{output}/invalid_results").read(), invalid)


def test_every_listed_player_is_loaded_or_quarantined(spark, messy, messy_rows, output):
    loaded = feed_tables.store_appearances(Feeds(spark, messy), output).read()
    rejected = Table(spark, f"{output}/rejected_appearances").read().collect()
    listed = {(row["game_id"], row["player_id"]) for row in messy_rows["appearances"]}
    assert loaded.count() + len(rejected) == len(listed)
    missing = {f"missing_{column}" for column in players.REQUIRED_VALUES}
    assert {row.reason for row in rejected} == {*missing, "minutes_out_of_range"}


def test_strict_matching_stops_on_names_then_on_gaps_and_writes_nothing(
    spark, tmp_path, output
):
    results = [make_result(1, 0, "Ayr", "Bree"), make_result(2, 1, "Cobh", "Ayr")]
    games = [make_game(1, 0, "Ayr", "Bree"), make_game(2, 1, "Cobh", "Ayr")]
    land(
        tmp_path,
        results_raw=results,
        xg_schedule=games[:1],
        team_aliases=aliases("Ayr"),
    )
    feeds = Feeds(spark, str(tmp_path))
    with pytest.raises(errors.UnmappedNamesError, match=r"\['Bree', 'Cobh'\]"):
        matches.build_matches(feeds, output, strict=True)
    land(tmp_path, team_aliases=aliases("Bree", "Cobh"))
    with pytest.raises(errors.UnmatchedResultsError, match="^1 .* Cobh v Ayr"):
        matches.build_matches(feeds, output, strict=True)
    assert not Path(output).exists()

    land(tmp_path, xg_schedule=games[1:])
    matches.check_feeds(feeds)
    assert matches.build_matches(feeds, output, strict=True).read().count() == 2


@pytest.mark.parametrize(
    "gate, error, message",
    [
        (quality.gate_names_mapped, errors.UnmappedNamesError, "' Ayr', 'TBD'"),
        (
            quality.gate_join_complete,
            errors.UnmatchedResultsError,
            r"^\d+ results .* v ",
        ),
        (quality.gate_pairing, errors.PairingError, "sides_reversed"),
        (
            quality.gate_has_history,
            errors.LeakageError,
            r"Vale in game \d+ on 2022-08-06",
        ),
        (quality.gate_no_leakage, errors.LeakageError, r"Vale in game \d+"),
    ],
)
def test_a_strict_gate_names_its_violations(spark, messy, gate, error, message):
    with pytest.raises(error, match=message):
        gate(spark, messy, strict=True)


@pytest.mark.parametrize(
    "last_prior_date, message",
    [(day(5), "a game not before"), (None, "no game before")],
)
def test_the_guard_stops_unsound_form_even_if_no_one_selects_it(
    spark, last_prior_date, message
):
    columns = "team string, match_date date, form double, last_prior_date date"
    sound = [("Ayr", day(0), None, None), ("Ayr", day(1), 1.0, day(0))]
    assert (
        leakage.with_leakage_check(
            make_df(spark, columns, sound), F.col("form")
        ).count()
        == 2
    )
    rows = make_df(spark, columns, [*sound, ("Bree", day(5), 1.0, last_prior_date)])
    with pytest.raises(
        errors.LeakageError, match=f"Bree .*{message} its match on 2022-08-11$"
    ):
        with leakage.raising_leakage_errors():
            leakage.with_leakage_check(rows, F.col("form")).count()


@pytest.mark.parametrize(
    "build, module, window_operator",
    [
        (matches.build_features, form, "before_each_day"),
        (matches.build_lineup_features, players, "with_lookbacks_in_place"),
    ],
)
def test_a_leaking_window_stops_the_job_unpublished(
    spark, messy, output, monkeypatch, build, module, window_operator
):
    sound = getattr(module, window_operator)

    def a_week_early(*arguments):
        return sound(*arguments).withColumn("match_date", F.date_sub("match_date", 7))

    monkeypatch.setattr(module, window_operator, a_week_early)
    with pytest.raises(errors.LeakageError):
        build(Feeds(spark, messy), output)
    assert not list(Path(output).rglob("commits"))


def test_the_change_report_survives_a_stop_before_every_commit(
    spark, tmp_path, output, stopped_before_commit
):
    feeds = Feeds(spark, land(tmp_path, team_aliases=aliases("Ayr", "Bree")))
    tables = ["feature_changes", "current_features", "games_by_team", "games"]
    for on, stops in enumerate([["candidates"], tables]):
        fixture = (on, on, "Ayr", "Bree")
        land(
            tmp_path,
            results_raw=[make_result(*fixture)],
            xg_schedule=[make_game(*fixture)],
        )
        for name in stops:
            with stopped_before_commit(name):
                cli.update_features(feeds, output, window=5)
        cli.update_features(feeds, output, window=5)
    report = Table(spark, f"{output}/feature_changes").read().orderBy("applied_at")
    assert report.drop("load_id", "applied_at").collect() == [
        ("2022-08-06_ayr_bree", "insert", None, None),
        ("2022-08-07_ayr_bree", "insert", None, 1.0),
    ]


def test_a_load_of_one_game_opens_only_its_part_of_the_state(spark, output):
    games = [make_game(n, n, f"Home {n % 20}", f"Away {n % 20}") for n in range(100)]
    state = GameState(spark, f"{output}/games")
    state.prepare(make_df(spark, "xg_schedule", games)).commit()
    files = list(Path(output).rglob("*.parquet"))
    unrelated = [
        file for file in files if 7 not in pq.read_table(file)["game_id"].to_pylist()
    ]
    assert len(unrelated) >= 0.8 * len(files)
    for file in unrelated:
        file.write_bytes(b"corrupted on purpose")

    revised = games[7] | {"home_xg": 4.0, "fetched_at": make_timestamp(200)}
    update = state.prepare(make_df(spark, "xg_schedule", [revised]))
    rows = update.histories(update.changed().select("team")).filter("is_home").collect()
    assert {row.game_id: row.xg_for for row in rows} == {
        7: 4.0,
        27: 1,
        47: 1,
        67: 1,
        87: 1,
    }
    update.commit()


def test_all_unknown_names_can_be_read_after_a_strict_failure(spark):
    names = [f"Club {number:04d}" for number in range(1_200)]
    columns = "match_date date, home_team string, away_team string"
    results = make_df(
        spark, columns, [(day(0), name, "Ayr") for name in reversed(names)]
    )
    with pytest.raises(errors.UnmappedNamesError) as failure, scratch_scope(spark):
        gates.require_names_mapped(
            results, make_df(spark, "team_aliases", aliases("Ayr"))
        )
    assert failure.value.listing in str(failure.value)
    listed = spark.read.parquet(failure.value.listing).collect()
    assert sorted(row.feed_name for row in listed) == names
