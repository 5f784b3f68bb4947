"""Tests for the physical plan properties that scalability depends on."""

import re
from collections import Counter
from unittest.mock import Mock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators import (
    form,
    hindsight,
    history,
    lineups,
    partitioning,
    players,
    schedule,
    shots,
    splits,
)
from matchform.operators.keyed import get_latest_per_key
from matchform.plans import feed_tables
from matchform.plans.stages import Stages
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import materialize
from matchform.sources.tables import Table
from tests.support.compare import assert_same_rows, defined
from tests.support.feeds import day, land, listing, make_timestamp


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_features_stay_in_the_jvm_and_read_each_feed_once(
    spark, messy, configure, many_partitions
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(Stages.at(spark, messy).features)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )
    assert plan.count("results_raw.parquet") == plan.count("xg_schedule.parquet") == 1
    assert "remark" not in plan
    assert "PushedFilters: [IsNotNull(hometeam), IsNotNull(awayteam)]" in plan


def test_duplicates_are_dropped_before_shuffle(spark, messy):
    feed_df = Stages.at(spark, messy).player_feed
    plan = get_executed_plan(
        get_latest_per_key(feed_df, ["game_id", "player_id"], ["fetched_at"])
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_large_feeds_are_shuffled_once(spark, messy):
    stages = Stages.at(spark, messy)
    for df in (stages.player_form, shots.xg_timeline(stages.feeds.read("shots"))):
        assert get_executed_plan(df).count("Exchange") == 1


def test_team_filter_preserves_partial_window_group_limit(
    spark, messy, many_partitions
):
    team_xg = Stages.at(spark, messy).team_xg
    plan = get_executed_plan(
        form.team_form(schedule.filter_by_teams(team_xg, team_xg.where("is_home")))
    )
    assert re.search(
        r"hashpartitioning\(team#\d+, match_date.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_season_filter_is_pushed_down_to_scan(spark, messy, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    schedule_df = Stages.at(spark, messy).feeds.read("xg_schedule")
    first_row = schedule_df.first()
    predicate = (F.col("league") == first_row.league) & (
        F.col("season") == first_row.season
    )
    plan = get_executed_plan(schedule.find_game_ids_in_scope(schedule_df, predicate))
    assert re.search(r"PushedFilters: .*EqualTo\(league,.*EqualTo\(season,", plan)


def test_holdout_sorts_only_the_boundary_date(spark, monkeypatch):
    with_position_spy = Mock(wraps=splits.with_position)
    monkeypatch.setattr(splits, "with_position", with_position_spy)
    match_date = F.date_add(F.lit(day(0)), (F.col("id") / 7).cast("int")).alias(
        "match_date"
    )
    matches_df = spark.range(100).select(
        F.col("id").alias("match_id"), match_date, F.lit("all").alias("g")
    )
    for group_columns in ([], ["g"]):
        holdout_df = splits.get_holdout_rows(
            splits.with_holdout(matches_df, group=group_columns)
        )
        assert {row.match_id for row in holdout_df.collect()} == set(range(80, 100))
        assert {
            row.match_id for row in with_position_spy.call_args.args[0].collect()
        } == set(range(77, 84))


def test_skewed_lookup_keys_are_deduplicated_before_joins(
    spark, output, many_partitions
):
    df = spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    table = Table(spark, output, key=["key"]).write(df).replace(df.where("id < 2000"))
    plan = table.read_matching(df)._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("Aggregate [key")
        == len(re.findall("Join Left(Semi|Anti)", plan))
        > 1
    )


def test_skewed_team_chunks_span_partitions_and_match_full_history(
    spark, messy, many_partitions
):
    skewed_team = F.when(
        F.col("is_home") & (F.col("game_id") % 3 > 0), "Hot"
    ).otherwise(F.col("team"))
    team_xg = Stages.at(spark, messy).team_xg.withColumn("team", skewed_team)
    chunks_df = history.build_team_history_chunks(team_xg, 20).withColumn(
        "task", F.spark_partition_id()
    )
    hot_chunks = sorted(row for row in chunks_df.collect() if row.team == "Hot")
    unchunked_row = history.team_histories(team_xg).where("team = 'Hot'").first()
    assert [
        game for chunk in hot_chunks for game in chunk.history
    ] == unchunked_row.history
    assert {chunk.n_games for chunk in hot_chunks[:-1]} == {20} and len(
        {c.task for c in hot_chunks}
    ) > 2


def test_partition_size_stays_bounded_as_shot_count_grows(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)
    column_exprs = (
        "'Ayr' team",
        "int(id % 4) match_minute",
        "0.1D xg",
        "'goal' shot_outcome",
    )
    for n_shots in (800, 4_000):
        shots_df = spark.range(n_shots).selectExpr(
            "id shot_id", "id div 4 game_id", *column_exprs
        )
        timeline_df = shots.xg_timeline(shots_df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = Counter(row.task for row in timeline_df.collect())
        assert (
            partition_sizes.total() == n_shots and max(partition_sizes.values()) < 400
        )


def test_as_of_form_lookup_shuffles_histories_once(spark, messy, many_partitions):
    appearances_df = materialize(
        players.current_appearances(Stages.at(spark, messy).player_feed)
    )
    lookup_keys_df = appearances_df.select(
        "player_id", F.date_add("match_date", 1).alias("match_date")
    )
    plan = get_executed_plan(players.with_form_as_of(lookup_keys_df, appearances_df))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_unskewed_teams_are_replayed_without_per_interval_replication(
    spark, messy, monkeypatch
):
    first_rows_spy = Mock(wraps=hindsight.first_rows)
    monkeypatch.setattr(hindsight, "first_rows", first_rows_spy)
    stages = Stages.at(spark, messy)
    features_df = hindsight.compute_point_in_time_features(
        stages.stored_features, stages.feeds.read("xg_schedule")
    )
    assert_same_rows(features_df, defined("point_in_time_features", messy))
    assert not first_rows_spy.called


def test_overall_and_venue_form_share_one_pass_over_the_player_feed(
    spark, messy, monkeypatch
):
    per_key_spy = Mock(wraps=players.per_key)
    monkeypatch.setattr(players, "per_key", per_key_spy)
    expected = defined("venue_lineup_edge", messy)
    assert_same_rows(
        Stages.at(spark, messy).lineups_with_venue[expected.column_names], expected
    )
    assert per_key_spy.call_count == 1


def test_lineup_strength_skips_partial_aggregation_before_shuffle(spark, messy):
    stages = Stages.at(spark, messy)
    plan = get_executed_plan(
        lineups.compute_lineup_strength(stages.player_form, stages.player_feed)
    )
    assert plan.count("Exchange") == 2
    assert "partial_avg" not in plan[plan.index("Exchange") :]


def test_appearances_write_reuses_deduplication_shuffle(
    spark, tmp_path, output, monkeypatch
):
    rows = [
        listing(game, player, game, "Ayr") for game in range(9) for player in range(3)
    ]
    moved = rows[0] | {"league": "Moved", "fetched_at": make_timestamp(50)}
    revised = rows[-1] | {"minutes_played": 900, "fetched_at": make_timestamp(50)}
    folder = land(tmp_path, appearances=[*rows, moved, revised, rows[5]])
    monkeypatch.setattr(
        type(spark.range(0)), "hint", Mock(side_effect=AssertionError("shuffled"))
    )
    table = feed_tables.store_appearances(Feeds(spark, folder), output)
    assert_same_rows(table.read(), defined("load_appearances", folder))
    assert table.read(league="Moved").count() == 1
    assert Table(spark, f"{output}/rejected_appearances").read().count() == 1
