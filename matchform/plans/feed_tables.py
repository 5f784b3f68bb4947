"""Jobs that clean each raw feed and write it to tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators import players, results, schedule
from matchform.operators.ordering import with_position
from matchform.plans.merges import merge_versions
from matchform.plans.stages import Stages
from matchform.session import run_concurrently, configured
from matchform.sources.feeds import Feeds
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize
from matchform.sources.tables import Table, write_all

# Use small input splits: each task sorts its rows by output partition before writing, and rows
# are much larger in memory than in Parquet.
_SMALL_SPLIT_CONFIG = {"spark.sql.files.maxPartitionBytes": "8m"}


def store_typed_results(
    feeds: Feeds, output: str, partition_by: Sequence[str] = SEASON_KEY
) -> Table:
    """Write `typed_results`, and `invalid_results` for records that do not identify a match."""
    raw_df = feeds.read("results_raw")
    typed_table = Table(
        feeds.spark, f"{output}/typed_results", partition_by=partition_by
    )
    invalid_table = Table(feeds.spark, f"{output}/invalid_results")
    write_all(
        {
            typed_table: results.typed_results(raw_df),
            invalid_table: results.find_invalid_records(raw_df),
        }
    )
    return typed_table


def store_team_xg(feeds: Feeds, output: str) -> Table:
    """Write `team_xg`: two rows per played game."""
    return Table(feeds.spark, f"{output}/team_xg").write(Stages(feeds).team_xg)


def export_sorted_team_xg(feeds: Feeds, output: str) -> Table:
    """Write `sorted_team_xg`, globally sorted by date, team and game in file name order."""
    team_xg_df = Stages(feeds).team_xg.select(
        "game_id", "match_date", "team", "xg_for", "xg_against"
    )
    sorted_df = with_position(team_xg_df, ["match_date", "team", "game_id"])
    return Table(feeds.spark, f"{output}/sorted_team_xg").write(
        sorted_df.select(F.col("position").alias("sort_position"), *team_xg_df.columns)
    )


def store_appearances(feeds: Feeds, output: str) -> Table:
    """Write `appearances` by league and season, and `rejected_appearances` with the reasons."""
    validated_df = materialize(
        players.validate_appearances_by_season(feeds.read("appearances"))
    )
    valid_table = Table(feeds.spark, f"{output}/appearances", partition_by=SEASON_KEY)
    rejected_table = Table(feeds.spark, f"{output}/rejected_appearances")
    with configured(feeds.spark, _SMALL_SPLIT_CONFIG):
        run_concurrently(
            feeds.spark,
            partial(
                valid_table.write,
                players.filter_valid_appearances(validated_df),
                clustered=True,
            ),
            partial(
                rejected_table.write, validated_df.filter(F.col("reason").isNotNull())
            ),
        )
    return valid_table


def merge_results(load: DataFrame, output: str) -> Table:
    """Upsert a batch of the results feed into `result_versions`: one current row per match."""
    return merge_versions(
        results.parse_valid_records(load),
        f"{output}/result_versions",
        key=results.FEED_MATCH_KEY,
        order=results.ARRIVAL_ORDER,
        summaries={
            "n_versions": F.count("*"),
            "first_received_at": F.min("received_at"),
        },
        partition_by=["match_date"],
    )


def merge_schedule(load: DataFrame, output: str) -> Table:
    """Upsert a batch of the schedule feed into `schedule_versions`: one current row per game."""
    return merge_versions(
        schedule.normalize_fetches(load),
        f"{output}/schedule_versions",
        key=["game_id"],
        order=["fetched_at"],
        summaries={"n_fetches": F.count("*")},
    )
