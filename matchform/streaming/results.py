"""Streaming jobs for season files, individual result records and monthly bookmaker scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators import evaluation
from matchform.operators.results import (
    ARRIVAL_ORDER,
    FEED_MATCH_KEY,
    find_invalid_records,
    parse_valid_records,
)
from matchform.plans.merges import Revision
from matchform.plans.season_files import SeasonResults
from matchform.session import run_concurrently
from matchform.sources.feeds import Feeds
from matchform.sources.scratch import materialize
from matchform.sources.tables import Table
from matchform.streaming.runner import LiveTable, TriggerConfig, start

LEAGUE_MONTH_KEY = ["league", "month_start"]

# Results are partitioned by month, so a micro-batch reads only the months of its matches.
MONTH_PARTITION_COLUMNS = ["match_date"]


def follow_season_files(
    feeds: Feeds, output: str, pace: TriggerConfig = TriggerConfig()
) -> LiveTable:
    """Keep the `SeasonResults` tables in sync with the latest valid file per league-season."""
    store = SeasonResults(feeds.spark, output)
    files_df = feeds.stream("result_files", pace.files_per_batch)
    query = start(files_df, store.refresh, f"{output}/checkpoints/season_files", pace)
    return LiveTable(query, store.results)


def follow_results(
    feeds: Feeds, output: str, pace: TriggerConfig = TriggerConfig()
) -> LiveTable:
    """Upsert the latest valid record for each match into `live_results`.

    Records without a valid match key are quarantined in `live_invalid_results` with the reason.
    """
    results_table = Table(
        feeds.spark, f"{output}/live_results", FEED_MATCH_KEY, MONTH_PARTITION_COLUMNS
    )
    invalid_table = Table(feeds.spark, f"{output}/live_invalid_results", key=["row_id"])

    def merge_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            feeds.spark,
            lambda: Revision.of(
                results_table, parse_valid_records(batch_df), ARRIVAL_ORDER
            ).commit(),
            lambda: invalid_table.insert_missing(find_invalid_records(batch_df)),
        )

    raw_df = feeds.stream("results_raw", pace.files_per_batch)
    return LiveTable(
        start(raw_df, merge_batch, f"{output}/checkpoints/results", pace), results_table
    )


def follow_bookmaker_loss(
    feeds: Feeds, output: str, pace: TriggerConfig = TriggerConfig()
) -> LiveTable:
    """Maintain the bookmaker's scores per league and month in `monthly_scores`.

    A correction must retract its match's earlier contribution, which a streaming aggregation cannot
    do. The latest records are therefore stored, and the months affected by a batch are recomputed.
    """
    state_table = Table(
        feeds.spark,
        f"{output}/monthly_scores_state",
        FEED_MATCH_KEY,
        MONTH_PARTITION_COLUMNS,
    )
    scores_table = Table(feeds.spark, f"{output}/monthly_scores", key=LEAGUE_MONTH_KEY)

    def merge_batch(batch_df: DataFrame) -> None:
        revision = Revision.of(state_table, batch_df, ARRIVAL_ORDER)
        affected_months_df = materialize(
            _with_month(revision.both_versions()).select(LEAGUE_MONTH_KEY).distinct()
        )
        matches_df = _with_month(revision.merged()).join(
            affected_months_df, LEAGUE_MONTH_KEY, "left_semi"
        )
        scores_df = evaluation.bookmaker_scores(
            matches_df, LEAGUE_MONTH_KEY, size="n_matches"
        )
        scores_table.replace(scores_df.drop("accuracy"), clear=affected_months_df)
        revision.commit()

    valid_df = parse_valid_records(feeds.stream("results_raw", pace.files_per_batch))
    return LiveTable(
        start(valid_df, merge_batch, f"{output}/checkpoints/monthly_scores", pace),
        scores_table,
    )


def _with_month(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("month_start", F.trunc("match_date", "month"))
