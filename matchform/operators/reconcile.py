"""Reconcile results with xG: canonical team names, match ids, and the status of each record.

The alias table grows with the number of clubs, so no join here forces a broadcast. Spark
broadcasts a side whose measured size allows it and otherwise shuffles, splitting hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.forecasts import PRICES
from matchform.functions.naming import match_id, team_slug
from matchform.operators.keyed import get_latest_per_key
from matchform.operators.results import ARRIVAL_ORDER, rejection_reason
from matchform.operators.sides import SIDES, join_sides
from matchform.sources.schemas import SEASON_KEY

MATCH_COLUMNS = (
    "match_id",
    *SEASON_KEY,
    "match_date",
    "home_team",
    "away_team",
    "result",
    *PRICES,
    "home_xg",
    "away_xg",
)


def with_canonical_names(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map both teams to canonical names by exact lookup and add the `match_id`.

    An unmapped name becomes null, and so does the id. The original feed names are preserved as
    `home_feed_name` and `away_feed_name`.
    """
    renamed = results.withColumnsRenamed(
        {f"{side}_team": f"{side}_feed_name" for side in SIDES}
    )
    match_id_expr = match_id(
        F.col("match_date"), F.col("home_slug"), F.col("away_slug")
    )
    canonicalized = _look_up_teams(renamed, aliases).withColumn(
        "match_id", match_id_expr
    )
    return canonicalized.drop("home_slug", "away_slug")


def names_are_known() -> Column:
    """Return a predicate for rows where `with_canonical_names` mapped both teams."""
    return F.col("home_team").isNotNull() & F.col("away_team").isNotNull()


def candidates(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the latest record for each match where both team names are mapped."""
    mapped = with_canonical_names(records, aliases).filter(names_are_known())
    return get_latest_per_key(mapped, ["match_id"], ARRIVAL_ORDER)


def aggregate_team_days(team_xg: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per team and date, including any `extra_aggs`.

    The game-level columns are only meaningful when `has_several` is false.
    """
    game_aggs = (
        F.min(name).alias(name)
        for name in ("game_id", "is_home", "xg_for", "xg_against")
    )
    return team_xg.groupBy("team", "match_date").agg(
        (F.count("*") > 1).alias("has_several"), *game_aggs, *extra_aggs
    )


def link_xg(
    results: DataFrame, team_days: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join canonicalized results to `team_days` for both teams and add the join `status`.

    `status` is `no_xg` if a team has no game that day, `ambiguous_xg` if one has several, and
    otherwise `joined`. Since `team_days` has one row per team and date, the join never fans out.
    `extra_join_keys` lists additional columns to join on, such as league and season.
    """
    lookup = team_days.withColumnRenamed("xg_for", "xg")
    status = (
        F.when(F.col("home_xg").isNull() | F.col("away_xg").isNull(), "no_xg")
        .when(F.col("home_has_several") | F.col("away_has_several"), "ambiguous_xg")
        .otherwise("joined")
    )
    return join_sides(results, lookup, on=[*extra_join_keys, "match_date"]).withColumn(
        "status", status
    )


def filter_matched(linked: DataFrame) -> DataFrame:
    """Keep the linked results where each team has exactly one game on the match date."""
    return linked.filter(F.col("status") == "joined")


def filter_unmatched(linked: DataFrame) -> DataFrame:
    """Keep the linked results where either team has no game on the match date."""
    return linked.filter(F.col("status") == "no_xg")


def matches(linked: DataFrame) -> DataFrame:
    """Build the match table: results, prices and both teams' xG under canonical names."""
    return filter_matched(linked).select(*MATCH_COLUMNS)


def find_rejected_records(
    results_raw: DataFrame, aliases: DataFrame, linked: DataFrame
) -> DataFrame:
    """Return the deduplicated raw records excluded from the match table, with the `reason`."""
    # Deduplicating first reduces skew from heavily repeated rows, and the join reuses that shuffle.
    deduplicated = results_raw.dropDuplicates(["row_id"])
    with_status = deduplicated.join(linked.select("row_id", "status"), "row_id", "left")
    rejected = with_status.filter(~F.col("status").eqNullSafe("joined")).withColumns(
        {"home_feed_name": F.col("hometeam"), "away_feed_name": F.col("awayteam")}
    )
    reason = F.coalesce(
        rejection_reason(),
        F.when(~names_are_known(), "unmapped_name"),
        F.col("status"),
        F.lit("superseded"),
    )
    return _look_up_teams(rejected, aliases).select(
        *results_raw.columns, reason.alias("reason")
    )


def _look_up_teams(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `<side>_team` and `<side>_slug` for each `<side>_feed_name`."""
    name_mapping = aliases.select(
        "feed_name", "canonical_name", team_slug(F.col("canonical_name"))
    )
    for side in SIDES:
        lookup = name_mapping.toDF(f"{side}_feed_name", f"{side}_team", f"{side}_slug")
        df = df.join(lookup, f"{side}_feed_name", "left")
    return df
