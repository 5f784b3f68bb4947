"""Diagnostic reports for unmatched rows in the join between the results and xG feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.naming import team_slug
from matchform.operators import reconcile
from matchform.operators.sides import explode_sides

NEAR_MISS_DAYS = 3


def team_slugs(aliases: DataFrame, schedule: DataFrame) -> DataFrame:
    """List each canonical name with its slug, alias count and number of names with that slug."""
    aliased = aliases.select(
        F.col("canonical_name").alias("team"), F.lit(False).alias("scheduled")
    )
    scheduled = schedule.select(
        F.explode(F.array("home_team", "away_team")).alias("team"),
        F.lit(True).alias("scheduled"),
    )
    teams = (
        aliased.unionByName(scheduled)
        .filter(F.col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.count_if(~F.col("scheduled")).alias("n_aliases"),
            F.bool_or("scheduled").alias("in_schedule"),
        )
    )
    slugs = teams.select(
        "team", team_slug(F.col("team")).alias("slug"), "n_aliases", "in_schedule"
    )
    return slugs.withColumn(
        "n_same_slug", F.count("*").over(Window.partitionBy("slug"))
    )


def alias_suggestions(
    results: DataFrame, aliases: DataFrame, team_xg: DataFrame
) -> DataFrame:
    """For each unmapped name, suggest the team its known opponents played most on the same dates.

    Both feeds are pre-aggregated by team, date and venue, so the votes are products of counts.
    """
    join_keys = ["team", "match_date", "is_home"]
    exploded_sides = explode_sides(
        lambda side, other_side: {
            "team": F.col(f"{side}_team"),
            "is_home": F.lit(side == "home"),
            "feed_name": F.when(
                F.col(f"{other_side}_team").isNull(), F.col(f"{other_side}_feed_name")
            ),
        }
    )
    unmapped_counts = (
        reconcile.with_canonical_names(results, aliases)
        .filter(F.col("home_team").isNull() != F.col("away_team").isNull())
        .select("match_date", exploded_sides)
        .filter(F.col("team").isNotNull())
        .groupBy(*join_keys, "feed_name")
        .agg(F.count("*").alias("n_results"))
    )
    game_counts = team_xg.groupBy(*join_keys, "opponent").agg(
        F.count("*").alias("n_games")
    )
    votes = (
        unmapped_counts.join(game_counts, join_keys)
        .groupBy("feed_name", "opponent")
        .agg(F.sum(F.col("n_results") * F.col("n_games")).alias("votes"))
    )
    return votes.groupBy("feed_name").agg(
        F.min_by("opponent", F.struct(-F.col("votes"), "opponent")).alias(
            "suggested_name"
        ),
        F.max("votes").alias("n_votes"),
        F.sum("votes").alias("total_votes"),
    )


def near_miss_games(
    linked: DataFrame, team_xg: DataFrame, max_days: int = NEAR_MISS_DAYS
) -> DataFrame:
    """For each result without xG, find the nearest game between the same teams within `max_days`.

    Each result is exploded into its candidate dates to allow an equi-join instead of a range join.
    """
    offsets = [days for days in range(-max_days, max_days + 1) if days]
    candidates = (
        reconcile.filter_unmatched(linked)
        .select("match_id", "match_date", "home_team", "away_team")
        .withColumn("days_off", F.explode(F.lit(offsets)))
        .withColumn("game_date", F.date_add("match_date", F.col("days_off")))
    )
    games = (
        team_xg.filter("is_home")
        .groupBy(
            F.col("team").alias("home_team"),
            F.col("opponent").alias("away_team"),
            F.col("match_date").alias("game_date"),
        )
        .agg(F.min("game_id").alias("game_id"))
    )
    nearest_game = F.min(
        F.struct(F.abs("days_off"), "game_date", "game_id", "days_off")
    )
    return (
        candidates.join(games, ["home_team", "away_team", "game_date"])
        .groupBy("match_id", "match_date")
        .agg(nearest_game.alias("game"))
        .select(
            "match_id", "match_date", "game.game_id", "game.game_date", "game.days_off"
        )
    )
