"""Team pools: connected components of the graph with teams as vertices and games as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.components import MAX_LINKS_PER_TASK, connected_components
from matchform.sources.scratch import materialize


def find_pools(
    games: DataFrame, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Assign a `pool` label to each `team` that appears as a `home_team` or `away_team`."""
    edges = games.select("home_team", "away_team")
    return connected_components(edges, max_links_per_task).toDF("team", "pool")


def team_pools(team_xg: DataFrame) -> DataFrame:
    """Return each team's pool, named by its minimum team name, with team, game and league counts."""
    matchups = materialize(
        team_xg.filter("is_home")
        .groupBy(
            F.col("team").alias("home_team"),
            F.col("opponent").alias("away_team"),
            "league",
        )
        .agg(F.count("*").alias("n_games"))
    )
    pools = find_pools(matchups)
    pool_matchups = matchups.join(pools, F.col("home_team") == F.col("team"))
    pool_stats = (
        pools.unionByName(
            pool_matchups.select("pool", "league", "n_games"), allowMissingColumns=True
        )
        .groupBy("pool")
        .agg(
            F.min("team").alias("pool_name"),
            F.count("team").alias("n_teams"),
            F.sum("n_games").alias("n_games"),
            F.count_distinct("league").alias("n_leagues"),
        )
    )
    return pools.join(materialize(pool_stats), "pool").drop("pool")
