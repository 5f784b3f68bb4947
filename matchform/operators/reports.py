"""Feature table reports: distributions, previews of the first and last rows, and stage shapes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.generators import explode_rows
from matchform.operators import reconcile
from matchform.operators.fixed_rows import with_extra_row
from matchform.operators.keyed import first_rows
from matchform.operators.ordering import with_position
from matchform.operators.splits import MATCH_ORDER
from matchform.sources.schemas import SEASON_KEY
from matchform.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
DRIFT_QUANTILES = {"q05": 0.05, **QUARTILES, "q95": 0.95}

# An approximate quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 1000


def stage_shapes(stages: Mapping[str, DataFrame], features: Sequence[str]) -> DataFrame:
    """Count each stage's rows, columns, and non-null values of the first feature it contains."""

    def compute_shape(name: str, df: DataFrame) -> DataFrame:
        present_features = [feature for feature in features if feature in df.columns]
        return df.agg(
            F.lit(name).alias("stage"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            (
                F.count(present_features[0])
                if present_features
                else F.lit(None).cast("bigint")
            ).alias("n_with_feature"),
        )

    return reduce(
        DataFrame.unionByName, (compute_shape(name, df) for name, df in stages.items())
    )


def feature_coverage(linked: DataFrame, window: int) -> DataFrame:
    """Count the matches with a form feature and with a full lookback window, per league-season."""
    min_prior_games = F.least("home_n_prior", "away_n_prior")
    return (
        reconcile.filter_matched(linked)
        .groupBy(*SEASON_KEY)
        .agg(
            F.count("*").alias("n_matches"),
            F.count_if(min_prior_games > 0).alias("n_with_feature"),
            F.count_if(min_prior_games == window).alias("n_with_full_window"),
        )
    )


def feature_summary(features: DataFrame, feature: str) -> DataFrame:
    """Compute a feature's coverage, moments and exact quartiles, per league-season and overall.

    Spark's exact percentile collects a group's values in one task. This uses a distributed sort
    instead and looks up each quartile by position.
    """
    season_group = {
        "is_total": F.lit(False),
        "league": F.col("league"),
        "season": F.col("season"),
    }
    total_group = {
        "is_total": F.lit(True),
        "league": F.lit("all"),
        "season": F.lit("all"),
    }
    group_columns = list(season_group)
    matches = materialize(
        features.select(*SEASON_KEY, "match_id", F.col(feature).alias("value"))
    )
    exploded = matches.select(
        explode_rows([season_group, total_group]), "match_id", "value"
    )

    ranked = with_position(
        exploded.filter(F.col("value").isNotNull()),
        ["value", "match_id"],
        group_columns,
    )
    # Add a placeholder row so that the total is reported even for an empty table.
    null_rows = with_extra_row(exploded.filter(F.col("value").isNull()), **total_group)
    return (
        ranked.unionByName(null_rows, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            F.count("match_id").alias("n_matches"),
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def compute_feature_drift(features: DataFrame, feature: str) -> DataFrame:
    """Compute a feature's exact min/max and approximate quantiles (mergeable sketches) per season."""
    probabilities = list(DRIFT_QUANTILES.values())
    season_stats = (
        features.filter(F.col(feature).isNotNull())
        .groupBy("season")
        .agg(
            F.count("*").alias("n_values"),
            F.min(feature).alias("min_value"),
            F.percentile_approx(feature, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(feature).alias("max_value"),
        )
    )
    quantiles = (
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(DRIFT_QUANTILES)
    )
    return season_stats.select(
        "season", "n_values", "min_value", *quantiles, "max_value"
    )


def preview_features(features: DataFrame, feature: str, limit: int = 10) -> DataFrame:
    """Return the first `limit` matches of each league-season."""
    return first_rows(features, SEASON_KEY, MATCH_ORDER, limit).select(
        *SEASON_KEY,
        "row_no",
        "match_id",
        "match_date",
        "home_team",
        "away_team",
        feature,
    )


def latest_form(features: DataFrame, feature: str, limit: int = 20) -> DataFrame:
    """Return each league-season's latest matches with a non-null feature, numbered oldest first."""
    non_null_rows = features.filter(F.col(feature).isNotNull())
    latest = first_rows(
        non_null_rows, SEASON_KEY, [F.desc(column) for column in MATCH_ORDER], limit
    )
    return first_rows(latest, SEASON_KEY, MATCH_ORDER, limit).select(
        *SEASON_KEY, "row_no", "match_date", "home_team", "away_team", "result", feature
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that linearly interpolates ranked values at `probability * (n - 1)`."""
    target_position = probability * (F.col("group_size") - 1) + 1
    lower = F.max(F.when(F.col("position") == F.floor(target_position), F.col("value")))
    upper = F.max(F.when(F.col("position") == F.ceil(target_position), F.col("value")))
    return lower + (upper - lower) * F.max(target_position - F.floor(target_position))
