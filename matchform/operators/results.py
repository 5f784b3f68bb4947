"""Parse and profile the incremental feed of results and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.forecasts import PRICES, has_result, overround
from matchform.functions.values import finite_or_null, parse_day_first
from matchform.sources.schemas import SEASON_KEY

# The results feed's natural key for a match, and the ordering that determines its latest record.
FEED_MATCH_KEY = ("match_date", "home_team", "away_team")
ARRIVAL_ORDER = ("received_at", "row_id")


def rejection_reason() -> Column:
    """Return the reason a raw record's match key is invalid, or null if it is valid."""
    return F.when(parse_day_first(F.col("date_text")).isNull(), "bad_date").when(
        F.col("hometeam").isNull() | F.col("awayteam").isNull(), "missing_team"
    )


def parse_valid_records(results_raw: DataFrame) -> DataFrame:
    """Parse the records with a valid match key. Keeps exact duplicates and does not shuffle."""
    has_date, has_home, has_away = (
        F.col(column).isNotNull() for column in FEED_MATCH_KEY
    )
    return _parse_results(results_raw).filter(has_date & has_home & has_away)


def typed_results(results_raw: DataFrame) -> DataFrame:
    """Parse the valid records and drop exact duplicates."""
    return parse_valid_records(results_raw).distinct()


def find_invalid_records(results_raw: DataFrame) -> DataFrame:
    """Return the distinct raw records that have an invalid match key, with the `reason`."""
    invalid = results_raw.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    return invalid.distinct()


def audit_prices_and_results(results_raw: DataFrame) -> DataFrame:
    """Count the records with missing or invalid results or prices, per league-season."""
    records = (
        _parse_results(results_raw)
        .select("row_id", *SEASON_KEY, "result", *PRICES)
        .distinct()
    )
    home, draw, away = (F.col(price) for price in PRICES)
    has_missing_price = home.isNull() | draw.isNull() | away.isNull()
    has_valid_prices = (home > 1) & (draw > 1) & (away > 1)
    margin = F.when(has_valid_prices, overround())
    return records.groupBy(*SEASON_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_result()).alias("n_bad_result"),
        F.count_if(has_missing_price).alias("n_missing_price"),
        F.count_if(~has_missing_price & ~has_valid_prices).alias("n_bad_price"),
        F.count_if(has_valid_prices).alias("n_priced"),
        F.min(margin).alias("min_overround"),
        F.avg(margin).alias("mean_overround"),
        F.max(margin).alias("max_overround"),
    )


def _parse_results(results_raw: DataFrame) -> DataFrame:
    return results_raw.select(
        "row_id",
        *SEASON_KEY,
        parse_day_first(F.col("date_text")).alias("match_date"),
        F.col("hometeam").alias("home_team"),
        F.col("awayteam").alias("away_team"),
        F.col("ftr").alias("result"),
        *(finite_or_null(F.col(price)).alias(price) for price in PRICES),
        "received_at",
    )
