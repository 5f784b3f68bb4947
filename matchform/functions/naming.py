"""Identifiers and file names derived from teams, leagues and seasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name format for cached season downloads, and the regex that parses it.
CACHE_NAME_FORMAT = "footballdata_%s_%s.csv"
CACHE_NAME_PATTERN = r"\Afootballdata_(.+)_([^_]*)\.csv\z"


def team_slug(name: Column) -> Column:
    """Lowercase the name, replace spaces with `_` and remove ASCII apostrophes."""
    return F.translate(F.lower(name), " '", "_")


def match_id(match_date: Column, home_slug: Column, away_slug: Column) -> Column:
    """Build an id such as `2022-08-06_nottingham_forest_everton`; null if any input is null."""
    return F.concat(
        match_date.cast("string"), F.lit("_"), home_slug, F.lit("_"), away_slug
    )


def season_code(season: Column) -> Column:
    """Convert a season such as `2022-2023` to `2223`; null unless it has exactly one hyphen."""
    years = [
        F.right(F.substring_index(season, "-", index), F.lit(2)) for index in (1, -1)
    ]
    return F.when(F.regexp_count(season, F.lit("-")) == 1, F.concat(*years))


def feed_path(season: Column, league_code: Column) -> Column:
    """Return a season file's path relative to the results provider's root."""
    return F.concat(season_code(season), F.lit("/"), league_code, F.lit(".csv"))


def league_cache_key(league: Column) -> Column:
    """Format a league name for use in cache file names."""
    return F.translate(league, " ", "_")


def cache_name(league: Column, season: Column) -> Column:
    """Return the cache file name for a league-season."""
    return F.format_string(CACHE_NAME_FORMAT, league_cache_key(league), season)
