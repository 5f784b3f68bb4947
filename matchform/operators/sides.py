"""Reshape between one row per match and one row per side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.generators import explode_rows

SIDES = ("home", "away")


def explode_sides(build_fields: Callable[[str, str], dict[str, Column]]) -> Column:
    """Return a generator that emits a home and an away row from `build_fields(side, other_side)`."""
    return explode_rows([build_fields("home", "away"), build_fields("away", "home")])


def join_sides(
    matches: DataFrame,
    team_rows: DataFrame,
    on: Sequence[str] = ("match_date",),
    how: str = "left",
) -> DataFrame:
    """Join both teams to `team_rows`, which must be unique on `team` and the `on` columns.

    Each of its other columns is added twice, as `home_<name>` and `away_<name>`.
    """
    columns_to_prefix = [column for column in team_rows.columns if column not in on]
    for side in SIDES:
        lookup = team_rows.withColumnsRenamed(
            {name: f"{side}_{name}" for name in columns_to_prefix}
        )
        matches = matches.join(lookup, [*on, f"{side}_team"], how)
    return matches


def get_match_team_days(matches: DataFrame) -> DataFrame:
    """Return the distinct (`team`, `match_date`) pairs across both sides of the matches."""
    teams = F.explode(F.array(*(f"{side}_team" for side in SIDES))).alias("team")
    return matches.select(teams, "match_date").distinct()


def home_minus_away(name: str) -> Column:
    """Return `home_<name>` minus `away_<name>`, or null if either is null."""
    return F.col(f"home_{name}") - F.col(f"away_{name}")


def side_without(name: str) -> Column:
    """Return which side has a null `<side>_<name>`: `home`, `away` or `both`."""
    home_is_null, away_is_null = (F.col(f"{side}_{name}").isNull() for side in SIDES)
    return (
        F.when(home_is_null & away_is_null, "both")
        .when(home_is_null, "home")
        .when(away_is_null, "away")
    )
