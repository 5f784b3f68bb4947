"""Leakage check in the query plan, ensuring that a match's features use only earlier games.

The check is a filter that either passes a row or fails the job. It needs no extra pass over the
data and, unlike an assertion in a column, cannot be removed by column pruning.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.errors import LeakageError

_LEAKAGE_MESSAGE_PATTERN = re.compile(r"Leakage: [^\n]*? match on [\d-]+")


def with_leakage_check(team_days: DataFrame, form: Column) -> DataFrame:
    """Fail the job if a row's `form` uses a same-day or later game, or is set with no prior game.

    Each row must have `team`, `match_date` and `last_prior_date`, the latest date among the rows
    actually used to compute its form. Valid rows pass through with `last_prior_date` dropped.
    """
    last_prior_date = F.col("last_prior_date")
    is_valid = (
        F.when(
            last_prior_date >= F.col("match_date"),
            _raise_leakage_error("has form from a game not before its"),
        )
        .when(
            last_prior_date.isNull() & form.isNotNull(),
            _raise_leakage_error("has form but no game before its"),
        )
        .otherwise(True)
    )
    return team_days.filter(is_valid).drop("last_prior_date")


@contextmanager
def raising_leakage_errors() -> Iterator[None]:
    """Re-raise task failures caused by `with_leakage_check` as `LeakageError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if message_match := _LEAKAGE_MESSAGE_PATTERN.search(str(error)):
            raise LeakageError(message_match.group()) from error
        raise


def _raise_leakage_error(reason: str) -> Column:
    match_date = F.col("match_date").cast("string")
    return F.raise_error(
        F.format_string(f"Leakage: %s {reason} match on %s", "team", match_date)
    )
