"""Exceptions and validation helpers that fail a job on invalid data."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEMA_ERROR_PATTERN = re.compile(r"\] Unfit feed: (.*?); repair or remove")


class DataError(ValueError):
    """Base class for data quality errors, which a retry will not fix."""


class SchemaError(DataError):
    """A feed is missing a column or key, or rows are incompatible with the merge target."""


class RejectedFileError(DataError):
    """A results file is missing, lacks a required column or contains an unparseable date."""


class UnmappedNamesError(DataError):
    """The results contain team names that are missing from the alias table.

    The complete sorted list is available in the Parquet directory at `listing`.
    """

    def __init__(self, names: str, listing: str):
        super().__init__(
            f"Team names without an alias (all are listed in {listing}): {names}"
        )
        self.listing = listing


class UnmatchedResultsError(DataError):
    """Some results have no matching xG record for one or both teams."""


class PairingError(DataError):
    """The results feed and the xG feed have conflicting team pairings."""


class LineupError(DataError):
    """Some matches have missing, duplicate or inconsistent lineups."""


class LeakageError(DataError, AssertionError):
    """A pre-match feature would use a game that was not played before the match."""


class ConvergenceError(RuntimeError):
    """A model fit reached its iteration limit without converging."""

    def __init__(self, model_name: str, n_steps: int):
        super().__init__(f"{model_name} did not converge in {n_steps} steps")


def schema_check(is_invalid: Column, reason: Column) -> Column:
    """Return a filter predicate that passes valid rows and fails the job on an invalid row."""
    message = F.format_string("Unfit feed: %s; repair or remove that file", reason)
    return F.when(is_invalid, F.raise_error(message)).otherwise(True)


@contextmanager
def raising_schema_errors() -> Iterator[None]:
    """Re-raise task failures caused by `schema_check` as `SchemaError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _SCHEMA_ERROR_PATTERN.search(str(error)):
            raise SchemaError(match[1]) from error
        raise
