"""Explode each row into a fixed number of rows in a single scan, without a join."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for `select` that emits one row per mapping of column names to values."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))
