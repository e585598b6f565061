"""Joins on row numbers that are broadcast only while they are few."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few bytes each that are broadcast at most; more are joined over a shuffle.
BROADCAST_ROWS = 4_000_000


def bounded_broadcast(rows: DataFrame) -> DataFrame:
    """Marks a table of row numbers for broadcast if it is small enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
