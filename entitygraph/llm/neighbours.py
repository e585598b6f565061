"""Pairs each row with the next one by id, without gathering the table in one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 500
MAX_RANGES = 20_000
STEP = 128


@dataclass
class Ranges:
    """Rows in ranges of the id, each row with its place in its range.

    Each range ends with a copy of the next range's first row (``guest``), so
    that a window over a range sees every row's successor. The last range ends
    with the first row of all.
    """

    rows: DataFrame

    def window(self) -> Window:
        return Window.partitionBy("range").orderBy("place")

    def follow(self, column: Column) -> Column:
        return F.lead(column).over(self.window())


def split_ranges(docs: DataFrame, doc_id: Column, text: Column) -> Ranges:
    """Columns range, place, guest, doc_id and text.

    Rows that share an id follow the hash of their text; null ids come last.
    """
    rows = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    n, first = rows.agg(F.count("doc_id"), F.min("doc_id")).first()
    parts = min(MAX_RANGES, -(-n // ROWS_PER_RANGE))
    cuts = [i / parts for i in range(1, parts)]
    bounds = rows.agg(F.percentile_approx("doc_id", cuts, 20 * parts)).first()[0] if cuts else []
    bounds = sorted(set(bounds or []) - {first})

    def array(values: list[int]) -> Column:
        """One constant, however many values."""
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

    def range_of(value: Column) -> Column:
        """How many bounds a value has reached: first among every STEP-th bound, then among the few after it."""
        if not bounds:
            return F.lit(0)
        reached = lambda values: F.size(F.filter(values, lambda bound: bound <= value))
        coarse = F.greatest(reached(array(bounds[::STEP])) - 1, F.lit(0)) * STEP
        return coarse + reached(F.slice(array(bounds), coarse + 1, STEP))

    last = F.lit(len(bounds))
    place = lambda own, guest: F.struct(own.cast("int").alias("range"), F.lit(guest).alias("guest"))
    own = F.when(F.col("doc_id").isNull(), last).otherwise(range_of(F.col("doc_id")))
    rows = rows.withColumn("own", own.cast("int"))
    opens = F.col("own") != range_of(F.col("doc_id") - 1)
    copies = F.array(
        place(F.col("own"), False),
        F.when((F.col("own") > 0) & opens, place(F.col("own") - 1, True)),
        F.when(F.col("doc_id") == F.lit(first), place(last, True)),
    )
    placed = rows.select("doc_id", "text", F.explode(F.array_compact(copies)).alias("at"))
    placed = placed.select("at.*", "doc_id", "text")
    order = Window.partitionBy("range").orderBy("guest", F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return Ranges(placed.withColumn("place", F.row_number().over(order)))
