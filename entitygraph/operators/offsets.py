"""Which messages of a feed have been received, kept as stretches of offsets.

A partition's offsets are mostly consecutive, so the stretches are few however many
messages there were. They tell a redelivered message from a new one however late
it comes, and show where messages are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = "partition_no int, first_offset bigint, last_offset bigint, deliveries bigint"
#: Offsets that are looked through together, so that no task gets a whole partition of the feed.
SPAN = 1 << 16


def _span(offset: str) -> Column:
    return F.floor(F.col(offset) / SPAN)


def received_ranges(messages: DataFrame) -> DataFrame:
    """The stretches of consecutive offsets in a table of messages, with the rows in each."""
    offsets = messages.groupBy("partition_no", "msg_offset").agg(F.count(F.lit(1)).alias("n"))
    inside = Window.partitionBy("partition_no", "span").orderBy("msg_offset")
    numbered = offsets.withColumn("span", _span("msg_offset")).withColumn(
        "run", F.col("msg_offset") - F.row_number().over(inside)
    )
    return merge_ranges(
        numbered.groupBy("partition_no", "span", "run").agg(
            F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.sum("n").alias("deliveries")
        )
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Joins stretches that touch or overlap; their deliveries add up."""
    order = Window.partitionBy("partition_no").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    marked = ranges.withColumn("opens", opens).withColumn(
        "run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return marked.groupBy("partition_no", "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("deliveries").alias("deliveries")
    ).drop("run")


def unseen_messages(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages that lie in none of the stretches."""
    spans = F.explode(F.sequence(_span("first_offset"), _span("last_offset"))).alias("span")
    known = ranges.select("partition_no", "first_offset", "last_offset", spans)
    placed = messages.withColumn("span", _span("msg_offset"))
    same = (
        (placed["partition_no"] == known["partition_no"])
        & (placed["span"] == known["span"])
        & placed["msg_offset"].between(known["first_offset"], known["last_offset"])
    )
    return placed.join(known, same, "left_anti").drop("span")
