"""Raw dump files (text, one record per line) as line tables.

Turns JSON-lines page dumps and JSON-array entity dumps, stored as text
files on any Hadoop path, into the ``(line_id, dump_file, line)`` shape the
jobs read, with ``line_id`` in read order: files in path order, lines in
file order.

The text is never shuffled for this. Spark reads each file split in line
order and numbers rows within a partition consecutively, so each split's
rows form a run of ``monotonically_increasing_id`` values. One small
aggregation counts the lines of every split (a table with one row per
split, not per line), a running sum over that table gives each split's
first line number, and the offsets are broadcast back: their size is the
number of splits, which the file listing bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_dump_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text dump files as ``line_id, dump_file, line``; ``line_id`` counts from 0 in read order."""
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("dump_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = raw.groupBy("_path", "_start").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n")
    )
    order = Window.orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path",
        "_start",
        "_first_row",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"),
    )
    return raw.join(F.broadcast(offsets), ["_path", "_start"]).select(
        (F.col("_offset") + F.col("_row") - F.col("_first_row")).cast("bigint").alias("line_id"),
        "dump_file",
        "line",
    )
