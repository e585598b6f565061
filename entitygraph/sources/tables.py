"""Readers for the three raw inputs of a build, stored as Parquet tables.

Each dump line is kept as text, exactly as a line reader returns it:

* ``page_lines(line_id, dump_file, line)``: the page link dump, one JSON
  object per line.
* ``entity_lines(line_id, dump_file, line)``: the entity dump, one JSON array
  per file with one entity per line.
* ``entity_feed(partition_no, msg_offset, msg_time, msg_key, msg_value)``:
  change messages for entities, as read from a message topic.

Ascending ``line_id`` is read order. Only the columns a job selects are read
(Parquet column pruning), and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_LINES = "page_lines"
ENTITY_LINES = "entity_lines"
ENTITY_FEED = "entity_feed"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when its files give fewer splits than cores.

    Parquet splits at row-group granularity, so a small table written as one
    row group is read by a single task, and the JSON parse that follows would
    run on one core. Such a scan is repartitioned round-robin (a shuffle of
    a small input); a large input, whose splits already outnumber the
    cores, is left as it is and pays no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def read_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGE_LINES)


def read_entity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ENTITY_LINES)


def read_entity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ENTITY_FEED)
