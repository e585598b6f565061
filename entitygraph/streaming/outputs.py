"""Outputs derived from the current entities, kept up to date while the change feed is read.

An output is a table of rows by entity id. When a micro-batch changes an entity, all
rows of that entity are derived again and replace its earlier ones; the rows of
other entities are not touched. An entity that is deleted, or that the
output no longer wants, keeps no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.sinks import kafka as K
from entitygraph.streaming import current_table as CT
from entitygraph.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class Output:
    """How an output follows from current entities.

    `content` is the part of the parsed column ``entity`` that the output needs,
    which is all that the entity table then keeps. `derive` turns live entities
    (id, type, lastrevid, entity) into rows that have their id; an entity may
    give any number. `value` is a row's record for the topic.
    """

    content: Column
    derive: Callable[[DataFrame], DataFrame]
    topic: str
    value: Column


def _live_rows(output: Output, entities: DataFrame) -> DataFrame:
    return output.derive(entities.filter("live").select("id", "type", "lastrevid", "entity")).withColumn("live", F.lit(True))


def maintain_output(
    stream: DataFrame, heads: DataFrame, output: Output, run: str, brokers: str | None = None
) -> DataFrame:
    """Reads the feed to its end, keeping the output below `run` up to date; returns its rows.

    `heads` are the newest dump revisions, with `output.content` as ``entity``.
    Started again with the same folder, it goes on after the last complete
    micro-batch. New and changed records are sent to the topic, at least once.
    """
    spark = heads.sparkSession
    entities, rows = KeyedTable(spark, f"{run}/entities"), KeyedTable(spark, f"{run}/rows")
    CT.start_table(heads, entities.path)
    rows.start(_live_rows(output, entities.read(before=0)))

    def follow(changed: DataFrame, batch_id: int) -> None:
        # Each changed id has a row that is not live, in case that it has no others.
        new = _live_rows(output, changed).unionByName(
            changed.select("id", F.lit(False).alias("live")), allowMissingColumns=True
        )
        rows.write("changes", batch_id, new)
        rows.compact(batch_id, keep="live")
        if brokers:
            records = rows.change(batch_id).filter("live").select(output.value.alias("value"))
            K.publish(K.topic_messages(records, output.topic), brokers)

    CT.run_upsert(stream, entities.path, f"{run}/checkpoint", f"{run}/quarantine", output.content, follow)
    return read_output(spark, run)


def read_output(spark: SparkSession, run: str) -> DataFrame:
    """The rows of an output as of the last complete micro-batch."""
    return KeyedTable(spark, f"{run}/rows").read().filter("live").drop("live", "bucket")
