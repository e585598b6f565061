"""What each day of the feed did to the entities, kept beside the table of current entities.

Each batch of the feed adds, for every day and id that it has events of, the
newest of them. Nothing written earlier is read or rewritten for that, so a batch
costs what it changes. The log is put together when it is read: the newest event
of a day and id counts, whichever batch brought it. A late message therefore
corrects its own day and what the id's next day changed, and a message that comes
again has no effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entitygraph.functions import json as J
from entitygraph.operators.current import event_order, feed_events
from entitygraph.sources import feed as SF

DAY_EVENTS = (
    "day date, id string, is_delete boolean, lastrevid bigint, record string, "
    "ord struct<t: timestamp, r: bigint, p: int, o: bigint>, batch_id bigint"
)


def utc_day(time: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def day_events(parsed: DataFrame) -> DataFrame:
    """The newest event of each day and id: day, id, is_delete, lastrevid, record and its order."""
    order = event_order()
    is_delete = (F.col("status") == "delete").alias("is_delete")
    event = F.struct(is_delete, "lastrevid", J.json_text("entity").alias("record"), order.alias("ord"))
    days = feed_events(parsed).groupBy(utc_day(F.col("msg_time")).alias("day"), "id").agg(F.max_by(event, order).alias("e"))
    return days.select("day", "id", "e.*")


def log_batch(log: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that adds one batch to the log; a repeated batch replaces itself."""

    def run(batch: DataFrame, batch_id: int) -> None:
        events = day_events(SF.parse_messages(SF.distinct_messages(batch)))
        events.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    return run


def entity_changes(events: DataFrame, base_ids: DataFrame) -> DataFrame:
    """One row per day and id that the day changed: day, id, change, lastrevid, record.

    `events` are those of all batches; `base_ids` has one row per id of the dump.
    An entity that exists neither before nor after a day gives no row for it.
    """
    columns = ["is_delete", "lastrevid", "record"]
    # Dealt by id alone, which then also serves the join and the order of days.
    newest = events.repartition("id").groupBy("id", "day").agg(F.max_by(F.struct(*columns), "ord").alias("e"))
    known = newest.select("id", "day", "e.*").join(base_ids.withColumn("in_base", F.lit(True)), "id", "left")
    deleted_before = F.lag("is_delete").over(Window.partitionBy("id").orderBy("day"))
    existed = F.coalesce(~deleted_before, "in_base", F.lit(False))
    change = F.when(~F.col("existed"), "inserted").when(F.col("is_delete"), "deleted").otherwise("updated")
    rows = known.withColumn("existed", existed).filter(F.col("existed") | ~F.col("is_delete"))
    return rows.select("day", "id", change.alias("change"), "lastrevid", "record")


def read_log(spark: SparkSession, log: str, base_ids: DataFrame) -> DataFrame:
    """The changes of all days that the batches written to `log` tell of."""
    return entity_changes(spark.read.schema(DAY_EVENTS).parquet(log), base_ids)
