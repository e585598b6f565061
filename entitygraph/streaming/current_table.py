"""A current-entities table kept up to date from the change feed stream.

The table starts as the dump's newest line per id. Each micro-batch of the
feed is reduced to one event per id, and those that are newer than what the table
has are written as a change (`entitygraph.streaming.keyed_table`), so a batch
writes what it changes and not the table. Newer means a larger ordering key:
dump rows lowest, then message time, revision, partition, offset. A delete is
kept as a row that is not live, so an older revision arriving later cannot bring
the entity back. Unreadable message values go to a quarantine folder.

The choice depends on the ordering key alone: a message redelivered in a
later batch changes nothing, nor does the order of arrival. Resuming from the
stream checkpoint therefore loses and repeats nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.operators.current import LOWEST, event_order, feed_events
from entitygraph.sources import feed as SF
from entitygraph.streaming.keyed_table import KeyedTable

DUMP_TIME = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def base_rows(heads: DataFrame) -> DataFrame:
    """Dump heads as table rows, ordered below every feed event."""
    order = F.struct(
        F.lit(DUMP_TIME).cast("timestamp").alias("t"),
        F.coalesce("lastrevid", F.lit(LOWEST)).alias("r"),
        F.lit(-1).alias("p"),
        F.col("line_id").alias("o"),
    )
    return heads.select(
        "id", "type", "lastrevid", F.lit("dump").alias("origin"), "line_id", F.lit(True).alias("live"), "entity", order.alias("ord")
    )


def event_rows(parsed: DataFrame) -> DataFrame:
    """The newest feed event of each id as a table row."""
    row = F.struct(
        "type",
        "lastrevid",
        F.lit("feed").alias("origin"),
        F.lit(None).cast("bigint").alias("line_id"),
        (F.col("status") != "delete").alias("live"),
        "entity",
        event_order().alias("ord"),
    )
    return feed_events(parsed).groupBy("id").agg(F.max_by(row, event_order()).alias("w")).select("id", "w.*")


def start_table(heads: DataFrame, table: str) -> None:
    """Write the table's first state from the dump (kept if already complete)."""
    KeyedTable(heads.sparkSession, table).start(base_rows(heads))


def upsert_batch(
    table: str, quarantine: str, content: Column | None = None, then: Callable[[DataFrame, int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function bringing one micro-batch into the table.

    `content` is what the table keeps of an entity, if not all of it. `then`
    gets the rows that the batch changed, and its number.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = KeyedTable(spark, table)
        parsed = SF.parse_messages(SF.distinct_messages(batch))
        parsed.filter(F.col("status") == "broken").select(
            "partition_no", "msg_offset", "msg_time", "msg_key", "msg_value"
        ).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        if content is not None:
            parsed = parsed.withColumn("entity", content)
        # Of the table, only the ids and their order are read here.
        known = own.read(before=batch_id).select("id", F.col("ord").alias("_known"))
        events = event_rows(parsed).join(known, "id", "left")
        own.write("changes", batch_id, events.filter(F.col("_known").isNull() | (F.col("ord") > F.col("_known"))).drop("_known"))
        own.compact(batch_id)
        if then is not None:
            then(own.change(batch_id), batch_id)

    return run


def run_upsert(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    quarantine: str,
    content: Column | None = None,
    then: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Apply everything available on the feed stream to the table, then stop."""
    query = (
        stream.writeStream.foreachBatch(upsert_batch(table, quarantine, content, then))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_view(spark: SparkSession, table: str) -> DataFrame:
    """The live entities: id, type, lastrevid, origin, line_id, entity."""
    return KeyedTable(spark, table).read().filter("live").select("id", "type", "lastrevid", "origin", "line_id", "entity")
