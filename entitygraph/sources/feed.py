"""The entity change feed: one message per entity revision or delete.

A message ``(partition_no, msg_offset)`` carries the whole new revision of
one entity as JSON in ``msg_value``, or a null value with the entity id in
``msg_key`` for a delete. Messages may be delivered more than once
(identical copies) and may arrive after later changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitygraph.functions import json as J
from entitygraph.session import use_json_semantics

MESSAGE_KEY = ("partition_no", "msg_offset")

# Offsets per chunk when testing for late arrival: the running maximum of
# message time is taken inside chunks of at most this many offsets, and
# across chunks over a table of one row per chunk.
LATE_CHUNK_OFFSETS = 1 << 20


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add status, entity, id, type and lastrevid to each message row.

    Status: ``delete`` (null value, non-null key), ``empty`` (null value and
    key), ``broken`` (value not valid JSON), ``not_object``, ``revision``.
    ``id`` is the revision's string id, or the key of a delete.
    """
    use_json_semantics(messages.sparkSession)
    staged = J.parse_once(messages, "msg_value", list(messages.columns)).select(
        *messages.columns, J.json_valid("_w").alias("_valid"), "_w"
    )
    v = F.col("_w")
    status = (
        F.when(F.col("msg_value").isNull() & F.col("msg_key").isNotNull(), F.lit("delete"))
        .when(F.col("msg_value").isNull(), F.lit("empty"))
        .when(~F.col("_valid"), F.lit("broken"))
        .when(~J.is_object(v, J.VALUE), F.lit("not_object"))
        .otherwise(F.lit("revision"))
    )
    revision = status == "revision"
    return staged.select(
        *messages.columns,
        status.alias("status"),
        F.when(revision, J.json_value(v)).alias("entity"),
        F.when(revision, J.string_field(v, f"{J.VALUE}.id"))
        .when(status == "delete", F.col("msg_key"))
        .alias("id"),
        F.when(revision, J.string_field(v, f"{J.VALUE}.type")).alias("type"),
        F.when(revision, J.integer_field(v, f"{J.VALUE}.lastrevid")).alias("lastrevid"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message with its number of delivered copies.

    Copies of a message are identical rows, so any copy stands for it.
    """
    cols = [c for c in messages.columns if c not in MESSAGE_KEY]
    return messages.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("copies"), *[F.any_value(c).alias(c) for c in cols]
    )


def late_flags(messages: DataFrame, chunk: int = LATE_CHUNK_OFFSETS) -> DataFrame:
    """Add ``late``: some message of the same partition with a smaller offset is newer.

    The running maximum of message time in offset order is computed in two
    levels, inside chunks of offsets and across the per-chunk maxima, so no
    task has to hold a whole topic partition.
    """
    chunked = messages.withColumn("_chunk", F.floor(F.col("msg_offset") / F.lit(chunk)))
    per_chunk = chunked.groupBy("partition_no", "_chunk").agg(F.max("msg_time").alias("_chunk_max"))
    before = (
        Window.partitionBy("partition_no").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = per_chunk.select(
        "partition_no", "_chunk", F.max("_chunk_max").over(before).alias("_prev_chunks")
    )
    inside = (
        Window.partitionBy("partition_no", "_chunk")
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = chunked.withColumn("_prev_in_chunk", F.max("msg_time").over(inside)).join(
        prefix, ["partition_no", "_chunk"]
    )
    earlier = F.greatest("_prev_chunks", "_prev_in_chunk")
    return flagged.withColumn("late", F.coalesce(earlier > F.col("msg_time"), F.lit(False))).drop(
        "_chunk", "_prev_chunks", "_prev_in_chunk"
    )


def validate_entity_feed(messages: DataFrame) -> DataFrame:
    """One row per distinct message: partition_no, msg_offset, copies, status, key_match, late.

    ``key_match`` is set for revisions: whether ``msg_key`` equals the
    entity's string id (null when either is null).
    """
    parsed = parse_messages(distinct_messages(messages))
    key_match = F.when(
        F.col("status") == "revision", F.col("msg_key") == F.col("id")
    )
    return late_flags(parsed).select(
        "partition_no", "msg_offset", "copies", "status", key_match.alias("key_match"), "late"
    )


def broken_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages whose value is not valid JSON, for a quarantine table."""
    return (
        parse_messages(distinct_messages(messages))
        .filter(F.col("status") == "broken")
        .select("partition_no", "msg_offset", "msg_time", "msg_key", "msg_value")
    )
