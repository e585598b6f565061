"""Current entity revisions: the change feed applied to the entity dump.

Per id, the dump contributes its newest line (largest `lastrevid`, missing
lowest, then the larger line_id). Every feed event is later than the dump;
among an id's events the latest ``msg_time`` wins, then the larger
`lastrevid` (a delete lowest), then partition and offset. A winning revision
replaces the entity and a winning delete removes it.

Both choices are ``max_by`` aggregations over an ordering struct, which
Spark combines map-side, so an entity changing in every period (a hot id)
never gathers its revisions in one task. The column that the result keeps
of each entity is named by `content`: the whole record, or only the part that
a report needs, which is then all that moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitygraph.sources.entities import ITEM

LOWEST = -(1 << 63)


def dump_heads(entities: DataFrame, content: str = "entity") -> DataFrame:
    """The newest dump line of each string id: id, type, lastrevid, line_id, and its content."""
    order = F.struct(F.coalesce("lastrevid", F.lit(LOWEST)), F.col("line_id"))
    payload = F.struct("type", "lastrevid", "line_id", content)
    return (
        entities.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(payload, order).alias("h"))
        .select("id", "h.type", "h.lastrevid", "h.line_id", f"h.{content}")
    )


def feed_events(parsed: DataFrame) -> DataFrame:
    """The messages that change an entity: revisions with a string id, and deletes."""
    return parsed.filter(
        ((F.col("status") == "revision") & F.col("id").isNotNull()) | (F.col("status") == "delete")
    )


def event_order() -> Column:
    """What the winning event of an id has most of: time, then revision (a delete lowest), partition and offset."""
    revision = F.when(F.col("status") == "delete", F.lit(LOWEST)).otherwise(
        F.coalesce("lastrevid", F.lit(LOWEST + 1))
    )
    return F.struct(
        F.col("msg_time").alias("t"), revision.alias("r"), F.col("partition_no").alias("p"), F.col("msg_offset").alias("o")
    )


def feed_heads(parsed: DataFrame, content: str = "entity") -> DataFrame:
    """The winning feed event of each id: id, is_delete, type, lastrevid, and its content.

    `parsed` is the output of `entitygraph.sources.feed.parse_messages` over
    distinct messages. Revisions without a string id, unreadable values and
    messages with neither key nor value are skipped.
    """
    is_delete = F.col("status") == "delete"
    payload = F.struct(is_delete.alias("is_delete"), "type", "lastrevid", content)
    return (
        feed_events(parsed)
        .groupBy("id")
        .agg(F.max_by(payload, event_order()).alias("h"))
        .select("id", "h.is_delete", "h.type", "h.lastrevid", f"h.{content}")
    )


def apply_feed(dump: DataFrame, feed: DataFrame, content: str = "entity") -> DataFrame:
    """Current entities: id, type, lastrevid, origin ('dump' or 'feed'), line_id, and their content.

    A full outer join of two tables with one row per id, so it cannot skew.
    """
    d = dump.select(
        "id",
        F.col("type").alias("d_type"),
        F.col("lastrevid").alias("d_rev"),
        "line_id",
        F.col(content).alias("d_content"),
    )
    joined = d.join(feed, "id", "full")
    from_feed = F.col("is_delete").isNotNull()
    return joined.filter(~F.coalesce(F.col("is_delete"), F.lit(False))).select(
        "id",
        F.when(from_feed, F.col("type")).otherwise(F.col("d_type")).alias("type"),
        F.when(from_feed, F.col("lastrevid")).otherwise(F.col("d_rev")).alias("lastrevid"),
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("dump")).alias("origin"),
        F.when(from_feed, F.lit(None).cast("bigint")).otherwise(F.col("line_id")).alias("line_id"),
        F.when(from_feed, F.col(content)).otherwise(F.col("d_content")).alias(content),
    )


def current_items(current: DataFrame, weighted: DataFrame) -> DataFrame:
    """Current items joined to weighted page lines by exact English-wiki title, which `current` has as ``title``.

    One row per pair: id, lastrevid, wid, title, weight (the page's).
    Deleted items and superseded revisions give none; repeated page lines
    multiply rows.
    """
    keys = (
        current.filter(F.col("type") == ITEM)
        .select("id", "lastrevid", "title")
        .filter(F.col("title").isNotNull())
    )
    return weighted.select("wid", "title", "weight").join(keys, "title").select(
        "id", "lastrevid", "wid", "title", "weight"
    )
