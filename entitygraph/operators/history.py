"""The periods in which relationships held, from an entity dump and its change feed.

An entity's states are its dump revision and, in order of message time, the
events after it. They are numbered, so that a relationship's unbroken run is a
run of consecutive numbers. Both ends of a run are found without a window
over the entity's revisions: every state that has a relationship marks its own
number and the next one, and a number with only one of the two marks is an end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitygraph.operators.current import event_order, feed_events
from entitygraph.sources.entities import ITEM

#: States are numbered within spans of this many microseconds first, so that no task sorts all events of an entity.
SPAN = 3_600_000_000


def feed_states(parsed: DataFrame, content: str) -> DataFrame:
    """One row per entity and message time: id, msg_time, state (from 1 in order of time) and its content.

    Of events with equal time, the one that would win as the current revision
    counts. The content is null for deletes and for other types than items.
    """
    item = F.when((F.col("status") == "revision") & (F.col("type") == ITEM), F.col(content))
    events = (
        feed_events(parsed)
        .groupBy("id", "msg_time")
        .agg(F.max_by(F.struct(item.alias(content)), event_order()).alias("_s"))
        .select("id", "msg_time", F.floor(F.unix_micros("msg_time") / SPAN).alias("_span"), f"_s.{content}")
    )
    spans = events.groupBy("id", "_span").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select("id", "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("id", "_span").orderBy("msg_time")
    return (
        events.withColumn("_row", F.row_number().over(inside))
        .join(before, ["id", "_span"])
        .select("id", "msg_time", (F.col("_before") + F.col("_row")).alias("state"), content)
    )


def relationship_history(base: DataFrame, states: DataFrame) -> DataFrame:
    """src, dest, property, valid_from and valid_to, one row per unbroken run of states with the relationship.

    `base` has the dump's revisions and `states` those of the feed (`feed_states`,
    read twice, so stored), each with ``related`` as `relationship_list` gives it,
    null for what is no item. ``valid_from`` is null for runs that begin in
    the dump, and ``valid_to`` for relationships that still hold.
    """
    held = base.select("id", F.lit(0).cast("bigint").alias("state"), "related").unionByName(
        states.select("id", "state", "related")
    )
    mark = lambda shift, holds: F.struct((F.col("state") + shift).alias("state"), F.lit(holds).alias("holds"))
    marks = (
        held.select("id", "state", F.explode(F.array_distinct("related.targets")).alias("r"))
        .select("id", "r.dest", "r.property", F.explode(F.array(mark(0, True), mark(1, False))).alias("m"))
        .groupBy("id", "dest", "property", "m.state")
        .agg(F.max("m.holds").alias("holds"), F.min("m.holds").alias("_only"))
    )
    # Marked as holding and as following a holding state: the inside of a run.
    ends = marks.filter(F.col("holds") == F.col("_only")).join(
        states.select("id", "state", "msg_time"), ["id", "state"], "left"
    )
    run = Window.partitionBy("id", "dest", "property").orderBy("state")
    return (
        ends.withColumn("valid_to", F.lead("msg_time").over(run))
        .filter("holds")
        .select(F.col("id").alias("src"), "dest", "property", F.col("msg_time").alias("valid_from"), "valid_to")
    )
