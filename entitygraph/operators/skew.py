"""Lookups into a table with one row per key, safe against hot keys.

Link targets (hub pages) and page ids (a page exported on many lines) are
skewed on purpose: a few keys may carry a third of all rows. A plain shuffled
join sends all rows of such a key to one reducer. Here the `hot` most
frequent keys of the probing side are found first (a map-side-combined count
and a distributed top-k, so a table of at most `hot` rows) and their rows of
the lookup table are broadcast (one row per key, so at most `hot` rows). Rows
of those keys, and rows without a key, are answered where they are; only the
others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def hot_keys(df: DataFrame, key: str, k: int = HOT_KEYS, weight: str | None = None) -> DataFrame:
    """The `k` most frequent values of `key` (by rows, or by the sum of `weight`); ties by key."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(key).agg(n.alias("_n")).orderBy(F.desc("_n"), key).limit(k).select(key)


def lookup(
    facts: DataFrame, table: DataFrame, key: str, hot: int = HOT_KEYS, weight: str | None = None
) -> DataFrame:
    """`facts` left-joined to `table` on `key`; `table` must hold one row per key.

    Returns every column of `facts` plus the other columns of `table` (NULL
    where no row matches), one row per fact. `facts` is read several times,
    so it should be a stored table or cheap to derive from one.
    """
    if not hot:
        return facts.join(table, key, "left")
    hot_rows = hot_keys(facts, key, hot, weight).join(table, key, "left").withColumn("_hot", F.lit(True))
    tagged = facts.join(F.broadcast(hot_rows), key, "left")
    answered = F.col("_hot").isNotNull() | F.col(key).isNull()
    rest = tagged.where(~answered).select(*facts.columns).join(table, key, "left")
    return tagged.where(answered).drop("_hot").unionByName(rest)


def split_join(left: DataFrame, right: DataFrame, key: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Inner join on `key` where both sides may have many rows of one key.

    The rows of a key with more than `rows_per_part` rows on a side are dealt
    over parts, and the other side's rows are copied to each of them, so that no
    task gets all rows of a hot key. Only the keys that are dealt are broadcast, of
    which there are at most one per `rows_per_part` rows. Both sides are read
    twice, so they should be stored tables or cheap to derive.
    """
    parts = lambda side, name: (
        side.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).cast("int").alias(name)).filter(F.col(name) > 1)
    )
    hot = F.broadcast(parts(left, "_left").join(parts(right, "_right"), key, "full"))

    def deal(side: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64(*side.columns), F.coalesce(own, F.lit(1))).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        dealt = side.join(hot, key, "left").withColumn(f"{own}_part", place).withColumn(f"{other}_part", copies)
        return dealt.drop("_left", "_right")

    return deal(left, "_left", "_right").join(deal(right, "_right", "_left"), [key, "_left_part", "_right_part"]).drop(
        "_left_part", "_right_part"
    )
