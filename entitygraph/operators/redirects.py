"""Where redirect pages finally lead, over chains of any length.

Every redirect starts with the title it names. In each round, a title that has
only reached another redirect takes over what that one has reached, so the
steps covered double, and a chain of n redirects is followed in about log2(n)
rounds. If a round brings no further title to its end, those that are left lead
into circles. Rounds are written tables, each with only the titles still on their way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitygraph.operators.skew import lookup

STEPS = "title string, target string, hops int, ended boolean, round int"


def current_redirects(pages: DataFrame) -> DataFrame:
    """title, wid and redirect of the last readable line of each title; redirect is null for other pages."""
    last = pages.groupBy("title").agg(F.max_by(F.struct("wid", "redirect"), "line_id").alias("last"))
    return last.select("title", "last.wid", "last.redirect")


def follow_redirects(titles: DataFrame, path: str) -> DataFrame:
    """One row per redirect: title, target, wid and hops; all but the title are null if it leads into a circle.

    `titles` is a stored table as `current_redirects` gives it. ``wid`` is null if no page has the
    target as its title. The rounds are written below `path`.
    """
    spark = titles.sparkSession
    named = titles.filter(F.col("redirect").isNotNull()).select("title", F.col("redirect").alias("target"))
    redirects = named.select(F.col("title").alias("target"), F.lit(False).alias("ended"))
    first = lookup(named, redirects, "target").withColumn("hops", F.lit(1))
    first.select("title", "target", "hops", F.coalesce("ended", F.lit(True)).alias("ended")).write.parquet(f"{path}/round=0")
    number, before = 0, None
    while True:
        steps = spark.read.schema(STEPS).parquet(path)
        on_their_way = steps.filter(~F.col("ended") & (F.col("round") == number)).select("title", "target", "hops")
        left = on_their_way.count()
        if left in (0, before):
            break
        reached = steps.filter(F.col("ended") | (F.col("round") == number)).select(
            F.col("title").alias("target"), F.col("target").alias("next"), F.col("hops").alias("more"), "ended"
        )
        # In a circle the steps grow without end; they are never returned, so they need not be exact.
        hops = F.least(F.col("hops").cast("long") + F.col("more"), F.lit((1 << 31) - 1)).cast("int")
        further = lookup(on_their_way, reached, "target").select("title", F.col("next").alias("target"), hops.alias("hops"), "ended")
        number, before = number + 1, left
        further.write.parquet(f"{path}/round={number}")
    ended = steps.filter("ended").select("title", "target", "hops")
    found = lookup(ended, titles.select(F.col("title").alias("target"), "wid"), "target")
    circles = on_their_way.select("title", *(F.lit(None).cast(t).alias(n) for n, t in (("target", "string"), ("wid", "long"), ("hops", "int"))))
    return found.select("title", "target", "wid", "hops").unionByName(circles)
