"""Communities of pages that link mostly among themselves, by label propagation.

Every page starts as its own community and takes over the one that its neighbours
pull it to most. A neighbour's pull is its links with the page as a share of
all its links, so a hub, which links with everything, pulls weakly. Pages with
odd and with even ids choose in turn: if all chose at once, linked pages could
swap their labels for ever. A page keeps its label in a tie and otherwise takes the
smallest one, so reruns agree.

Each round is written, which cuts the lineage. Pulls are summed per page and label
before they are shuffled, and hubs are looked up apart from the other pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitygraph.operators.links import DEAD_VERTEX
from entitygraph.operators.rank import LOOP_CONF, loop_partitions
from entitygraph.operators.skew import lookup
from entitygraph.session import session_conf

ROUNDS = 10
#: Totals that differ by less, relative to the larger one, are equal.
EQUAL = 1e-9


def neighbour_pulls(edges: DataFrame, path: str) -> DataFrame:
    """wid, neighbour and pull, for both ends of each link between two different known pages."""
    spark = edges.sparkSession
    between = edges.filter((F.col("src") != DEAD_VERTEX) & (F.col("dst") != DEAD_VERTEX) & (F.col("src") != F.col("dst")))
    ends = between.select("src", "dst", "links").union(between.select("dst", "src", "links")).toDF("wid", "neighbour", "links")
    ends.groupBy("wid", "neighbour").agg(F.sum("links").alias("links")).write.parquet(f"{path}/neighbours")
    neighbours = spark.read.parquet(f"{path}/neighbours")
    all_links = neighbours.groupBy("neighbour").agg(F.sum("links").alias("all_links"))
    pulls = lookup(neighbours, all_links, "neighbour")
    pulls.select("wid", "neighbour", (F.col("links") / F.col("all_links")).alias("pull")).write.parquet(f"{path}/pulls")
    return spark.read.parquet(f"{path}/pulls")


def page_communities(edges: DataFrame, path: str, rounds: int = ROUNDS) -> DataFrame:
    """wid and community of every page in the link graph; a page without neighbours is its own.

    `edges` are distinct edges ``(src, dst, links)``, best a stored table. The
    shared vertex of unknown titles has no community and joins none. The
    rounds are written below `path`.
    """
    spark = edges.sparkSession
    pulls = neighbour_pulls(edges, path)
    pages = edges.select(F.col("src").alias("wid")).union(edges.select("dst")).distinct().filter(F.col("wid") != DEAD_VERTEX)
    pages.select("wid", F.col("wid").alias("community")).write.parquet(f"{path}/labels-0")
    read = lambda number: spark.read.parquet(f"{path}/labels-{number}")
    with session_conf(spark, {**LOOP_CONF, "spark.sql.shuffle.partitions": str(loop_partitions(spark, pulls.count()))}):
        for number in range(1, rounds + 1):
            labels = read(number - 1)
            choosing = pulls.filter(F.pmod("wid", F.lit(2)) == number % 2)
            heard = lookup(choosing, labels.withColumnRenamed("wid", "neighbour"), "neighbour")
            heard.groupBy("wid", "community").agg(F.sum("pull").alias("total")).write.parquet(f"{path}/totals-{number}")
            totals = spark.read.parquet(f"{path}/totals-{number}")
            largest = totals.groupBy("wid").agg(F.max("total").alias("largest"))
            largest = largest.join(labels.withColumnRenamed("community", "own"), "wid")
            best = lookup(totals, largest, "wid").filter(F.col("total") >= F.col("largest") * (1 - EQUAL))
            kept = F.max(F.when(F.col("community") == F.col("own"), F.col("own")))
            chosen = best.groupBy("wid").agg(F.coalesce(kept, F.min("community")).alias("chosen"))
            labels.join(chosen, "wid", "left").select("wid", F.coalesce("chosen", "community").alias("community")).write.parquet(
                f"{path}/labels-{number}"
            )
    return read(rounds)
