"""Connected components of a link table, by rounds of star contraction.

Every round points each node to the smallest node it knows, first from larger
to smaller neighbours' centres and then the other way round. Long chains fold
in a number of rounds that grows with the logarithm of their length. Rounds are
written to the shared scratch folder, so lost executors cost one round at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitygraph.session import new_scratch_dir


def forest(left: np.ndarray, right: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each node, the smallest node that the links (left, right) lead to; all are places in ``nodes``."""
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        now = root.copy()
        np.minimum.at(now, left, low)
        np.minimum.at(now, right, low)
        np.minimum.at(now, root[left], low)
        np.minimum.at(now, root[right], low)
        now = now[now]
        if (now == root).all():
            return nodes[root]
        root = now


def to_centres(links: DataFrame) -> DataFrame:
    """Links (a, b) with b replaced by the smallest node that a knows, a itself included."""
    centres = links.groupBy("a").agg(F.min("b").alias("centre"))
    return links.join(centres, "a").withColumn("centre", F.least("a", "centre"))


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: node and component, the smallest node that links lead to.

    ``links`` has two columns of long without nulls; their order, repeated
    links and links of a node to itself make no difference. Nodes that have no
    link to another node are not returned.
    """
    spark = links.sparkSession
    path = new_scratch_dir(spark, "components")
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    before, step = None, 0
    while True:
        links.write.parquet(f"{path}/{step}")
        links = spark.read.parquet(f"{path}/{step}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        both = links.union(links.select("b", "a"))
        large = to_centres(both).where("b > a").select(F.col("b").alias("a"), F.col("centre").alias("b"))
        small = to_centres(large.where("a != b").distinct())
        turned = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("centre").alias("b"))
        links = turned.where("a != b").distinct()
        before, step = now, step + 1
