"""All classes of every item: the transitive closure of the class statements.

Each round extends only the chains found in the round before by one statement
and drops pairs that are known already, so a pair is found at its shortest
distance and cycles come to an end. Rounds are written tables; there are as many as
the longest shortest chain has statements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitygraph.operators.skew import split_join

#: Instance of, and subclass of.
CLASS_PROPERTIES = ("P31", "P279")
PAIRS = "id string, class_id string, depth int"


def item_classes(relationships: DataFrame, path: str, properties: Sequence[str] = CLASS_PROPERTIES) -> DataFrame:
    """id, class_id and depth, the number of statements in the shortest chain between them.

    `relationships` has src, dest and property. Ids that lead back to themselves
    are not their own class. The rounds are written below `path`.
    """
    spark = relationships.sparkSession
    own = relationships.filter(F.col("property").isin(*properties) & (F.col("src") != F.col("dest")))
    own.select(F.col("src").alias("id"), F.col("dest").alias("class_id")).distinct().write.parquet(f"{path}/depth=1")
    read = lambda depth: spark.read.schema("id string, class_id string").parquet(f"{path}/depth={depth}")
    statements = read(1).toDF("via", "class_id")
    depth = 1
    while not read(depth).isEmpty():
        longer = split_join(read(depth).toDF("id", "via"), statements, "via").select("id", "class_id")
        known = spark.read.schema(PAIRS).parquet(path)
        new = longer.filter(F.col("id") != F.col("class_id")).distinct().join(known, ["id", "class_id"], "left_anti")
        depth += 1
        new.write.parquet(f"{path}/depth={depth}")
    return spark.read.schema(PAIRS).parquet(path)
