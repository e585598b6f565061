"""The lookup table from names to the items that they may mean.

The table is written in buckets by the hash of the name and sorted within its
files, so that the rows of one name are read from one folder, and there only
from the parts whose value range holds the name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.operators.entities import DEFAULT_LANGUAGES, term_list
from entitygraph.operators.rank import OUTSIDE_GRAPH_WEIGHT
from entitygraph.operators.skew import lookup
from entitygraph.session import shuffle_partitions

BUCKETS = 64


def item_names(entity: Column, languages: Sequence[str] = DEFAULT_LANGUAGES) -> Column:
    """An entity's labels and aliases as an array of ``struct(name, is_label)``, without empty ones."""
    names = F.filter(
        term_list(entity, languages), lambda t: t["field"].isin("labels", "aliases") & (F.coalesce(t["value"], F.lit("")) != "")
    )
    return F.transform(names, lambda t: F.struct(t["value"].alias("name"), (t["field"] == "labels").alias("is_label")))


def weigh_items(items: DataFrame, weighted: DataFrame) -> DataFrame:
    """Adds to items the largest weight of a page with their title; 0.15 if there is none."""
    pages = weighted.groupBy("title").agg(F.max("weight").alias("weight"))
    return lookup(items, pages, "title").withColumn("weight", F.coalesce("weight", F.lit(OUTSIDE_GRAPH_WEIGHT)))


def name_meanings(items: DataFrame) -> DataFrame:
    """One row per name and item that has it: name, id, is_label and weight.

    `items` has one row per id, with ``weight`` and the array ``names``. ``is_label``
    is false if the name is only an alias.
    """
    named = items.select("id", "weight", F.explode("names").alias("n")).select("n.name", "id", "n.is_label", "weight")
    return named.groupBy("name", "id").agg(F.max("is_label").alias("is_label"), F.max("weight").alias("weight"))


def add_shares(meanings: DataFrame) -> DataFrame:
    """Adds each item's share of the weight of all items with the same name. `meanings` is a stored table."""
    totals = meanings.groupBy("name").agg(F.sum("weight").alias("total"))
    return lookup(meanings, totals, "name").withColumn("share", F.col("weight") / F.col("total")).drop("total")


def _bucket(name: Column) -> Column:
    return F.pmod(F.hash(name), F.lit(BUCKETS))


def write_lookup(names: DataFrame, path: str) -> None:
    """Writes the table; a name with very many items is spread over several files of its bucket."""
    rows = names.withColumn("bucket", _bucket(F.col("name")))
    rows = rows.repartitionByRange(shuffle_partitions(names.sparkSession), "bucket", "name", "id")
    rows.sortWithinPartitions("bucket", "name", "id").write.partitionBy("bucket").parquet(path)


def look_up(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The items that one name may mean; only the name's bucket is read."""
    wanted = F.lit(name)
    return spark.read.parquet(path).where((F.col("bucket") == _bucket(wanted)) & (F.col("name") == wanted)).drop("bucket")
