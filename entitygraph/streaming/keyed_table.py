"""A Parquet table of the newest rows of each id, written as a base and small change files.

``base/number=N`` holds the whole table up to change N, ``changes/number=N`` the
ids that change N gave new rows, each with all its rows or, if it has none left,
with one row that is not ``live``. A change therefore writes only its own ids.
Rows lie in buckets by the hash of their id, so that a reader can leave out the
buckets it needs nothing of. Once the changes hold half as many rows as the base,
or are many, a new base is written; this costs a constant per changed row, or a
small share of the table per change.

A change written again under its number replaces its earlier attempt and reads
only what came before it, so a batch that is repeated after a stop has no
other effect. Earlier bases stay, since readers may still use them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.sinks import json_lines as JL

#: The number of the table's first state, before any change.
FIRST = -1
#: A new base is written when the changes exceed this share of its rows, or this number.
COMPACT_SHARE, MAX_CHANGES = 0.5, 100


@dataclass(frozen=True)
class KeyedTable:
    """Rows with a string ``id`` and a boolean ``live``; `buckets` must stay the same for a table."""

    spark: SparkSession
    path: str
    buckets: int = 16

    def numbers(self, kind: str) -> list[int]:
        """The complete writes of a kind (``base`` or ``changes``), in order."""
        names = JL.list_names(self.spark, f"{self.path}/{kind}")
        numbers = [int(name.split("=", 1)[1]) for name in names if name.startswith("number=")]
        return sorted(n for n in numbers if JL.is_complete(self.spark, f"{self.path}/{kind}/number={n}"))

    def write(self, kind: str, number: int, rows: DataFrame) -> None:
        """Shuffled by the hash that also gives the bucket: each task writes one bucket."""
        rows = rows.withColumn("bucket", F.pmod(F.hash("id"), F.lit(self.buckets)))
        rows = rows.repartition(self.buckets, "id")
        rows.write.partitionBy("bucket").mode("overwrite").parquet(f"{self.path}/{kind}/number={number}")

    def start(self, rows: DataFrame) -> None:
        """Writes the first state, unless it is there already."""
        if FIRST not in self.numbers("base"):
            self.write("base", FIRST, rows)

    def load(self, kind: str, number: int) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.path}/base/number={FIRST}").schema
        return self.spark.read.schema(schema).parquet(f"{self.path}/{kind}/number={number}")

    def change(self, number: int) -> DataFrame:
        """The rows that one change wrote."""
        return self.load("changes", number).drop("bucket")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest rows of every id, those that are not live included; with ``before``, as of that change."""
        past = lambda kind: [n for n in self.numbers(kind) if before is None or n < before]
        newest = past("base")[-1]
        rows = self.load("base", newest)
        changes = [self.load("changes", n).withColumn("_n", F.lit(n)) for n in past("changes") if n > newest]
        if not changes:
            return rows
        all_changes = changes[0]
        for change in changes[1:]:
            all_changes = all_changes.unionByName(change)
        latest = all_changes.groupBy("id").agg(F.max("_n").alias("_n"))
        changed = all_changes.join(latest, ["id", "_n"], "left_semi").drop("_n")
        return rows.join(latest, "id", "left_anti").unionByName(changed)

    def compact(self, number: int, keep: str = "true") -> None:
        """Writes a new base after change `number` if the changes since the last one are many.

        `keep` is a condition on the rows that later changes may still need.
        """
        newest = [n for n in self.numbers("base") if n < number][-1]
        changes = [n for n in self.numbers("changes") if newest < n <= number]
        rows = sum(self.load("changes", n).count() for n in changes)
        if len(changes) > MAX_CHANGES or rows > COMPACT_SHARE * self.load("base", newest).count():
            self.write("base", number, self.read(before=number + 1).drop("bucket").filter(keep))
