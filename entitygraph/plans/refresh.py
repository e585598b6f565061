"""Carries the change feed into written outputs, by signed differences of their records.

Only entities that the feed touches are derived again, once as the dump has them
and once as they are now. Each record counts -1 on the old side and +1 on the
new one; what the sums leave are the records to take out of the written outputs
and those to add. All other records stay as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.plans import build as B
from entitygraph.sinks import json_lines as JL
from entitygraph.sinks import kafka as K

#: In JSON text: a string, or zeros that end a decimal number.
STRING = r'("(?:[^"\\]++|\\.)*+")'
DECIMALS = r"(?:(-?\d+\.\d*[1-9])0+|(-?\d+)\.0+)(?![\dEe])"


def comparable(record: Column) -> Column:
    """JSON text in which equal numbers are written alike (``1.0`` as ``1``), to compare records of one writer."""
    return F.regexp_replace(record, f"{STRING}|{DECIMALS}", "$1$2$3")


def record_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The records (``value``) whose number of copies differs: key, change, record, copies."""
    signed = old.select("value", F.lit(-1).alias("sign")).unionByName(new.select("value", F.lit(1).alias("sign")))
    sums = signed.groupBy(comparable(F.col("value")).alias("key")).agg(
        F.sum("sign").alias("n"), F.max_by("value", F.struct("sign", "value")).alias("new"), F.min_by("value", F.struct("sign", "value")).alias("old")
    )
    added = F.col("n") > 0
    return sums.filter("n <> 0").select(
        "key",
        F.when(added, "added").otherwise("removed").alias("change"),
        F.when(added, F.col("new")).otherwise(F.col("old")).alias("record"),
        F.abs("n").alias("copies"),
    )


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """`records` (``value``) without the removed copies and with the added ones.

    Only records that occur among the removed ones are counted; the others pass as they are.
    """
    keyed = records.select("value", comparable(F.col("value")).alias("key"))
    removed = changes.filter("change = 'removed'").select("key", "copies")
    copies = lambda n: F.explode(F.sequence(F.lit(1).cast("bigint"), n))
    left = (
        keyed.join(removed.select("key"), "key", "left_semi")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("value"))
        .join(removed, "key")
        .filter(F.col("n") > F.col("copies"))
    )
    added = changes.filter("change = 'added'")
    return (
        keyed.join(removed.select("key"), "key", "left_anti").select("value")
        .unionByName(left.select("value", copies(F.col("n") - F.col("copies"))).select("value"))
        .unionByName(added.select(F.col("record").alias("value"), copies(F.col("copies"))).select("value"))
    )


def refresh_outputs(
    heads: DataFrame, winners: DataFrame, weighted: DataFrame, written: dict[str, str], config: B.BuildConfig, scratch: str
) -> DataFrame:
    """Brings the written outputs to the state after the feed: output, change, record, copies.

    `heads` are the dump's revisions and `winners` the feed's last event of each id
    (`feed_heads`), both stored; `written` has the folder of each output as built
    from `heads`. The refreshed outputs are written to the folders of `config`,
    and the added records are sent to its topics.
    """
    spark = heads.sparkSession
    old = B.output_records(heads.join(winners.select("id"), "id", "left_semi"), weighted, config)
    new = B.output_records(winners.filter("not is_delete"), weighted, config)
    for output in B.OUTPUTS:
        record_changes(old[output], new[output]).write.parquet(f"{scratch}/changes/output={output}")
        changes = spark.read.parquet(f"{scratch}/changes/output={output}")
        JL.write_json_lines(apply_changes(JL.read_json_lines(spark, written[output]), changes), config.folder(output))
        added = changes.filter("change = 'added'").select(
            F.col("record").alias("value"), F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))
        )
        K.publish(K.topic_messages(added, config.topics[output]), config.brokers)
    return read_changes(spark, scratch)


def read_changes(spark: SparkSession, scratch: str) -> DataFrame:
    return spark.read.parquet(f"{scratch}/changes").select(F.col("output").cast("string"), "change", "record", "copies")
