"""Groups near-duplicate documents: signatures find candidates, exact overlap confirms them.

Texts that share a band of their BagMinHash signatures meet in a bucket. First,
the texts of each bucket are compared with one of them, which joins most true
groups at the cost of one comparison per text. Then every two texts of a bucket
that are still in different groups are compared: as pairs in small buckets, and
in blocks of texts in large ones, where only the links found leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from entitygraph.llm.components import connected_components, forest
from entitygraph.llm.joins import bounded_broadcast
from entitygraph.llm.pieces import slices
from entitygraph.llm.shingles import band_keys, overlaps, similarities
from entitygraph.operators.skew import lookup
from entitygraph.session import new_scratch_dir

SIMILARITY = 0.8
#: Texts up to which a bucket's pairs are listed, and texts in one half of a block of a larger one.
SMALL_BUCKET = 16
HALF_BLOCK = 256
#: Overlaps are summed in single precision.
ROUNDING = 1e-6
#: Pairs of texts compared at once.
PAIRS = 256


@F.arrow_udf(ArrayType(LongType()))
def bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for part in slices(batch):
            keys = band_keys(part)
            offsets = pa.array(range(0, keys.size + 1, keys.shape[1]), pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))


@F.arrow_udf(DoubleType())
def similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right in batches:
        found = [
            similarities(left[i : i + PAIRS].to_pylist(), right[i : i + PAIRS].to_pylist())
            for i in range(0, len(left), PAIRS)
        ]
        yield pa.concat_arrays([pa.array(part) for part in found]) if found else pa.array([], pa.float64())


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join what is alike in one block of a bucket's texts.

    Texts of one group are not compared, nor are those that meet in an earlier
    band of their signatures already.
    """
    grp, bands = rows["grp"].to_numpy(), np.stack(rows["bands"].to_numpy())
    band = int(np.flatnonzero(bands[0] == rows["bucket"].iloc[0])[0])
    asked = grp[:, None] != grp
    for earlier in bands[:, :band].T:
        asked &= earlier[:, None] != earlier
    if not asked.any():
        return pd.DataFrame({"a": [], "b": []}).astype("int64")
    left, right = np.nonzero(asked & (overlaps(rows["text"].tolist()) >= SIMILARITY - ROUNDING))
    numbers = rows["row"].to_numpy()
    nodes = np.unique(numbers)
    root = forest(np.searchsorted(nodes, numbers[left]), np.searchsorted(nodes, numbers[right]), nodes)
    return pd.DataFrame({"a": nodes, "b": root})[root != nodes]


def compare_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of row numbers whose texts are alike."""
    side = lambda name: texts.select(F.col("row").alias(name), F.col("text").alias(f"{name}_text"))
    compared = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    return compared.where(similarity("a_text", "b_text") >= SIMILARITY).select("a", "b")


def with_groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Adds grp, the smallest row number that links lead to, to a table with the column row."""
    found = connected_components(links.select("a", "b")).select(F.col("node").alias("row"), "component")
    return rows.join(found, "row", "left").withColumn("grp", F.coalesce("component", "row")).drop("component")


def compare_with_first(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the texts of each bucket and the one with the smallest row number."""
    firsts = members.groupBy("bucket").agg(F.min("row").alias("a"))
    pairs = lookup(members.withColumnRenamed("row", "b"), firsts, "bucket").where("a != b")
    return compare_pairs(pairs.select("a", "b"), texts)


def open_members(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups.

    Adds the bucket's number of texts (n), its largest group (main) and the texts of that (n_main).
    """
    groups = members.groupBy("bucket", "grp").agg(F.count("*").alias("size"))
    largest = groups.groupBy("bucket").agg(F.sum("size").alias("n"), F.max(F.struct("size", "grp")).alias("top"))
    largest = largest.where("top.size < n").select(
        "bucket", "n", F.col("top.grp").alias("main"), F.col("top.size").alias("n_main")
    )
    return lookup(members, largest, "bucket").where("n IS NOT NULL")


def deal_blocks(large: DataFrame) -> DataFrame:
    """Copies the texts of large buckets to blocks, named by i and j, in which they are compared.

    Texts of a bucket's largest group are alike already, so they meet only the
    texts outside it: each is copied once per ``HALF_BLOCK`` outsiders, however
    large its own group is. Outsiders meet all texts of the bucket.
    """
    outer = F.ceil((F.col("n") - F.col("n_main")) / HALF_BLOCK).cast("int")
    inner = F.ceil(F.col("n_main") / HALF_BLOCK).cast("int")
    inside = F.col("grp") == F.col("main")
    place = F.xxhash64("row")
    # Parts of outsiders come first, then those of the largest group.
    part = F.when(inside, outer + F.pmod(place, inner)).otherwise(F.pmod(place, outer)).cast("int")
    last = F.when(inside, outer).otherwise(outer + inner) - 1
    dealt = large.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    # Each block joins two parts, and also compares the texts within each.
    ends = F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    return dealt.where("part != other").select(*large.columns, *ends)


def compare_rest(still_open: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between texts that share a bucket and not a group, from a table as ``open_members`` gives it.

    The links of small buckets and those of large ones.
    """
    small = still_open.where(F.col("n") <= SMALL_BUCKET).select("bucket", "row", "grp")
    other = small.select("bucket", F.col("row").alias("b"), F.col("grp").alias("other"))
    pairs = small.withColumnRenamed("row", "a").join(other, "bucket").where("a < b AND grp != other")
    large = still_open.where(F.col("n") > SMALL_BUCKET)
    blocks = deal_blocks(large.join(texts, "row")).select("bucket", "row", "grp", "text", "bands", "i", "j")
    return compare_pairs(pairs.select("a", "b"), texts), blocks.groupBy("bucket", "i", "j").applyInPandas(
        compare_block, "a long, b long"
    )


def group_documents(
    spark: SparkSession, docs: DataFrame, doc_id: Column, text: Column
) -> tuple[DataFrame, DataFrame]:
    """Numbers the rows of ``docs`` and finds the group of each.

    Returns (row, doc), where ``doc`` is a struct with all columns of ``docs``,
    and (row, doc_id, group_id, kept). ``group_id`` is the smallest id in the
    document's group. Groups hold texts linked by a weighted Jaccard similarity
    of at least 0.8 of their five-word shingles, directly or over others.
    ``kept`` is true for one row of each group: the first by id, null ids last.
    Texts without words, and null texts, are groups of their own.
    """
    path = new_scratch_dir(spark, "near-duplicates")
    rows = docs.select(F.struct("*").alias("doc"), doc_id.cast("long").alias("doc_id"), text.alias("text"))
    worded = F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False))
    signed = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc",
        "doc_id",
        F.when(worded, F.unhex(F.md5("text"))).alias("digest"),
        F.when(worded, F.col("text")).alias("text"),
    )
    signed.select("*", bands("text").alias("bands")).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")

    # Equal texts are compared once, by the one with the smallest row number.
    equal = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("row").alias("first"))
    equal.write.parquet(f"{path}/equal")
    equal = spark.read.parquet(f"{path}/equal")
    firsts = equal.select(F.col("first").alias("row"))
    keyed = signed.select("row", "bands").join(bounded_broadcast(firsts), "row")
    keyed = keyed.select("row", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    keyed.join(shared, "bucket").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    candidates = members.select("row").distinct()
    signed.select("row", "text", "bands").join(bounded_broadcast(candidates), "row").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    compare_with_first(members, texts).write.parquet(f"{path}/links/step=0")
    with_groups(members, spark.read.parquet(f"{path}/links")).write.parquet(f"{path}/grouped")
    open_members(spark.read.parquet(f"{path}/grouped")).write.parquet(f"{path}/open")
    for step, links in enumerate(compare_rest(spark.read.parquet(f"{path}/open"), texts), 1):
        links.write.parquet(f"{path}/links/step={step}")
    groups = with_groups(equal.withColumnRenamed("first", "row"), spark.read.parquet(f"{path}/links"))
    groups.select("digest", "grp").write.parquet(f"{path}/groups")
    # Copies of one text, and the texts of one group, may be a large part of all rows.
    ids = lookup(signed.select("row", "doc_id", "digest"), spark.read.parquet(f"{path}/groups"), "digest")
    ids.select("row", "doc_id", F.coalesce("grp", "row").alias("grp")).write.parquet(f"{path}/ids")
    ids = spark.read.parquet(f"{path}/ids")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    heads = ids.groupBy("grp").agg(F.min("doc_id").alias("group_id"), F.min(order).getField("row").alias("head"))
    marked = lookup(ids, heads, "grp").select("row", "doc_id", "group_id", (F.col("row") == F.col("head")).alias("kept"))
    return signed.select("row", "doc"), marked


def mark_duplicates(spark: SparkSession, docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """One row per document: doc_id, group_id and kept, as ``group_documents`` has them."""
    return group_documents(spark, docs, doc_id, text)[1].drop("row")


def drop_duplicates(spark: SparkSession, docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """The rows of ``docs`` that ``group_documents`` keeps: one of each group, with all columns."""
    rows, marked = group_documents(spark, docs, doc_id, text)
    path = new_scratch_dir(spark, "duplicates")
    marked.where("NOT kept").select("row").write.parquet(path)
    dropped = spark.read.parquet(path)
    return rows.join(bounded_broadcast(dropped), "row", "left_anti").select("doc.*")
