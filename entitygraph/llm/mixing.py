"""Mixes sources to target weights by entropy balancing.

Each document gets a rate, the number of times it should appear in the mix.
Among all rates that give every source its target number of words and repeat no
document more often than allowed, those nearest to one copy each (in relative
entropy) are exponential in the document's size, up to the limit: a source that
grows does so mostly by its long documents, which cost the fewest repeats, and
one that shrinks gives up its long documents first. The exponent of each source is
found by Newton steps on the convex dual: Spark sums the words and their slope for
all sources in one pass per step. Rates are then rounded into whole copies so that
what is left over by one document is made up for by the next.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.llm.joins import BROADCAST_ROWS, bounded_broadcast
from entitygraph.session import new_scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Documents that are rounded together, in one group of a source.
STRATUM = 1000
STEPS = 60
TOLERANCE = 1e-9


def share_targets(sizes: dict[str | None, int], total: float, most: float, weights: tuple = WEIGHTS) -> dict:
    """Each source's target: ``total`` by weight, but at most ``most`` times its size; the excess is reshared.

    Sources take the weights in turn, in code point order with null last.
    If all sources reach their limits, the targets sum to less than ``total``.
    """
    names = sorted((name for name in sizes if name is not None)) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict = {}
    open_names = list(names)
    while open_names:
        unit = max(0.0, total - sum(targets.values())) / sum(weight[name] for name in open_names)
        full = [name for name in open_names if unit * weight[name] > most * sizes[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in open_names}
        targets |= {name: float(most * sizes[name]) for name in full}
        open_names = [name for name in open_names if name not in targets]
    return targets


def per_source(frame: DataFrame, n_sources: int) -> DataFrame:
    """Marks a table with at most one row per source for broadcast while there are few sources."""
    return F.broadcast(frame) if n_sources <= BROADCAST_ROWS else frame


def balance(histogram: DataFrame, sources: pd.DataFrame, most: int) -> np.ndarray:
    """The tilt of each source: a document of s words gets the rate exp(tilt * s), but at most ``most``.

    ``sources`` has a row per source: size, target. ``histogram`` has number
    (the row in ``sources``), size, n. A source without words has the tilt 0,
    one with a target of 0 the tilt minus infinity.
    """
    size, target = sources["size"].to_numpy(float), sources["target"].to_numpy(float)
    ratio = np.divide(target, size, out=np.ones(len(sources)), where=size > 0)
    with np.errstate(divide="ignore"):
        # At these tilts even documents of one word have too low a rate, or all have the highest.
        low, high = np.minimum(np.log(ratio), 0), np.where(ratio > 1, np.log(most), 0.0)
    tilt = np.where(ratio == 0, low, np.where(ratio >= most * (1 - TOLERANCE), high, 0.0))
    live = np.flatnonzero((ratio > 0) & (ratio < most * (1 - TOLERANCE)) & (size > 0))
    spark = histogram.sparkSession
    rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most)))
    words = F.col("n") * F.col("size") * rate
    for _ in range(STEPS):
        if not len(live):
            return tilt
        now = spark.createDataFrame([(int(i), float(tilt[i])) for i in live], "number int, tilt double")
        sums = histogram.join(per_source(now, len(live)), "number").groupBy("number").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < most, words * F.col("size")).otherwise(0.0)).alias("slope")
        )
        sums = sums.toPandas().set_index("number").loc[live]
        given, slope = sums["words"].to_numpy(), sums["slope"].to_numpy()
        far = np.abs(given - target[live]) > TOLERANCE * target[live]
        live, given, slope = live[far], given[far], slope[far]
        short = given < target[live]
        low[live] = np.where(short, tilt[live], low[live])
        high[live] = np.where(short, high[live], tilt[live])
        with np.errstate(all="ignore"):
            step = tilt[live] + np.log(target[live] / given) * given / slope
        inside = (step > low[live]) & (step < high[live])
        tilt[live] = np.where(inside, step, (low[live] + high[live]) / 2)
    raise RuntimeError("the targets could not be met")


def round_copies(group: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies per document, largest first; words missed or gained are carried to the next one."""
    ordered = group.sort_values(["size", "doc_id", "tie"], ascending=[False, True, True])
    owed, copies = 0.0, []
    for size, rate in zip(ordered["size"], ordered["rate"]):
        owed += rate * size
        n = min(most, max(0, round(owed / size))) if size else 0
        owed -= n * size
        copies.append(n)
    return ordered.assign(copies=copies)[["row", "doc_id", "number", "size", "rate", "copies"]]


def measure(doc_id: Column, source: Column, text: Column) -> list[Column]:
    """What a mix needs to know of each document: doc_id, source, size in words, and the hash of its text."""
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    named = (doc_id.cast("long"), "doc_id"), (source, "source"), (size, "size"), (F.xxhash64(text), "tie")
    return [column.alias(name) for column, name in named]


def mix(
    spark: SparkSession, docs: DataFrame, doc_id: Column, source: Column, text: Column, growth: float = 1.5, most: int = 2
) -> DataFrame:
    """Copies of each document in a mix of ``growth`` times the corpus's words.

    One row per document: doc_id, source, size (in words), source_size, target
    (of its source), copies (0 to ``most``). Null sources are a source of
    their own. Null and empty texts have size 0 and no copies. Repeated rows
    are documents of their own. The result depends on the documents alone, not
    on their order or partitions. There is one row per source on the driver.
    """
    measured = docs.select(*measure(doc_id, source, text), F.lit(0).cast("long").alias("row"))
    return mix_measured(spark, measured, growth, most).drop("row")


def repeat_documents(
    spark: SparkSession, docs: DataFrame, doc_id: Column, source: Column, text: Column, growth: float = 1.5, most: int = 2
) -> DataFrame:
    """The mix itself: each row of ``docs``, with all columns, as often as ``mix`` takes it."""
    path = new_scratch_dir(spark, "measured")
    row = F.monotonically_increasing_id().alias("row")
    docs.select(row, F.struct("*").alias("doc"), *measure(doc_id, source, text)).write.parquet(path)
    measured = spark.read.parquet(path)
    mix_measured(spark, measured.drop("doc"), growth, most).where("copies > 0").select("row", "copies").write.parquet(
        f"{path}-copies"
    )
    copies = bounded_broadcast(spark.read.parquet(f"{path}-copies"))
    taken = measured.select("row", "doc").join(copies, "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mix_measured(spark: SparkSession, sized: DataFrame, growth: float, most: int) -> DataFrame:
    """``mix`` for documents that ``measure`` has described; the column row is carried along."""
    path = new_scratch_dir(spark, "mix")
    sized.write.parquet(f"{path}/sizes")
    sized = spark.read.parquet(f"{path}/sizes")
    found = sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    sizes = {row["source"]: row["size"] for row in found}
    targets = share_targets(sizes, growth * sum(sizes.values()), most)
    rows = [(row["source"], i, row["n"], row["size"], targets[row["source"]]) for i, row in enumerate(found)]
    sources = pd.DataFrame(rows, columns=["source", "number", "n", "size", "target"])
    schema = "source string, number int, n long, source_size long, target double"
    named = per_source(spark.createDataFrame(rows, schema), len(rows))
    numbered = sized.alias("d").join(named.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    numbered = numbered.select("row", "doc_id", "size", "tie", "number", "n", "source_size")
    numbered.groupBy("number", "size").agg(F.count("*").alias("n")).write.parquet(f"{path}/histogram")
    tilts = balance(spark.read.parquet(f"{path}/histogram"), sources, most)
    solved = spark.createDataFrame([(i, float(tilt)) for i, tilt in enumerate(tilts)], "number int, tilt double")
    # Rounded, so that the order in which Spark adds up sums cannot change a copy.
    rate = F.round(F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most))), 7)
    rated = numbered.join(per_source(solved, len(rows)), "number").withColumn("rate", rate)
    rounded = "row long, doc_id long, number int, size long, rate double, copies int"
    needed = ["row", "doc_id", "tie", "number", "size", "rate", "stratum"]
    deal = lambda strata: F.pmod(F.xxhash64("doc_id", "tie"), F.ceil(strata))
    copy = lambda docs: docs.select(needed).groupBy("number", "stratum").applyInPandas(
        lambda group: round_copies(group, most), rounded
    )
    # A document with more words than a stratum has on average cannot be made up for in its own. There is less
    # than one per stratum; they are rounded first, and all other documents of the source make up for them.
    heavy = F.col("size") > STRATUM * F.col("source_size") / F.col("n")
    copy(rated.where(heavy).withColumn("stratum", deal(F.col("n") / STRATUM**2))).write.parquet(f"{path}/heavy")
    heavy_copies = spark.read.parquet(f"{path}/heavy")
    owed = F.sum((F.col("rate") - F.col("copies")) * F.col("size")).alias("owed")
    left = heavy_copies.groupBy("number").agg(owed, F.sum("size").alias("heavy_size"))
    change = F.coalesce(F.try_divide("owed", F.col("source_size") - F.col("heavy_size")), F.lit(0.0))
    rate = F.round(F.least(F.greatest(F.col("rate") + change, F.lit(0.0)), F.lit(float(most))), 7)
    light = rated.where(~heavy).join(per_source(left, len(rows)), "number", "left").withColumn("rate", rate)
    copies = copy(light.withColumn("stratum", deal(F.col("n") / STRATUM)))
    return copies.union(heavy_copies).join(named, "number").select("row", "doc_id", "source", "size", "source_size", "target", "copies")
