"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact inner products of quantised vectors, found by threshold joins.
All rows lie in blocks of bounded size, and the anchors pass by each block. In a
block, an inverted index holds of every row only the leading dimensions: what
its other dimensions could add to any score is bounded by the norm of that
suffix, and the bound stays below the threshold. Partial scores are accumulated over
the index, pairs whose remaining norms cannot lift them to the threshold are
dropped, and the others are scored to the end. The threshold is lowered until an
anchor's window holds enough rows or has been searched to its lower end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entitygraph.operators.skew import lookup
from entitygraph.session import new_scratch_dir

#: Dimensions whose partial scores are accumulated at once.
GROUP = 8
#: Pairs of a row and an anchor that are scored at once.
PAIRS = 2_000_000
#: Rows of a block at most, on average.
BLOCK_ROWS = 65_536
#: First threshold as a share of the highest score that norms allow, and the factor that lowers it.
FIRST, LOWER = 0.7, 0.7
#: Inner products below this size are exact in double precision.
EXACT = 2.0**53
FOUND = "anchor_id long, window int, row_id long, score long"


def quantise(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale).cast("int")))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(lengths), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def fill_up(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def suffix_norms(rows: np.ndarray) -> np.ndarray:
    """Norms of each row from every group of dimensions on, and 0 after the last."""
    squares = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], GROUP), axis=1)
    # Rounded up, so that bounds hold.
    norms = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-12)
    return np.pad(norms, ((0, 0), (0, 1)))


@dataclass
class Anchors:
    """Anchors with the windows of scores that each one searches; unused windows are empty (low > high)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Anchors:
        return Anchors(self.ids[rows], self.labels[rows], self.vectors[rows], self.low[rows], self.high[rows])


class Block:
    """The rows that anchors are compared with, and the index over them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        # A row that is given several times counts once.
        _, first = np.unique(np.stack([labels, ids]), axis=1, return_index=True)
        self.ids, self.labels, vectors = ids[first], labels[first], vectors[first]
        # Dimensions with large components come first, so that suffixes are short.
        self.order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.norms = suffix_norms(self.vectors)

    def candidates(self, anchors: Anchors, norms: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs (row, anchor) that reach the anchor's threshold, with their scores."""
        with np.errstate(divide="ignore", invalid="ignore"):
            covered = np.nan_to_num(threshold / norms[:, 0], nan=0.0, posinf=np.inf).min()
        # How many groups of each row are indexed: what follows cannot reach any threshold alone.
        indexed = (self.norms[:, :-1] >= covered).sum(axis=1)
        order = np.argsort(-indexed, kind="stable")
        indexed = indexed[order]
        vectors = self.vectors[order]
        partial = np.zeros((len(order), len(anchors.ids)))
        for group in range(self.norms.shape[1] - 1):
            rows = np.searchsorted(-indexed, -group, "left")
            if not rows:
                break
            dims = slice(group * GROUP, (group + 1) * GROUP)
            partial[:rows] += vectors[:rows, dims] @ anchors.vectors[:, dims].T
        rest = self.norms[order, indexed][:, None] * norms[:, indexed].T
        rows, found = np.nonzero(partial + rest >= threshold)
        scores = partial[rows, found]
        for group in range(int(indexed[rows].min(initial=self.norms.shape[1])), self.norms.shape[1] - 1):
            open_ = np.flatnonzero(indexed[rows] <= group)
            dims = slice(group * GROUP, (group + 1) * GROUP)
            scores[open_] += np.einsum("ij,ij->i", vectors[rows[open_], dims], anchors.vectors[found[open_], dims])
        reached = scores >= threshold[found]
        return order[rows[reached]], found[reached], scores[reached]

    def search(self, anchors: Anchors, count: int, same_label: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """The ``count`` best rows in each window: anchor ids, windows, row ids, scores."""
        width = max(self.vectors.shape[1], anchors.vectors.shape[1])
        self.vectors, self.order = fill_up(self.vectors, width), np.append(self.order, np.arange(len(self.order), width))
        if width > GROUP * (self.norms.shape[1] - 1):
            self.norms = suffix_norms(self.vectors)
        anchors.vectors = fill_up(anchors.vectors, width)[:, self.order]
        norms = suffix_norms(anchors.vectors)
        highest = norms[:, 0] * self.norms[:, 0].max()
        if highest.max() >= EXACT:
            raise ValueError("scores of 2**53 or more are not supported")
        bottom = np.where(anchors.low <= anchors.high, anchors.low, np.inf).min(axis=1)
        threshold = np.maximum(np.minimum(highest, anchors.high.max(axis=1)) * FIRST, bottom)
        left = np.flatnonzero(bottom < np.inf)
        while len(left):
            own = anchors.take(left)
            # Below a small share of the highest score, bounds save nothing: all of the window is searched.
            now = np.where(threshold[left] <= highest[left] * FIRST * LOWER**5, bottom[left], threshold[left])
            rows, found, scores = self.candidates(own, norms[left], now)
            wanted = (self.labels[rows] == own.labels[found]) == same_label
            wanted &= self.ids[rows] != own.ids[found]
            rows, found, scores = rows[wanted], found[wanted], scores[wanted]
            order = np.lexsort((self.ids[rows], -scores, found))
            rows, found, scores = rows[order], found[order], scores[order]
            done = now <= bottom[left]
            results = []
            full = np.ones(len(left), bool)
            for window in range(own.low.shape[1]):
                low, high = own.low[:, window], own.high[:, window]
                inside = np.flatnonzero((scores >= low[found]) & (scores <= high[found]))
                sizes = np.bincount(found[inside], minlength=len(left))
                full &= (sizes >= count) | (now <= low) | (low > high)
                rank = np.arange(len(inside)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                results.append((window, inside[rank < count]))
            done |= full
            for window, best in results:
                best = best[done[found[best]]]
                yield own.ids[found[best]], np.full(len(best), window), self.ids[rows[best]], scores[best]
            threshold[left] = now * LOWER
            left = left[~done]


def search_blocks(rows: DataFrame, anchors: DataFrame, partitions: int, count: int, same_label: bool) -> DataFrame:
    """The best ``count`` rows in each window of every anchor, of each block that the anchor is sent to.

    ``rows`` has block, id, label and vector; ``anchors`` has windows besides,
    arrays low and high.
    """
    sides = rows.select("block", F.lit(0).alias("side"), "id", "label", "vector", *(
        F.lit(None).cast("array<double>").alias(name) for name in ("low", "high")
    )).unionByName(anchors.select("block", F.lit(1).alias("side"), "id", "label", "vector", "low", "high"))
    ordered = sides.repartition(partitions, "block").sortWithinPartitions("block", "side", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column("block").to_numpy(), batch.column("side").to_numpy()])
            cuts = np.flatnonzero(np.diff(keys, axis=1).any(axis=0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                key, side = keys[:, start]
                part = batch.slice(start, stop - start)
                if key != current:
                    current, parts, block = key, [], None
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = matrix(part.column("vector"))
                if side == 0:
                    parts.append((ids, labels, vectors))
                    continue
                if not parts:
                    continue
                if block is None:
                    width = max(vectors.shape[1] for _, _, vectors in parts)
                    block = Block(*(np.concatenate(c) for c in zip(*((i, l, fill_up(v, width)) for i, l, v in parts))))
                low, high = (np.stack(part.column(name).to_pylist()) for name in ("low", "high"))
                anchors = Anchors(ids, labels, vectors, low, high)
                step = max(1, PAIRS // len(block.ids))
                for i in range(0, len(ids), step):
                    for found in block.search(anchors.take(slice(i, i + step)), count, same_label):
                        columns = [pa.array(c.astype(t)) for c, t in zip(found, ("i8", "i4", "i8", "i8"))]
                        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "window", "row_id", "score"])

    return ordered.mapInArrow(search, FOUND)


def best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, ties by smaller id, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(
    spark: SparkSession,
    rows: DataFrame,
    row_id: Column,
    vector: Column,
    label: Column,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label that score a bit lower.

    Positives are the anchor's ``positives`` highest-scoring other rows of its
    label. Negatives score between the two percentages of the positive's score.
    Higher scores come first, ties by smaller id; fewer rows are returned
    where there are fewer. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows take no part if their id, label or vector is null or a component is
    null or not finite. Shorter vectors count as if zeros followed. A
    row that occurs several times with the same id and label counts once.
    """
    path = new_scratch_dir(spark, "hard-negatives")
    chosen = F.coalesce(is_anchor, F.lit(False))
    usable = rows.select(
        row_id.cast("long").alias("id"), label.cast("long").alias("label"), quantise(vector, scale).alias("vector"), chosen.alias("anchor")
    ).dropna(subset=["id", "label", "vector"])
    usable.write.parquet(f"{path}/rows")
    usable = spark.read.parquet(f"{path}/rows")
    anchors = usable.where("anchor").dropDuplicates(["id", "label"])
    total = usable.count()
    partitions = max(spark.sparkContext.defaultParallelism, -(-total // BLOCK_ROWS))

    # Positives: blocks of one label, as many as its rows need.
    parts = usable.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    in_label = lambda table, part: lookup(table, parts, "label").withColumn("part", part)
    block = F.xxhash64("label", "part")
    own = in_label(usable, F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn("block", block)
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    unbounded = [F.array(F.lit(value)).alias(name) for name, value in (("low", float("-inf")), ("high", float("inf")))]
    sent = in_label(anchors, everywhere).select("*", block.alias("block"), *unbounded)
    found = best(search_blocks(own, sent, partitions, positives, True), ["anchor_id"], positives)
    found.write.parquet(f"{path}/positives")
    found = spark.read.parquet(f"{path}/positives")

    # Negatives: all rows, in blocks that every anchor passes.
    low, high = (F.col("score") * share / 100 for share in window)
    windows = found.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high")))).alias("w")
    )
    # Every anchor has as many windows as any other; those without a positive are empty.
    fill = lambda name, value: F.transform(
        F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(F.get(f"w.{name}", i - 1), F.lit(value))
    ).alias(name)
    blocks = F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("block")
    sent = anchors.join(windows, anchors["id"] == windows["anchor_id"]).select(
        blocks, "id", "label", "vector", fill("low", float("inf")), fill("high", float("-inf"))
    )
    spread = usable.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int"))
    negative = best(search_blocks(spread, sent, partitions, negatives, False), ["anchor_id", "window"], negatives)
    negative = negative.select(
        "anchor_id", (F.col("window") + 1).alias("positive"), "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    positive = found.select("anchor_id", F.col("rank").alias("positive"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return positive.join(negative, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
