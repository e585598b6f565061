"""Near-duplicate vectors by an exact range join in metric space.

Unit vectors with a cosine of at least t lie within a distance of
sqrt(2 - 2 t). Pivots split the vectors of a label into cells of the nearest
pivot. By the triangle inequality, a vector can have neighbours in another cell
only if that cell's pivot is at most twice this distance further away than its
own. It is copied to those of these cells that come before its own, so that two
cells meet once; each cell then compares its own vectors with all that are in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.llm.components import connected_components, forest
from entitygraph.session import new_scratch_dir

#: Vectors of a label per pivot, and about the most pivots of a label.
PER_PIVOT = 8192
MAX_PIVOTS = 256
#: Components of the vectors on each side of one comparison, and rows that are multiplied at once.
BLOCK_VALUES = 1 << 20
STRIP = 256
MARGIN = 1e-9


def to_matrix(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows in double precision, and their lengths."""
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def assign_cells(
    batches: Iterator[pd.DataFrame], pivots: dict[tuple[int, int], np.ndarray], reach: float
) -> Iterator[pd.DataFrame]:
    """Adds each vector's cells: its own, then the earlier ones within reach of it."""
    for batch in batches:
        cells = pd.Series([[0]] * len(batch), index=batch.index)
        for family, rows in batch.groupby(["family", "size"]):
            if family not in pivots:
                continue
            matrix, norms = to_matrix(rows["vector"])
            cosines = (matrix / norms[:, None]) @ pivots[family].T
            distances = np.sqrt(np.maximum(0, 2 - 2 * cosines))
            nearest = distances.argmin(axis=1)
            near = distances - distances.min(axis=1, keepdims=True) <= 2 * reach + MARGIN
            cells[rows.index] = pd.Series(
                [[own, *np.flatnonzero(reached[:own])] for own, reached in zip(nearest, near)], index=rows.index
            )
        yield batch.drop(columns="family").assign(cells=cells)


def compare_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between one block of a cell's own vectors and one block of all vectors in it.

    Returns key, links (how many vectors it is linked with here) and root, a
    key that links lead to; the roots keep connected what is connected. Two
    vectors of the cell itself meet twice, once asked by each; a guest from
    another cell is never asking, so its links are counted where it is asked.
    """
    asked, other = rows[rows["asking"]], rows[~rows["asking"]]
    if asked.empty or other.empty:
        return pd.DataFrame({"key": [], "links": [], "root": []}).astype("int64")
    (x, x_norm), (y, y_norm) = to_matrix(asked["vector"]), to_matrix(other["vector"])
    x_key, y_key = asked["key"].to_numpy(), other["key"].to_numpy()
    x_n, y_n = asked["n"].to_numpy(np.float64), other["n"].to_numpy(np.float64)
    guest = ~other["home"].to_numpy(bool)
    nodes = np.unique(np.concatenate([x_key, y_key]))
    x_node, y_node = np.searchsorted(nodes, x_key), np.searchsorted(nodes, y_key)
    links, left, right = np.zeros(len(nodes)), [], []
    # Single precision finds the rows and columns that may hold links; double precision decides.
    x_unit, y_unit = (x / x_norm[:, None]).astype(np.float32), (y / y_norm[:, None]).astype(np.float32)
    low = np.float32(threshold - 2 * (x.shape[1] + 4) * np.finfo(np.float32).eps)
    for start in range(0, len(x), STRIP):
        near = x_unit[start : start + STRIP] @ y_unit.T >= low
        near &= x_key[start : start + STRIP, None] != y_key
        i, j = start + np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(i):
            continue
        linked = (x[i] @ y[j].T) / (x_norm[i, None] * y_norm[j]) >= threshold
        linked &= x_key[i, None] != y_key[j]
        np.add.at(links, x_node[i], linked @ y_n[j])
        np.add.at(links, y_node[j], (x_n[i] @ linked) * guest[j])
        row, column = np.nonzero(linked)
        ends = np.unique(np.concatenate([x_node[i], y_node[j]]))
        root = forest(np.searchsorted(ends, x_node[i])[row], np.searchsorted(ends, y_node[j])[column], ends)
        left.append(ends[root != ends])
        right.append(root[root != ends])
    root = forest(np.concatenate(left), np.concatenate(right), nodes) if left else nodes
    out = pd.DataFrame({"key": nodes, "links": links.astype(np.int64), "root": root})
    return out[(out["links"] > 0) | (out["root"] != out["key"])]


def link_vectors(
    spark: SparkSession,
    table: DataFrame,
    vec_id: Column,
    vector: Column,
    label: Column,
    threshold: float,
    per_pivot: int = PER_PIVOT,
) -> DataFrame:
    """Links all vectors of equal label whose cosine is at least ``threshold``.

    One row per row of ``table``: vec_id, n_links (other rows linked with it)
    and component_id, the smallest id that links lead to, its own included.
    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, empty or zero, or have null or non-finite
    components, and those without label, link with nothing, nor do vectors of
    different lengths. ``threshold`` must be above 0. There is about one pivot for
    every ``per_pivot`` distinct vectors of a label, up to ``MAX_PIVOTS``; the
    result does not depend on it.
    """
    path = new_scratch_dir(spark, "vectors")
    rows = table.select(vec_id.cast("long").alias("vec_id"), vector.alias("vector"), label.alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    distinct = rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
    distinct.withColumn("key", F.monotonically_increasing_id()).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    # A family is a label's hash: labels of any type, and those that share a hash merely share pivots.
    family = F.xxhash64("label").alias("family")
    sized = distinct.select("label", "vector", "key", "n", F.size("vector").alias("size"), family)
    crowded = sized.groupBy("family", "size").agg(F.count("*").alias("vectors")).where(F.col("vectors") > per_pivot)
    every = F.greatest(F.lit(per_pivot), F.ceil(F.col("vectors") / MAX_PIVOTS))
    drawn = sized.join(F.broadcast(crowded), ["family", "size"]).where(F.pmod(F.xxhash64("vector"), every) == 0)
    pivots = {}
    for key, some in drawn.select("family", "size", "vector").toPandas().groupby(["family", "size"]):
        matrix, norms = to_matrix(some["vector"])
        pivots[key] = matrix / norms[:, None]
    reach = float(np.sqrt(2 - 2 * threshold))
    kind = {field.name: field.dataType.simpleString() for field in distinct.schema}
    placed = sized.mapInPandas(
        lambda batches: assign_cells(batches, pivots, reach),
        f"label {kind['label']}, vector {kind['vector']}, key long, n long, size int, cells array<int>",
    )
    placed.write.parquet(f"{path}/cells")
    placed = spark.read.parquet(f"{path}/cells")
    cell = ["label", "size", "cell"]
    entries = placed.select("*", F.posexplode("cells").alias("place", "cell")).withColumn("home", F.col("place") == 0)
    in_blocks = lambda n: F.ceil(n * F.col("size") / BLOCK_VALUES).cast("int")
    blocks = entries.groupBy(*cell).agg(F.count_if("home").alias("own"), F.count("*").alias("all"))
    blocks = blocks.select(*cell, in_blocks(F.col("own")).alias("own_blocks"), in_blocks(F.col("all")).alias("all_blocks"))
    # Cells of several blocks are few, as each of them holds many vectors.
    entries = entries.join(F.broadcast(blocks.where("all_blocks > 1")), cell, "left")
    entries = entries.withColumns({n: F.greatest(F.lit(1), n) for n in ("own_blocks", "all_blocks")})
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    shared = [*cell, "key", "n", "vector", "home"]
    asking = entries.where("home").select(*shared, one("own_blocks").alias("i"), each("all_blocks").alias("j"))
    asked = entries.select(*shared, each("own_blocks").alias("i"), one("all_blocks").alias("j"))
    pairs = asking.withColumn("asking", F.lit(True)).union(asked.withColumn("asking", F.lit(False)))
    found = pairs.groupBy(*cell, "i", "j").applyInPandas(
        lambda rows: compare_block(rows, threshold), "key long, links long, root long"
    )
    found.write.parquet(f"{path}/links")
    found = spark.read.parquet(f"{path}/links")

    components = connected_components(found.select("key", "root"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "key", "left").join(components.withColumnRenamed("node", "key"), "key", "left")
    known = known.withColumn("component", F.coalesce("component", "key"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = known.join(smallest, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"
    )
    joined = rows.withColumn("label", F.when(usable, F.col("label"))).join(known, ["label", "vector"], "left")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
