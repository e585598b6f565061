"""Page weights that are carried over from one link graph to the next.

The raw rank solves ``raw(v) = 0.15 + 0.85 * sum of raw(u) / out(u)`` over the
edges u -> v; weights are raw ranks scaled to average one. For every vertex two
parts of its rank are stored: what it has passed on along its edges (settled)
and what it has not yet (residual). When the graph changes, each changed edge
takes back or adds its share of the settled rank of its source, which gives
new, possibly negative residuals at its target only. Just these are pushed on, so
the work follows the change and not the graph.

Accuracy. If no residual that could be passed on exceeds ``accuracy * 0.15``,
every raw rank is within ``accuracy`` of its exact value, relatively, because the
exact ranks are the same sum with 0.15 in place of the residuals. Scaling can
double this. The error does not grow from update to update: residuals are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.operators import rank as R
from entitygraph.operators.skew import lookup

ACCURACY = 4e-4
EDGES = "src long, dst long, share double"
STATE = "wid long, settled double, residual double, has_out boolean"
WEIGHTS = "wid long, settled double, residual double, weight double"


def read_weights(spark: SparkSession, folder: str) -> DataFrame:
    """wid and weight of every vertex, as `write_weights` left them in `folder`."""
    return spark.read.schema(WEIGHTS).parquet(f"{folder}/weights").select("wid", "weight")


def write_weights(multiplicity: DataFrame, folder: str, earlier: str | None = None, accuracy: float = ACCURACY) -> None:
    """Ranks the distinct edges ``(src, dst, links)`` and writes the weights to the new `folder`.

    With `earlier`, the folder of another graph's weights, these are adjusted
    to the new edges. Without it, all vertices are ranked from the start.
    """
    spark = multiplicity.sparkSession
    graph = R.stage_graph(multiplicity, folder)
    vertices = graph.vertices.select("wid", (F.col("out_links") > 0).alias("has_out"))
    if earlier is None:
        state = vertices.select("wid", F.lit(0.0).alias("settled"), F.lit(R.RESET).alias("residual"), "has_out")
    else:
        state = carry_over(vertices, graph.edges, earlier, folder)
    state.write.parquet(f"{folder}/state-0")
    state = settle(graph, folder, accuracy * R.RESET)
    graph.unpersist()
    raw = F.col("settled") + F.col("residual")
    total = state.agg(F.sum(raw)).first()[0] or 1.0
    weight = (raw * F.lit(graph.n_vertices / total)).alias("weight")
    state.select("wid", "settled", "residual", weight).write.parquet(f"{folder}/weights")


def carry_over(vertices: DataFrame, edges: DataFrame, earlier: str, folder: str) -> DataFrame:
    """The earlier state on the new vertices, with the residuals that the changed edges cause."""
    spark = vertices.sparkSession
    before = spark.read.schema(EDGES).parquet(f"{earlier}/edges").select("src", "dst", -F.col("share"))
    # Equal shares cancel to exactly 0.
    shifts = edges.select("src", "dst", "share").union(before).groupBy("src", "dst").agg(F.sum("share").alias("shift"))
    shifts.filter(F.col("shift") != 0).write.parquet(f"{folder}/shifts")
    state = spark.read.schema(WEIGHTS).parquet(f"{earlier}/weights").drop("weight")
    moved = lookup(spark.read.parquet(f"{folder}/shifts"), state.select(F.col("wid").alias("src"), "settled"), "src")
    gain = F.sum(R.DAMPING * F.col("shift") * F.col("settled")).alias("gain")
    gains = moved.groupBy(F.col("dst").alias("wid")).agg(gain)
    residual = F.coalesce("residual", F.lit(R.RESET)) + F.coalesce("gain", F.lit(0.0))
    return vertices.join(state, "wid", "left").join(gains, "wid", "left").select(
        "wid", F.coalesce("settled", F.lit(0.0)).alias("settled"), residual.alias("residual"), "has_out"
    )


def settle(graph: R.PushGraph, folder: str, tolerance: float) -> DataFrame:
    """Pushes residuals on until none that could be passed on exceeds the tolerance.

    Within a run of rounds, small amounts stay where they arrive. Should they add
    up to more than the tolerance at some vertex, another run passes them on.
    """
    spark = graph.vertices.sparkSession
    least = tolerance / 4
    run = 0
    while True:
        state = spark.read.schema(STATE).parquet(f"{folder}/state-{run}")
        if state.filter(F.col("has_out") & (F.abs("residual") > tolerance)).isEmpty():
            return state
        start = state.select("wid", F.col("residual").alias("delta"), (F.col("has_out") & (F.abs("residual") > least)).alias("fwd"))
        R.push_rank(graph, start, f"{folder}/rounds-{run}", least)
        sums = spark.read.parquet(f"{folder}/rounds-{run}").groupBy("wid").agg(
            F.sum(F.when(F.col("fwd"), F.col("delta")).otherwise(0.0)).alias("passed"),
            F.sum(F.when(F.col("fwd"), 0.0).otherwise(F.col("delta"))).alias("residual"),
        )
        run += 1
        state.drop("residual").join(sums, "wid").select(
            "wid", (F.col("settled") + F.col("passed")).alias("settled"), "residual", "has_out"
        ).write.parquet(f"{folder}/state-{run}")
