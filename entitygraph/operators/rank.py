"""Delta PageRank of the link graph, and page weights.

The recurrence, over the vertex set V of all edge endpoints, with out(u)
counting every edge leaving u (parallel edges and self-loops included):

    d0(v)     = 0.15
    dk+1(v)   = 0.85 * sum of dk(u) / out(u) over edges u -> v
                with dk(u) > tolerance
    raw(v)    = sum over k of dk(v)          until no vertex forwards
    weight(v) = raw(v) * |V| / sum of raw over V

A delta at or below the tolerance still counts towards its own vertex but
is never forwarded. This is not the fixed point of power iteration; it is
the run-until-convergence variant with reset probability 0.15.

Execution. Each round is one Spark job: the forwarding deltas are joined
with the edges, messages are summed per target (combined map-side), and
the new delta vector is written as one partition ``round_no=k`` of a
round table in the shared checkpoint folder. Writing each round cuts the
lineage, so a lost executor costs at most the current round. The round's
counts come back through an `Observation` of that same write, so the loop
needs no second action per round. Raw ranks, the final weights and the
per-round report are plain aggregations over the round table.

Skew. Edges are cached hash-partitioned by source, so a round shuffles only
the forwarding deltas. A source with a very large out-degree (the shared
dead-link vertex 0 when many lines lack an id, for example) would make its
partition the straggler of every round, so sources whose distinct
out-degree exceeds a share of all edges are split off: their edges stay
spread by (src, dst) and meet the deltas of those few sources through a
broadcast. Their number is at most ``hot_factor * partitions`` by
construction, which bounds the broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from entitygraph.operators.skew import lookup
from entitygraph.session import new_scratch_dir, session_conf, shuffle_partitions

RESET = 0.15
DAMPING = 1.0 - RESET
DEFAULT_TOLERANCE = 0.01
OUTSIDE_GRAPH_WEIGHT = 0.15

# The round plans have a fixed shape (forwarding deltas joined to cached
# edges, then one aggregation) and each round's input is a written table
# whose size the planner reads, so static planning chooses the same joins
# without the per-stage re-planning of adaptive execution, which dominates
# the cost of a round on small graphs.
LOOP_CONF = {"spark.sql.adaptive.enabled": "false"}


# Distinct edges per partition of the cached edge table and of each round's
# shuffle: about 60 MB of (src, dst, share) rows.
EDGES_PER_PARTITION = 2_000_000


def loop_partitions(spark: SparkSession, n_edges: int) -> int:
    """Partitions for the rounds, sized to the graph rather than the session default.

    At least one per core, more as the edge table grows, so each task of a
    round holds a bounded slice of the edges whatever the session's shuffle
    setting is.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_edges / EDGES_PER_PARTITION))


@dataclass
class PushGraph:
    """A link graph made ready for rounds that push rank along its edges."""

    vertices: DataFrame
    edges: DataFrame
    n_vertices: int
    partitions: int
    cold_edges: DataFrame
    hot_edges: DataFrame | None
    hot: DataFrame

    def unpersist(self) -> None:
        self.cold_edges.unpersist()
        if self.hot_edges is not None:
            self.hot_edges.unpersist()


@dataclass
class PageRankResult:
    """Weights per vertex and the per-round report, both backed by written tables."""

    weights: DataFrame
    rounds: DataFrame
    vertex_count: int
    round_count: int
    folder: str


def _write_round(df: DataFrame, path: str, tolerance: float, name: str) -> dict:
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count(F.when(F.col("delta") > 0, 1)).alias("nonzero"),
        F.count(F.when(F.col("fwd"), 1)).alias("forwarding"),
        F.coalesce(F.sum("delta"), F.lit(0.0)).alias("delta_sum"),
    )
    observed.write.mode("errorifexists").parquet(path)
    return obs.get


def pagerank(
    edges: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    scratch: str | None = None,
    hot_factor: int = 4,
    hot_min_degree: int = 10_000,
) -> PageRankResult:
    """Delta PageRank over `edges(src, dst)`, one row per link (repeats kept).

    Returns weights ``(wid, weight)`` for every vertex (vertex 0 included
    when it is an endpoint) and the round report ``(round_no, nonzero,
    forwarding, delta_sum)``. The number of rounds is bounded by
    ``log(tolerance / (0.15 |V|)) / log(0.85)``, since the total delta
    shrinks by at least 15% a round.
    """
    if not tolerance > 0:
        raise ValueError("tolerance must be above 0")
    spark: SparkSession = edges.sparkSession
    folder = scratch or new_scratch_dir(spark, "pagerank")
    parts = shuffle_partitions(spark)

    multiplicity = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    return pagerank_from_multiplicity(
        multiplicity, tolerance, folder, parts, hot_factor, hot_min_degree
    )


def pagerank_from_multiplicity(
    multiplicity: DataFrame,
    tolerance: float,
    folder: str,
    parts: int,
    hot_factor: int = 4,
    hot_min_degree: int = 10_000,
) -> PageRankResult:
    """Delta PageRank over distinct edges ``(src, dst, links)``."""
    spark = multiplicity.sparkSession
    rounds_path = f"{folder}/rounds"
    graph = stage_graph(multiplicity, folder, hot_factor, hot_min_degree)
    d0 = graph.vertices.select(
        "wid",
        F.lit(RESET).alias("delta"),
        ((F.lit(RESET) > tolerance) & (F.col("out_links") > 0)).alias("fwd"),
    )
    round_no, total_raw = push_rank(graph, d0, rounds_path, tolerance)
    graph.unpersist()

    rounds = spark.read.parquet(rounds_path)
    scale = graph.n_vertices / total_raw if total_raw > 0 else 0.0
    weights = rounds.groupBy("wid").agg((F.sum("delta") * F.lit(scale)).alias("weight"))
    weights.write.mode("errorifexists").parquet(f"{folder}/weights")
    report = rounds.groupBy(F.col("round_no").cast("int").alias("round_no")).agg(
        F.count(F.when(F.col("delta") > 0, 1)).alias("nonzero"),
        F.count(F.when(F.col("fwd"), 1)).alias("forwarding"),
        F.sum("delta").alias("delta_sum"),
    )
    return PageRankResult(
        weights=spark.read.parquet(f"{folder}/weights"),
        rounds=report,
        vertex_count=graph.n_vertices,
        round_count=round_no + 1,
        folder=folder,
    )


def stage_graph(
    multiplicity: DataFrame, folder: str, hot_factor: int = 4, hot_min_degree: int = 10_000
) -> PushGraph:
    """Writes the vertices and weighted edges of ``(src, dst, links)`` below `folder` and caches the edges."""
    spark = multiplicity.sparkSession
    edges_path = f"{folder}/edges"
    vertices_path = f"{folder}/vertices"

    multiplicity.write.mode("errorifexists").parquet(f"{folder}/multiplicity")
    mult = spark.read.parquet(f"{folder}/multiplicity")
    out = mult.groupBy(F.col("src").alias("wid")).agg(
        F.sum("links").alias("out_links"), F.count(F.lit(1)).alias("distinct_out")
    )
    inn = mult.groupBy(F.col("dst").alias("wid")).agg(F.sum("links").alias("in_links"))
    vertices = out.join(inn, "wid", "full").select(
        "wid",
        F.coalesce("out_links", F.lit(0)).cast("bigint").alias("out_links"),
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
        F.coalesce("distinct_out", F.lit(0)).cast("bigint").alias("distinct_out"),
    )
    vertices.write.mode("errorifexists").parquet(vertices_path)
    vertices = spark.read.parquet(vertices_path)

    has_out = vertices.select(F.col("wid").alias("dst"), (F.col("out_links") > 0).alias("dst_has_out"))
    src_out = vertices.select(F.col("wid").alias("src"), F.col("out_links").alias("_out"))
    weighted = (
        mult.join(src_out, "src")
        .join(has_out, "dst")
        .select("src", "dst", (F.col("links") / F.col("_out")).alias("share"), "dst_has_out")
    )
    weighted.write.mode("errorifexists").parquet(edges_path)

    stats = vertices.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("distinct_out"), F.lit(0)).alias("e"),
        F.coalesce(F.max("distinct_out"), F.lit(0)).alias("m"),
    ).first()
    n_vertices, n_edges = int(stats["n"]), int(stats["e"])
    parts = loop_partitions(spark, n_edges)
    hot_degree = max(hot_min_degree, math.ceil(n_edges / max(1, hot_factor * parts)))
    hot = vertices.filter(F.col("distinct_out") > hot_degree).select(F.col("wid").alias("src"))
    n_hot = hot.count() if int(stats["m"]) > hot_degree else 0

    all_edges = spark.read.parquet(edges_path)
    if n_hot:
        hot_ids = F.broadcast(hot)
        cold_edges = all_edges.join(hot_ids, "src", "left_anti")
        hot_edges = all_edges.join(hot_ids, "src", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    else:
        cold_edges, hot_edges = all_edges, None
    cold_edges = cold_edges.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)

    return PushGraph(vertices, all_edges, n_vertices, parts, cold_edges, hot_edges, hot)


def push_rank(graph: PushGraph, d0: DataFrame, rounds_path: str, tolerance: float) -> tuple[int, float]:
    """Pushes the deltas ``(wid, delta, fwd)`` along the edges until none exceeds the tolerance.

    Deltas may be negative. Every round is written below `rounds_path`. Returns
    the last round's number and the sum of all deltas.
    """
    spark = d0.sparkSession
    with session_conf(spark, {**LOOP_CONF, "spark.sql.shuffle.partitions": str(graph.partitions)}):
        return _iterate(spark, d0, graph.cold_edges, graph.hot_edges, graph.hot, rounds_path, tolerance)


def _iterate(
    spark: SparkSession,
    d0: DataFrame,
    cold_edges: DataFrame,
    hot_edges: DataFrame | None,
    hot: DataFrame,
    rounds_path: str,
    tolerance: float,
) -> tuple[int, float]:
    """Run the rounds; returns the last round number and the total of all deltas."""
    stats = _write_round(d0, f"{rounds_path}/round_no=0", tolerance, "pagerank_round_0")
    round_no = 0
    total_raw = float(stats["delta_sum"])
    forwarding = int(stats["forwarding"])
    while forwarding > 0:
        current = spark.read.parquet(f"{rounds_path}/round_no={round_no}")
        active = current.filter("fwd").select(F.col("wid").alias("src"), "delta")
        msgs = active.join(cold_edges, "src").select(
            "dst", (F.lit(DAMPING) * F.col("delta") * F.col("share")).alias("msg"), "dst_has_out"
        )
        if hot_edges is not None:
            hot_active = active.join(F.broadcast(hot), "src", "left_semi")
            msgs = msgs.unionByName(
                hot_edges.join(F.broadcast(hot_active), "src").select(
                    "dst",
                    (F.lit(DAMPING) * F.col("delta") * F.col("share")).alias("msg"),
                    "dst_has_out",
                )
            )
        nxt = msgs.groupBy(F.col("dst").alias("wid")).agg(
            F.sum("msg").alias("delta"), F.max("dst_has_out").alias("_has_out")
        ).select("wid", "delta", ((F.abs("delta") > tolerance) & F.col("_has_out")).alias("fwd"))
        round_no += 1
        stats = _write_round(nxt, f"{rounds_path}/round_no={round_no}", tolerance, f"pagerank_round_{round_no}")
        total_raw += float(stats["delta_sum"])
        forwarding = int(stats["forwarding"])
    return round_no, total_raw


def rank_pages(pages: DataFrame, weights: DataFrame) -> DataFrame:
    """Weight every readable page line: line_id, wid, title, weight.

    A wid outside the link graph (no links in or out) gets exactly 0.15,
    unscaled. Many lines may share one wid (a page exported with every
    revision), so the most frequent wids take the bounded broadcast path of
    `entitygraph.operators.skew.lookup`.
    """
    return lookup(pages.select("line_id", "wid", "title"), weights.select("wid", "weight"), "wid").select(
        "line_id",
        "wid",
        "title",
        F.coalesce(F.col("weight"), F.lit(OUTSIDE_GRAPH_WEIGHT)).alias("weight"),
    )


def top_pages_by_weight(weighted_lines: DataFrame, n: int = 100) -> DataFrame:
    """The `n` heaviest distinct (wid, title) pages, wid 0 left out.

    Ranked by weight descending, then wid, then title (code point order).
    The top-n is taken per partition before one bounded merge.
    """
    from pyspark.sql import Window

    pairs = (
        weighted_lines.filter(F.col("wid") != 0)
        .groupBy("wid", "title")
        .agg(F.max("weight").alias("weight"))
    )
    order = [F.col("weight").desc(), F.col("wid").asc(), F.col("title").asc()]
    top = pairs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "wid", "title", "weight"
    )
