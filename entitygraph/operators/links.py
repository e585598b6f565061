"""The link graph of the page dump: links, the title index and edges.

Links name their target by title. Each title resolves to the page id on the
last readable line carrying it, and a link to a title no page carries goes
to the shared vertex 0, so every link gives exactly one edge.

Scale notes. Hub pages draw a large share of all links and one page may be
exported on many lines, so keys are skewed on purpose in the data. Every
aggregation here is a plain `groupBy`, which Spark combines map-side before
the shuffle, so a hot key sends at most one partial row per map task. The
lookup of link targets answers the most-linked titles through a bounded
broadcast; the rest is a shuffled equi-join against a table with one row per title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitygraph.operators.skew import HOT_KEYS, lookup
from entitygraph.sources.pages import DEFAULT_TITLE

DEAD_VERTEX = 0


def explode_links(pages: DataFrame) -> DataFrame:
    """One row per link element: line_id, pos, wid, target.

    `pages` are readable page lines with their link `targets`
    (`entitygraph.sources.pages.read_pages`). Repeated links and links to the
    page itself are kept; the target is kept exactly as written.
    """
    return pages.select("line_id", "wid", F.posexplode("targets").alias("pos", "target")).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "wid", "target"
    )


def title_index(pages: DataFrame) -> DataFrame:
    """One page id per title: the wid on the readable line with the largest line_id."""
    return pages.groupBy("title").agg(F.max_by("wid", "line_id").alias("wid"))


def resolve_links(
    links: DataFrame, index: DataFrame, hot: int = HOT_KEYS, weight: str | None = None
) -> DataFrame:
    """Edges between page ids: every link keeps its columns and gains ``dst``.

    ``dst`` is the id the title index gives the target, or 0 when no readable
    line carries that title. The link's own ``wid`` becomes ``src``. Hub
    titles draw a large share of all links, so the `hot` most-linked targets
    (by rows, or by the sum of `weight`) are resolved through a bounded
    broadcast and their links stay out of the shuffle
    (`entitygraph.operators.skew.lookup`).
    """
    table = index.select(F.col("title").alias("target"), F.col("wid").alias("_dst"))
    joined = lookup(links, table, "target", hot, weight)
    cols = [c for c in links.columns if c not in ("wid", "target")]
    return joined.select(
        *cols,
        F.col("wid").alias("src"),
        F.coalesce(F.col("_dst"), F.lit(DEAD_VERTEX).cast("bigint")).alias("dst"),
    )


def linked_vertices(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Page ids that are an end of some link (column wid, repeats possible), 0 for unknown titles.

    Targets are reduced to distinct titles before they are looked up.
    """
    targets = pages.select(F.explode("targets").alias("title")).distinct().join(index, "title", "left")
    sources = pages.filter(F.size("targets") > 0).select("wid")
    return sources.union(targets.select(F.coalesce("wid", F.lit(DEAD_VERTEX).cast("bigint"))))


def link_counts(links: DataFrame) -> DataFrame:
    """Links aggregated to (wid, target, links) before any lookup.

    Repeated links and repeated lines of one page collapse map-side, so the
    title lookup shuffles one row per distinct (page, target) pair instead
    of one per link.
    """
    return links.groupBy("wid", "target").agg(F.count(F.lit(1)).alias("links"))


def title_link_counts(pages: DataFrame) -> DataFrame:
    """Links between titles: title (of the linking line), target, links."""
    links = pages.select("title", F.explode("targets").alias("target"))
    return links.groupBy("title", "target").agg(F.count(F.lit(1)).alias("links"))


def edge_counts(links: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct edges with multiplicity: src, dst, links."""
    resolved = resolve_links(link_counts(links), index, weight="links")
    return resolved.groupBy("src", "dst").agg(F.sum("links").alias("links"))


def link_graph(edge_multiplicity: DataFrame) -> DataFrame:
    """Distinct weighted edges: src, dst, links, share.

    ``share`` is links / out(src), where out(src) counts every edge leaving
    src, parallel edges and self-loops included; the shares of one source
    sum to 1. The out-degree is joined back rather than computed with a
    window, so a source with a huge out-degree is split by the skew join
    instead of landing in one task.
    """
    out = edge_multiplicity.groupBy("src").agg(F.sum("links").alias("_out"))
    return edge_multiplicity.join(out, "src").select(
        "src", "dst", "links", (F.col("links") / F.col("_out")).alias("share")
    )


def graph_vertices(edge_multiplicity: DataFrame) -> DataFrame:
    """The vertex set with degrees: wid, out_links, in_links, distinct_out.

    Both sides of the join hold one row per vertex, so it cannot skew.
    """
    out = edge_multiplicity.groupBy(F.col("src").alias("wid")).agg(
        F.sum("links").alias("out_links"), F.count(F.lit(1)).alias("distinct_out")
    )
    inn = edge_multiplicity.groupBy(F.col("dst").alias("wid")).agg(F.sum("links").alias("in_links"))
    return out.join(inn, "wid", "full").select(
        "wid",
        F.coalesce("out_links", F.lit(0)).cast("bigint").alias("out_links"),
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
        F.coalesce("distinct_out", F.lit(0)).cast("bigint").alias("distinct_out"),
    )


def dead_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Most-wanted missing pages: target, links, pages.

    A target is dead when no readable page line carries exactly that title.
    ``links`` counts every link to it; ``pages`` counts distinct linking wid.
    Links are counted per target before the anti-join, which then has one row per title on each side.
    """
    titles = pages.select(F.col("title").alias("target")).distinct()
    per_target = link_counts(links).groupBy("target").agg(
        F.sum("links").alias("links"), F.count(F.lit(1)).alias("pages")
    )
    return per_target.join(titles, "target", "left_anti")


def duplicate_page_titles(pages: DataFrame) -> DataFrame:
    """Titles on two or more readable lines: title, lines, wids, chosen_wid.

    ``chosen_wid`` is the wid the title index uses for links to the title.
    Two map-side-combined aggregations, so a title repeated on a tenth of
    all lines is counted without gathering its lines in one task.
    """
    per_wid = pages.groupBy("title", "wid").agg(
        F.count(F.lit(1)).alias("n"), F.max("line_id").alias("last_line")
    )
    return (
        per_wid.groupBy("title")
        .agg(
            F.sum("n").alias("lines"),
            F.count(F.lit(1)).alias("wids"),
            F.max_by("wid", "last_line").alias("chosen_wid"),
        )
        .filter(F.col("lines") >= 2)
    )


def top_link_targets(links: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Targets receiving at least `min_share` of all links: target, links_estimate.

    Counts are exact (map-side combined per target); the total number of
    links is one scalar aggregate computed first.
    """
    counts = links.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(min_share * total)).select(
        "target", F.col("n").cast("double").alias("links_estimate")
    )


def page_titles(pages: DataFrame, drop_default: bool = False) -> DataFrame:
    """Distinct titles of readable page lines, optionally without ``"xxx"``."""
    t = pages.select("title")
    if drop_default:
        t = t.filter(F.col("title") != DEFAULT_TITLE)
    return t.distinct()
