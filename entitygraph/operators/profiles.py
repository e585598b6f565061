"""Reports over the exported graph: property counts, hub targets, closure, sizes.

Distinct counts are computed as two map-side-combined aggregations (first
per (group, member), then per group) rather than by collecting members, so
a property or target holding a third of all relationships is counted
without any task gathering its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitygraph.operators.skew import lookup

# Log2 of the HLL sketch's bucket count: about 0.4% relative standard error,
# so the 2% bound is some five standard deviations away.
SIZE_SKETCH_LG_K = 16


def relationship_property_counts(rels: DataFrame) -> DataFrame:
    """Per property: relationships, sources (distinct src), targets (distinct dest)."""
    by_src = rels.groupBy("property", "src").agg(F.count(F.lit(1)).alias("n"))
    by_dest = rels.groupBy("property", "dest").agg(F.count(F.lit(1)).alias("n"))
    a = by_src.groupBy("property").agg(F.sum("n").alias("relationships"), F.count(F.lit(1)).alias("sources"))
    b = by_dest.groupBy("property").agg(F.count(F.lit(1)).alias("targets"))
    return a.join(b, "property").select("property", "relationships", "sources", "targets")


def top_relationship_targets(rels: DataFrame, n: int = 50) -> DataFrame:
    """The `n` most referenced targets: rank_no, dest, relationships, sources.

    Ranked by count descending, then dest ascending; the top-n is taken per
    partition before one bounded merge.
    """
    per_pair = rels.groupBy("dest", "src").agg(F.count(F.lit(1)).alias("n"))
    per_dest = per_pair.groupBy("dest").agg(
        F.sum("n").alias("relationships"), F.count(F.lit(1)).alias("sources")
    )
    order = [F.col("relationships").desc(), F.col("dest").asc()]
    top = per_dest.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "dest",
        "relationships",
        "sources",
    )


def dangling_relationships(rels: DataFrame, entity_ids: DataFrame) -> DataFrame:
    """Relationships whose dest is no entity id of the dump, repeats kept.

    Hub items are the dest of many relationships; these stay out of the shuffle.
    """
    known = entity_ids.select(F.col("id").alias("dest")).filter(F.col("dest").isNotNull()).distinct()
    found = lookup(rels, known.withColumn("known", F.lit(True)), "dest")
    return found.filter(F.col("known").isNull()).select("src", "dest", "property")


def approx_distinct(df: DataFrame, column: str, measure: str) -> DataFrame:
    """One row (measure, estimate) with an HLL sketch distinct count.

    Each task builds a compact sketch (exact while its set is small) and the
    sketches are merged; the values themselves are never shuffled.
    """
    return df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, SIZE_SKETCH_LG_K)).cast("double").alias("estimate")
    ).select(F.lit(measure).alias("measure"), "estimate")


def graph_size_estimate(
    page_titles: DataFrame, vertex_ids: DataFrame, entity_ids: DataFrame, targets: DataFrame
) -> DataFrame:
    """Estimated sizes: page_titles, vertices, entity_ids, relationship_targets.

    Each input is one column of values; each sketch is a fixed-size state
    merged across tasks, so the cost is one pass per input and no shuffle of
    the values themselves.
    """
    parts = [
        approx_distinct(page_titles, page_titles.columns[0], "page_titles"),
        approx_distinct(vertex_ids, vertex_ids.columns[0], "vertices"),
        approx_distinct(entity_ids, entity_ids.columns[0], "entity_ids"),
        approx_distinct(targets, targets.columns[0], "relationship_targets"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
