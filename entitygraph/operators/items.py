"""The items output: weighted pages joined to items by exact title, then merged.

Each pair of weighted page line and keyed item with equal titles gives one
record: ``{wid, title, weight}`` of the page overlaid by the cleaned item, the
item's own field winning a clash. Repeated page lines or repeated items
multiply rows, as an inner equi-join does.

Scale notes. One page title may sit on a tenth of all lines (a page
exported with every revision), so the join key is skewed on the page side;
adaptive execution splits that partition of the shuffled join (skew join).
Keyless items are dropped before the shuffle, so no empty key collects all
of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitygraph.operators.skew import split_join

PAGE_FIELDS = ("wid", "title", "weight")


def page_fields(wid: Column, title: Column, weight: Column) -> Column:
    """The page's ``{wid, title, weight}`` as ``map<string,variant>``."""
    return F.create_map(
        F.lit("wid"),
        wid.cast("variant"),
        F.lit("title"),
        title.cast("variant"),
        F.lit("weight"),
        weight.cast("variant"),
    )


def merge_page_fields(page: Column, doc: Column) -> Column:
    """Overlay the page fields by the item record; the item wins a key clash."""
    return F.map_concat(F.map_filter(page, lambda k, _v: ~F.map_contains_key(doc, k)), doc)


def join_items(weighted: DataFrame, keyed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pairs of weighted page line and keyed item with equal titles.

    `weighted` has (wid, title, weight[, line_id]); `keyed` has (id, title,
    doc). Titles match exactly: case, '_' versus space and white space all
    matter. Returns id, wid, title, weight, doc and the merged record map, and
    the columns of `keyed` that `keep` names.
    """
    pages = weighted.select("wid", "title", "weight")
    joined = pages.join(keyed.select("id", "title", "doc", *keep), "title", "inner")
    merged = merge_page_fields(page_fields(F.col("wid"), F.col("title"), F.col("weight")), F.col("doc"))
    return joined.select("id", "wid", "title", "weight", "doc", merged.alias("merged"), *keep)


def item_records(weighted: DataFrame, keyed: DataFrame) -> DataFrame:
    """The items output: id, wid, title, weight (the page's) and record (JSON)."""
    return join_items(weighted, keyed).select(
        "id", "wid", "title", "weight", F.to_json("merged").alias("record")
    )


def merged_item_fields(weighted: DataFrame, keyed: DataFrame) -> DataFrame:
    """Where each merged record's wid, title and weight come from.

    One row per pair and field: id, page_wid, field, source (``item`` when
    the cleaned item has that top-level key, even with a null value, else
    ``page``) and value, the field's value in the merged record as JSON.
    """
    pairs = join_items(weighted, keyed)
    per_field = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.when(F.map_contains_key("doc", F.lit(name)), F.lit("item"))
                .otherwise(F.lit("page"))
                .alias("source"),
                F.to_json(F.element_at("merged", F.lit(name))).alias("value"),
            )
            for name in PAGE_FIELDS
        ]
    )
    return pairs.select(
        "id", F.col("wid").alias("page_wid"), F.explode(per_field).alias("f")
    ).select("id", "page_wid", "f.field", "f.source", "f.value")


def normalized_title(title: Column) -> Column:
    """A title with '_' as space, outer white space removed, first letter lower-cased."""
    t = F.regexp_replace(F.regexp_replace(title, "_", " "), r"^\s+|\s+$", "")
    return F.concat(F.lower(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))


def unmatched_items(keys: DataFrame, titles: DataFrame) -> DataFrame:
    """Keyed item lines whose title no page carries: line_id, id, title, near_match.

    ``near_match`` is a hint that the title matches some page title once both
    are normalised (see `normalized_title`); the build's matching stays exact.
    `titles` holds the distinct page titles.
    """
    missing = keys.join(titles.select("title"), "title", "left_anti")
    norms = titles.select(normalized_title(F.col("title")).alias("_norm")).distinct()
    return (
        missing.withColumn("_norm", normalized_title(F.col("title")))
        .join(norms.withColumn("near_match", F.lit(True)), "_norm", "left")
        .select("line_id", "id", "title", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def pages_without_item(pages: DataFrame, keys: DataFrame, default_title: str = "xxx") -> DataFrame:
    """Readable page titles that no item names: title, wid (as the title index gives it), lines."""
    per_title = (
        pages.filter(F.col("title") != default_title)
        .groupBy("title")
        .agg(F.max_by("wid", "line_id").alias("wid"), F.count(F.lit(1)).alias("lines"))
    )
    return per_title.join(keys.select("title").distinct(), "title", "left_anti").select(
        "title", "wid", "lines"
    )


def item_join_coverage(items: DataFrame, weighted: DataFrame) -> DataFrame:
    """How item lines fare in the join: outcome, items, pairs, weight.

    `items` has one row per item line with its join ``title`` (NULL when the
    item has no usable key); `weighted` has the weighted page lines. Outcome
    is ``no_key``, ``matched`` (some page line has exactly the title),
    ``near_match`` (only a normalised title matches) or ``unmatched``;
    ``pairs`` counts the page lines the items join and ``weight`` sums their
    weights. Page lines and items are first reduced to one row per title, so
    the joins cannot skew, neither on a title repeated on many lines nor on the
    items without a key.
    """
    per_title = weighted.groupBy("title").agg(
        F.count(F.lit(1)).alias("_pairs"), F.sum("weight").alias("_weight")
    )
    norms = (
        per_title.select(normalized_title(F.col("title")).alias("_norm"))
        .distinct()
        .withColumn("_near", F.lit(True))
    )
    joined = (
        items.groupBy("title")
        .agg(F.count(F.lit(1)).alias("_items"))
        .join(per_title, "title", "left")
        .withColumn("_norm", normalized_title(F.col("title")))
        .join(norms, "_norm", "left")
    )
    outcome = (
        F.when(F.col("title").isNull(), F.lit("no_key"))
        .when(F.col("_pairs").isNotNull(), F.lit("matched"))
        .when(F.col("_near"), F.lit("near_match"))
        .otherwise(F.lit("unmatched"))
    )
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.sum("_items").alias("items"),
        F.coalesce(F.sum(F.col("_items") * F.col("_pairs")), F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce(F.sum(F.col("_items") * F.col("_weight")), F.lit(0.0)).alias("weight"),
    )


def linked_items(links: DataFrame, keys: DataFrame, related: DataFrame, rows_per_part: int = 1_000_000) -> DataFrame:
    """Page links carried over to items: src, dest, links, stated.

    `links` has the number of ``links`` from each page ``title`` to each
    ``target`` title, `keys` the titles of each item (id, title) and `related` the
    relationships (src, dest). An item may have several titles and a title several
    items: each of them gets the title's links. ``stated`` tells whether a
    relationship joins the two in either direction.
    """
    items = keys.filter(F.col("id").isNotNull()).select("id", "title").distinct()
    sources = split_join(links, items.withColumnRenamed("id", "src"), "title", rows_per_part).select("src", "target", "links")
    sources = sources.groupBy("src", "target").agg(F.sum("links").alias("links"))
    pairs = (
        split_join(sources, items.select(F.col("id").alias("dest"), F.col("title").alias("target")), "target", rows_per_part)
        .filter(F.col("src") != F.col("dest"))
        .groupBy("src", "dest")
        .agg(F.sum("links").alias("links"))
    )
    ends = [F.least("src", "dest").alias("_a"), F.greatest("src", "dest").alias("_b")]
    stated = related.select(*ends).distinct().withColumn("stated", F.lit(True))
    return pairs.select("*", *ends).join(stated, ["_a", "_b"], "left").select(
        "src", "dest", "links", F.coalesce("stated", F.lit(False)).alias("stated")
    )
