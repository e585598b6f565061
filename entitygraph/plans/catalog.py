"""Runnable jobs over a folder of the three input tables.

Every function takes a SparkSession and the folder holding
``page_lines.parquet``, ``entity_lines.parquet`` and ``entity_feed.parquet``
and returns a DataFrame. Jobs that write (exports, the whole build, the
streams) write into a fresh folder under the session's checkpoint directory
and return what they wrote, read back.

Defaults: languages en and zh, PageRank tolerance 0.01, join site enwiki.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.functions import json as J
from entitygraph.operators import classes as CL
from entitygraph.operators import communities as CM
from entitygraph.operators import current as C
from entitygraph.operators import entities as E
from entitygraph.operators import fuzzy_titles as FT
from entitygraph.operators import history as H
from entitygraph.operators import items as I
from entitygraph.operators import links as L
from entitygraph.operators import names as N
from entitygraph.operators import offsets as OF
from entitygraph.operators import profiles as PR
from entitygraph.operators import rank as R
from entitygraph.operators import rank_update as RU
from entitygraph.operators import redirects as RD
from entitygraph.operators.skew import lookup
from entitygraph.plans import build as B
from entitygraph.plans import refresh as RF
from entitygraph.session import new_scratch_dir
from entitygraph.sinks import json_lines as JL
from entitygraph.sinks import kafka as K
from entitygraph.sources import entities as SE
from entitygraph.sources import feed as SF
from entitygraph.sources import pages as SP
from entitygraph.sources import tables as T
from entitygraph.sources import text as TX
from entitygraph.streaming import change_log as CG
from entitygraph.streaming import current_table as CT
from entitygraph.streaming import feed_stream as FS
from entitygraph.streaming import keyed_table as KT
from entitygraph.streaming import outputs as O


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.read_pages(T.read_page_lines(spark, tables_dir))


def _entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.read_entities(T.read_entity_lines(spark, tables_dir))


def ranked_pages(spark: SparkSession, tables_dir: str, tolerance: float = R.DEFAULT_TOLERANCE) -> B.RankedPages:
    """Staged pages, their delta PageRank and every readable line weighted."""
    scratch = new_scratch_dir(spark, "rank")
    pages = B.stage_pages(T.read_page_lines(spark, tables_dir), scratch)
    return B.rank_staged_pages(pages, tolerance, scratch)


def _edges(pages: DataFrame) -> DataFrame:
    return L.resolve_links(L.explode_links(pages), L.title_index(pages))


# ---- page dump -------------------------------------------------------------


def validate_page_dump(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Status of every page-dump line; unreadable ones go to a quarantine table.

    The quarantine table (line_id, dump_file, status, text) is written to
    `quarantine`, or to a fresh scratch folder.
    """
    lines = T.read_page_lines(spark, tables_dir)
    SP.unreadable_page_lines(lines).write.parquet(quarantine or new_scratch_dir(spark, "page-quarantine"))
    return SP.validate_page_dump(lines)


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page lines a build cannot read, with their text: line_id, dump_file, status, text."""
    return SP.unreadable_page_lines(T.read_page_lines(spark, tables_dir))


def scan_page_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page rows with the build's defaults, unreadable lines dropped."""
    return SP.scan_page_dump(T.read_page_lines(spark, tables_dir))


def title_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title resolved to the wid of its last readable line."""
    return L.title_index(_pages(spark, tables_dir))


def explode_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link: line_id, pos, wid, target."""
    return L.explode_links(_pages(spark, tables_dir))


def _stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table that is read more than once, and reads it back."""
    path = new_scratch_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def _staged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.stage_pages(T.read_page_lines(spark, tables_dir), new_scratch_dir(spark, "pages"))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per link: line_id, pos, src, dst (0 for unknown titles).

    The pages are staged once, so the passes over the links (hot-title
    counts and the lookup) read the typed table instead of parsing again.
    """
    return _edges(_staged_pages(spark, tables_dir)).select("line_id", "pos", "src", "dst")


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges with multiplicity and share of the source's out-degree."""
    pages = _staged_pages(spark, tables_dir)
    return L.link_graph(L.edge_counts(L.explode_links(pages), L.title_index(pages)))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the link graph with in-, out- and distinct out-degree."""
    pages = _staged_pages(spark, tables_dir)
    return L.graph_vertices(L.edge_counts(L.explode_links(pages), L.title_index(pages)))


def page_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community of every page in the link graph, to split it by subject."""
    pages = _staged_pages(spark, tables_dir)
    edges = _stored(spark, L.edge_counts(L.explode_links(pages), L.title_index(pages)), "edges")
    return CM.page_communities(edges, new_scratch_dir(spark, "communities"))


def update_page_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page weights without and with the newest file of the page dump: wid, old_weight, new_weight.

    The dump without its newest file is ranked first, as an earlier run would
    have done. Its weights are then adjusted to the whole dump and written, so that
    the next file can be added in the same way.
    """
    newest = T.read_page_lines(spark, tables_dir).agg(F.max("dump_file")).first()[0]
    pages = _staged_pages(spark, tables_dir)
    sides = {"old_weight": pages.filter(F.col("dump_file") < F.lit(newest)), "new_weight": pages}
    weights, earlier = [], None
    for name, side in sides.items():
        folder = new_scratch_dir(spark, "weights")
        RU.write_weights(L.edge_counts(L.explode_links(side), L.title_index(side)), folder, earlier)
        weights.append(RU.read_weights(spark, folder).withColumnRenamed("weight", name))
        earlier = folder
    return weights[0].join(weights[1], "wid", "full")


def dead_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets no readable page carries, with link and page counts."""
    pages = _staged_pages(spark, tables_dir)
    return L.dead_links(L.explode_links(pages), pages)


def redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each redirect page finally leads: title, target, wid, hops."""
    titles = RD.current_redirects(SP.page_redirects(T.read_page_lines(spark, tables_dir)))
    return RD.follow_redirects(_stored(spark, titles, "redirects"), new_scratch_dir(spark, "redirect-rounds"))


def duplicate_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles on several readable lines, with the wid links to them resolve to."""
    return L.duplicate_page_titles(_pages(spark, tables_dir))


def approx_top_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets receiving at least one percent of all links."""
    return L.top_link_targets(L.explode_links(_staged_pages(spark, tables_dir)), 0.01)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta PageRank weight of every link-graph vertex."""
    return ranked_pages(spark, tables_dir).pagerank.weights.select("wid", "weight")


def pagerank_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round counts and total of the delta PageRank."""
    return ranked_pages(spark, tables_dir).pagerank.rounds


def rank_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable page line with its weight (0.15 outside the graph)."""
    return ranked_pages(spark, tables_dir).weighted


def top_pages_by_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred heaviest pages."""
    return R.top_pages_by_weight(ranked_pages(spark, tables_dir).weighted, 100)


# ---- entity dump -----------------------------------------------------------


def validate_entity_dump(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Status of every entity-dump line; broken ones go to a quarantine table.

    The quarantine table (line_id, dump_file, text) is written to
    `quarantine`, or to a fresh scratch folder.
    """
    lines = T.read_entity_lines(spark, tables_dir)
    SE.broken_entity_lines(lines).write.parquet(quarantine or new_scratch_dir(spark, "entity-quarantine"))
    return SE.validate_entity_dump(lines)


def entity_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity lines that are not valid JSON, with their text: line_id, dump_file, text."""
    return SE.broken_entity_lines(T.read_entity_lines(spark, tables_dir))


def scan_entity_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity: line_id, id, type, n_claims, lastrevid."""
    return SE.scan_entity_dump(T.read_entity_lines(spark, tables_dir))


def entity_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity counts by type, keyed items and distinct ids."""
    return E.entity_type_profile(_entities(spark, tables_dir))


def entity_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept labels, descriptions and aliases, one row per text."""
    return E.entity_terms(_entities(spark, tables_dir))


def entity_sitelinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sitelinks, one row per site."""
    return E.entity_sitelinks(_entities(spark, tables_dir))


def item_title_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The English-wiki join key of every keyed item line."""
    return E.item_title_keys(_entities(spark, tables_dir))


def _relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.extract_relationships(_entities(spark, tables_dir))


def relationship_property_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationships, sources and targets per property."""
    return PR.relationship_property_counts(_stored(spark, _relationships(spark, tables_dir), "relationships"))


def top_relationship_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most referenced relationship targets."""
    return PR.top_relationship_targets(_relationships(spark, tables_dir), 50)


def _related_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all entities, and the relationships of items, from one pass over the dump: id, related."""
    related = F.when(F.col("type") == SE.ITEM, E.relationship_list(F.col("entity"))).alias("related")
    return _stored(spark, _entities(spark, tables_dir).select("id", related), "related-entities")


def dangling_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationships whose target is no entity of the dump."""
    entities = _related_entities(spark, tables_dir)
    return PR.dangling_relationships(E.list_relationships(entities, "related"), entities.select("id"))


def graph_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts of titles, vertices, entity ids and targets."""
    pages = _staged_pages(spark, tables_dir)
    entities = _related_entities(spark, tables_dir)
    return PR.graph_size_estimate(
        pages.select("title"),
        L.linked_vertices(pages, L.title_index(pages)),
        entities.select("id"),
        E.list_relationships(entities, "related").select("dest"),
    )


def unmatched_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed items whose title no readable page carries, with a near-match hint."""
    keys = E.item_title_keys(_entities(spark, tables_dir))
    titles = _stored(spark, L.page_titles(_pages(spark, tables_dir)), "titles")
    return I.unmatched_items(keys, titles)


def fuzzy_title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For items whose title no page has, the page titles that differ by one character."""
    index = _stored(spark, L.title_index(_pages(spark, tables_dir)), "title-index")
    keys = E.item_title_keys(_entities(spark, tables_dir)).join(index, "title", "left_anti")
    return FT.fuzzy_title_matches(_stored(spark, keys.select("line_id", "id", "title"), "unmatched"), index)


def item_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All direct and inherited classes of every item, with their distance."""
    return CL.item_classes(_relationships(spark, tables_dir), new_scratch_dir(spark, "classes"))


def pages_without_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page titles no item names as its English-wiki title."""
    keys = E.item_title_keys(_entities(spark, tables_dir))
    return I.pages_without_item(_pages(spark, tables_dir), keys)


def merged_item_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each merged item's wid, title and weight come from."""
    keyed = E.keyed_items(_entities(spark, tables_dir))
    return I.merged_item_fields(ranked_pages(spark, tables_dir).weighted, keyed)


def item_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, joined page lines and page weight per join outcome of the item lines."""
    items = E.select_items(_entities(spark, tables_dir)).select(
        "line_id", SE.enwiki_title(F.col("entity")).alias("title")
    )
    return I.item_join_coverage(items, ranked_pages(spark, tables_dir).weighted)


def labelled_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every relationship with the labels of its source, target and property."""
    entities = _stored(
        spark,
        _entities(spark, tables_dir).select(
            "id", "type", "lastrevid", "line_id", E.label(F.col("entity")).alias("label"),
            F.when(F.col("type") == SE.ITEM, E.relationship_list(F.col("entity"))).alias("related"),
        ),
        "labelled-entities",
    )
    labels = _stored(spark, C.dump_heads(entities, "label").select("id", "label"), "labels")
    rows = _stored(spark, E.list_relationships(entities, "related"), "relationships")
    for column in ("src", "dest", "property"):
        rows = lookup(rows, labels.toDF(column, f"{column}_label"), column)
    return rows.select("src", "dest", "property", "src_label", "dest_label", "property_label")


def entity_lookup_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Writes the table from names to the items they may mean, with shares by page weight, and reads it back.

    The table lies at `path`, or in a fresh scratch folder;
    `entitygraph.operators.names.look_up` reads one name of it.
    """
    content = F.struct(SE.enwiki_title(F.col("entity")).alias("title"), N.item_names(F.col("entity")).alias("names"))
    entities = _entities(spark, tables_dir).withColumn("found", F.when(F.col("type") == SE.ITEM, content))
    items = E.select_items(C.dump_heads(entities, "found")).select("id", "found.title", "found.names")
    weighted = ranked_pages(spark, tables_dir).weighted
    meanings = N.name_meanings(N.weigh_items(_stored(spark, items, "named-items"), weighted))
    path = path or new_scratch_dir(spark, "entity-lookup")
    N.write_lookup(N.add_shares(_stored(spark, meanings, "meanings")), path)
    return spark.read.parquet(path).select("name", "id", "is_label", "weight", "share")


def linked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which item's page links to which other item's, and whether a relationship states the pair."""
    entities = _stored(
        spark,
        E.select_items(_entities(spark, tables_dir)).select(
            "id", SE.enwiki_title(F.col("entity")).alias("title"), E.relationship_list(F.col("entity")).alias("related")
        ),
        "item-links",
    )
    links = _stored(spark, L.title_link_counts(_pages(spark, tables_dir)), "title-links")
    return I.linked_items(links, entities.dropna(subset=["title"]), E.list_relationships(entities, "related"))


# ---- exports and the whole build -------------------------------------------


def _export(spark: SparkSession, name: str, frame: DataFrame, topic: str, brokers: str | None = None) -> str:
    folder = f"{new_scratch_dir(spark, 'export')}/{name}"
    JL.write_json_lines(frame.select("value"), folder)
    K.publish(K.topic_messages(JL.read_json_lines(spark, folder), topic), brokers)
    return folder


def export_properties(spark: SparkSession, tables_dir: str, brokers: str | None = None) -> DataFrame:
    """Cleaned property records, written as JSON lines and sent to topic properties."""
    rows = _stored(spark, E.property_records(_entities(spark, tables_dir)), "export-properties")
    _export(spark, "properties", rows.select(F.col("record").alias("value")), "properties", brokers)
    return rows


def export_relationships(spark: SparkSession, tables_dir: str, brokers: str | None = None) -> DataFrame:
    """Item-to-item relationships, written as JSON lines and sent to topic relationships."""
    rels = E.extract_relationships(_entities(spark, tables_dir))
    value = F.to_json(F.struct("src", "dest", "property")).alias("value")
    folder = _export(spark, "relationships", rels.select(value), "relationships", brokers)
    return (
        JL.read_json_lines(spark, folder)
        .select(F.from_json("value", "src string, dest string, property string").alias("r"))
        .select("r.src", "r.dest", "r.property")
    )


def export_item_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item statements that name no item, written as JSON lines: id, property, value_type, value."""
    rows = _stored(spark, E.item_facts(_entities(spark, tables_dir)), "item-facts")
    record = F.to_json(F.struct("id", "property", "value_type", "value")).alias("value")
    JL.write_json_lines(rows.select(record), f"{new_scratch_dir(spark, 'export')}/item_facts")
    return rows.withColumn("value", J.json_text("value"))


def export_items(spark: SparkSession, tables_dir: str, brokers: str | None = None) -> DataFrame:
    """Weighted items, written as JSON lines and sent to topic items."""
    keyed = E.keyed_items(_entities(spark, tables_dir))
    rows = _stored(spark, I.item_records(ranked_pages(spark, tables_dir).weighted, keyed), "export-items")
    _export(spark, "items", rows.select(F.col("record").alias("value")), "items", brokers)
    return rows


def knowledge_graph_job(spark: SparkSession, tables_dir: str, brokers: str | None = None) -> DataFrame:
    """The whole build with unreadable lines dropped; one row per record written."""
    config = B.BuildConfig(
        output_base=new_scratch_dir(spark, "knowledge-graph-out") + "/", brokers=brokers, on_error="skip"
    )
    folders = B.run_knowledge_graph_job(
        spark, T.read_page_lines(spark, tables_dir), T.read_entity_lines(spark, tables_dir), config
    )
    return B.read_outputs(spark, folders)


def build_from_text_dumps(
    spark: SparkSession, pages_path: str, entities_path: str, brokers: str | None = None
) -> DataFrame:
    """The whole build from the paths of two text dumps, unreadable lines dropped; one row per record written."""
    config = B.BuildConfig(
        output_base=new_scratch_dir(spark, "knowledge-graph-out") + "/", brokers=brokers, on_error="skip"
    )
    pages, entities = (TX.read_dump_lines(spark, path) for path in (pages_path, entities_path))
    return B.read_outputs(spark, B.run_knowledge_graph_job(spark, pages, entities, config))


def refresh_knowledge_graph_job(spark: SparkSession, tables_dir: str, brokers: str | None = None) -> DataFrame:
    """Writes the outputs of the dump, carries the feed into them, and returns what that changed."""
    scratch = new_scratch_dir(spark, "refresh")
    before, after = (B.BuildConfig(output_base=f"{scratch}/{side}/", brokers=brokers) for side in ("before", "after"))
    heads = _stored(spark, C.dump_heads(_entities(spark, tables_dir)), "dump-heads")
    feed = SF.parse_messages(SF.distinct_messages(T.read_entity_feed(spark, tables_dir)))
    winners = _stored(spark, C.feed_heads(feed), "feed-heads")
    weighted = _stored(spark, ranked_pages(spark, tables_dir).weighted, "weighted")
    written = {output: before.folder(output) for output in B.OUTPUTS}
    for output, records in B.output_records(heads, weighted, before).items():
        JL.write_json_lines(records, written[output])
    return RF.refresh_outputs(heads, winners, weighted, written, after, scratch)


def publish_to_topics(spark: SparkSession, tables_dir: str, brokers: str | None = None) -> DataFrame:
    """The build's records as keyless topic messages: topic, value."""
    config = B.BuildConfig(
        output_base=new_scratch_dir(spark, "knowledge-graph-out") + "/", brokers=brokers, on_error="skip"
    )
    folders = B.run_knowledge_graph_job(
        spark, T.read_page_lines(spark, tables_dir), T.read_entity_lines(spark, tables_dir), config
    )
    return B.topic_frame(spark, folders, config.topics)


# ---- change feed -----------------------------------------------------------


def feed_offset_ranges(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The unbroken stretches of offsets received from each partition, kept while the feed is read as a stream."""
    run = run or new_scratch_dir(spark, "feed-offsets")
    follow = FS.follow_offsets(f"{run}/offsets", lambda messages, batch_id: None)
    FS.run_batches(FS.read_feed_stream(spark, tables_dir), follow, f"{run}/checkpoint")
    ranges = FS.read_ranges(spark, f"{run}/offsets")
    return ranges if ranges is not None else spark.createDataFrame([], OF.RANGES)


def validate_entity_feed(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Status, copies, key match and lateness of every distinct feed message.

    Messages whose value is not valid JSON are written to a quarantine table
    at `quarantine`, or in a fresh scratch folder.
    """
    messages = T.read_entity_feed(spark, tables_dir)
    SF.broken_messages(messages).write.parquet(quarantine or new_scratch_dir(spark, "feed-quarantine"))
    return SF.validate_entity_feed(messages)


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed messages whose value is not valid JSON: partition_no, msg_offset, msg_key, msg_value."""
    return SF.broken_messages(T.read_entity_feed(spark, tables_dir)).drop("msg_time")


def apply_entity_feed(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The current revision of every entity after the feed is applied to the dump.

    The feed is read as a stream and merged by id into a current-entities
    table at `table` (or a fresh scratch folder); running again with the
    same table resumes from the last committed offsets.
    """
    run = table or new_scratch_dir(spark, "current-entities")
    CT.start_table(C.dump_heads(_entities(spark, tables_dir)), f"{run}/table")
    CT.run_upsert(FS.read_feed_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoint", f"{run}/quarantine")
    return CT.current_view(spark, f"{run}/table").select("id", "type", "lastrevid", "origin", "line_id")


def entity_change_log(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """What each day of the feed did to the entities: day, id, change, lastrevid, record.

    The feed is read as a stream that keeps the current entities and the log of
    changes below `run` (or a fresh scratch folder); running again with the same
    folder goes on where it stopped.
    """
    run = run or new_scratch_dir(spark, "entity-changes")
    CT.start_table(C.dump_heads(_entities(spark, tables_dir)), f"{run}/table")
    update, log = CT.upsert_batch(f"{run}/table", f"{run}/quarantine"), CG.log_batch(f"{run}/log")

    def follow(batch: DataFrame, batch_id: int) -> None:
        update(batch, batch_id)
        log(batch, batch_id)

    FS.run_batches(FS.read_feed_stream(spark, tables_dir), follow, f"{run}/checkpoint")
    base = KT.KeyedTable(spark, f"{run}/table").load("base", KT.FIRST).select("id")
    return CG.read_log(spark, f"{run}/log", base)


def _maintained(spark: SparkSession, tables_dir: str, output: O.Output, run: str | None, brokers: str | None) -> DataFrame:
    heads = C.dump_heads(_entities(spark, tables_dir).withColumn("entity", output.content))
    run = run or new_scratch_dir(spark, f"current-{output.topic}")
    return O.maintain_output(FS.read_feed_stream(spark, tables_dir), heads, output, run, brokers)


def current_relationships(
    spark: SparkSession, tables_dir: str, run: str | None = None, brokers: str | None = None
) -> DataFrame:
    """Relationships of the current revision of every item, replaced as the feed changes the item."""
    related = F.when(F.col("type") == SE.ITEM, E.relationship_list(F.col("entity")))
    derive = lambda current: current.select("id", "entity.src", F.explode("entity.targets").alias("_r")).select(
        "id", "src", "_r.dest", "_r.property"
    )
    value = F.to_json(F.struct("src", "dest", "property"))
    output = O.Output(related, derive, "relationships", value)
    return _maintained(spark, tables_dir, output, run, brokers).select("src", "dest", "property")


def current_properties(
    spark: SparkSession, tables_dir: str, run: str | None = None, brokers: str | None = None
) -> DataFrame:
    """The properties output for current revisions: id, datatype, lastrevid, record."""
    record = E.record_json(E.clean_entity(F.col("entity")))
    content = F.struct(J.string_field("entity", "$.datatype").alias("datatype"), record.alias("record"))
    derive = lambda current: E.select_properties(current).select("id", "entity.datatype", "lastrevid", "entity.record")
    output = O.Output(F.when(F.col("type") == SE.PROPERTY, content), derive, "properties", F.col("record"))
    return _maintained(spark, tables_dir, output, run, brokers).select("id", "datatype", "lastrevid", "record")


def current_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items joined to weighted pages by English-wiki title, without their records."""
    weighted = _stored(spark, ranked_pages(spark, tables_dir).weighted, "weighted")
    title = F.when(F.col("type") == SE.ITEM, SE.enwiki_title(F.col("entity")))
    derive = lambda current: C.current_items(current.withColumnRenamed("entity", "title"), weighted)
    output = O.Output(title, derive, "items", F.to_json(F.struct("id", "wid", "title", "weight")))
    return _maintained(spark, tables_dir, output, None, None).select("id", "lastrevid", "wid", "title", "weight")


def stream_current_items(
    spark: SparkSession, tables_dir: str, run: str | None = None, brokers: str | None = None
) -> DataFrame:
    """The items output kept up to date while the feed is read: id, lastrevid, wid, title, weight, record."""
    weighted = _stored(spark, ranked_pages(spark, tables_dir).weighted, "weighted")
    title = SE.enwiki_title(F.col("entity"))
    content = F.struct(title.alias("title"), E.clean_entity(F.col("entity")).alias("doc"))

    def derive(current: DataFrame) -> DataFrame:
        keyed = current.select("id", "lastrevid", "entity.title", "entity.doc")
        merged = I.join_items(weighted, keyed.dropna(subset=["title"]), keep=["lastrevid"])
        return merged.select("id", "lastrevid", "wid", "title", "weight", F.to_json("merged").alias("record"))

    output = O.Output(F.when((F.col("type") == SE.ITEM) & title.isNotNull(), content), derive, "items", F.col("record"))
    return _maintained(spark, tables_dir, output, run, brokers).select(
        "id", "lastrevid", "wid", "title", "weight", "record"
    )


def relationship_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each relationship held: src, dest, property, valid_from, valid_to."""
    related = E.relationship_list(F.col("entity"))
    dump = _entities(spark, tables_dir).withColumn("related", F.when(F.col("type") == SE.ITEM, related))
    feed = SF.parse_messages(SF.distinct_messages(T.read_entity_feed(spark, tables_dir))).withColumn("related", related)
    states = _stored(spark, H.feed_states(feed, "related"), "feed-states")
    return H.relationship_history(C.dump_heads(dump, "related"), states)


def stream_feed_relationships(spark: SparkSession, tables_dir: str, brokers: str | None = None) -> DataFrame:
    """Relationships of every item revision, produced by reading the feed as a stream."""
    run = new_scratch_dir(spark, "feed-relationships")
    stream = FS.read_feed_stream(spark, tables_dir)
    FS.run_to_end(
        stream, FS.feed_relationships, f"{run}/rows", f"{run}/checkpoint", "relationships", brokers, FS.relationship_value
    )
    return FS.read_sink(
        spark, f"{run}/rows", "partition_no int, msg_offset bigint, src string, dest string, property string"
    )


def stream_feed_properties(spark: SparkSession, tables_dir: str, brokers: str | None = None) -> DataFrame:
    """Cleaned property records of every property revision, read as a stream."""
    run = new_scratch_dir(spark, "feed-properties")
    stream = FS.read_feed_stream(spark, tables_dir)
    FS.run_to_end(
        stream, FS.feed_properties, f"{run}/rows", f"{run}/checkpoint", "properties", brokers, FS.property_value
    )
    return FS.read_sink(
        spark, f"{run}/rows", "partition_no int, msg_offset bigint, id string, lastrevid bigint, record string"
    )
