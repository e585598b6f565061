"""The whole knowledge-graph build, and the staged inputs it shares.

Two dumps in; properties, relationships and weighted items out, in that
order, each written as a JSON-lines folder and then sent to its topic.

Each dump is parsed once: with ``on_error="fail"`` the parse that stages a
dump also fails the job on its first unreadable line, so checking costs no
extra pass. The readable page lines are written as a typed
table (wid, title, link targets) and the entities the outputs need (items
and properties) as a table of open records, both in the run's scratch
folder under the cluster's checkpoint directory. Everything downstream reads
those tables, so a lost executor recomputes from them rather than from the
raw text, and no output repeats the JSON parse.

Restarting the build with the same arguments finishes a run that stopped
part-way: an output folder with Spark's ``_SUCCESS`` marker is kept, one
that holds only the remains of an interrupted write is written again, and a
marker file records each topic whose sending completed, so only unfinished
sends are repeated (the topic sink is at-least-once).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.operators import entities as E
from entitygraph.operators import items as I
from entitygraph.operators import links as L
from entitygraph.operators import rank as R
from entitygraph.session import new_scratch_dir, shuffle_partitions
from entitygraph.sinks import json_lines as JL
from entitygraph.sinks import kafka as K
from entitygraph.sources import entities as SE
from entitygraph.sources import pages as SP

OUTPUTS = ("properties", "relationships", "items")
PUBLISHED_MARKER = "_PUBLISHED"


class UnreadableLinesError(ValueError):
    """A dump holds lines the build cannot read and the job was told to fail."""


@dataclass
class BuildConfig:
    """Parameters of one build.

    ``output_base`` is prefixed to each output name, with no separator added,
    so it may be a folder (ending in '/') or a path prefix. ``brokers`` of
    None skips sending. ``on_error`` is ``"fail"`` (stop on an unreadable
    dump line) or ``"skip"`` (drop such lines).
    """

    output_base: str
    output_names: dict[str, str] = field(
        default_factory=lambda: {name: name for name in OUTPUTS}
    )
    topics: dict[str, str] = field(default_factory=lambda: dict(K.DEFAULT_TOPICS))
    languages: Sequence[str] = E.DEFAULT_LANGUAGES
    tolerance: float = R.DEFAULT_TOLERANCE
    site: str = E.JOIN_SITE
    brokers: str | None = None
    on_error: str = "fail"

    def folder(self, output: str) -> str:
        return f"{self.output_base}{self.output_names[output]}"

    def validate(self) -> None:
        if not self.tolerance > 0:
            raise ValueError("tolerance must be above 0")
        if self.on_error not in ("fail", "skip"):
            raise ValueError("on_error must be 'fail' or 'skip'")
        folders = [self.folder(o) for o in OUTPUTS]
        if len(set(folders)) != len(folders):
            raise ValueError("the three outputs need distinct folders")


def _write_staged(frame: DataFrame, path: str) -> None:
    try:
        frame.write.mode("errorifexists").parquet(path)
    except Exception as err:
        if "unreadable" in str(err) and "dump line" in str(err):
            detail = str(err).split("unreadable", 1)[1].split("\n", 1)[0]
            raise UnreadableLinesError(
                f"unreadable{detail}; use on_error='skip' to drop such lines"
            ) from None
        raise


def stage_pages(page_lines: DataFrame, scratch: str, on_error: str = "skip") -> DataFrame:
    """Parse the page dump once into a typed table in `scratch` and read it back."""
    spark = page_lines.sparkSession
    path = f"{scratch}/pages"
    _write_staged(SP.read_pages(page_lines, on_error), path)
    return spark.read.parquet(path)


def stage_entities(entity_lines: DataFrame, scratch: str, on_error: str = "skip") -> DataFrame:
    """Parse the entity dump once, keeping items and properties, and read it back."""
    spark = entity_lines.sparkSession
    path = f"{scratch}/entities"
    staged = SE.read_entities(entity_lines, on_error).filter(F.col("type").isin(SE.ITEM, SE.PROPERTY))
    _write_staged(staged, path)
    return spark.read.parquet(path)


@dataclass
class RankedPages:
    pages: DataFrame
    weighted: DataFrame
    pagerank: R.PageRankResult


def rank_staged_pages(pages: DataFrame, tolerance: float, scratch: str) -> RankedPages:
    """Link graph and delta PageRank of staged pages; every line weighted."""
    links = L.explode_links(pages)
    multiplicity = L.edge_counts(links, L.title_index(pages))
    pr = R.pagerank_from_multiplicity(
        multiplicity, tolerance, f"{scratch}/pagerank", shuffle_partitions(pages.sparkSession)
    )
    return RankedPages(pages=pages, weighted=R.rank_pages(pages, pr.weights), pagerank=pr)


def output_records(
    entities: DataFrame, weighted: DataFrame | None, config: BuildConfig
) -> dict[str, DataFrame]:
    """The ``value`` frames of the three outputs (items only when pages are given)."""
    out = {
        "properties": E.property_records(entities, config.languages).select(
            F.col("record").alias("value")
        ),
        "relationships": E.extract_relationships(entities).select(
            F.to_json(F.struct("src", "dest", "property")).alias("value")
        ),
    }
    if weighted is not None:
        keyed = E.keyed_items(entities, config.languages, config.site)
        out["items"] = I.item_records(weighted, keyed).select(F.col("record").alias("value"))
    return out


def _write_output(spark: SparkSession, records: DataFrame, folder: str) -> None:
    if JL.is_complete(spark, folder):
        return
    if JL.path_exists(spark, folder):
        if not JL.looks_interrupted(spark, folder):
            raise FileExistsError(f"{folder} exists and is not an interrupted output of this job")
        JL.write_json_lines(records, folder, mode="overwrite")
    else:
        JL.write_json_lines(records, folder)


def _publish_output(spark: SparkSession, folder: str, topic: str, brokers: str | None) -> None:
    if not brokers:
        return
    marker = f"{folder}/{PUBLISHED_MARKER}.{topic}"
    if JL.path_exists(spark, marker):
        return
    K.publish(K.topic_messages(JL.read_json_lines(spark, folder), topic), brokers)
    JL.write_marker(spark, marker, topic)


def run_knowledge_graph_job(
    spark: SparkSession, page_lines: DataFrame, entity_lines: DataFrame, config: BuildConfig
) -> dict[str, str]:
    """Run (or finish) the build; returns the folder of each output.

    Topics receive what was written to the folders, read back from them, so
    a resent output carries exactly the committed records.
    """
    config.validate()
    scratch = new_scratch_dir(spark, "knowledge-graph")
    folders = {o: config.folder(o) for o in OUTPUTS}
    pending = [o for o in OUTPUTS if not JL.is_complete(spark, folders[o])]

    entities = stage_entities(entity_lines, scratch, config.on_error) if pending else None
    weighted = None
    if "items" in pending:
        pages = stage_pages(page_lines, scratch, config.on_error)
        weighted = rank_staged_pages(pages, config.tolerance, scratch).weighted
    records = output_records(entities, weighted, config) if pending else {}
    for output in OUTPUTS:
        if output in pending:
            _write_output(spark, records[output], folders[output])
        _publish_output(spark, folders[output], config.topics[output], config.brokers)
    return folders


def read_outputs(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """One row per written record: output, record."""
    frames = [
        JL.read_json_lines(spark, folders[o]).select(F.lit(o).alias("output"), F.col("value").alias("record"))
        for o in OUTPUTS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def topic_frame(spark: SparkSession, folders: dict[str, str], topics: dict[str, str]) -> DataFrame:
    """The ``(topic, value)`` messages of the three outputs, as sent."""
    frames = [K.topic_messages(JL.read_json_lines(spark, folders[o]), topics[o]) for o in OUTPUTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
