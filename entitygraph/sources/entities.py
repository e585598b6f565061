"""The entity dump: each file is one JSON array with one entity per line.

A line equal to ``[`` or ``]`` is framing; one trailing comma is removed;
a line that is then empty is dropped. This reads the array line by line,
so a dump file of any size is split across tasks like a text file, which a
multi-line JSON reader cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitygraph.functions import json as J
from entitygraph.session import use_json_semantics

FRAMES = ("[", "]")
ENTITY_STATUSES = ("not_object", "no_type", "item", "property", "other")

ITEM = "item"
PROPERTY = "property"


def unframe(line: Column) -> Column:
    """The entity text of a dump line: one trailing comma removed."""
    return F.regexp_replace(line, r",\z", "")


def classify_entity_lines(lines: DataFrame) -> DataFrame:
    """Add status, the parsed entity and its lifted fields to each dump line.

    Columns: line_id, dump_file, line, status, ``entity`` (variant; NULL
    for framing, blank and broken lines), id, type, n_claims, lastrevid.
    Status is the first that applies: ``frame``, ``blank``, ``broken``,
    ``not_object``, ``no_type``, ``item``, ``property``, ``other``.
    """
    use_json_semantics(lines.sparkSession)
    text = unframe(F.col("line"))
    staged = J.parse_once(
        lines.select("line_id", "dump_file", "line", text.alias("_text")),
        "_text",
        ["line_id", "dump_file", "line", "_text"],
    ).select(
        "line_id",
        "dump_file",
        "line",
        F.col("line").isin(*FRAMES).alias("_frame"),
        (F.col("_text") == "").alias("_blank"),
        "_w",
    )
    valid = J.json_valid("_w")
    parsed = staged.select(
        "line_id",
        "dump_file",
        "line",
        "_frame",
        "_blank",
        valid.alias("_valid"),
        F.when(valid & ~F.col("_frame") & ~F.col("_blank"), F.col("_w")).alias("_w"),
    )
    v = F.col("_w")
    is_obj = J.is_object(v, J.VALUE)
    etype = J.string_field(v, f"{J.VALUE}.type")
    status = (
        F.when(F.col("_frame"), F.lit("frame"))
        .when(F.col("_blank"), F.lit("blank"))
        .when(~F.col("_valid"), F.lit("broken"))
        .when(~is_obj, F.lit("not_object"))
        .when(etype.isNull(), F.lit("no_type"))
        .when(etype == ITEM, F.lit("item"))
        .when(etype == PROPERTY, F.lit("property"))
        .otherwise(F.lit("other"))
    )
    return parsed.select(
        "line_id",
        "dump_file",
        "line",
        status.alias("status"),
        J.json_value(v).alias("entity"),
        J.string_field(v, f"{J.VALUE}.id").alias("id"),
        etype.alias("type"),
        J.count_keys(v, f"{J.VALUE}.claims").alias("n_claims"),
        J.integer_field(v, f"{J.VALUE}.lastrevid").alias("lastrevid"),
    )


def enwiki_title(entity: Column, site: str = "enwiki") -> Column:
    """`sitelinks.<site>.title` when the link is an object with a string title."""
    return J.string_field(entity, f'$.sitelinks["{site}"].title')


def validate_entity_dump(lines: DataFrame) -> DataFrame:
    """One row per dump line: line_id, dump_file, status, enwiki_key.

    ``enwiki_key`` is set for item lines only: true when the item has a
    usable English-wiki join key. Only ``broken`` lines are unreadable.
    """
    c = classify_entity_lines(lines)
    return c.select(
        "line_id",
        "dump_file",
        "status",
        F.when(F.col("status") == "item", enwiki_title(F.col("entity")).isNotNull()).alias(
            "enwiki_key"
        ),
    )


def broken_entity_lines(lines: DataFrame) -> DataFrame:
    """The unreadable entity lines with their text, for a quarantine table."""
    return (
        classify_entity_lines(lines)
        .filter(F.col("status") == "broken")
        .select("line_id", "dump_file", F.col("line").alias("text"))
    )


def read_entities(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    """Readable entities: line_id, id, type, n_claims, lastrevid, entity.

    Broken lines are dropped (``on_error="skip"``) or fail the job
    (``"fail"``) in the same pass that parses the dump.
    """
    classified = classify_entity_lines(lines)
    if on_error == "fail":
        classified = classified.withColumn("status", J.fail_on(F.col("status"), ("broken",), "entity"))
    return (
        classified
        .filter(F.col("status").isin(*ENTITY_STATUSES))
        .select("line_id", "id", "type", "n_claims", "lastrevid", "entity")
    )


def scan_entity_dump(lines: DataFrame) -> DataFrame:
    """One row per entity line: line_id, id, type, n_claims, lastrevid."""
    return read_entities(lines).drop("entity")
