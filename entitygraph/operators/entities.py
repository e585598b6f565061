"""Entity transforms: language cleaning, typed splits, keys and relationships.

Entities stay open records (VARIANT), so fields a job does not read pass
through to the outputs unchanged. All work is built from Spark's
higher-order and variant functions; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitygraph.functions import json as J
from entitygraph.sources.entities import ITEM, PROPERTY, enwiki_title

DEFAULT_LANGUAGES = ("en", "zh")
TERM_FIELDS = ("labels", "descriptions", "aliases")
SITELINKS = "sitelinks"
JOIN_SITE = "enwiki"

# Defaults of a relationship when its source id, target id or property is absent.
NO_SOURCE_ID = "00"
NO_TARGET_NUMBER = "0"
NO_PROPERTY = ""



def wiki_sites(languages: Sequence[str]) -> list[str]:
    """The wiki site keys of the chosen languages (``en`` -> ``enwiki``)."""
    return [f"{lang}wiki" for lang in languages]


def _kept(entity: Column, name: str, keys: Sequence[str]) -> Column:
    m = F.coalesce(J.as_map(entity, f"$.{name}"), J.empty_variant_map())
    keep = list(keys)
    return F.map_filter(m, lambda k, _v: k.isin(keep))


def clean_entity(entity: Column, languages: Sequence[str] = DEFAULT_LANGUAGES) -> Column:
    """The entity as ``map<string,variant>`` with terms and sitelinks cut to `languages`.

    `labels`, `descriptions` and `aliases` keep the entries whose key equals
    a language exactly (``zh`` does not keep ``zh-hans``); `sitelinks` keeps
    the keys ``<language>wiki``. A field that is missing or not an object
    becomes ``{}``, so all four are in every record. Every other field is
    unchanged. JSON that is not an object is an entity with no fields.
    """
    doc = F.coalesce(J.as_map(entity), J.empty_variant_map())
    replaced = list(TERM_FIELDS) + [SITELINKS]
    rest = F.map_filter(doc, lambda k, _v: ~k.isin(replaced))
    pieces = []
    for name in TERM_FIELDS:
        pieces += [F.lit(name), F.to_variant_object(_kept(entity, name, languages))]
    pieces += [F.lit(SITELINKS), F.to_variant_object(_kept(entity, SITELINKS, wiki_sites(languages)))]
    return F.map_concat(rest, F.create_map(*pieces))


def record_json(doc: Column) -> Column:
    """Compact JSON text of an open record."""
    return F.to_json(doc)


def select_items(entities: DataFrame) -> DataFrame:
    """Entities whose `type` is exactly ``item``."""
    return entities.filter(F.col("type") == ITEM)


def select_properties(entities: DataFrame) -> DataFrame:
    """Entities whose `type` is exactly ``property``."""
    return entities.filter(F.col("type") == PROPERTY)


def property_records(entities: DataFrame, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """The properties output: id, datatype and the cleaned entity as JSON text."""
    return select_properties(entities).select(
        "id",
        J.string_field("entity", "$.datatype").alias("datatype"),
        record_json(clean_entity(F.col("entity"), languages)).alias("record"),
    )


def _text_or(v: Column, default: str) -> Column:
    """The text of a present, non-null value, else `default`."""
    return F.when(J.is_present(v, "$"), F.try_variant_get(v, "$", "string")).otherwise(F.lit(default))


#: Of a statement, what a relationship is made of; a part that is not an object is NULL.
LINK_STATEMENT = (
    "struct<mainsnak: struct<property: variant, datavalue: struct<value: "
    "struct<`entity-type`: variant, `numeric-id`: variant>>>>"
)


def _statements(entity: Column) -> Column:
    """All elements of every array value of an object `claims`."""
    claims = F.coalesce(J.as_map(entity, "$.claims"), J.empty_variant_map())
    return F.flatten(
        F.transform(
            F.map_values(claims),
            lambda s: F.coalesce(J.as_array(s, "$"), J.empty_variant_array()),
        )
    )


def _has_datavalue(s: Column) -> Column:
    """True for a statement whose `mainsnak` and its `datavalue` are objects."""
    return J.is_object(s, "$.mainsnak") & J.is_object(s, "$.mainsnak.datavalue")


def _names_item(s: Column) -> Column:
    """True for a statement with a datavalue whose `value` is an object with `entity-type` ``item``."""
    return J.is_object(s, "$.mainsnak.datavalue.value") & F.coalesce(
        J.string_field(s, '$.mainsnak.datavalue.value["entity-type"]') == ITEM, F.lit(False)
    )


def _snak_property(s: Column) -> Column:
    return _text_or(J.field(s, "$.mainsnak.property"), NO_PROPERTY)


def statement_targets(entity: Column) -> Column:
    """Array of ``struct(dest, property)`` for every item-valued main snak.

    Walks every array value of an object `claims`; a statement counts when
    it is an object whose `mainsnak` is an object, whose `datavalue` is an
    object, whose `value` is an object with `entity-type` ``item``. The
    property comes from the snak, not from the claims key. No statement is
    de-duplicated.
    """
    claims = F.try_variant_get(entity, "$.claims", f"map<string, array<{LINK_STATEMENT}>>")
    statements = F.flatten(F.filter(F.map_values(claims), lambda s: s.isNotNull()))
    value = lambda s: s["mainsnak"]["datavalue"]["value"]
    links = F.filter(statements, lambda s: F.coalesce(J.string_field(value(s)["entity-type"], "$") == ITEM, F.lit(False)))
    return F.transform(
        links,
        lambda s: F.struct(
            F.concat(F.lit("Q"), _text_or(value(s)["numeric-id"], NO_TARGET_NUMBER)).alias("dest"),
            _text_or(s["mainsnak"]["property"], NO_PROPERTY).alias("property"),
        ),
    )


def item_facts(entities: DataFrame) -> DataFrame:
    """The statements of items that are no relationships: id, property, value_type and value (variant).

    One row per main snak with an object `datavalue` that does not name an item:
    texts, dates, quantities, properties and the like. `value` is null when it
    is absent or JSON null. Repeated statements and item lines are kept.
    """

    def fact(s: Column) -> Column:
        value = J.field(s, "$.mainsnak.datavalue.value")
        return F.struct(
            _snak_property(s).alias("property"),
            J.string_field(s, "$.mainsnak.datavalue.type").alias("value_type"),
            F.when(~F.is_variant_null(value), value).alias("value"),
        )

    facts = F.filter(_statements(F.col("entity")), lambda s: _has_datavalue(s) & ~_names_item(s))
    rows = select_items(entities).select(source_id(F.col("entity")).alias("id"), F.explode(F.transform(facts, fact)).alias("f"))
    return rows.select("id", "f.property", "f.value_type", "f.value")


def label(entity: Column, languages: Sequence[str] = DEFAULT_LANGUAGES) -> Column:
    """The entity's label in the first of the languages that has one as text, else null."""
    return F.coalesce(*[J.string_field(entity, f'$.labels["{lang}"].value') for lang in languages])


def source_id(entity: Column) -> Column:
    """The relationship source: the entity's id, ``"00"`` when absent."""
    return _text_or(J.field(entity, "$.id"), NO_SOURCE_ID)


def relationship_list(entity: Column) -> Column:
    """An item's relationships as ``struct(src, targets)``, much smaller than its record."""
    return F.struct(source_id(entity).alias("src"), statement_targets(entity).alias("targets"))


def list_relationships(items: DataFrame, column: str) -> DataFrame:
    """One row (src, dest, property) per relationship in a column of `relationship_list`."""
    rows = items.select(f"{column}.src", F.explode(f"{column}.targets").alias("_r"))
    return rows.select("src", "_r.dest", "_r.property")


def extract_relationships(entities: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The relationships output: src, dest, property per item-valued main snak.

    Every item line counts, repeats included; `dest` need not be an entity
    of the dump. Columns named in `keep` are carried along.
    """
    items = select_items(entities)
    return items.select(
        *keep,
        source_id(F.col("entity")).alias("src"),
        F.explode(statement_targets(F.col("entity"))).alias("_r"),
    ).select(*keep, "src", "_r.dest", "_r.property")


def item_title_keys(entities: DataFrame, site: str = JOIN_SITE) -> DataFrame:
    """The join key of each keyed item line: line_id, id, title.

    The key is the English-wiki title exactly as written; items whose link
    is missing, not an object, or without a string title have none.
    """
    return (
        select_items(entities)
        .select("line_id", "id", enwiki_title(F.col("entity"), site).alias("title"))
        .filter(F.col("title").isNotNull())
    )


def keyed_items(
    entities: DataFrame, languages: Sequence[str] = DEFAULT_LANGUAGES, site: str = JOIN_SITE
) -> DataFrame:
    """Items with their join title and cleaned record: id, title, doc.

    The key is read after cleaning, so a language list that drops the
    join site's language gives no keys. Keyless items are dropped before
    any shuffle.
    """
    if site not in wiki_sites(languages):
        return (
            select_items(entities)
            .select("id", F.lit(None).cast("string").alias("title"), clean_entity(F.col("entity"), languages).alias("doc"))
            .filter(F.lit(False))
        )
    return (
        select_items(entities)
        .select(
            "id",
            enwiki_title(F.col("entity"), site).alias("title"),
            clean_entity(F.col("entity"), languages).alias("doc"),
        )
        .filter(F.col("title").isNotNull())
    )


def term_list(entity: Column, languages: Sequence[str] = DEFAULT_LANGUAGES) -> Column:
    """Kept labels, descriptions and aliases as an array of ``struct(field, lang, pos, value)``."""
    langs = list(languages)

    def term(field_name: str, lang: Column, pos: Column, entry: Column) -> Column:
        val = J.field(entry, "$.value")
        return F.struct(
            F.lit(field_name).alias("field"),
            lang.alias("lang"),
            pos.cast("int").alias("pos"),
            F.when(J.is_present(val, "$"), F.try_variant_get(val, "$", "string")).alias("value"),
        )

    def single(field_name: str):
        return lambda e: term(field_name, e["key"], F.lit(0), e["value"])

    parts = [
        F.transform(F.map_entries(_kept(entity, name, langs)), single(name)) for name in ("labels", "descriptions")
    ]
    parts.append(
        F.flatten(
            F.transform(
                F.map_entries(_kept(entity, "aliases", langs)),
                lambda e: F.transform(
                    F.coalesce(J.as_array(e["value"], "$"), J.empty_variant_array()),
                    lambda x, i: term("aliases", e["key"], i, x),
                ),
            )
        )
    )
    return F.concat(*parts)


def entity_terms(entities: DataFrame, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Kept labels, descriptions and aliases, one row per text.

    Columns: line_id, id, field, lang, pos, value. Labels and descriptions
    give pos 0; each alias gives its position in the language's list. The
    rows of one entity are built as one array and exploded once, so the
    dump is scanned a single time.
    """
    return entities.select("line_id", "id", F.explode(term_list(F.col("entity"), languages)).alias("t")).select(
        "line_id", "id", "t.field", "t.lang", "t.pos", "t.value"
    )


def entity_sitelinks(entities: DataFrame, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Kept sitelinks, one row per site: line_id, id, site, title."""
    m = _kept(F.col("entity"), SITELINKS, wiki_sites(languages))
    return entities.select("line_id", "id", F.explode(m).alias("site", "e")).select(
        "line_id", "id", "site", J.string_field("e", "$.title").alias("title")
    )


def entity_type_profile(entities: DataFrame, site: str = JOIN_SITE) -> DataFrame:
    """Entity counts by type: type, entities, with_enwiki_key, distinct_ids.

    One aggregation with map-side partial counts; the distinct id count is
    exact and grouped by type, so even a dominant type is spread over the
    shuffle by (type, id) before it is counted.
    """
    keyed = enwiki_title(F.col("entity"), site).isNotNull()
    per_id = entities.groupBy("type", "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(keyed.cast("long")).alias("k")
    )
    return per_id.groupBy("type").agg(
        F.sum("n").alias("entities"),
        F.sum("k").alias("with_enwiki_key"),
        F.count("id").alias("distinct_ids"),
    )
