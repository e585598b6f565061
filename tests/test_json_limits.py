"""Valid lines are read whatever their size and depth; two records on one line are not one record."""

import pytest

from entitygraph.operators.entities import extract_relationships
from entitygraph.sources.entities import classify_entity_lines, read_entities, scan_entity_dump
from entitygraph.sources.feed import parse_messages
from entitygraph.sources.pages import classify_page_lines, read_pages, scan_page_dump

# Lines made up for the test.
LONG = '{"type":"item","id":"Q1","wid":1,"title":"a","text":"' + "a" * 21_000_000 + '"}'
DEEP = '{"type":"item","id":"Q2","wid":2,"title":"b","list":' + "[" * 1100 + "]" * 1100 + "}"
TWO = '{"type":"item","id":"Q3","wid":3,"title":"c"},{"type":"item","id":"Q4","wid":4,"title":"d"}]'
REPEATED = '{"type":"item","id":"Q5","id":"Q6","wid":5,"wid":6,"title":"e"}'
LINES = [LONG, DEEP, TWO, REPEATED, "{'type':'item'}", '{"wid":NaN}']


def lines(spark):
    rows = [(i, "dump", line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, dump_file string, line string")


def test_pages(spark):
    found = classify_page_lines(lines(spark)).select("line_id", "status", "wid").orderBy("line_id").collect()
    assert [row["status"] for row in found] == ["ok", "ok", "broken", "ok", "broken", "broken"]
    assert [row["wid"] for row in found[:4]] == [1, 2, None, 6]


def test_entities(spark):
    found = classify_entity_lines(lines(spark)).select("line_id", "status", "id").orderBy("line_id").collect()
    assert [row["status"] for row in found] == ["item", "item", "broken", "item", "broken", "broken"]
    assert [row["id"] for row in found[:4]] == ["Q1", "Q2", None, "Q6"]


def test_feed(spark):
    rows = [(0, i, None, f"k{i}", line) for i, line in enumerate(LINES)]
    schema = "partition_no int, msg_offset long, msg_time timestamp, msg_key string, msg_value string"
    found = parse_messages(spark.createDataFrame(rows, schema)).select("msg_offset", "status")
    found = dict(found.collect())
    assert [found[i] == "revision" for i in range(6)] == [True, True, False, True, False, False]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_missing_lists_count_as_zero(spark, ansi):
    rows = spark.createDataFrame([(1, "dump", '{"type":"item","wid":1,"title":"a"}')], "line_id long, dump_file string, line string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert scan_page_dump(rows).first()["n_links"] == 0
        assert scan_entity_dump(rows).first()["n_claims"] == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_reading_a_dump_rebuilds_each_record_once(spark):
    lines = spark.createDataFrame([(1, "d", '{"id":"Q1","type":"item","claims":{"P1":[]}},')], "line_id long, dump_file string, line string")
    read = read_entities(lines)
    assert [(r.id, r.type, r.n_claims) for r in read.collect()] == [("Q1", "item", 1)]
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$[0], VariantType") == 1


def test_reading_pages_rebuilds_no_record(spark):
    lines = spark.createDataFrame([(1, "d", '{"wid":"7","title":"a","links":[{"id":"b"}]}')], "line_id long, dump_file string, line string")
    read = read_pages(lines)
    assert [(r.wid, r.title, r.targets) for r in read.collect()] == [(7, "a", ["b"])]
    assert "$[0], VariantType" not in read._jdf.queryExecution().optimizedPlan().toString()


def test_odd_statements_give_no_relationships(spark):
    value = '{"entity-type":"item","numeric-id":%s}'
    snak = '{"mainsnak":{"property":"P1","datavalue":{"value":%s}}}'
    odd = ["5", "null", "[]", '{"mainsnak":[]}', '{"mainsnak":{"datavalue":7}}', snak % '"Q7"', snak % '{"entity-type":["item"]}']
    statements = ",".join([*odd, snak % (value % 7), snak % (value % "null"), snak % (value % '"8"')])
    entity = '{"type":"item","claims":{"P1":[%s],"P2":{"a":1},"P3":null}}' % statements
    lines = spark.createDataFrame([(1, "d", entity), (2, "d", '{"type":"item","claims":[1]}')], "line_id long, dump_file string, line string")
    found = sorted(map(tuple, extract_relationships(read_entities(lines)).collect()))
    assert found == [("00", "Q0", "P1"), ("00", "Q7", "P1"), ("00", "Q8", "P1")]
