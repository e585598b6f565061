"""Hand-made odd lines through the page, entity and feed readers.

Every line here is made up for the test: truncated JSON, odd ids and
shapes that real dumps contain now and then.
"""

from __future__ import annotations

import datetime as dt
import json

import model as M
from entitygraph.operators import current as C
from entitygraph.operators import entities as E
from entitygraph.operators import links as L
from entitygraph.sources import entities as SE
from entitygraph.sources import feed as SF
from entitygraph.sources import pages as SP

PAGE_LINES = [
    "",
    "   ",
    "null",
    "[]",
    '"page"',
    "42",
    '{"wid":1,"title":"A"',
    '{"wid":"7","title":"Seven","links":[{"id":"A"},"bare",{"anchor":"x"},{"id":null}]}',
    '{"wid":"12a","title":"Bad"}',
    '{"wid":7.5,"title":"Bad"}',
    '{"wid":7.0,"title":"Bad"}',
    '{"wid":1e3,"title":"Bad"}',
    '{"wid":1,"title":"A"} trailing',
    '{"wid":2,"title":"Obj","links":{"id":"A"}}',
    '{"wid":3,"title":12345,"links":null}',
    '{"title":"NoWid","links":[{"id":"A"},{"id":"A"}]}',
    '{"wid":null,"title":null,"links":[]}',
    '{"wid":4,"title":"A","links":[{"id":"Seven"}]}',
    '{"wid":5,"title":"A","links":[{"id":"a"}]}',
    '{"wid":"+6","title":"Ünïcødé 漢字","links":[{"id":"A"}]}',
    '{"wid":8,"title":"Dup","title":"Last"}',
]

ENTITY_LINES = [
    "[",
    "",
    ",",
    "null,",
    '"deleted",',
    "{},",
    '{"type":"item","id":"Q1"',
    '{"type":"Item","id":"Q2"},',
    '{"type":null,"id":"Q3"},',
    '{"id":"Q4"},',
    '{"type":"item","id":"Q5","labels":[],"aliases":{"en":[{"value":"a"},{"value":"b"}],"zh":"x"},'
    '"sitelinks":{"enwiki":"Bare","zhwiki":{"title":"Z"},"enwikiquote":{"title":"Q"}},'
    '"claims":{"P1":[{"mainsnak":{"property":"P9","datavalue":{"value":{"entity-type":"item","numeric-id":"77"}}}},'
    '{"mainsnak":{"datavalue":{"value":{"entity-type":"item"}}}},{"rank":"normal"},"x",'
    '{"mainsnak":{"property":"P1","datavalue":{"value":"str"}}}],"P2":{"not":"a list"}},"lastrevid":"12"},',
    '{"type":"item","labels":{"en":{"value":"No id"}},"sitelinks":{"enwiki":{"title":"T "}},'
    '"claims":{"P3":[{"mainsnak":{"property":"P3","datavalue":{"value":{"entity-type":"item","numeric-id":3}}}}]}},',
    '{"type":"property","id":"P1","labels":{"en":{"value":"p"},"en-gb":{"value":"q"}},"sitelinks":[],"lastrevid":5}',
    "]",
]


def frame(spark, texts):
    return spark.createDataFrame(
        [(i, "f", t) for i, t in enumerate(texts)], "line_id bigint, dump_file string, line string"
    )


def as_rows(spark, texts):
    return [{"line_id": i, "dump_file": "f", "line": t} for i, t in enumerate(texts)]


def test_page_statuses_match_model(spark):
    got = sorted(tuple(r) for r in SP.validate_page_dump(frame(spark, PAGE_LINES)).collect())
    assert got == sorted(M.validate_page_dump(as_rows(spark, PAGE_LINES)))
    status = {r.line_id: r.status for r in SP.validate_page_dump(frame(spark, PAGE_LINES)).collect()}
    assert status[0] == status[1] == "blank"
    assert status[6] == "broken" and status[12] == "broken"
    assert status[8] == status[9] == status[10] == status[11] == "bad_wid"
    assert status[15] == "no_wid" and status[16] == "no_wid"


def test_other_white_space_is_not_blank(spark):
    found = SP.validate_page_dump(frame(spark, [" \t\r\n", "\f", "\v ", "\u00a0", "\u0085", "\n\n"])).orderBy("line_id").collect()
    assert [row.status for row in found] == ["blank", "broken", "broken", "broken", "broken", "blank"]


def test_page_scan_defaults(spark):
    rows = {r.line_id: r for r in SP.scan_page_dump(frame(spark, PAGE_LINES)).collect()}
    assert rows[0].wid == 0 and rows[0].title == "xxx"
    assert rows[7].wid == 7 and rows[7].n_links == 4
    assert rows[14].title == "12345" and rows[14].n_links == 0
    assert rows[19].wid == 6 and rows[19].title == "Ünïcødé 漢字"
    assert rows[20].title == "Last"
    assert 6 not in rows and 8 not in rows


def test_links_and_title_index(spark):
    pages = SP.read_pages(frame(spark, PAGE_LINES))
    links = sorted(tuple(r) for r in L.explode_links(pages).collect())
    assert (7, 1, 7, "x") in links and (7, 2, 7, "x") in links and (7, 3, 7, "x") in links
    assert sorted(links) == sorted(M.links(M.pages(as_rows(spark, PAGE_LINES))))
    index = {r.title: r.wid for r in L.title_index(pages).collect()}
    assert index["A"] == 5  # the last readable line titled A
    edges = sorted(tuple(r) for r in L.resolve_links(L.explode_links(pages), L.title_index(pages)).collect())
    assert edges == sorted(M.edges(M.pages(as_rows(spark, PAGE_LINES))))
    assert (18, 0, 0, 5) not in edges and (18, 0, 5, 0) in edges  # 'a' differs from 'A'


def test_entity_statuses_and_scan(spark):
    got = {r.line_id: r.status for r in SE.validate_entity_dump(frame(spark, ENTITY_LINES)).collect()}
    assert got[0] == "frame" and got[1] == "blank" and got[2] == "blank"
    assert got[3] == "not_object" and got[4] == "not_object" and got[5] == "no_type"
    assert got[6] == "broken" and got[7] == "other" and got[8] == "no_type" and got[9] == "no_type"
    assert got[10] == "item" and got[12] == "property"
    scan = sorted(tuple(r) for r in SE.scan_entity_dump(frame(spark, ENTITY_LINES)).collect())
    assert scan == sorted(M.scan_entity_dump(M.entities(as_rows(spark, ENTITY_LINES))))


def test_relationships_of_odd_claims(spark):
    ents = SE.read_entities(frame(spark, ENTITY_LINES))
    rels = sorted(tuple(r) for r in E.extract_relationships(ents).collect())
    assert rels == sorted([("Q5", "Q77", "P9"), ("Q5", "Q0", ""), ("00", "Q3", "P3")])


def test_cleaning_keeps_all_four_fields(spark):
    ents = SE.read_entities(frame(spark, ENTITY_LINES))
    rec = {r.id: json.loads(r.record) for r in E.property_records(ents).collect()}
    assert rec["P1"]["labels"] == {"en": {"value": "p"}}
    assert rec["P1"]["sitelinks"] == {} and rec["P1"]["aliases"] == {} and rec["P1"]["descriptions"] == {}
    sites = sorted(tuple(r) for r in E.entity_sitelinks(ents).collect())
    assert sites == [(10, "Q5", "enwiki", None), (10, "Q5", "zhwiki", "Z"), (11, None, "enwiki", "T ")]
    terms = sorted(tuple(r) for r in E.entity_terms(ents).collect())
    assert (10, "Q5", "aliases", "en", 1, "b") in terms
    assert not any(t[3] == "en-gb" for t in terms)
    keys = sorted(tuple(r) for r in E.item_title_keys(ents).collect())
    assert keys == [(11, None, "T ")]


def test_feed_application(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    # Messages made up for the test: a redelivered revision, a late older
    # revision, a delete, a truncated value and a new entity.
    feed = [
        (0, 0, t0 + 2 * hour, "Q1", '{"type":"item","id":"Q1","lastrevid":20}'),
        (0, 0, t0 + 2 * hour, "Q1", '{"type":"item","id":"Q1","lastrevid":20}'),
        (0, 1, t0 + hour, "Q1", '{"type":"item","id":"Q1","lastrevid":15}'),
        (1, 0, t0 + hour, "Q2", None),
        (1, 1, t0 + 3 * hour, "Q3", '{"type":"item","id":'),
        (1, 2, t0 + 3 * hour, None, '{"type":"property","id":"P9","lastrevid":1}'),
        (1, 3, t0, None, None),
    ]
    schema = "partition_no int, msg_offset bigint, msg_time timestamp, msg_key string, msg_value string"
    msgs = spark.createDataFrame(feed, schema)
    status = {(r.partition_no, r.msg_offset): r for r in SF.validate_entity_feed(msgs).collect()}
    assert status[(0, 0)].copies == 2 and status[(0, 0)].status == "revision" and status[(0, 0)].key_match
    assert status[(0, 1)].late and not status[(0, 0)].late
    assert status[(1, 0)].status == "delete" and status[(1, 1)].status == "broken"
    assert status[(1, 3)].status == "empty" and status[(1, 3)].late
    dump = frame(
        spark,
        [
            "[",
            '{"type":"item","id":"Q1","lastrevid":10},',
            '{"type":"item","id":"Q2","lastrevid":3},',
            '{"type":"item","id":"Q3","lastrevid":4},',
            '{"type":"item","id":"Q3","lastrevid":2}',
            "]",
        ],
    )
    heads = C.dump_heads(SE.read_entities(dump))
    current = C.apply_feed(heads, C.feed_heads(SF.parse_messages(SF.distinct_messages(msgs))))
    got = sorted(tuple(r) for r in current.select("id", "type", "lastrevid", "origin", "line_id").collect())
    assert got == [
        ("P9", "property", 1, "feed", None),
        ("Q1", "item", 20, "feed", None),
        ("Q3", "item", 4, "dump", 3),
    ]


def test_parse_json_records(spark):
    import pytest

    from entitygraph.sources.records import parse_json_records

    # Lines made up for the test, one of them truncated.
    df = frame(spark, ['{"a":1,"b":{"c":[1,2]}}', "[1]", "", '{"a":', '{"a":null}'])
    kept = {r.line_id: r.doc for r in parse_json_records(df, "line", "keep").collect()}
    assert set(kept[0]) == {"a", "b"} and kept[1] == {} and kept[2] == {} and kept[3] is None
    assert list(kept[4]) == ["a"]
    skipped = sorted(r.line_id for r in parse_json_records(df, "line", "skip").collect())
    assert skipped == [0, 1, 2, 4]
    with pytest.raises(Exception, match="not valid JSON"):
        parse_json_records(df, "line", "fail").collect()


def test_resolution_is_the_same_with_any_hot_set(spark):
    pages = SP.read_pages(frame(spark, PAGE_LINES))
    expected = sorted(M.edges(M.pages(as_rows(spark, PAGE_LINES))))
    for hot in (0, 1, 2, 1000):
        got = sorted(tuple(r) for r in L.resolve_links(L.explode_links(pages), L.title_index(pages), hot=hot).collect())
        assert got == expected, hot
    counts = L.link_counts(L.explode_links(pages))
    for hot in (0, 1):
        edges = sorted(tuple(r) for r in L.resolve_links(counts, L.title_index(pages), hot=hot, weight="links").collect())
        assert sum(n for n, _s, _d in edges) == len(expected)
