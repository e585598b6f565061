"""The feed carried into written outputs, and other jobs over the outputs, compared with the plain-Python model."""

from __future__ import annotations

import json
from collections import Counter

import pytest

import model as M
from entitygraph.plans import catalog
from entitygraph.plans import refresh as RF
from entitygraph.sources import tables as T
from table_files import data_dir, read_rows


def canonical(record):
    rounded = lambda v: int(v) if isinstance(v, float) and v.is_integer() else v
    record = {k: round(v, 7) if k == "weight" else rounded(v) for k, v in record.items()}
    return json.dumps(record, sort_keys=True)


def outputs(entities, pages, weights):
    es = [{"line_id": 0, "entity": e} for e in entities]
    yield from (("properties", canonical(record)) for _id, _datatype, record in M.property_records(es))
    yield from (("relationships", canonical(dict(zip(("src", "dest", "property"), r)))) for r in M.relationships(es))
    yield from (("items", canonical(row[-1])) for row in M.item_records(pages, weights, es))


def test_refresh_matches_model(spark):
    tables = data_dir("odd")
    pages, entity_lines, feed = (read_rows(spark, tables, t) for t in ("page_lines", "entity_lines", "entity_feed"))
    ps = M.pages(pages)
    weights, _rounds = M.pagerank([(s, d) for _l, _p, s, d in M.edges(ps)])
    before, after = (
        Counter(outputs([e[-1] for e in M.current_entities(entity_lines, rows).values()], ps, weights)) for rows in ([], feed)
    )
    changes = catalog.refresh_knowledge_graph_job(spark, tables).collect()
    added, removed = (
        Counter({(r.output, canonical(json.loads(r.record))): r.copies for r in changes if r.change == change})
        for change in ("added", "removed")
    )
    assert changes and added == after - before and removed == before - after


def test_changes_are_carried_into_records(spark):
    frame = lambda *records: spark.createDataFrame([(r,) for r in records], "value string")
    old = frame('{"a":1}', '{"a":1}', '{"a":1}', '{"b":"1.0"}', '{"c":2.50}')
    new = frame('{"a":1.0}', '{"b":"1"}', '{"c":2.5}', '{"d":10}', '{"d":10}')
    changes = RF.record_changes(old, new)
    assert {(r.change, r.record, r.copies) for r in changes.collect()} == {
        ("removed", '{"a":1}', 2), ("removed", '{"b":"1.0"}', 1), ("added", '{"b":"1"}', 1), ("added", '{"d":10}', 2),
    }
    written = old.unionByName(frame('{"other":0}', '{"other":0}'))
    found = Counter(row.value for row in RF.apply_changes(written, changes).collect())
    assert found == {'{"a":1}': 1, '{"c":2.50}': 1, '{"other":0}': 2, '{"b":"1"}': 1, '{"d":10}': 2}
    assert RF.record_changes(old, old).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_labelled_relationships(spark, name):
    tables = data_dir(name)
    entity_lines = read_rows(spark, tables, "entity_lines")
    es = M.entities(entity_lines)

    def label(id_):
        labels = (heads.get(id_) or {}).get("labels")
        for lang in ("en", "zh"):
            entry = labels.get(lang) if isinstance(labels, dict) else None
            if isinstance(entry, dict) and isinstance(entry.get("value"), str):
                return entry["value"]

    heads = {id_: row[-1] for id_, row in M.current_entities(entity_lines, []).items()}
    expected = Counter((s, d, p, label(s), label(d), label(p)) for s, d, p in M.relationships(es))
    assert Counter(map(tuple, catalog.labelled_relationships(spark, tables).collect())) == expected


def test_current_properties_and_offsets(spark):
    tables = data_dir("odd")
    entity_lines, feed = (read_rows(spark, tables, t) for t in ("entity_lines", "entity_feed"))
    expected = {
        (id_, M.str_or_none(e.get("datatype")), revision, canonical(M.clean(e)))
        for id_, (type_, revision, _o, _l, e) in M.current_entities(entity_lines, feed).items() if type_ == "property"
    }
    found = catalog.current_properties(spark, tables).collect()
    assert len(found) == len(expected)
    assert {(r.id, r.datatype, r.lastrevid, canonical(json.loads(r.record))) for r in found} == expected
    ranges = catalog.feed_offset_ranges(spark, tables).collect()
    offsets = {(row["partition_no"], row["msg_offset"]) for row in feed}
    assert sum(r.deliveries for r in ranges) == len(feed)
    assert {(r.partition_no, o) for r in ranges for o in range(r.first_offset, r.last_offset + 1)} == offsets
    assert all((r.partition_no, o) not in offsets for r in ranges for o in (r.first_offset - 1, r.last_offset + 1))


def test_items_followed_in_a_stream_have_their_records(spark):
    tables = data_dir("odd")
    pages, entity_lines, feed = (read_rows(spark, tables, t) for t in ("page_lines", "entity_lines", "entity_feed"))
    ps = M.pages(pages)
    weights, _rounds = M.pagerank([(s, d) for _l, _p, s, d in M.edges(ps)])
    current = [{"line_id": 0, "entity": e[-1]} for e in M.current_entities(entity_lines, feed).values()]
    expected = Counter(canonical(row[-1]) for row in M.item_records(ps, weights, current))
    found = catalog.stream_current_items(spark, tables).collect()
    assert Counter(canonical(json.loads(row.record)) for row in found) == expected


def test_build_from_text_files(spark, tmp_path):
    tables = data_dir("sf0.001")
    for name in (T.PAGE_LINES, T.ENTITY_LINES):
        lines = [row["line"] for row in sorted(read_rows(spark, tables, name), key=lambda row: row["line_id"])]
        assert not any("\n" in line or "\r" in line for line in lines)
        (tmp_path / name).mkdir()
        for part in range(0, len(lines), 400):
            text = "".join(f"{line}\n" for line in lines[part : part + 400])
            (tmp_path / name / f"{part:06}.txt").write_text(text, encoding="utf-8", newline="")
    found = catalog.build_from_text_dumps(spark, str(tmp_path / T.PAGE_LINES), str(tmp_path / T.ENTITY_LINES))
    whole = catalog.knowledge_graph_job(spark, tables)
    count = lambda rows: Counter((row.output, canonical(json.loads(row.record))) for row in rows.collect())
    assert count(found) == count(whole)
