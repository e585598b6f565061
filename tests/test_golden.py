"""A small hand-made dump through the whole build, and PageRank on tiny graphs.

The five pages cover a repeated link, a dead link, a self-link, a string
wid, a page without out-links and an isolated page; the seven entities cover
language filtering, a non-item claim value, missing and mis-cased join keys,
an entity carrying its own title, and a type that reaches no output. The
expected weights follow from the delta recurrence by hand.
"""

from __future__ import annotations

import json

import pytest

from entitygraph.operators import rank as R
from entitygraph.plans import build as B

PAGES = [
    '{"wid":1,"title":"Alpha","links":[{"id":"Beta"},{"id":"Beta"},{"id":"Gamma"},{"id":"Nowhere"}]}',
    '{"wid":"2","title":"Beta","links":[{"id":"Gamma"}]}',
    '{"wid":3,"title":"Gamma","links":[{"id":"Alpha"},{"id":"Gamma"},{"id":"Delta"}]}',
    '{"wid":4,"title":"Delta","links":[]}',
    '{"wid":5,"title":"Island"}',
]

ENTITIES = [
    "[",
    '{"type":"item","id":"Q1","labels":{"en":{"value":"Alpha"},"zh":{"value":"阿尔法"},"zh-hans":{"value":"阿尔法"}},'
    '"descriptions":{"de":{"value":"Buchstabe"}},"aliases":{"en":[{"value":"A"}],"fr":[{"value":"Alfa"}]},'
    '"sitelinks":{"enwiki":{"title":"Alpha"},"enwikiquote":{"title":"Alpha"},"dewiki":{"title":"Alfa"}},'
    '"claims":{"P31":[{"mainsnak":{"property":"P31","datavalue":{"value":{"entity-type":"item","numeric-id":99}}}},'
    '{"rank":"deprecated","mainsnak":{"property":"P31","datavalue":{"value":{"entity-type":"item","numeric-id":99}}}}],'
    '"P18":[{"mainsnak":{"property":"P18","datavalue":{"value":"a.png"}}}],'
    '"P40":[{"mainsnak":{"property":"P40","snaktype":"novalue"}}],'
    '"P1687":[{"mainsnak":{"property":"P1687","datavalue":{"value":{"entity-type":"property","numeric-id":31}}}}]}},',
    '{"type":"item","id":"Q2","aliases":[],"sitelinks":{"zhwiki":{"title":"贝塔"}},'
    '"claims":{"P361":[{"mainsnak":{"property":"P361","datavalue":{"value":{"entity-type":"item","numeric-id":1}}}}]}},',
    '{"type":"item","id":"Q3","title":"Q3","lastrevid":7,"sitelinks":{"enwiki":{"title":"Gamma"}}},',
    '{"type":"item","id":"Q4","sitelinks":{"enwiki":{"title":"delta"}}},',
    '{"type":"item","id":"Q5","sitelinks":{"enwiki":{"title":"Island"}},"claims":[]},',
    '{"type":"property","id":"P31","datatype":"wikibase-item","labels":{"en":{"value":"instance of"},"de":{"value":"ist ein"}},'
    '"claims":{"P1629":[{"mainsnak":{"property":"P1629","datavalue":{"value":{"entity-type":"item","numeric-id":9}}}}]}},',
    '{"type":"lexeme","id":"L1"}',
    "]",
]

WEIGHTS = {0: 0.611166, 1: 0.917544, 2: 0.799386, 3: 1.754361, 4: 0.917544}


def lines(spark, texts, name):
    return spark.createDataFrame([(i, name, t) for i, t in enumerate(texts)], "line_id bigint, dump_file string, line string")


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden")) + "/"
    config = B.BuildConfig(output_base=base)
    folders = B.run_knowledge_graph_job(
        spark, lines(spark, PAGES, "pages"), lines(spark, ENTITIES, "entities"), config
    )
    rows = B.read_outputs(spark, folders).collect()
    out = {"properties": [], "relationships": [], "items": []}
    for r in rows:
        out[r.output].append(json.loads(r.record))
    return spark, config, folders, out


def test_relationships(outputs):
    _s, _c, _f, out = outputs
    rels = sorted((r["src"], r["dest"], r["property"]) for r in out["relationships"])
    assert rels == [("Q1", "Q99", "P31"), ("Q1", "Q99", "P31"), ("Q2", "Q1", "P361")]


def test_properties(outputs):
    _s, _c, _f, out = outputs
    assert len(out["properties"]) == 1
    p = out["properties"][0]
    assert p["id"] == "P31" and p["datatype"] == "wikibase-item"
    assert p["labels"] == {"en": {"value": "instance of"}}
    assert p["descriptions"] == {} and p["aliases"] == {} and p["sitelinks"] == {}
    assert list(p["claims"]) == ["P1629"]


def test_items(outputs):
    _s, _c, _f, out = outputs
    items = {r["id"]: r for r in out["items"]}
    assert sorted(items) == ["Q1", "Q3", "Q5"]
    q1, q3, q5 = items["Q1"], items["Q3"], items["Q5"]
    assert q1["wid"] == 1 and q1["title"] == "Alpha"
    assert q1["weight"] == pytest.approx(WEIGHTS[1], abs=1e-6)
    assert set(q1["labels"]) == {"en", "zh"} and q1["descriptions"] == {}
    assert set(q1["aliases"]) == {"en"} and set(q1["sitelinks"]) == {"enwiki"}
    assert len(q1["claims"]) == 4
    assert q3["title"] == "Q3" and q3["lastrevid"] == 7 and q3["wid"] == 3
    assert q3["weight"] == pytest.approx(WEIGHTS[3], abs=1e-6)
    assert q5["weight"] == 0.15 and q5["claims"] == []


def test_restart_keeps_complete_outputs(outputs):
    spark, config, folders, _out = outputs
    before = {o: sorted(r.value for r in spark.read.text(f).collect()) for o, f in folders.items()}
    again = B.run_knowledge_graph_job(
        spark, lines(spark, PAGES, "pages"), lines(spark, ENTITIES, "entities"), config
    )
    after = {o: sorted(r.value for r in spark.read.text(f).collect()) for o, f in again.items()}
    assert before == after


def test_unreadable_line_fails_by_default(spark, tmp_path):
    # A truncated page line, made up for the test.
    bad = PAGES + ['{"wid":6,"title":"Trunc']
    config = B.BuildConfig(output_base=str(tmp_path) + "/")
    with pytest.raises(B.UnreadableLinesError):
        B.run_knowledge_graph_job(spark, lines(spark, bad, "pages"), lines(spark, ENTITIES, "entities"), config)


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_golden_weights(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (1, 0), (2, 3), (3, 1), (3, 3), (3, 4)]
    pr = R.pagerank(edges(spark, pairs), 0.01)
    got = {r.wid: r.weight for r in pr.weights.collect()}
    assert got.keys() == WEIGHTS.keys()
    for k, v in WEIGHTS.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert pr.round_count == 8


@pytest.mark.parametrize(
    "pairs,rounds,expected",
    [
        ([(1, 2)], 2, {1: 0.701754, 2: 1.298246}),
        ([(2, 1), (3, 1), (4, 1)], 2, {1: 2.167939, 2: 0.610687, 3: 0.610687, 4: 0.610687}),
        ([(1, 2), (2, 3), (3, 1)], 18, {1: 1.0, 2: 1.0, 3: 1.0}),
    ],
)
def test_small_graphs(spark, pairs, rounds, expected):
    pr = R.pagerank(edges(spark, pairs), 0.01)
    got = {r.wid: r.weight for r in pr.weights.collect()}
    assert got == pytest.approx(expected, abs=1e-6)
    assert pr.round_count == rounds
    assert sum(got.values()) == pytest.approx(len(got))


def test_tolerance_above_reset_gives_one(spark):
    pr = R.pagerank(edges(spark, [(1, 2), (2, 3), (3, 1), (1, 3)]), 0.2)
    assert [r.weight for r in pr.weights.collect()] == pytest.approx([1.0, 1.0, 1.0])
    assert pr.round_count == 1


def test_tolerance_must_be_positive(spark):
    with pytest.raises(ValueError):
        R.pagerank(edges(spark, [(1, 2)]), 0.0)


def test_hot_sources_take_the_broadcast_path(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (1, 0), (2, 3), (3, 1), (3, 3), (3, 4)]
    # Every source with more than one distinct target counts as hot here.
    pr = R.pagerank(edges(spark, pairs), 0.01, hot_factor=10_000, hot_min_degree=1)
    got = {r.wid: r.weight for r in pr.weights.collect()}
    for k, v in WEIGHTS.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    rounds = {r.round_no: r for r in pr.rounds.collect()}
    assert rounds[len(rounds) - 1].forwarding == 0
    assert all(rounds[k].forwarding > 0 for k in range(len(rounds) - 1))
