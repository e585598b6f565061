"""Every job over the real tables, compared with the plain-Python model.

The ``odd`` tables carry nulls, repeated rows and repeated keys; the
regular tables are covered by the comparisons with the reference SQL.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest

import model as M
from table_files import data_dir, read_rows
from entitygraph.operators import current as C
from entitygraph.operators import entities as E
from entitygraph.operators import items as I
from entitygraph.operators import rank as R
from entitygraph.plans import build as B
from entitygraph.plans import catalog
from entitygraph.sources import entities as SE
from entitygraph.sources import feed as SF
from entitygraph.sources import tables as T

SETS = ["odd"]


def _norm(v):
    """A sort key that ignores key order and float noise."""
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, repr(_norm(x))) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(repr(_norm(x)) for x in v)
    return v


def assert_rows(actual, expected):
    """Same multiset of rows; floats compared within relative 1e-9."""
    a = sorted(actual, key=lambda r: repr(tuple(_norm(x) for x in r)))
    e = sorted(expected, key=lambda r: repr(tuple(_norm(x) for x in r)))
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert M.approx_equal(list(x), list(y)), (x, y)


def collect(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


@pytest.fixture(scope="module", params=SETS)
def tables(request, spark):
    d = data_dir(request.param)
    return dict(
        dir=d,
        pages=read_rows(spark, d, "page_lines"),
        entities=read_rows(spark, d, "entity_lines"),
        feed=read_rows(spark, d, "entity_feed"),
    )


@pytest.fixture(scope="module")
def ranked(spark, tables):
    """One PageRank run per table set, shared by the jobs that weight pages."""
    return catalog.ranked_pages(spark, tables["dir"])


@pytest.fixture(scope="module")
def model_weights(tables):
    ps = M.pages(tables["pages"])
    return ps, M.pagerank([(s, d) for _l, _p, s, d in M.edges(ps)])


def test_validate_page_dump(spark, tables):
    assert_rows(collect(catalog.validate_page_dump(spark, tables["dir"])), M.validate_page_dump(tables["pages"]))


def test_scan_page_dump(spark, tables):
    ps = M.pages(tables["pages"])
    expected = [(p["line_id"], p["dump_file"], p["wid"], p["title"], len(p["targets"])) for p in ps]
    assert_rows(collect(catalog.scan_page_dump(spark, tables["dir"])), expected)


def test_title_index(spark, tables):
    idx = M.title_index(M.pages(tables["pages"]))
    assert_rows(collect(catalog.title_index(spark, tables["dir"])), list(idx.items()))


def test_explode_and_resolve_links(spark, tables):
    ps = M.pages(tables["pages"])
    assert_rows(collect(catalog.explode_links(spark, tables["dir"])), M.links(ps))
    assert_rows(collect(catalog.resolve_links(spark, tables["dir"])), M.edges(ps))


def test_link_graph_and_vertices(spark, tables):
    e = Counter((s, d) for _l, _p, s, d in M.edges(M.pages(tables["pages"])))
    out = Counter()
    for (s, _d), n in e.items():
        out[s] += n
    expected = [(s, d, n, n / out[s]) for (s, d), n in e.items()]
    assert_rows(collect(catalog.link_graph(spark, tables["dir"])), expected)
    inn, distinct = Counter(), Counter()
    for (s, d), n in e.items():
        inn[d] += n
        distinct[s] += 1
    verts = set(out) | set(inn)
    assert_rows(
        collect(catalog.graph_vertices(spark, tables["dir"])),
        [(v, out[v], inn[v], distinct[v]) for v in verts],
    )


def test_dead_links_and_duplicates(spark, tables):
    ps = M.pages(tables["pages"])
    titles = {p["title"] for p in ps}
    n, wids = Counter(), {}
    for _l, _i, w, t in M.links(ps):
        if t not in titles:
            n[t] += 1
            wids.setdefault(t, set()).add(w)
    assert_rows(collect(catalog.dead_links(spark, tables["dir"])), [(t, n[t], len(wids[t])) for t in n])
    idx = M.title_index(ps)
    lines, ws = Counter(), {}
    for p in ps:
        lines[p["title"]] += 1
        ws.setdefault(p["title"], set()).add(p["wid"])
    expected = [(t, c, len(ws[t]), idx[t]) for t, c in lines.items() if c >= 2]
    assert_rows(collect(catalog.duplicate_page_titles(spark, tables["dir"])), expected)


def test_approx_top_link_targets(spark, tables):
    ls = M.links(M.pages(tables["pages"]))
    counts = Counter(t for *_x, t in ls)
    n = len(ls)
    got = {t: est for t, est in collect(catalog.approx_top_link_targets(spark, tables["dir"]))}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * n


def test_pagerank_and_rounds(spark, ranked, model_weights):
    _ps, (weights, rounds) = model_weights
    assert_rows(collect(ranked.pagerank.weights), list(weights.items()))
    assert_rows(collect(ranked.pagerank.rounds), rounds)
    assert ranked.pagerank.round_count == len(rounds)


def test_rank_and_top_pages(spark, ranked, model_weights):
    ps, (weights, _rounds) = model_weights
    lines = M.rank_pages(ps, weights)
    assert_rows(collect(ranked.weighted), lines)
    pairs = {(w, t): x for _l, w, t, x in lines if w != 0}
    top = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:100]
    got = collect(R.top_pages_by_weight(ranked.weighted, 100))
    assert [r[0] for r in sorted(got)] == list(range(1, len(top) + 1))
    assert_rows([r[1:] for r in got], [(w, t, x) for (w, t), x in top])


def test_scan_and_validate_entity_dump(spark, tables):
    es = M.entities(tables["entities"])
    assert_rows(collect(catalog.scan_entity_dump(spark, tables["dir"])), M.scan_entity_dump(es))
    expected = []
    for r in tables["entities"]:
        s, v = M.classify_entity(r["line"])
        key = (M.enwiki_title(v) is not None) if s == "item" else None
        expected.append((r["line_id"], r["dump_file"], s, key))
    assert_rows(collect(catalog.validate_entity_dump(spark, tables["dir"])), expected)


def test_entity_type_profile(spark, tables):
    es = M.entities(tables["entities"])
    n, k, ids = Counter(), Counter(), {}
    for x in es:
        t = M.str_or_none(x["entity"].get("type"))
        n[t] += 1
        k[t] += M.enwiki_title(x["entity"]) is not None
        i = M.str_or_none(x["entity"].get("id"))
        ids.setdefault(t, set())
        if i is not None:
            ids[t].add(i)
    expected = [(t, n[t], k[t], len(ids[t])) for t in n]
    assert_rows(collect(catalog.entity_type_profile(spark, tables["dir"])), expected)


def test_entity_terms_and_sitelinks(spark, tables):
    es = M.entities(tables["entities"])
    terms, sites = [], []
    for x in es:
        e = x["entity"]
        i = M.str_or_none(e.get("id"))
        c = M.clean(e)
        for f in ("labels", "descriptions"):
            for lang, entry in c[f].items():
                val = entry.get("value") if isinstance(entry, dict) else None
                terms.append((x["line_id"], i, f, lang, 0, None if val is None else M.text_of(val)))
        for lang, lst in c["aliases"].items():
            if isinstance(lst, list):
                for pos, entry in enumerate(lst):
                    val = entry.get("value") if isinstance(entry, dict) else None
                    terms.append((x["line_id"], i, "aliases", lang, pos, None if val is None else M.text_of(val)))
        for site, entry in c["sitelinks"].items():
            t = entry.get("title") if isinstance(entry, dict) else None
            sites.append((x["line_id"], i, site, t if isinstance(t, str) else None))
    assert_rows(collect(catalog.entity_terms(spark, tables["dir"])), terms)
    assert_rows(collect(catalog.entity_sitelinks(spark, tables["dir"])), sites)


def test_relationships_and_reports(spark, tables):
    es = M.entities(tables["entities"])
    rels = M.relationships(es)
    assert_rows(collect(catalog.export_relationships(spark, tables["dir"])), rels)
    by_prop = {}
    for s, d, p in rels:
        by_prop.setdefault(p, []).append((s, d))
    expected = [(p, len(v), len({s for s, _ in v}), len({d for _, d in v})) for p, v in by_prop.items()]
    assert_rows(collect(catalog.relationship_property_counts(spark, tables["dir"])), expected)
    by_dest = {}
    for s, d, _p in rels:
        by_dest.setdefault(d, []).append(s)
    ranked = sorted(by_dest.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:50]
    expected = [(i + 1, d, len(v), len(set(v))) for i, (d, v) in enumerate(ranked)]
    assert_rows(collect(catalog.top_relationship_targets(spark, tables["dir"])), expected)
    ids = {x["entity"].get("id") for x in es if isinstance(x["entity"].get("id"), str)}
    assert_rows(collect(catalog.dangling_relationships(spark, tables["dir"])), [r for r in rels if r[1] not in ids])


def test_item_keys_unmatched_and_pages_without_item(spark, tables):
    es = M.entities(tables["entities"])
    keys = M.item_title_keys(es)
    assert_rows(collect(catalog.item_title_keys(spark, tables["dir"])), keys)
    ps = M.pages(tables["pages"])
    titles = {p["title"] for p in ps}

    def norm(t):
        t = t.replace("_", " ").strip()
        return t[:1].lower() + t[1:]

    norms = {norm(t) for t in titles}
    expected = [(l, i, t, norm(t) in norms) for l, i, t in keys if t not in titles]
    assert_rows(collect(catalog.unmatched_items(spark, tables["dir"])), expected)
    idx = M.title_index(ps)
    lines = Counter(p["title"] for p in ps)
    named = {t for _l, _i, t in keys}
    expected = [(t, idx[t], c) for t, c in lines.items() if t != "xxx" and t not in named]
    assert_rows(collect(catalog.pages_without_item(spark, tables["dir"])), expected)


def test_export_properties(spark, tables):
    es = M.entities(tables["entities"])
    got = [(i, d, json.loads(r)) for i, d, r in collect(catalog.export_properties(spark, tables["dir"]))]
    assert_rows(got, M.property_records(es))


def test_export_items_and_merged_fields(spark, tables, ranked, model_weights):
    ps, (weights, _rounds) = model_weights
    es = M.entities(tables["entities"])
    expected = M.item_records(ps, weights, es)
    keyed = E.keyed_items(SE.read_entities(T.read_entity_lines(spark, tables["dir"])))
    rows = I.item_records(ranked.weighted, keyed)
    got = [(i, w, t, x, json.loads(r)) for i, w, t, x, r in collect(rows)]
    assert_rows(got, expected)
    fields = []
    for x in es:
        e = x["entity"]
        if e.get("type") != "item" or M.enwiki_title(e) is None:
            continue
        for _l, wid, title, weight in M.rank_pages(ps, weights):
            if title != M.enwiki_title(e):
                continue
            rec = {"wid": wid, "title": title, "weight": weight}
            rec.update(M.clean(e))
            for f in ("wid", "title", "weight"):
                fields.append((M.str_or_none(e.get("id")), wid, f, "item" if f in e else "page", rec[f]))
    got = [
        (i, w, f, src, json.loads(v))
        for i, w, f, src, v in collect(I.merged_item_fields(ranked.weighted, keyed))
    ]
    assert_rows(got, fields)


def test_knowledge_graph_job(spark, tables):
    ps = M.pages(tables["pages"])
    weights, _ = M.pagerank([(s, d) for _l, _p, s, d in M.edges(ps)])
    es = M.entities(tables["entities"])
    expected = [("properties", r) for _i, _d, r in M.property_records(es)]
    expected += [("relationships", {"src": s, "dest": d, "property": p}) for s, d, p in M.relationships(es)]
    expected += [("items", r[4]) for r in M.item_records(ps, weights, es)]
    got = [(o, json.loads(r)) for o, r in collect(catalog.knowledge_graph_job(spark, tables["dir"]))]
    assert_rows(got, expected)


def test_feed_validation(spark, tables):
    msgs, copies = M.distinct_messages(tables["feed"])
    expected = []
    for (p, o), r in msgs.items():
        v, k = r["msg_value"], r["msg_key"]
        match = None
        if v is None:
            status = "delete" if k is not None else "empty"
        else:
            ok, e = M.loads(v)
            if not ok:
                status = "broken"
            elif not isinstance(e, dict):
                status = "not_object"
            else:
                status = "revision"
                i = e.get("id") if isinstance(e.get("id"), str) else None
                match = None if (k is None or i is None) else k == i
        late = any(
            q == p and o2 < o and r2["msg_time"] > r["msg_time"] for (q, o2), r2 in msgs.items()
        )
        expected.append((p, o, copies[(p, o)], status, match, late))
    assert_rows(collect(catalog.validate_entity_feed(spark, tables["dir"])), expected)


def test_apply_feed_and_current_outputs(spark, tables, ranked, model_weights):
    cur = M.current_entities(tables["entities"], tables["feed"])
    expected = [(i, t, lr, origin, line) for i, (t, lr, origin, line, _e) in cur.items()]
    assert_rows(collect(catalog.apply_entity_feed(spark, tables["dir"])), expected)
    rels = [r for _i, (t, _lr, _o, _l, e) in cur.items() if t == "item" for r in M.relationships_of(e)]
    assert_rows(collect(catalog.current_relationships(spark, tables["dir"])), rels)
    ps, (weights, _rounds) = model_weights
    by_title = {}
    for i, (t, lr, _o, _l, e) in cur.items():
        key = M.enwiki_title(e) if t == "item" else None
        if key is not None:
            by_title.setdefault(key, []).append((i, lr))
    expected = [
        (i, lr, wid, title, w)
        for _l, wid, title, w in M.rank_pages(ps, weights)
        for i, lr in by_title.get(title, [])
    ]
    got = catalog.current_items(spark, tables["dir"])
    assert_rows(collect(got), expected)


def test_streams_match_batch_model(spark, tables):
    msgs, _ = M.distinct_messages(tables["feed"])
    rels, props = [], []
    for (p, o), r in msgs.items():
        if r["msg_value"] is None:
            continue
        ok, e = M.loads(r["msg_value"])
        if not ok or not isinstance(e, dict):
            continue
        if e.get("type") == "item":
            rels += [(p, o, *x) for x in M.relationships_of(e)]
        if e.get("type") == "property":
            lr = e.get("lastrevid") if M.is_int(e.get("lastrevid")) else None
            props.append((p, o, M.str_or_none(e.get("id")), lr, M.clean(e)))
    assert_rows(collect(catalog.stream_feed_relationships(spark, tables["dir"])), rels)
    got = [(p, o, i, lr, json.loads(rec)) for p, o, i, lr, rec in collect(catalog.stream_feed_properties(spark, tables["dir"]))]
    assert_rows(got, props)


def test_graph_size_estimate(spark, tables):
    ps = M.pages(tables["pages"])
    es = M.entities(tables["entities"])
    edges = M.edges(ps)
    exact = {
        "page_titles": len({p["title"] for p in ps}),
        "vertices": len({s for _l, _p, s, _d in edges} | {d for _l, _p, _s, d in edges}),
        "entity_ids": len({x["entity"].get("id") for x in es if isinstance(x["entity"].get("id"), str)}),
        "relationship_targets": len({d for _s, d, _p in M.relationships(es)}),
    }
    got = dict(collect(catalog.graph_size_estimate(spark, tables["dir"])))
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * v, (k, got[k], v)
