"""Redirect chains, names of items and facts, compared with plain walks over the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import model as M
from entitygraph.operators import names as N
from entitygraph.operators import redirects as RD
from entitygraph.plans import catalog
from entitygraph.session import new_scratch_dir
from table_files import data_dir, read_rows


def walk_redirects(titles):
    """titles: title -> (wid, redirect or None)."""
    for start, (_, target) in titles.items():
        seen, hops = {start}, 1
        if target is None:
            continue
        while target not in seen and titles.get(target, (None, None))[1] is not None:
            seen.add(target)
            target, hops = titles[target][1], hops + 1
        yield (start, None, None, None) if target in seen else (start, target, titles.get(target, (None,))[0], hops)


def follow(spark, titles):
    rows = [(title, wid, target) for title, (wid, target) in titles.items()]
    table = spark.createDataFrame(rows, "title string, wid bigint, redirect string")
    return Counter(map(tuple, RD.follow_redirects(table, new_scratch_dir(spark, "redirects")).collect()))


def test_redirect_chains_and_circles(spark):
    titles = {f"c{i}": (i, f"c{i + 1}") for i in range(21)} | {"c21": (21, None), "c 21": (22, "C21")}
    titles |= {"own": (30, "own"), "to own": (31, "own"), "x": (32, "y"), "y": (33, "z"), "z": (34, "x"), "w": (35, "y")}
    titles |= {f"hot{i}": (100 + i, "c5") for i in range(50)}
    assert follow(spark, titles) == Counter(walk_redirects(titles))
    assert not follow(spark, {"a": (1, None)})


def test_redirects_of_the_dump(spark):
    tables = data_dir("odd")
    last = {}
    for row in sorted(read_rows(spark, tables, "page_lines"), key=lambda r: r["line_id"]):
        status, wid, title, _, _ = M.classify_page(row["line"])
        if status not in ("broken", "bad_wid"):
            page = M.loads(row["line"])[1]
            last[title] = (wid, M.str_or_none(page.get("redirect")) if isinstance(page, dict) else None)
    assert Counter(map(tuple, catalog.redirect_targets(spark, tables).collect())) == Counter(walk_redirects(last))


def facts(entity):
    claims = entity.get("claims")
    for statements in claims.values() if isinstance(claims, dict) else ():
        for s in statements if isinstance(statements, list) else ():
            snak = s.get("mainsnak") if isinstance(s, dict) else None
            data = snak.get("datavalue") if isinstance(snak, dict) else None
            if not isinstance(data, dict):
                continue
            value = data.get("value")
            if not (isinstance(value, dict) and value.get("entity-type") == "item"):
                source, named = (M.text_of(v) if v is not None else d for v, d in ((entity.get("id"), "00"), (snak.get("property"), "")))
                yield source, named, M.str_or_none(data.get("type")), value


def test_facts_are_all_other_statements(spark):
    tables = data_dir("odd")
    entities = [x["entity"] for x in M.entities(read_rows(spark, tables, "entity_lines"))]
    as_key = lambda row: (*row[:3], json.dumps(row[3], sort_keys=True))
    expected = Counter(as_key(f) for e in entities if e.get("type") == "item" for f in facts(e))
    rows = catalog.export_item_facts(spark, tables).collect()
    assert expected and Counter(as_key((*r[:3], r[3] and json.loads(r[3]))) for r in rows) == expected
    assert all(r.value != "null" for r in rows)


def test_names_of_the_dump(spark, tmp_path):
    tables = data_dir("odd")
    pages, lines = M.pages(read_rows(spark, tables, "page_lines")), read_rows(spark, tables, "entity_lines")
    weights, _ = M.pagerank([(src, dst) for _, _, src, dst in M.edges(pages)])
    by_title = defaultdict(float)
    for _, _, title, weight in M.rank_pages(pages, weights):
        by_title[title] = max(by_title[title], weight)
    labels = {}
    for id_, (type_, _, _, _, entity) in M.current_entities(lines, []).items():
        if type_ != "item":
            continue
        kept, weight = M.clean(entity), by_title.get(M.enwiki_title(entity), 0.15)
        terms = [(t, True) for t in kept["labels"].values()]
        terms += [(t, False) for ts in kept["aliases"].values() if isinstance(ts, list) for t in ts]
        for term, is_label in terms:
            value = term.get("value") if isinstance(term, dict) else None
            if value not in (None, ""):
                key = (M.text_of(value), id_)
                labels[key] = (labels.get(key, (False,))[0] or is_label, weight)
    total = defaultdict(float)
    for (name, _), (_, weight) in labels.items():
        total[name] += weight
    path = str(tmp_path / "names")
    found = {(r["name"], r.id): (r.is_label, r.weight, r.share) for r in catalog.entity_lookup_job(spark, tables, path).collect()}
    assert found.keys() == labels.keys()
    for (name, id_), (is_label, weight) in labels.items():
        assert found[name, id_] == (is_label, pytest.approx(weight), pytest.approx(weight / total[name]))
    name = max(total, key=lambda n: sum(n == other for other, _ in labels))
    assert {r.id for r in N.look_up(spark, path, name).collect()} == {id_ for other, id_ in labels if other == name}
    assert spark.read.parquet(path).where(F.col("name") == name).select("bucket").distinct().count() == 1
