"""Inherited classes and titles one character apart, compared with walks over all pairs."""

from __future__ import annotations

from collections import Counter

import model as M
from entitygraph.operators import classes as CL
from entitygraph.operators import fuzzy_titles as FT
from entitygraph.plans import catalog
from entitygraph.session import new_scratch_dir
from table_files import data_dir, read_rows


def walk_classes(relationships):
    above = {}
    for src, dest, property_ in relationships:
        if property_ in ("P31", "P279"):
            above.setdefault(src, set()).add(dest)
    for start in above:
        seen, level, depth = {start}, {start}, 0
        while level := {c for id_ in level for c in above.get(id_, ())} - seen:
            depth += 1
            seen |= level
            yield from ((start, c, depth) for c in level)


def test_classes_with_cycles(spark):
    rows = [("a", "b", "P31"), ("a", "b", "P31"), ("b", "c", "P279"), ("c", "d", "P279"), ("d", "b", "P279"), ("a", "d", "P279"), ("d", "d", "P31"), ("d", "e", "P5")]
    table = spark.createDataFrame(rows, "src string, dest string, property string")
    found = CL.item_classes(table, new_scratch_dir(spark, "classes")).collect()
    assert Counter(map(tuple, found)) == Counter(walk_classes(rows))
    assert CL.item_classes(table.limit(0), new_scratch_dir(spark, "classes")).count() == 0


def test_classes_of_the_dump(spark):
    tables = data_dir("odd")
    expected = Counter(walk_classes(M.relationships(M.entities(read_rows(spark, tables, "entity_lines")))))
    assert Counter(map(tuple, catalog.item_classes(spark, tables).collect())) == expected


def apart(a, b):
    """True if one inserted, removed or replaced character makes the titles equal."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_titles_one_character_apart(spark):
    left = ["", "a", "ab", "abc", "ba", "aab", "日本語", "🙂x", "x" * 400, "a_b", "a b "]
    right = ["", "b", "ab", "abb", "bac", "aaab", "日本", "日木語", "🙃x", "x" * 401, "x" * 402, "a b", "A b"]
    frame = lambda titles: spark.createDataFrame([(t,) for t in titles], "title string")
    found = Counter(map(tuple, FT.one_character_apart(frame(left), frame(right)).collect()))
    assert found == Counter((a, b) for a in left for b in right if apart(a, b))


def test_fuzzy_matches_of_the_dump(spark):
    tables = data_dir("sf0.001")
    index = M.title_index(M.pages(read_rows(spark, tables, "page_lines")))
    keys = M.item_title_keys(M.entities(read_rows(spark, tables, "entity_lines")))
    expected = Counter(
        (line, id_, title, page, wid) for line, id_, title in keys if title not in index for page, wid in index.items() if apart(title, page)
    )
    assert expected and Counter(map(tuple, catalog.fuzzy_title_matches(spark, tables).collect())) == expected
