"""Relationship periods and linked items, compared with plain-Python models and on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

import model as M
from entitygraph.operators import entities as E
from entitygraph.operators import history as H
from entitygraph.operators import items as I
from entitygraph.operators.skew import split_join
from entitygraph.plans import catalog
from entitygraph.sources import feed as SF
from pyspark.sql import functions as F
from table_files import data_dir, read_rows


def model_history(entity_lines, feed_rows):
    states = {}
    for id_, (_type, _rev, _origin, _line, entity) in M.current_entities(entity_lines, []).items():
        states[id_] = [(None, entity)]
    events = {}
    for row in M.distinct_messages(feed_rows)[0].values():
        time, key, value = row["msg_time"], row["msg_key"], row["msg_value"]
        if value is None:
            id_, entity, revision = key, None, -2
        else:
            ok, entity = M.loads(value)
            id_ = entity.get("id") if ok and isinstance(entity, dict) else None
            revision = entity.get("lastrevid") if isinstance(id_, str) else None
            revision = revision if M.is_int(revision) else -1
        if isinstance(id_, str):
            rank = (revision, row["partition_no"], row["msg_offset"])
            events.setdefault(id_, {}).setdefault(time, []).append((rank, entity))
    for id_, times in events.items():
        own = states.setdefault(id_, [(None, None)])
        own += [(time, max(times[time], key=lambda e: e[0])[1]) for time in sorted(times)]
    for id_, own in states.items():
        held = [set(M.relationships_of(e)) if e and e.get("type") == "item" else set() for _t, e in own]
        for relationship in set().union(*held):
            start = None
            for (time, _e), now, before in zip([*own, (None, None)], [*held, set()], [set(), *held]):
                if relationship in now and relationship not in before:
                    start = time
                if relationship in before and relationship not in now:
                    yield (*relationship, start, time)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_history_matches_model(spark, name):
    tables = data_dir(name)
    entity_lines, feed = (read_rows(spark, tables, t) for t in ("entity_lines", "entity_feed"))
    found = Counter(map(tuple, catalog.relationship_history(spark, tables).collect()))
    assert found == Counter(model_history(entity_lines, feed))
    now = {key[:3] for key in found if key[4] is None}
    assert now == set(map(tuple, catalog.current_relationships(spark, tables).collect()))


def test_late_equal_and_restated(spark):
    # Messages made up for the test: the second arrives late, two share a time, and one relationship comes back.
    time = lambda hour: dt.datetime(2026, 3, 2, hour)
    item = lambda revision, *targets: json.dumps({
        "type": "item", "id": "Q1", "lastrevid": revision,
        "claims": {"P1": [{"mainsnak": {"property": "P1", "datavalue": {"value": {"entity-type": "item", "numeric-id": t}}}} for t in targets]},
    })
    messages = [
        (0, 0, time(3), "Q1", item(3, 7)), (0, 1, time(1), "Q1", item(1, 7, 8)), (0, 2, time(2), "Q1", item(2, 9)),
        (1, 0, time(2), "Q1", item(9, 8)), (0, 3, time(5), "Q1", None),
    ]
    feed = spark.createDataFrame(messages, "partition_no int, msg_offset bigint, msg_time timestamp, msg_key string, msg_value string")
    parsed = SF.parse_messages(feed).withColumn("related", E.relationship_list(F.col("entity")))
    states = H.feed_states(parsed, "related")
    base = spark.createDataFrame([], "id string, related struct<src:string,targets:array<struct<dest:string,property:string>>>")
    found = {tuple(row) for row in H.relationship_history(base, states).collect()}
    assert found == {
        ("Q1", "Q7", "P1", time(1), time(2)), ("Q1", "Q8", "P1", time(1), time(3)), ("Q1", "Q7", "P1", time(3), time(5)),
    }


def test_split_join_is_a_join(spark):
    left = spark.createDataFrame([("hot", i) for i in range(50)] + [("both", i) for i in range(20)] + [("a", 1), (None, 1)], "k string, x int")
    right = spark.createDataFrame([("hot", 1)] + [("both", i) for i in range(30)] + [("a", 1), ("a", 2), ("b", 1), (None, 1)], "k string, y int")
    assert Counter(split_join(left, right, "k", 7).collect()) == Counter(left.join(right, "k").collect())


def model_linked(page_lines, entity_lines):
    titles, stated = {}, set()
    es = M.entities(entity_lines)
    for _line, id_, title in M.item_title_keys(es):
        if id_ is not None:
            titles.setdefault(title, set()).add(id_)
    for src, dest, _property in M.relationships(es):
        stated |= {(src, dest), (dest, src)}
    links = Counter()
    for page in M.pages(page_lines):
        for target in page["targets"]:
            for a in titles.get(page["title"], ()):
                links.update((a, b) for b in titles.get(target, ()) if a != b)
    return Counter((a, b, n, (a, b) in stated) for (a, b), n in links.items())


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_linked_items_match_model(spark, name):
    tables = data_dir(name)
    expected = model_linked(read_rows(spark, tables, "page_lines"), read_rows(spark, tables, "entity_lines"))
    assert expected and Counter(map(tuple, catalog.linked_items(spark, tables).collect())) == expected


def test_hot_titles_on_both_sides(spark):
    links = spark.createDataFrame([("t", "u", 3), ("t", "t", 2), ("v", "u", 1)], "title string, target string, links long")
    keys = spark.createDataFrame([(f"Q{i}", "t") for i in range(9)] + [(f"Q{i}", "u") for i in range(5, 20)] + [(None, "v")], "id string, title string")
    related = spark.createDataFrame([("Q1", "Q0")], "src string, dest string")
    found = {(row.src, row.dest): (row.links, row.stated) for row in I.linked_items(links, keys, related, 2).collect()}
    t, u = range(9), range(5, 20)
    expected = {(f"Q{a}", f"Q{b}"): (3 * (b in u) + 2 * (b in t), {a, b} == {0, 1}) for a in t for b in range(20) if a != b}
    assert found == expected
