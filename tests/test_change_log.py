"""The log of daily changes, compared with the entities as they were after each day."""

from __future__ import annotations

import datetime as dt
import json

import model as M
from entitygraph.plans import catalog
from entitygraph.streaming import change_log as CG
from table_files import data_dir, read_rows


def daily_changes(entity_lines, feed):
    """(day, id) -> (change, lastrevid, entity), from the whole state before and after each day."""
    messages = list(M.distinct_messages(feed)[0].values())
    before, out = M.current_entities(entity_lines, []), {}
    for day in sorted({r["msg_time"].date() for r in messages}):
        after = M.current_entities(entity_lines, [r for r in messages if r["msg_time"].date() <= day])
        for r in messages:
            if r["msg_time"].date() != day:
                continue
            value = None if r["msg_value"] is None else M.loads(r["msg_value"])[1]
            id_ = r["msg_key"] if r["msg_value"] is None else value.get("id") if isinstance(value, dict) else None
            if isinstance(id_, str) and (id_ in before or id_ in after):
                change = "inserted" if id_ not in before else "updated" if id_ in after else "deleted"
                _, revision, _, _, entity = after.get(id_, (None,) * 5)
                out[day, id_] = change, revision, entity
        before = after
    return out


def as_dict(rows):
    found = {(r.day, r.id): (r.change, r.lastrevid, r.record and json.loads(r.record)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_changes_of_the_feed(spark, tmp_path):
    tables = data_dir("odd")
    expected = daily_changes(read_rows(spark, tables, "entity_lines"), read_rows(spark, tables, "entity_feed"))
    assert {change for change, _, _ in expected.values()} == {"inserted", "updated", "deleted"}
    for _ in range(2):  # The second run finds nothing new.
        assert as_dict(catalog.entity_change_log(spark, tables, str(tmp_path)).collect()) == expected


def test_late_and_repeated_messages(spark, tmp_path):
    time = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    revision = lambda id_, n: json.dumps({"id": id_, "type": "item", "lastrevid": n})
    first = [(0, 1, time(1, 5), "Q1", revision("Q1", 3)), (0, 2, time(3, 0), "Q1", revision("Q1", 5)), (0, 3, time(3, 1), "Q9", None)]
    # Late for the first day, a delete on the day between, and a message that comes again.
    second = [(0, 4, time(1, 23), "Q1", revision("Q1", 4)), (0, 5, time(2, 0), "Q1", None), first[0]]
    base = spark.createDataFrame([("Q1",)], "id string")
    schema = "partition_no int, msg_offset bigint, msg_time timestamp, msg_key string, msg_value string"
    run, log = CG.log_batch(str(tmp_path)), lambda: as_dict(CG.read_log(spark, str(tmp_path), base).collect())
    short = lambda: {(day.day, id_): found[:2] for (day, id_), found in log().items()}
    run(spark.createDataFrame(first, schema), 0)
    assert short() == {(1, "Q1"): ("updated", 3), (3, "Q1"): ("updated", 5)}
    for _ in range(2):  # A batch may be repeated after a stop.
        run(spark.createDataFrame(second, schema), 1)
        assert short() == {(1, "Q1"): ("updated", 4), (2, "Q1"): ("deleted", None), (3, "Q1"): ("inserted", 5)}
