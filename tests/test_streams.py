"""The feed read as a stream: several micro-batches, restarts, redelivery."""

from __future__ import annotations

import datetime as dt

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from entitygraph.operators import current as C
from entitygraph.operators import entities as E
from entitygraph.operators import offsets as OF
from entitygraph.sources import entities as SE
from entitygraph.sources import feed as SF
from entitygraph.streaming import current_table as CT
from entitygraph.streaming import feed_stream as FS
from entitygraph.streaming import keyed_table as KT
from entitygraph.streaming import outputs as O

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
H = dt.timedelta(hours=1)

# Feed messages made up for the test. The second file redelivers a message
# of the first, carries an older revision that arrives late, and deletes.
FIRST = [
    (0, 0, T0 + 3 * H, "Q1", '{"type":"item","id":"Q1","lastrevid":30,"claims":{"P1":[{"mainsnak":{"property":"P1","datavalue":{"value":{"entity-type":"item","numeric-id":7}}}}]}}'),
    (0, 1, T0 + H, "Q2", '{"type":"item","id":"Q2","lastrevid":5}'),
    (1, 0, T0 + H, "P5", '{"type":"property","id":"P5","lastrevid":2,"labels":{"en":{"value":"p"},"fr":{"value":"q"}}}'),
]
SECOND = [
    (0, 0, T0 + 3 * H, "Q1", FIRST[0][4]),
    (0, 2, T0 + 2 * H, "Q1", '{"type":"item","id":"Q1","lastrevid":20}'),
    (1, 1, T0 + 4 * H, "Q2", None),
    (1, 2, T0 + 4 * H, "Q9", '{"type":"item","id":'),
]
DUMP = [
    "[",
    '{"type":"item","id":"Q1","lastrevid":10},',
    '{"type":"item","id":"Q2","lastrevid":4},',
    '{"type":"item","id":"Q3","lastrevid":1}',
    "]",
]


def write_feed(path, rows):
    cols = list(zip(*rows))
    table = pa.table(
        {
            "partition_no": pa.array(cols[0], pa.int32()),
            "msg_offset": pa.array(cols[1], pa.int64()),
            "msg_time": pa.array(cols[2], pa.timestamp("us", tz="UTC")),
            "msg_key": pa.array(cols[3], pa.string()),
            "msg_value": pa.array(cols[4], pa.string()),
        }
    )
    pq.write_table(table, path)


def feed_frame(spark, rows):
    schema = "partition_no int, msg_offset bigint, msg_time timestamp, msg_key string, msg_value string"
    return spark.createDataFrame(rows, schema)


def test_upsert_over_batches_and_restarts(spark, tmp_path):
    feed_dir, run = tmp_path / "feed", tmp_path / "run"
    feed_dir.mkdir()
    dump = spark.createDataFrame([(i, "d", t) for i, t in enumerate(DUMP)], "line_id bigint, dump_file string, line string")
    heads = C.dump_heads(SE.read_entities(dump))
    table, ck, quarantine = str(run / "table"), str(run / "ck"), str(run / "quarantine")
    CT.start_table(heads, table)

    def run_stream():
        stream = FS.read_feed_stream(spark, str(feed_dir), max_files_per_trigger=1, pattern="*.parquet")
        CT.run_upsert(stream, table, ck, quarantine)

    write_feed(feed_dir / "f1.parquet", FIRST)
    run_stream()
    write_feed(feed_dir / "f2.parquet", SECOND)
    run_stream()
    run_stream()
    got = sorted(tuple(r) for r in CT.current_view(spark, table).drop("entity").collect())
    batch = C.apply_feed(heads, C.feed_heads(SF.parse_messages(SF.distinct_messages(feed_frame(spark, FIRST + SECOND)))))
    expected = sorted(tuple(r) for r in batch.drop("entity").collect())
    assert got == expected
    assert ("Q1", "item", 30, "feed", None) in got and not any(r[0] == "Q2" for r in got)
    assert spark.read.parquet(quarantine).count() == 1


def test_stream_outputs_do_not_repeat_after_restart(spark, tmp_path):
    feed_dir, run = tmp_path / "feed", tmp_path / "run"
    feed_dir.mkdir()
    sink, ck = str(run / "rows"), str(run / "ck")

    def run_stream():
        stream = FS.read_feed_stream(spark, str(feed_dir), max_files_per_trigger=1, pattern="*.parquet")
        FS.run_to_end(stream, FS.feed_relationships, sink, ck)

    write_feed(feed_dir / "f1.parquet", FIRST)
    run_stream()
    write_feed(feed_dir / "f2.parquet", SECOND)
    run_stream()
    run_stream()
    got = sorted(tuple(r) for r in FS.read_sink(spark, sink, "x int").collect())
    assert got == [(0, 0, "Q1", "Q7", "P1")]
    props_sink, props_ck = str(run / "props"), str(run / "props_ck")
    stream = FS.read_feed_stream(spark, str(feed_dir), pattern="*.parquet")
    FS.run_to_end(stream, FS.feed_properties, props_sink, props_ck)
    props = FS.read_sink(spark, props_sink, "x int").collect()
    assert len(props) == 1 and props[0].id == "P5" and '"fr"' not in props[0].record


def test_feed_table_written_as_a_folder(spark, tmp_path):
    feed_frame(spark, FIRST).write.parquet(str(tmp_path / "entity_feed.parquet"))
    sink, ck = str(tmp_path / "rows"), str(tmp_path / "ck")
    FS.run_to_end(FS.read_feed_stream(spark, str(tmp_path)), FS.feed_relationships, sink, ck)
    assert [tuple(r) for r in FS.read_sink(spark, sink, "x int").collect()] == [(0, 0, "Q1", "Q7", "P1")]


def item(id_, revision, title, type_="item"):
    return json.dumps({"type": type_, "id": id_, "lastrevid": revision, "sitelinks": {"enwiki": {"title": title}}})


@pytest.mark.parametrize("share", [0.5, 100])
def test_only_changed_items_are_rewritten(spark, tmp_path, monkeypatch, share):
    # Messages made up for the test, one file per micro-batch.
    monkeypatch.setattr(KT, "COMPACT_SHARE", share)
    batches = [
        [(0, 0, T0 + 5 * H, "Q1", item("Q1", 9, "b")), (0, 1, T0 + H, "Q4", item("Q4", 1, "a"))],
        [(0, 2, T0 + 2 * H, "Q1", item("Q1", 8, "a")), (0, 0, T0 + 5 * H, "Q1", item("Q1", 9, "b"))],  # late, and redelivered
        [(1, 0, T0 + 6 * H, "Q2", None), (1, 1, T0 + 6 * H, "Q3", item("Q3", 4, "a", "form"))],
        [(1, 2, T0 + 3 * H, "Q2", item("Q2", 7, "a"))],  # older than the delete
        [(1, 3, T0 + 7 * H, "Q3", item("Q3", 5, "none"))],
    ]
    dump = [("Q1", "item", 1, 0, "a"), ("Q2", "item", 1, 1, "a"), ("Q3", "item", 1, 2, "b"), ("Q5", "item", 1, 3, "b")]
    heads = spark.createDataFrame(dump, "id string, type string, lastrevid bigint, line_id bigint, entity string")
    pages = spark.createDataFrame([(1, "a", 0.5), (2, "b", 1.0), (3, "b", 1.5)], "wid bigint, title string, weight double")
    derive = lambda current: C.current_items(current.withColumnRenamed("entity", "title"), pages)
    output = O.Output(SE.enwiki_title(F.col("entity")), derive, "items", F.col("title"))
    feed_dir, run = tmp_path / "feed", str(tmp_path / "run")
    feed_dir.mkdir()

    def follow():
        stream = FS.read_feed_stream(spark, str(feed_dir), max_files_per_trigger=1, pattern="*.parquet")
        found = O.maintain_output(stream, heads, output, run)
        return {id_: sorted(row.wid for row in found.collect() if row.id == id_) for id_ in ("Q1", "Q2", "Q3", "Q4", "Q5")}

    expected = {"Q1": [2, 3], "Q2": [1], "Q3": [2, 3], "Q4": [1], "Q5": [2, 3]}
    changed = [{"Q1", "Q4"}, set(), {"Q2", "Q3"}, set(), {"Q3"}]
    for number, (rows, then) in enumerate(zip(batches, [{}, {}, {"Q2": [], "Q3": []}, {}, {}])):
        write_feed(feed_dir / f"f{number}.parquet", rows)
        expected |= then
        assert follow() == expected
        assert {row.id for row in KT.KeyedTable(spark, f"{run}/rows").change(number).collect()} == changed[number]
    assert follow() == expected


def test_offsets_are_kept_as_stretches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(OF, "SPAN", 4)
    received = [[0, 1, 2, 2, 7, 8, 9, 10, 11], [20, 3, 1, 8], [5, 4, 6, 6, 21]]
    seen, counts, state = [], Counter(), str(tmp_path / "state")
    run = FS.follow_offsets(state, lambda batch, number: seen.append(sorted(row.msg_offset for row in batch.collect())))
    for number, offsets in enumerate(received):
        batch = feed_frame(spark, [(3, offset, T0, None, None) for offset in offsets])
        counts.update(offsets)
        run(batch, number)
        run(batch, number)  # Repeated after a stop.
    assert seen[::2] == seen[1::2] == [[0, 1, 2, 7, 8, 9, 10, 11], [3, 20], [4, 5, 6, 21]]
    ranges = sorted(tuple(row) for row in FS.read_ranges(spark, state).select("first_offset", "last_offset", "deliveries").collect())
    assert ranges == [(0, 11, sum(n for offset, n in counts.items() if offset < 12)), (20, 21, 2)]
