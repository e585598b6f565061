"""Raw text dumps read into line tables, with line ids in file order."""

from __future__ import annotations

from entitygraph.session import session_conf
from entitygraph.sources import entities as SE
from entitygraph.sources import pages as SP
from entitygraph.sources.text import read_dump_lines


def test_line_ids_follow_files_and_lines(spark, tmp_path):
    a = [f'{{"wid":{i},"title":"A{i}","links":[{{"id":"B{i}"}}]}}' for i in range(40)]
    b = [f'{{"wid":{100 + i},"title":"B{i}"}}' for i in range(25)]
    (tmp_path / "part-a.jsonl").write_text("\n".join(a) + "\n", encoding="utf-8")
    (tmp_path / "part-b.jsonl").write_text("\n".join(b) + "\n", encoding="utf-8")
    # Tiny splits, so each file is read by several tasks.
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "256", "spark.sql.files.openCostInBytes": "0"}):
        rows = read_dump_lines(spark, str(tmp_path)).collect()
    got = sorted((r.line_id, r.dump_file, r.line) for r in rows)
    expected = [(i, "part-a.jsonl", t) for i, t in enumerate(a)]
    expected += [(40 + i, "part-b.jsonl", t) for i, t in enumerate(b)]
    assert got == expected


def test_text_dumps_feed_the_readers(spark, tmp_path):
    (tmp_path / "pages.jsonl").write_text('{"wid":1,"title":"A"}\n{"wid":2,"title":"A"}\n', encoding="utf-8")
    entities = '[\n{"type":"item","id":"Q1"},\n{"type":"property","id":"P1"}\n]\n'
    (tmp_path / "entities.json").write_text(entities, encoding="utf-8")
    pages = SP.scan_page_dump(read_dump_lines(spark, str(tmp_path / "pages.jsonl")))
    assert sorted((r.line_id, r.wid) for r in pages.collect()) == [(0, 1), (1, 2)]
    ents = SE.scan_entity_dump(read_dump_lines(spark, str(tmp_path / "entities.json")))
    assert sorted((r.line_id, r.id, r.type) for r in ents.collect()) == [(1, "Q1", "item"), (2, "P1", "property")]
