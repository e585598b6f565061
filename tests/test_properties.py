"""Property tests: PageRank on random graphs, cleaning laws on random entities."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model as M
from entitygraph.operators import entities as E
from entitygraph.operators import rank as R
from entitygraph.session import session_conf
from entitygraph.sources import entities as SE

edge_lists = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None)
@given(pairs=edge_lists, tolerance=st.sampled_from([0.01, 0.05, 0.2]), parts=st.sampled_from(["1", "3", "8"]))
def test_pagerank_matches_model_and_laws(spark, pairs, tolerance, parts):
    with session_conf(spark, {"spark.sql.shuffle.partitions": parts}):
        pr = R.pagerank(spark.createDataFrame(pairs, "src bigint, dst bigint"), tolerance)
        got = {r.wid: r.weight for r in pr.weights.collect()}
    weights, rounds = M.pagerank(pairs, tolerance)
    assert got == pytest.approx(weights, rel=1e-9, abs=1e-12)
    assert sum(got.values()) == pytest.approx(len(got))
    assert pr.round_count == len(rounds)
    if tolerance >= 0.15:
        assert all(w == pytest.approx(1.0) for w in got.values())


lang = st.sampled_from(["en", "zh", "zh-hans", "de", "en-gb"])
term = st.fixed_dictionaries({"value": st.text(max_size=5)})
entity = st.fixed_dictionaries(
    {"type": st.sampled_from(["item", "property"]), "id": st.sampled_from(["Q1", "P2"])},
    optional={
        "labels": st.one_of(st.dictionaries(lang, term, max_size=4), st.just([])),
        "aliases": st.dictionaries(lang, st.lists(term, max_size=2), max_size=3),
        "sitelinks": st.dictionaries(st.sampled_from(["enwiki", "zhwiki", "enwikiquote", "dewiki"]), st.fixed_dictionaries({"title": st.text(max_size=4)}), max_size=3),
        "extra": st.integers(),
    },
)


@settings(max_examples=5, deadline=None)
@given(entities=st.lists(entity, min_size=1, max_size=6))
def test_cleaning_is_idempotent_and_keeps_unknown_fields(spark, entities):
    texts = [json.dumps(e, ensure_ascii=False) for e in entities]
    lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id bigint, dump_file string, line string")

    def cleaned(frame):
        ents = SE.read_entities(frame)
        return {r.line_id: r.r for r in ents.select("line_id", E.record_json(E.clean_entity(F.col("entity"))).alias("r")).collect()}

    once = cleaned(lines)
    again = spark.createDataFrame([(i, "f", r) for i, r in once.items()], "line_id bigint, dump_file string, line string")
    twice = {i: json.loads(r) for i, r in cleaned(again).items()}
    for i, e in enumerate(entities):
        first = json.loads(once[i])
        assert first == M.clean(e)
        assert twice[i] == first
        if "extra" in e:
            assert first["extra"] == e["extra"]
