"""Lookups where one key holds a third of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from entitygraph.operators.skew import hot_keys, lookup
from entitygraph.session import session_conf


def test_lookup_with_a_dominant_key(spark):
    # One key carries a third of the rows; key 7 is missing from the table.
    facts = [(i, 1 if i % 3 == 0 else i % 11) for i in range(600)]
    table = [(k, f"v{k}") for k in range(0, 11) if k != 7]
    f = spark.createDataFrame(facts, "row long, key long")
    t = spark.createDataFrame(table, "key long, value string")
    expected = sorted((r, k, None if k == 7 else f"v{k}") for r, k in facts)
    for hot in (0, 1, 3, 1000):
        got = sorted(tuple(x) for x in lookup(f, t, "key", hot).select("row", "key", "value").collect())
        assert got == expected, hot
    assert [r.key for r in hot_keys(f, "key", 1).collect()] == [1]


def test_hot_rows_stay_out_of_the_shuffle(spark):
    facts = [(i, 1 if i % 2 else None if i % 4 else i) for i in range(800)]
    f = spark.createDataFrame(facts, "row long, key long").repartition(8, "row")
    t = spark.createDataFrame([(k, "v") for k in range(800)], "key long, value string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    with session_conf(spark, settings):
        parts = lookup(f, t, "key", 1).groupBy(F.spark_partition_id()).count().collect()
        plain = lookup(f, t, "key", 0).groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in parts) == len(facts)
    assert max(n for _, n in plain) >= 400
    assert max(n for _, n in parts) < 150
