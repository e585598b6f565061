"""Each job with reference SQL, compared with that SQL run by DuckDB.

The SQL files beside the catalog state what a job returns straight from the
three input tables; DuckDB runs them over the same Parquet files.
"""

from __future__ import annotations

import pytest

from table_files import data_dir
from entitygraph.plans import catalog, reference_sql
from test_jobs_vs_model import assert_rows

duckdb = pytest.importorskip("duckdb")

NAMES = sorted(reference_sql.all_queries())


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(tables_dir):
    c = duckdb.connect()
    for t in ("page_lines", "entity_lines", "entity_feed"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, con, tables_dir, name):
    df = getattr(catalog, name)(spark, tables_dir)
    expected = con.execute(reference_sql.query(name)).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_rows(got, [tuple(r) for r in expected])
