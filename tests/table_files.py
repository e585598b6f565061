"""Reads the table folders that TEST_DATA_DIR holds.

These are ``sf0.001``, ``sf0.01`` and ``sf0.1``, and ``odd``, a copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest


def data_dir(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = Path(base) / name
    if not path.exists():
        pytest.skip(f"{path} does not exist")
    return str(path)


def read_rows(spark, tables_dir: str, name: str) -> list[dict]:
    return [r.asDict() for r in spark.read.parquet(f"{tables_dir}/{name}.parquet").collect()]
