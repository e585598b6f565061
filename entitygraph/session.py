"""Session settings and scratch space shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_json_semantics(spark: SparkSession) -> None:
    """Parse JSON objects with repeated keys as the last value winning.

    Spark's VARIANT parser rejects duplicate keys by default; the dumps are
    read by a lenient parser that keeps the last one, so a record with a
    repeated key is still a readable record.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Intermediate tables (PageRank rounds, materialised inputs) are written
    there so that a lost executor never loses state that cannot be
    recomputed. The folder must be visible to every executor, so no local
    temporary folder is substituted when it is unset.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the scratch root for one run."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size repartitioned tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore them."""
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
