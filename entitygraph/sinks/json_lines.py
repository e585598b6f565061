"""JSON-lines folders: one compact JSON record per line, in part files.

A folder is complete once Spark's file committer has written its
``_SUCCESS`` marker; a folder without it is the remains of an interrupted
write (part files or a ``_temporary`` folder) and can be rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies in a folder; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when `folder` holds a fully committed write."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS}")


def looks_interrupted(spark: SparkSession, folder: str) -> bool:
    """True when `folder` holds only what an interrupted Spark write leaves behind.

    That is part files, hidden or ``_``-prefixed entries (``_temporary``,
    checksums, markers) and nothing else, and no ``_SUCCESS`` marker.
    """
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name == SUCCESS:
            return False
        if not (name.startswith("part-") or name.startswith("_") or name.startswith(".")):
            return False
    return True


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting one of the same name)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_json_lines(records: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write the ``value`` column (JSON text) as an uncompressed JSON-lines folder."""
    records.select("value").write.mode(mode).option("compression", "none").text(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a JSON-lines folder, one ``value`` string per line."""
    return spark.read.text(folder)
