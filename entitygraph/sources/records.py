"""Open records from a column of JSON text, for any line table.

The record is ``doc``, a ``map<string,variant>`` that keeps every top-level
field, whatever its shape. JSON that is not an object, and blank text, give
an empty record; text that is not valid JSON fails the job, is dropped, or
gives a NULL record, as the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitygraph.functions import json as J
from entitygraph.session import use_json_semantics

ON_ERROR = ("fail", "skip", "keep")


def parse_json_records(df: DataFrame, column: str = "line", on_error: str = "fail") -> DataFrame:
    """`df` with a ``doc`` column parsed from the JSON text in `column`."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    use_json_semantics(df.sparkSession)
    parsed = J.parse_once(df, column, list(df.columns))
    blank = F.coalesce(F.col(column).rlike(r"^\s*$"), F.lit(True))
    broken = ~blank & ~J.json_valid("_w")
    doc = F.when(~blank, J.as_map(J.json_value("_w")))
    empty = J.empty_variant_map()
    out = parsed.select(
        *df.columns,
        broken.alias("_broken"),
        F.when(broken, F.lit(None)).otherwise(F.coalesce(doc, empty)).alias("doc"),
    )
    if on_error == "fail":
        message = F.concat(F.lit(f"not valid JSON in column {column}: "), F.substring(F.col(column), 1, 80))
        out = out.withColumn("doc", F.when(F.col("_broken"), F.raise_error(message)).otherwise(F.col("doc")))
    elif on_error == "skip":
        out = out.filter(~F.col("_broken"))
    return out.drop("_broken")
