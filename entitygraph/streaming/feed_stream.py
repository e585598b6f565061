"""The change feed read as a stream: relationships and property records per revision.

A message ``(partition_no, msg_offset)`` counts once, whichever micro-batch its
copies land in: what has been received is kept as stretches of offsets
(`entitygraph.operators.offsets`), which stay few however long the stream runs. Each micro-batch is written with ``foreachBatch`` to
its own folder ``batch_id=N`` in overwrite mode: a batch replayed after a
restart from the checkpoint replaces its own earlier attempt, so the sink
holds every row exactly once. When a broker list is given the same rows are
sent, without key, to the output's topic (at-least-once).

The result does not depend on batch boundaries or arrival order: each
message's rows depend on that message alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitygraph.operators import entities as E
from entitygraph.operators import offsets as OF
from entitygraph.sinks import json_lines as JL
from entitygraph.sinks import kafka as K
from entitygraph.sources import feed as SF
from entitygraph.sources.tables import ENTITY_FEED

FEED_FILE = f"{ENTITY_FEED}.parquet"
FEED_SCHEMA = "partition_no int, msg_offset bigint, msg_time timestamp, msg_key string, msg_value string"


def read_feed_stream(
    spark: SparkSession,
    tables_dir: str,
    max_files_per_trigger: int | None = None,
    pattern: str = FEED_FILE,
) -> DataFrame:
    """The feed as a streaming source: files matching `pattern` in `tables_dir`.

    Each new matching file is new messages; `max_files_per_trigger` bounds
    how many files one micro-batch takes.
    """
    folder = f"{tables_dir.rstrip('/')}/{pattern}"
    if JL.is_folder(spark, folder):
        # The feed table written as a folder of part files: stream that folder.
        tables_dir, pattern = folder, "*.parquet"
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)


def feed_relationships(messages: DataFrame) -> DataFrame:
    """partition_no, msg_offset, src, dest, property for each item revision."""
    parsed = SF.parse_messages(messages).filter(F.col("status") == "revision")
    return E.extract_relationships(parsed, keep=SF.MESSAGE_KEY)


def feed_properties(messages: DataFrame, languages: Sequence[str] = E.DEFAULT_LANGUAGES) -> DataFrame:
    """partition_no, msg_offset, id, lastrevid and the cleaned record for each property revision."""
    parsed = SF.parse_messages(messages).filter(F.col("status") == "revision")
    return E.select_properties(parsed).select(
        *SF.MESSAGE_KEY,
        "id",
        "lastrevid",
        E.record_json(E.clean_entity(F.col("entity"), languages)).alias("record"),
    )


def follow_offsets(state: str, then: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives `then` each message once, and keeps the stretches of offsets received.

    The stretches after each batch are written below `state`. A batch that is
    repeated after a stop reads those before it, so it sees the same messages.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        before = read_ranges(batch.sparkSession, state, batch_id)
        messages = SF.distinct_messages(batch).drop("copies")
        then(OF.unseen_messages(messages, before) if before else messages, batch_id)
        ranges = OF.received_ranges(batch)
        merged = OF.merge_ranges(ranges.unionByName(before)) if before else ranges
        merged.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    return run


def read_ranges(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    """The stretches of offsets received up to the last complete batch (before batch `before`); None at the start."""
    numbers = [int(name.split("=", 1)[1]) for name in JL.list_names(spark, state) if name.startswith("batch_id=")]
    past = [n for n in numbers if (before is None or n < before) and JL.is_complete(spark, f"{state}/batch_id={n}")]
    return spark.read.schema(OF.RANGES).parquet(f"{state}/batch_id={max(past)}") if past else None


def run_batches(stream: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from `checkpoint` if it exists."""
    query = (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_to_end(
    stream: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    topic: str | None = None,
    brokers: str | None = None,
    value: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Writes the rows that `derive` gives for each message of the stream, and sends what was written."""

    def write(messages: DataFrame, batch_id: int) -> None:
        folder = f"{sink}/batch_id={batch_id}"
        derive(messages).write.mode("overwrite").parquet(folder)
        if brokers and topic:
            K.publish(K.topic_messages(value(messages.sparkSession.read.parquet(folder)), topic), brokers)

    run_batches(stream, follow_offsets(f"{checkpoint}-offsets", write), checkpoint)


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows the stream committed to `sink` (empty when no batch had rows)."""
    try:
        return spark.read.parquet(sink).drop("batch_id")
    except Exception as err:  # an empty stream writes no batch folder
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def relationship_value(batch: DataFrame) -> DataFrame:
    return batch.select(F.to_json(F.struct("src", "dest", "property")).alias("value"))


def property_value(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("record").alias("value"))
