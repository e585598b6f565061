"""Keyless topic messages for the three outputs.

Each record is sent as a message value with no key to its output's topic,
with the producer batching the build has always used. Records are built as
a ``(topic, value)`` frame apart from the send, so the frame can be checked
without a broker. The send is Spark's batch Kafka sink: at-least-once, and
it fails the job on a delivery error instead of dropping records silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Producer settings: retries, batch size in bytes, linger in ms, buffer memory in bytes.
PRODUCER_OPTIONS = {
    "kafka.retries": "3",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
}

DEFAULT_TOPICS = {"items": "items", "relationships": "relationships", "properties": "properties"}


def topic_messages(records: DataFrame, topic: str) -> DataFrame:
    """The ``(topic, value)`` frame of a records frame with a ``value`` column."""
    return records.select(F.lit(topic).alias("topic"), F.col("value"))


def writer_options(brokers: str) -> dict[str, str]:
    """All options passed to the Kafka sink."""
    return {"kafka.bootstrap.servers": brokers, **PRODUCER_OPTIONS}


def publish(messages: DataFrame, brokers: str | None) -> bool:
    """Send `(topic, value)` messages without key; returns False when no broker is given."""
    if not brokers:
        return False
    messages.select("topic", "value").write.format("kafka").options(**writer_options(brokers)).save()
    return True
