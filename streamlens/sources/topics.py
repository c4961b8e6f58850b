"""Message topics (Kafka) as streams of string values.

Needs Spark's Kafka connector on the classpath; the job's checkpoint replaces
consumer-group offsets. Start from the earliest or latest offsets, explicit
per-partition offsets, or a broker timestamp.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, servers: str, topic: str, *,
                 starting_offsets: str | dict | None = "earliest",
                 starting_timestamp_ms: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """``msg_id``, ``partition``, ``ingest_ts`` (broker time) and the ``value`` as
    a string. ``msg_id`` is the offset with the partition above its 48 bits, so
    it is unique in the topic."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_timestamp_ms is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp_ms))
    elif isinstance(starting_offsets, dict):
        reader = reader.option("startingOffsets", json.dumps(starting_offsets))
    elif starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return topic_messages(reader.load())


def topic_messages(records: DataFrame) -> DataFrame:
    """Records as the connector gives them, shaped as :func:`topic_stream` says."""
    msg_id = F.shiftleft(F.col("partition").cast("long"), 48).bitwiseOR(F.col("offset"))
    return records.select(msg_id.alias("msg_id"), "partition", F.col("timestamp").alias("ingest_ts"),
                          F.col("value").cast("string").alias("value"))
