"""Landing messages from a message queue with competing consumers.

``consumers`` tasks each open one client. A task takes a batch of messages,
writes it to a file of its own in ``landing``, and only then acknowledges the
batch, on the client that received it: brokers accept delivery tags nowhere
else. A failure in between delivers the batch again. Delivery tags are new then,
but the sender's message id is not, and by it a message that landed more than
once is read as one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: ``client_factory(consumer_index)`` opens a client with ``fetch(limit)`` ->
#: list of (tag, message id, body), empty once nothing is left, ``ack(tags)`` and
#: ``close()``.
ConsumerFactory = Callable[[int], Any]

LANDED_SCHEMA = "consumer long, tag string, message_id string, body string"


def landed_messages(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed message once, and how often it was delivered:
    ``(message_id, body, deliveries)``. Equal bodies are different messages."""
    return (spark.read.schema(LANDED_SCHEMA).parquet(landing).groupBy("message_id")
            .agg(F.any_value("body").alias("body"), F.count("*").alias("deliveries")))


def ingest_queue(spark: SparkSession, client_factory: ConsumerFactory, landing: str,
                 consumers: int, batch_size: int = 1000) -> DataFrame:
    """Take all messages off the queue; returns :func:`landed_messages` so far.

    After a failure, call it again with the same ``landing``.

    ``landing`` is a folder, by path or URI, that ``pyarrow.fs`` opens on every
    executor. No task holds more than ``batch_size`` messages.
    """
    schema = pa.schema([("consumer", pa.int64()), ("tag", pa.string()), ("message_id", pa.string()),
                        ("body", pa.string())])
    store, root = fs.FileSystem.from_uri(landing)
    store.create_dir(root)
    pq.write_table(schema.empty_table(), f"{root}/empty-{uuid.uuid4().hex}.parquet", filesystem=store)

    def consume(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for consumer in batch.column(0).to_pylist():
                client, landed = client_factory(consumer), 0
                try:
                    while messages := client.fetch(batch_size):
                        tags, ids, bodies = zip(*messages)
                        rows = pa.table([[consumer] * len(tags), [str(t) for t in tags], [str(i) for i in ids],
                                         list(bodies)], schema=schema)
                        pq.write_table(rows, f"{root}/{uuid.uuid4().hex}.parquet", filesystem=store)
                        client.ack(list(tags))
                        landed += len(tags)
                finally:
                    client.close()
                yield pa.RecordBatch.from_pydict({"landed": pa.array([landed], pa.int64())})

    spark.range(consumers).repartition(consumers, "id").mapInArrow(consume, "landed long").collect()
    return landed_messages(spark, landing)
