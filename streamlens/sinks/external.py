"""Per-partition writers for external systems (search index, wide-column
store, key-value lists, message queues, topics).

Every writer takes a *client factory*: a picklable callable that opens a
client on the executor. A partition opens one client, sends its rows in
batches and closes it, so connections scale with partitions, not rows. The
row shapes (ids, keys, bodies) are built as DataFrame columns before the
write, so retries resend identical requests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame

ClientFactory = Callable[[], Any]


def write_partitions(df: DataFrame, client_factory: ClientFactory,
                     send: Callable[[Any, list], None], batch_size: int = 500) -> None:
    """Send ``df``'s rows, ``batch_size`` at a time, through one client per partition.

    ``send(client, rows)`` performs one bulk request; ``client.close()`` is
    called at the end of the partition when it exists.
    """
    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch = []
            for row in rows:
                batch.append(row)
                if len(batch) >= batch_size:
                    send(client, batch)
                    batch = []
            if batch:
                send(client, batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
    df.foreachPartition(run)


def bulk_upsert_documents(df: DataFrame, client_factory: ClientFactory, index: str,
                          batch_size: int = 500) -> None:
    """Upsert ``(doc_id, source)`` rows into ``index``: a repeated id replaces
    the document, so re-sent or re-fired rows converge to one document."""
    write_partitions(df.select("doc_id", "source"), client_factory,
                     lambda c, rows: c.bulk_upsert(index, [(r.doc_id, r.source) for r in rows]),
                     batch_size)


def put_wide_columns(df: DataFrame, client_factory: ClientFactory, table: str,
                     batch_size: int = 500) -> None:
    """Buffered puts of ``(row_key, family, qualifier, value)`` rows."""
    write_partitions(df.select("row_key", "family", "qualifier", "value"), client_factory,
                     lambda c, rows: c.put(table, [(r.row_key, r.family, r.qualifier, bytes(r.value))
                                                   for r in rows]),
                     batch_size)


def push_lists(df: DataFrame, client_factory: ClientFactory, *, key: str, value: str,
               order: list[str], batch_size: int = 500) -> None:
    """Prepend each ``value`` to the list at ``key``, in ``order`` per key.

    Rows are hash-partitioned by key and sorted inside partitions, so every
    key's pushes happen in order from a single task; pushes are pipelined in
    batches.
    """
    laid_out = df.repartition(key).sortWithinPartitions(key, *order).select(key, value)
    write_partitions(laid_out, client_factory,
                     lambda c, rows: c.lpush_many([(r[0], r[1]) for r in rows]), batch_size)


def publish_messages(df: DataFrame, client_factory: ClientFactory, batch_size: int = 500) -> None:
    """Publish ``(queue, body)`` rows, one channel per partition."""
    write_partitions(df.select("queue", "body"), client_factory,
                     lambda c, rows: c.publish_many([(r.queue, r.body) for r in rows]), batch_size)


def send_records(df: DataFrame, client_factory: ClientFactory, topic: str,
                 batch_size: int = 500) -> None:
    """Send ``(key, value)`` records to ``topic``. Keys are deterministic, so
    a reader that keeps one record per key removes retried duplicates."""
    write_partitions(df.select("key", "value"), client_factory,
                     lambda c, rows: c.send_many(topic, [(r.key, r.value) for r in rows]),
                     batch_size)
