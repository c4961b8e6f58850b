"""Count windows on streams with keyed state.

A tumbling count window of ``size`` keeps, per key, only the values of the
unfinished block (fewer than ``size``) and the number of blocks emitted, so
state stays bounded however long the stream runs. Inside a micro-batch a
key's rows are put in arrival order; across micro-batches the input must be
delivered in arrival order (a topic partition, or files in order).

Stateful streaming needs the RocksDB state store; :func:`use_rocksdb_state`
selects it for the session before the query starts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


class CountBlocks(StatefulProcessor):
    """Emits ``(key, block, total)`` for every full block of ``size`` values."""

    def __init__(self, key: str, order: Sequence[str], value: str, size: int):
        self.key, self.order, self.value, self.size = key, list(order), value, size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("block", "pending array<long>, blocks long")

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        pending, blocks = ([], 0)
        if self.state.exists():
            pending, blocks = self.state.get()
            pending = list(pending)
        values = np.concatenate([np.asarray(pending, dtype=np.int64),
                                 batch[self.value].to_numpy(dtype=np.int64)])
        full = len(values) // self.size
        if full:
            totals = values[: full * self.size].reshape(full, self.size).sum(axis=1)
            yield pd.DataFrame({self.key: [key[0]] * full,
                                "block": np.arange(blocks + 1, blocks + full + 1, dtype=np.int64),
                                "total": totals.astype(np.int64)})
        self.state.update((values[full * self.size:].tolist(), blocks + full))

    def close(self) -> None:
        pass


def count_blocks_stream(readings: DataFrame, *, key: str, order: Sequence[str], value: str,
                        size: int, key_type: str = "int") -> DataFrame:
    """Tumbling count-window totals per key as an append-only stream."""
    use_rocksdb_state(readings.sparkSession)
    return (readings.select(key, *order, value).groupBy(key)
            .transformWithStateInPandas(CountBlocks(key, order, value, size),
                                        f"{key} {key_type}, block long, total long",
                                        "Append", "None"))


class CountWindows(StatefulProcessor):
    """Sliding (``size``, ``every``) or cumulative (``None``, ``every``) count
    windows: on every ``every``-th value of a key, the total of its last
    ``size`` values (or of all values). State per key: the number of values
    seen, their running total, and at most ``size`` recent values."""

    def __init__(self, key: str, order: Sequence[str], value: str, size: int | None, every: int):
        self.key, self.order, self.value = key, list(order), value
        self.size, self.every = size, every

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("window", "seen long, running long, recent array<long>")

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        seen, running, recent = 0, 0, []
        if self.state.exists():
            seen, running, recent = self.state.get()
            recent = list(recent)
        values = batch[self.value].to_numpy(dtype=np.int64)
        n = seen + np.arange(1, len(values) + 1, dtype=np.int64)
        totals = running + np.cumsum(values)
        fire = (n % self.every) == 0
        if self.size is not None:
            history = np.concatenate([np.asarray(recent, dtype=np.int64), values])
            prefix = np.concatenate([[0], np.cumsum(history)])
            offset = len(recent)
            pos = offset + np.arange(1, len(values) + 1)
            start = np.maximum(pos - self.size, 0)
            window_totals = prefix[pos] - prefix[start]
            rows_in = np.minimum(n, self.size)
            out_totals = window_totals
            recent = history[-self.size:].tolist()
        else:
            out_totals, rows_in = totals, n
        if fire.any():
            yield pd.DataFrame({self.key: [key[0]] * int(fire.sum()), "n": n[fire],
                                "total": out_totals[fire].astype(np.int64),
                                "rows": rows_in[fire].astype(np.int64)})
        self.state.update((int(n[-1]) if len(n) else seen,
                           int(totals[-1]) if len(totals) else running, recent))

    def close(self) -> None:
        pass


def count_windows_stream(readings: DataFrame, *, key: str, order: Sequence[str], value: str,
                         size: int | None, every: int, key_type: str = "int") -> DataFrame:
    """Sliding or cumulative count-window totals per key as an append-only stream."""
    use_rocksdb_state(readings.sparkSession)
    return (readings.select(key, *order, value).groupBy(key)
            .transformWithStateInPandas(CountWindows(key, order, value, size, every),
                                        f"{key} {key_type}, n long, total long, rows long",
                                        "Append", "None"))
