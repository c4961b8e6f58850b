"""Gap-based sessions per key without sending a key's rows to one task.

1. Sessions are built inside each (key, time chunk) with Spark's session
   window, so a key holding a large share of the rows is spread over its
   chunks (aggregation combines map-side).
2. Chunk-local sessions that continue across a chunk boundary are merged:
   ordered by start, a local session opens a new session when its start is
   more than the gap after every earlier local session's last row.

The second step handles sessions, not rows. Sessions of one key are
separated by more than the gap, so a key has at most ``span / gap`` of them
plus one split per chunk boundary - a bound set by the time span, not by the
data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.times import bucket_index
from streamlens.operators.sequence import HOUR_MICROS


def sessions(df: DataFrame, *, keys: Sequence[str], time: str, gap_seconds: int,
             distinct: Sequence[str] = (), chunk_micros: int = HOUR_MICROS,
             chunk_col: str | None = None) -> DataFrame:
    """One row per session: keys, ``session_start`` (first row time),
    ``session_end`` (last row time + gap), ``rows`` and, for each column in
    ``distinct``, ``<column>_distinct`` (number of distinct non-null values).
    Rows exactly one gap apart share a session.

    Chunks are event-time buckets of ``chunk_micros`` unless ``chunk_col``
    names a chunk column already on ``df``. Any split of a key's rows works:
    merging the chunk-local sessions as intervals (sorted by start, joined
    when a start is within the gap of every earlier end so far) gives the
    same sessions. A ``chunk_col`` that ``df`` is already hash-partitioned by
    (for example an arrival-time bucket shuffled before parsing) saves the
    first shuffle.
    """
    keys = list(keys)
    gap = f"{gap_seconds} seconds"
    chunk = (F.col(chunk_col) if chunk_col else bucket_index(F.col(time), chunk_micros)).alias("_chunk")
    local = (df.groupBy(*keys, chunk, F.session_window(time, gap).alias("_s"))
             .agg(F.min(time).alias("_first"), F.max(time).alias("_last"),
                  F.count(F.lit(1)).alias("_rows"),
                  *[F.collect_set(c).alias(f"_set_{c}") for c in distinct]))
    w = Window.partitionBy(*keys).orderBy("_first", "_chunk")
    prior_last = F.max("_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap_us = gap_seconds * 1_000_000
    starts = F.when(prior_last.isNull()
                    | (F.unix_micros("_first") - F.unix_micros(prior_last) > gap_us), 1).otherwise(0)
    numbered = (local.withColumn("_new", starts)
                .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    merged_sets: list[Column] = [
        F.size(F.array_distinct(F.flatten(F.collect_list(f"_set_{c}")))).cast("long").alias(f"{c}_distinct")
        for c in distinct]
    return (numbered.groupBy(*keys, "_sid")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("_end_row"),
                 F.sum("_rows").alias("rows"), *merged_sets)
            .select(*keys, "session_start",
                    (F.col("_end_row") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                    "rows", *[f"{c}_distinct" for c in distinct]))
