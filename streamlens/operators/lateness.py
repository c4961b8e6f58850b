"""Exact event-time lateness: the watermark each row sees, and its status.

The model is the single-input bounded-disorder watermark: before each row
(in arrival order) the watermark is the largest event time of earlier rows
minus the disorder bound. For a row in tumbling window ``[start, end)`` with
``last = end - 1 ms`` and allowed lateness ``L``:

* ``on_time`` - no watermark yet, or watermark < last (counted, fires later);
* ``late`` - last <= watermark < last + L (counted, re-fires the window);
* ``dropped`` - watermark >= last + L (not counted; goes to the side output).

The watermark is a global prefix maximum over arrival order, computed with
:func:`streamlens.operators.sequence.arrival_scan` in time chunks so no task
has to see the whole stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.sequence import MINUTE_MICROS, arrival_scan

MILLI = 1_000
SECOND = 1_000_000

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def with_watermark_status(df: DataFrame, *, event: str, order: Sequence[str],
                          window_micros: int, disorder_micros: int,
                          lateness_micros: int,
                          chunk_micros: int = MINUTE_MICROS,
                          carried_max_micros: int | None = None) -> DataFrame:
    """Add ``watermark``, ``window_start``, ``window_end`` and ``status``.

    ``event`` is the event-time column (timestamp) and ``order`` the arrival
    columns, the first a timestamp. All rows of ``df`` take part in the
    watermark, so filter to the rows the job accepts first.
    ``carried_max_micros`` is the largest event time (epoch micros) of rows
    seen before ``df`` - the high-water mark a streaming job carries from one
    micro-batch to the next.
    """
    scanned = arrival_scan(df.withColumn("_ev_us", F.unix_micros(F.col(event))), order=order,
                           chunk_micros=chunk_micros, prior_max={"_prior_us": "_ev_us"})
    columns = [c for c in scanned.columns if c not in ("_ev_us", "_prior_us")]
    prior = F.col("_prior_us")
    if carried_max_micros is not None:
        prior = F.greatest(prior, F.lit(carried_max_micros))
    wm_us = prior - F.lit(disorder_micros)
    start_us = F.col("_ev_us") - F.pmod(F.col("_ev_us"), F.lit(window_micros))
    last_us = start_us + F.lit(window_micros - MILLI)
    status = (F.when(wm_us.isNull() | (wm_us < last_us), F.lit(ON_TIME))
              .when(wm_us < last_us + F.lit(lateness_micros), F.lit(LATE))
              .otherwise(F.lit(DROPPED)))
    return scanned.select(
        *columns,
        F.timestamp_micros(wm_us).alias("watermark"),
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(window_micros)).alias("window_end"),
        status.alias("status"))
