"""Count windows per key in arrival order, as one operator.

``count_window(size, every)`` covers the count-based windows:

* ``(n, n)`` - tumbling (or purging) blocks of ``n`` rows; unfinished blocks
  are not emitted;
* ``(n, s)`` - sliding: on every ``s``-th row, the last ``n`` rows or fewer
  (it fires before the window is full);
* ``(None, s)`` - cumulative: on every ``s``-th row, all rows so far;
* ``(None, 1)`` - running: on every row.

Positions and running sums come from
:func:`streamlens.operators.sequence.arrival_scan`, so a hot key is spread
over its time chunks instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.sequence import HOUR_MICROS, arrival_scan


def count_window(df: DataFrame, *, keys: Sequence[str], order: Sequence[str], value: str,
                 size: int | None, every: int, chunk_micros: int = HOUR_MICROS) -> DataFrame:
    """Sum of ``value`` per count window; returns keys, ``n`` (position of
    the firing row), ``total`` and ``rows`` (rows in the window)."""
    keys = list(keys)
    numbered = arrival_scan(df, keys=keys, order=order, chunk_micros=chunk_micros,
                            ordinal="n", running_sums={"_run": value})
    if size is not None and size == every:
        blocks = (numbered.withColumn("_blk", F.floor((F.col("n") - 1) / size).cast("long"))
                  .groupBy(*keys, "_blk")
                  .agg(F.max("n").alias("n"), F.sum(value).alias("total"),
                       F.count(F.lit(1)).alias("rows")))
        return blocks.filter(F.col("rows") == size).select(*keys, "n", "total", "rows")
    fire = numbered.filter(F.col("n") % every == 0)
    if size is None:
        return fire.select(*keys, "n", F.col("_run").alias("total"), F.col("n").alias("rows"))
    earlier = numbered.select(*keys, (F.col("n") + size).alias("n"), F.col("_run").alias("_before"))
    cond = [fire[k].eqNullSafe(earlier[k]) for k in keys] + [fire["n"] == earlier["n"]]
    joined = fire.join(earlier, cond, "left")
    return joined.select(*[fire[k] for k in keys], fire["n"],
                         (fire["_run"] - F.coalesce(earlier["_before"], F.lit(0))).alias("total"),
                         F.least(fire["n"], F.lit(size)).cast("long").alias("rows"))


def block_average(df: DataFrame, *, keys: Sequence[str], order: Sequence[str], value: str,
                  size: int = 2) -> DataFrame:
    """Integer mean (truncated toward zero) of every full block of ``size``."""
    w = count_window(df, keys=keys, order=order, value=value, size=size, every=size)
    return w.select(*keys, "n", F.expr(f"total div {size}").alias("average"))
