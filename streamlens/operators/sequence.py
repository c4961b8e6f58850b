"""Arrival-order scans (ordinals, running sums, running maxima) that scale.

A running aggregate in arrival order is a window ordered by the arrival
columns. Written naively (``Window.partitionBy(key).orderBy(seq)``, or no
partition at all for a global watermark) it sends a whole key, or the whole
table, to one task. Here the order is cut into *chunks*: each key's rows are
split by an epoch-aligned bucket of the leading arrival column. The scan then
runs in two levels:

1. inside every ``(key, chunk)`` a windowed scan gives local results;
2. chunk totals (one row per ``(key, chunk)``) are prefix-scanned per key,
   giving the carry of everything before the chunk;
3. the carry joins back on ``(key, chunk)`` and is combined with the local
   result.

Both the local scan and the chunk totals read one hash exchange on
``(key, chunk)`` (Spark reuses it), so the input is read and shuffled once.
The carry table has one row per non-empty chunk and is joined on the
partitioning it already shares with the scanned rows. A hot key is spread
over as many tasks as it has chunks; pick ``chunk_micros`` so a chunk fits
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.times import bucket_index

HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000

_KEY = "_scan_key"
_CHUNK = "_scan_chunk"


def arrival_scan(df: DataFrame, *, keys: Sequence[str] = (),
                 order: Sequence[str], chunk_micros: int = HOUR_MICROS,
                 ordinal: str | None = None,
                 running_sums: dict[str, str] | None = None,
                 prior_max: dict[str, str] | None = None) -> DataFrame:
    """Add arrival-order scans to ``df``.

    ``order`` lists the arrival columns; they must order each key's rows
    uniquely and the first one must be a timestamp (chunks are its buckets).

    * ``ordinal``: name of a 1-based position of the row within its key;
    * ``running_sums``: ``{output: input}``, sum of ``input`` over the key's
      rows up to and including this one (0 for none);
    * ``prior_max``: ``{output: input}``, maximum of ``input`` over the key's
      *earlier* rows (NULL for the first row).

    Keys may be NULL; a NULL key is a group of its own.

    Both passes read one shuffle that holds every column of ``df``, so select
    what is needed first.
    """
    running_sums = running_sums or {}
    prior_max = prior_max or {}
    # Rows without an arrival time have no place in the order; the explicit
    # filter also keeps both passes' inputs identical (the join would infer
    # it on one side only), so they share one exchange.
    staged = (df.withColumn(_CHUNK, bucket_index(F.col(order[0]), chunk_micros))
              .filter(F.col(_CHUNK).isNotNull()))
    if keys:
        staged = staged.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
    part = [_KEY, _CHUNK] if keys else [_CHUNK]
    staged = staged.repartition(*part)
    out_cols = [c for c in staged.columns if c not in (_KEY, _CHUNK)]

    local_w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols: list[Column] = []
    if ordinal:
        local_cols.append(F.row_number().over(local_w).cast("long").alias(f"_l_{ordinal}"))
    for out, src in running_sums.items():
        local_cols.append(F.sum(src).over(upto).alias(f"_l_{out}"))
    for out, src in prior_max.items():
        local_cols.append(F.max(src).over(before).alias(f"_l_{out}"))
    local = staged.select("*", *local_cols)

    # The chunk's last row has every column, like the local pass, so both
    # need the same shuffle and Spark makes it once.
    rest = [c for c in out_cols if c not in order]
    totals_aggs = [F.count(F.lit(1)).alias("_t_n"),
                   F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_t_last")]
    totals_aggs += [F.sum(src).alias(f"_t_{out}") for out, src in running_sums.items()]
    totals_aggs += [F.max(src).alias(f"_t_{out}") for out, src in prior_max.items()]
    totals = staged.groupBy(*part).agg(*totals_aggs)

    # Without keys the carry is one ordered scan over the chunk totals (one
    # row per chunk, bounded by the time span), so no partitioning is needed.
    # Chunks follow each other in arrival order; ordering also by each
    # chunk's last arrival key changes nothing but keeps the order columns in
    # both passes, so they read one shared exchange.
    carry_w = (Window.partitionBy(_KEY) if keys else Window.partitionBy()) \
        .orderBy(_CHUNK, "_t_last").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.col(c) for c in part]
    if ordinal:
        carry_cols.append(F.coalesce(F.sum("_t_n").over(carry_w), F.lit(0)).alias(f"_c_{ordinal}"))
    for out in running_sums:
        carry_cols.append(F.coalesce(F.sum(f"_t_{out}").over(carry_w), F.lit(0)).alias(f"_c_{out}"))
    for out in prior_max:
        carry_cols.append(F.max(f"_t_{out}").over(carry_w).alias(f"_c_{out}"))
    carry = totals.select(*carry_cols)

    joined = local.join(carry, part, "inner")
    finals: list[Column] = []
    if ordinal:
        finals.append((F.col(f"_l_{ordinal}") + F.col(f"_c_{ordinal}")).alias(ordinal))
    for out in running_sums:
        finals.append((F.col(f"_l_{out}") + F.col(f"_c_{out}")).alias(out))
    for out in prior_max:
        finals.append(F.greatest(F.col(f"_l_{out}"), F.col(f"_c_{out}")).alias(out))
    return joined.select(*out_cols, *finals)
