"""First-n and top-n rows, globally and per group.

Per-group limits use ``row_number() <= n``, which Spark plans with a group
limit before the shuffle (each map task keeps at most ``n`` rows per key);
global limits use ``orderBy().limit()``, planned as a top-k without a full
sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str | None = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (make it unique for a repeatable result)."""
    top = df.orderBy(*order).limit(n)
    if rank:
        top = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return top


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def sort_partitions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort inside each partition only (no shuffle)."""
    return df.sortWithinPartitions(*order)
