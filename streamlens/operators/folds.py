"""Order-dependent folds that still split a hot key across tasks.

The even/odd fold (``acc + v`` when ``acc`` is even, else ``acc * v``) is not
associative, but each step is an affine map of the accumulator, and the
parity of the accumulator after a step always equals the parity of the value
just folded in (``even + v`` and ``odd * v`` both have the parity of ``v``,
also modulo 2^64). So the map applied to ``v[i]`` depends only on ``v[i-1]``
and ``v[i]``, and the fold is an ordered composition of affine maps
``x -> a*x + b``, which *is* associative.

Plan:

1. range-partition on (key, order) - sampled bounds balance the partitions
   and split a hot key over several of them - and sort inside partitions;
2. in every partition, compose each key's maps with a vectorised segmented
   scan (numpy, wrapping int64) and emit one summary per (partition, key);
3. hash-partition the summaries by key, sort by partition index and compose
   them the same way.

Python runs once per Arrow batch, never once per row or per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY = "_first long, _last long, _a long, _b long, _n long"


def segmented_compose(starts: np.ndarray, a: np.ndarray, b: np.ndarray):
    """Inclusive scan of affine maps within segments (earlier maps first).

    ``starts[i]`` is True where a segment begins. Returns arrays whose value
    at ``i`` is the composition of the segment's maps up to ``i``.
    """
    a, b, f = a.copy(), b.copy(), starts.copy()
    n, d = len(a), 1
    with np.errstate(over="ignore"):
        while d < n:
            pa, pb, pf = a[:-d].copy(), b[:-d].copy(), f[:-d].copy()
            ca, cb, cf = a[d:].copy(), b[d:].copy(), f[d:].copy()
            extend = ~cf
            a[d:] = np.where(extend, ca * pa, ca)
            b[d:] = np.where(extend, ca * pb + cb, cb)
            f[d:] = cf | pf
            d <<= 1
    return a, b


def _step_maps(prev: np.ndarray, cur: np.ndarray):
    """Map for folding ``cur`` after ``prev``: add when prev is even, else multiply."""
    even = (prev % 2) == 0
    return np.where(even, np.int64(1), cur), np.where(even, cur, np.int64(0))


def _summaries(frame: pd.DataFrame, key_cols: list[str]) -> pd.DataFrame:
    """One summary per key run of a frame sorted by key: first and last value,
    composed internal maps and row count."""
    v = frame["_v"].to_numpy(dtype=np.int64)
    n = len(v)
    keys = frame[key_cols]
    starts = np.ones(n, dtype=bool)
    if n > 1:
        same = np.ones(n - 1, dtype=bool)
        for c in key_cols:
            col = keys[c].to_numpy()
            same &= col[1:] == col[:-1]
        starts[1:] = ~same
    prev = np.concatenate([[0], v[:-1]])
    a, b = _step_maps(prev, v)
    a = np.where(starts, np.int64(1), a)
    b = np.where(starts, np.int64(0), b)
    ca, cb = segmented_compose(starts, a, b)
    begin = np.flatnonzero(starts)
    end = np.concatenate([begin[1:] - 1, [n - 1]])
    out = keys.iloc[begin].reset_index(drop=True)
    out["_first"] = v[begin]
    out["_last"] = v[end]
    out["_a"] = ca[end]
    out["_b"] = cb[end]
    out["_n"] = (end - begin + 1).astype(np.int64)
    return out


def _merge_sorted_summaries(frame: pd.DataFrame, key_cols: list[str]) -> pd.DataFrame:
    """Compose consecutive summaries of each key (sorted by key, then order)."""
    n = len(frame)
    keys = frame[key_cols]
    starts = np.ones(n, dtype=bool)
    if n > 1:
        same = np.ones(n - 1, dtype=bool)
        for c in key_cols:
            col = keys[c].to_numpy()
            same &= col[1:] == col[:-1]
        starts[1:] = ~same
    first = frame["_first"].to_numpy(dtype=np.int64)
    last = frame["_last"].to_numpy(dtype=np.int64)
    ia = frame["_a"].to_numpy(dtype=np.int64)
    ib = frame["_b"].to_numpy(dtype=np.int64)
    prev_last = np.concatenate([[0], last[:-1]])
    sa, sb = _step_maps(prev_last, first)
    with np.errstate(over="ignore"):
        # step into this summary's first value, then its internal maps
        a = np.where(starts, ia, ia * sa)
        b = np.where(starts, ib, ia * sb + ib)
    ca, cb = segmented_compose(starts, a, b)
    begin = np.flatnonzero(starts)
    end = np.concatenate([begin[1:] - 1, [n - 1]])
    out = keys.iloc[begin].reset_index(drop=True)
    out["_first"] = first[begin]
    out["_last"] = last[end]
    out["_a"] = ca[end]
    out["_b"] = cb[end]
    counts = np.add.reduceat(frame["_n"].to_numpy(dtype=np.int64), begin) if n else np.array([], np.int64)
    out["_n"] = counts
    return out


def _partition_summaries(key_cols: list[str], sort_cols: list[str], merge: bool):
    def run(batches):
        pending = []
        for pdf in batches:
            pending.append(pdf)
        if not pending:
            return
        frame = pd.concat(pending, ignore_index=True).sort_values(sort_cols, kind="stable")
        frame = frame.reset_index(drop=True)
        out = (_merge_sorted_summaries(frame, key_cols) if merge
               else _summaries(frame, key_cols))
        if merge:
            yield out
        else:
            out["_part"] = int(frame["_part"].iloc[0])
            yield out
    return run


def even_odd_fold(df: DataFrame, *, keys: Sequence[str], order: Sequence[str], value: str,
                  out: str = "folded", count: str = "readings",
                  partitions: int | None = None) -> DataFrame:
    """Per key, fold ``value`` in ``order`` starting from the first value:
    add the next value when the accumulator is even, else multiply; signed
    64-bit arithmetic that wraps. Returns keys, ``out`` and ``count``."""
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    key_schema = ", ".join(f"{k} {key_types[k]}" for k in keys)
    staged = (df.select(*keys, *order, F.col(value).cast("long").alias("_v"))
              .repartitionByRange(n, *keys, *order)
              .withColumn("_part", F.spark_partition_id()))
    level1 = staged.mapInPandas(_partition_summaries(keys, keys + order, merge=False),
                                f"{key_schema}, {_SUMMARY}, _part int")
    level2 = (level1.repartition(*keys)
              .mapInPandas(_partition_summaries(keys, keys + ["_part"], merge=True),
                           f"{key_schema}, {_SUMMARY}"))
    with_fold = level2.select(*keys, "_a", "_b", "_first", "_n")
    return with_fold.mapInPandas(_finish(keys, out, count), f"{key_schema}, {out} long, {count} long")


def _finish(keys: list[str], out: str, count: str):
    def run(batches):
        for pdf in batches:
            with np.errstate(over="ignore"):
                folded = (pdf["_a"].to_numpy(np.int64) * pdf["_first"].to_numpy(np.int64)
                          + pdf["_b"].to_numpy(np.int64))
            res = pdf[keys].copy()
            res[out] = folded
            res[count] = pdf["_n"].to_numpy(np.int64)
            yield res
    return run
