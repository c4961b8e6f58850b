"""Running totals over groups too large for one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import checkpointed


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """The columns ``names`` are equal on both sides, null being equal to null."""
    return reduce(lambda a, b: a & b, (left[n].eqNullSafe(right[n]) for n in names))


def running_total(rows: DataFrame, group: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a row's group up to that row.

    Rows are sorted into ranges of (group, order), which cut a large group into
    as many parts as it needs. Each range adds up its own rows; what lies in
    earlier ranges of the group comes from one row per range and group. The
    ranges are fixed in the checkpoint folder, so a task that runs again after
    a lost executor finds them unchanged. Rows equal in ``order`` are added in
    any order; an empty table stays empty.
    """
    laid = (rows.repartitionByRange(*(F.col(g) for g in group), *order)
            .withColumn("_range", F.spark_partition_id()).transform(checkpointed))
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (laid.groupBy("_range", *group).agg(F.sum(value).alias("_sum"))
             .select("_range", *group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_ahead")))
    summed = laid.withColumn(name, F.sum(value).over(within))
    return (summed.join(ahead, same(summed, ahead, ["_range", *group]))
            .select(*(summed[c] for c in rows.columns), (summed[name] + ahead["_ahead"]).alias(name)))


def with_values(rows: DataFrame, values: DataFrame, key: str, times: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``values``, which has each ``key`` of theirs once.

    ``times`` says how many of the ``total`` rows have a key. Keys of more than a
    thousandth of them are looked up by broadcast, as there can't be more than a
    thousand; so no task gets all rows of such a key.
    """
    heavy = F.col(times) * 1000 > total
    often = rows.join(F.broadcast(values.where(heavy).select(key).withColumn("_heavy", F.lit(True))), key, "left")
    return (often.where("_heavy").join(F.broadcast(values.where(heavy)), key)
            .unionByName(often.where("_heavy is null").join(values.where(~heavy), key)).drop("_heavy", times))
