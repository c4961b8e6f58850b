"""Routing rows to named outputs, connecting differently shaped inputs, and
co-grouping two inputs by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def route_rows(df: DataFrame, routes: dict[str, Column], column: str = "routes") -> DataFrame:
    """Tag each row with the names of the routes whose condition holds."""
    tags = [F.when(cond, F.lit(name)) for name, cond in routes.items()]
    return df.withColumn(column, F.filter(F.array(*tags), lambda x: x.isNotNull()))


def branch(df: DataFrame, name: str, column: str = "routes") -> DataFrame:
    """The rows routed to ``name`` (one filter per output)."""
    return df.filter(F.array_contains(column, name)).drop(column)


#: Rows that a task sorts by branch and writes.
ROWS_PER_TASK = 1_000_000


def write_branches(df: DataFrame, column: str, path: str) -> None:
    """Write the rows of each value of ``column`` to a folder of their own. A large
    branch is written by several tasks.

    The column stays in the files, as a folder's name can't tell an empty value
    from a null one; values too long for a name give their checksum instead.
    """
    name = F.when(F.octet_length(column) <= 64, F.col(column)).otherwise(F.sha2(column, 256))
    named = df.withColumn("folder", name).persist()
    try:
        tasks = named.count() // ROWS_PER_TASK + 1
        (named.withColumn("_spread", F.monotonically_increasing_id()).repartitionByRange(tasks, "folder", "_spread")
         .drop("_spread").write.partitionBy("folder").parquet(path))
    finally:
        named.unpersist()


def read_branches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all folders that :func:`write_branches` wrote."""
    return spark.read.parquet(path).drop("folder")


def set_apart(df: DataFrame, path: str, reason: str = "reason") -> DataFrame:
    """Write rows with a ``reason`` for their rejection to a quarantine folder and
    the others to one of accepted rows, in one pass; returns all as written."""
    output = F.when(F.col(reason).isNull(), "accepted").otherwise("quarantine")
    write_branches(df.withColumn("output", output), "output", path)
    return read_branches(df.sparkSession, path).drop("output")


def connect(a: DataFrame, b: DataFrame, map_a: Callable[[DataFrame], DataFrame],
            map_b: Callable[[DataFrame], DataFrame], tag: str = "side") -> DataFrame:
    """Two inputs of different shapes, each mapped by its own function, as one
    tagged output (columns missing on one side are NULL)."""
    left = map_a(a).withColumn(tag, F.lit("a"))
    right = map_b(b).withColumn(tag, F.lit("b"))
    return left.unionByName(right, allowMissingColumns=True)


def cogroup(a: DataFrame, b: DataFrame, *, key: str, a_value: str, b_value: str,
            a_name: str = "left", b_name: str = "right") -> DataFrame:
    """Per key, the sorted values of each side (empty when a side lacks the
    key), from one tagged union grouped once."""
    left = a.select(F.col(key), F.col(a_value).alias("_a"), F.lit(None).alias("_b"))
    right = b.select(F.col(key), F.lit(None).alias("_a"), F.col(b_value).alias("_b"))
    both = left.unionByName(right.select(key, F.col("_a").cast(left.schema["_a"].dataType), "_b"))
    return both.groupBy(key).agg(F.sort_array(F.collect_list("_a")).alias(a_name),
                                 F.sort_array(F.collect_list("_b")).alias(b_name))
