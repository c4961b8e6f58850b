"""Stream inputs and idempotent micro-batch outputs.

``foreachBatch`` outputs here write each micro-batch under its own
``batch_id`` folder with overwrite semantics, so a batch retried after a
failure replaces its earlier attempt instead of adding to it; together with
the query checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder``, be it one Parquet file or a folder of them.

    The schema is taken from the existing files (file streams need one).
    """
    # A pattern, as a stream takes no plain path of a single file.
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Stream every file that lands in ``path`` (oldest first)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def run_available(stream: DataFrame, path: str, checkpoint: str, *, output_mode: str = "append",
                  fmt: str = "parquet") -> StreamingQuery:
    """Process everything available now through :func:`batch_writer`, then stop."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_writer(path, fmt)).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by append-mode batches."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop("batch_id")


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key over update-mode batches (the final result). A batch
    has a key once, so the rows of a single one are the result."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    if rows.select("batch_id").distinct().limit(2).count() < 2:
        return rows.select(*keys, *values)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*keys, *values))


def run_batches(stream: DataFrame, path: str, checkpoint: str, batches: int, *,
                output_mode: str = "append", fmt: str = "parquet") -> None:
    """Run until ``batches`` micro-batches with input have completed, then
    stop (the rest of the input stays for the next run from the checkpoint)."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_writer(path, fmt)).trigger(processingTime="0 seconds").start())
    try:
        while q.isActive:
            progress = q.recentProgress
            done = len({p["batchId"] for p in progress if "addBatch" in p.get("durationMs", {})})
            status = q.status
            idle = progress and not status["isDataAvailable"] and not status["isTriggerActive"]
            if done >= batches or idle:
                break
            q.awaitTermination(0.2)
    finally:
        q.stop()
