"""The topic archive as a stream: raw lines into ``dt=yyyyMMdd`` folders
with Spark's file sink, which commits each micro-batch exactly once through
its log, rolling files on a processing-time trigger (15 s by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamlens.plans.archive import dated

ROLL_INTERVAL = "15 seconds"


def archive_stream(raw_lines: DataFrame) -> DataFrame:
    """``line`` and its ``dt`` folder for every raw line."""
    return dated(raw_lines).select("line", "dt")


def run_archive(raw_lines: DataFrame, path: str, checkpoint: str, once: bool = False,
                roll: str = ROLL_INTERVAL):
    w = (archive_stream(raw_lines).writeStream.format("text").partitionBy("dt")
         .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=roll)
    q = w.start(path)
    if once:
        q.awaitTermination()
    return q
