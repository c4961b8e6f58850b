"""Log cleaning as a stream, with the dimension reloaded every micro-batch.

A static DataFrame over the snapshot files keeps the file listing it was
built with, so the dimension is read again inside ``foreachBatch``: every
batch sees all snapshots published so far, and each message still takes the
snapshot in effect at its arrival. Messages that are not JSON objects go to a
quarantine folder; cleaned records are written partitioned by type, and as
keyed topic records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.plans.logs import clean_elements, enrich, mapping_validity, parse_logs, topic_records


def log_clean_batch(snapshots_path: str, out: str, on_records=None):
    """``foreachBatch`` function for the log-cleaning stream. ``on_records(df)``
    receives the batch's keyed topic records (``key, value``) after they are
    stored, for example ``sinks.external.send_records`` to the cleaned topic."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        messages = parse_logs(batch).persist()
        try:
            validity = mapping_validity(spark.read.parquet(snapshots_path))
            rows = clean_elements(enrich(messages, validity)).select(
                "msg_id", "pos", "type", "score", "level", "area", "dt")
            # Folders are named by a copy: a folder name can't tell null from text, or "01" from 1.
            (rows.withColumn("type_folder", F.col("type")).write.mode("overwrite").partitionBy("type_folder")
             .parquet(f"{out}/records/batch_id={batch_id}"))
            bad = messages.filter(~F.col("is_obj")).select("msg_id", "ingest_ts", "value")
            bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            if on_records is not None:
                stored = spark.read.parquet(f"{out}/records/batch_id={batch_id}")
                on_records(topic_records(stored))
        finally:
            messages.unpersist()
    return run


def run_log_clean(stream: DataFrame, snapshots_path: str, out: str, checkpoint: str,
                  once: bool = True, on_records=None):
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(log_clean_batch(snapshots_path, out, on_records)))
    q = (q.trigger(availableNow=True) if once else q).start()
    if once:
        q.awaitTermination()
    return q


def read_cleaned(spark, out: str) -> DataFrame:
    """Cleaned records, as they were written."""
    return (spark.read.parquet(f"{out}/records")
            .select("msg_id", "pos", "type", "score", "level", "area", "dt"))
