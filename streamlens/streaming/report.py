"""The audit report as a stream, with exact lateness.

Spark's own watermark has one delay, advances only between micro-batches and
drops late rows silently (see ``jobs.native_report_stream``). The exact mode
runs in ``foreachBatch``:

1. read the high-water mark (largest accepted event time) saved by the batch
   before;
2. classify the batch's accepted rows in arrival order, carrying that mark;
3. add its counted rows to the totals of their windows, and write those totals,
   the dropped rows, the rejected messages and the new high-water mark.

Totals lie in folders by day and batch, sorted by window. A batch reads those of
the windows that still accept late rows, and writes only the windows that it
changes; the last row of a window is its current total. Everything is written under the batch id, so a batch that
runs again replaces itself. Arrival order must not go backwards across batches
(deliver input in arrival order, e.g. ``maxFilesPerTrigger`` over files written
in order, or one topic partition).

Dropped rows are folded back later by :func:`repair_report`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.times import floor_micros, format_utc, utc_date
from streamlens.operators.lateness import DROPPED, with_watermark_status
from streamlens.plans.audit import (ARRIVAL, REPORT_DISORDER, REPORT_LATENESS, REPORT_WINDOW,
                                    documents_from_report, late_rows_from_statuses, parse_messages)
from streamlens.session import checkpointed, path_exists, scratch_path
from streamlens.streaming.io import table_stream

#: A row of the report stands for one window, type and area.
KEY = ["window_start", "type", "area"]
TOTALS = ("window_start timestamp, window_end timestamp, type string, area string, count long, latest timestamp, "
          "day date, batch_id long")
MARK = "max_us long"
LATE = "msg_id long, event_ms long, type string, area string, line string, batch_id long"


def previous_mark(spark: SparkSession, state: str, batch_id: int) -> int | None:
    """The high-water mark that the previous batch wrote; batch ids have no gaps."""
    path = f"{state}/mark/batch_id={batch_id - 1}"
    return spark.read.schema(MARK).parquet(path).first()[0] if path_exists(spark, path) else None


def all_totals(spark: SparkSession, state: str) -> DataFrame:
    """The totals of windows as each batch left those that it changed."""
    path = f"{state}/totals"
    return spark.read.schema(TOTALS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], TOTALS)


def newest(totals: DataFrame) -> DataFrame:
    """The last total of each window, type and area."""
    last = Window.partitionBy(*KEY).orderBy(F.desc("batch_id"))
    return totals.withColumn("_age", F.row_number().over(last)).where("_age = 1").drop("_age")


def totals_in(spark: SparkSession, state: str, folders: list[str]) -> DataFrame:
    """The totals in these folders, as far as they exist. No other folder is listed."""
    root = f"{state}/totals"
    found = [path for path in (f"{root}/{folder}" for folder in folders) if path_exists(spark, path)]
    return (spark.read.schema(TOTALS).option("basePath", root).parquet(*found) if found
            else spark.createDataFrame([], TOTALS))


def open_totals(spark: SparkSession, state: str, mark: int | None) -> DataFrame:
    """The totals of windows that can still gain rows once ``mark`` was seen: the
    watermark has not passed them by the allowed lateness, and none is newer."""
    if mark is None:
        return totals_in(spark, state, [])
    closed = mark - REPORT_DISORDER - REPORT_LATENESS - REPORT_WINDOW
    first, last = ((datetime(1970, 1, 1) + timedelta(microseconds=us)).date() for us in (closed, mark))
    days = [f"day={first + timedelta(days=n)}" for n in range((last - first).days + 1)]
    return totals_in(spark, state, days).where(F.col("window_start") > F.timestamp_micros(F.lit(closed)))


def add_to_totals(counted: DataFrame, state: str, batch_id: int, mark: int | None) -> tuple[int | None, list[date]]:
    """Write the new totals of the windows that a batch has counted rows for. Returns
    their latest event time and their days: a few, as late rows are rare."""
    window = ["window_start", "window_end", "type", "area"]
    earlier = open_totals(counted.sparkSession, state, mark).where(F.col("batch_id") < batch_id)
    written = Observation()
    # Parquet skips pages by their times if these are sorted and stored in this form. Small
    # pages suit the next batch, which needs the last windows alone.
    counted.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # A window's total only grows, so its largest is the newest.
    (counted.select(*window, F.lit(1).alias("gained"), F.lit(0).cast("long").alias("count"), F.col("event_ts").alias("latest"))
     .unionByName(earlier.select(*window, F.lit(0).alias("gained"), "count", "latest"))
     .groupBy(*window).agg(F.sum("gained").alias("gained"), F.max("count").alias("before"), F.max("latest").alias("latest"))
     .where("gained > 0")
     .select(*window, (F.col("gained") + F.col("before")).alias("count"), "latest",
             utc_date(F.col("window_start")).alias("day"))
     .repartition("day").sortWithinPartitions("day", "window_start")
     .observe(written, F.max(F.unix_micros("latest")).alias("latest"), F.collect_set("day").alias("days"))
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.page.row.count.limit", 1000)
     .partitionBy("day", "batch_id").parquet(f"{state}/totals"))
    return written.get["latest"], written.get["days"]


def report_rows(totals: DataFrame, *more: str) -> DataFrame:
    """Totals as rows of the report."""
    return totals.select(*more, "window_start", "window_end", "type", "area",
                         format_utc(F.col("latest")).alias("time"), "count")


def exact_report_batch(state: str, on_late: Callable[[DataFrame], None] | None = None,
                       on_documents: Callable[[DataFrame], None] | None = None):
    """``foreachBatch`` function keeping the exact report's outputs under ``state``.

    ``on_late(df)`` receives the batch's dropped rows (``msg_id, event_ms,
    type, area, line``), for example to publish ``line`` to the late-data
    topic keyed by ``msg_id``. ``on_documents(df)`` receives ``doc_id,
    source`` for every window the batch changed, for a bulk upsert into the
    search index; ids are stable per window, so each upsert replaces the
    window's document. Both run after the batch's own outputs are written and
    see the same rows if the batch is retried.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = previous_mark(spark, state, batch_id)
        rejected = F.col("reason").isNotNull()
        # Rejected messages go along without an event time, which moves no watermark, so
        # that all are parsed once. They are kept whole, of others only what the report counts.
        messages = parse_messages(batch).select(
            "msg_id", F.when(rejected, F.coalesce("ingest_ts", F.timestamp_seconds(F.lit(0)))).otherwise(F.col("ingest_ts")).alias("ingest_ts"),
            F.when(~rejected, F.col("event_ts")).alias("event_ts"), "type", "area", "reason",
            F.when(rejected, F.col("value")).alias("value"))
        statuses = with_watermark_status(
            messages, event="event_ts", order=ARRIVAL, window_micros=REPORT_WINDOW,
            disorder_micros=REPORT_DISORDER, lateness_micros=REPORT_LATENESS,
            carried_max_micros=mark).drop("ingest_ts", "watermark").persist()
        try:
            accepted = statuses.filter(~rejected)
            # Dropped rows are older than the mark, so counted ones alone can raise it.
            latest, days = add_to_totals(accepted.filter(F.col("status") != DROPPED), state, batch_id, mark)
            (late_rows_from_statuses(accepted)
             .write.mode("overwrite").parquet(f"{state}/late/batch_id={batch_id}"))
            (statuses.filter(rejected).select("msg_id", "reason", "value")
             .write.mode("overwrite").parquet(f"{state}/rejects/batch_id={batch_id}"))
        finally:
            statuses.unpersist()
        new_mark = max([m for m in (mark, latest) if m is not None], default=None)
        (spark.range(0, 1, 1, 1).select(F.lit(new_mark).cast("long").alias("max_us"))
         .write.mode("overwrite").parquet(f"{state}/mark/batch_id={batch_id}"))
        if on_late is not None:
            on_late(spark.read.schema(LATE).parquet(f"{state}/late/batch_id={batch_id}").drop("batch_id"))
        if on_documents is not None:
            changed = totals_in(spark, state, [f"day={day}/batch_id={batch_id}" for day in days])
            on_documents(documents_from_report(report_rows(changed)))
    return run


def run_exact_report(stream: DataFrame, state: str, checkpoint: str, once: bool = True,
                     on_late=None, on_documents=None):
    """Run the exact report over a stream of raw audit messages."""
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(exact_report_batch(state, on_late, on_documents)))
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        q.awaitTermination()
    return q


def read_report(spark: SparkSession, state: str) -> DataFrame:
    """The report as of the last completed micro-batch."""
    return report_rows(newest(all_totals(spark, state)))


def read_report_changes(spark: SparkSession, state: str) -> DataFrame:
    """The rows that each batch changed, as it left them, with its ``batch_id``."""
    return report_rows(all_totals(spark, state), "batch_id")


def read_late_rows(spark: SparkSession, state: str) -> DataFrame:
    path = f"{state}/late"
    late = spark.read.schema(LATE).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LATE)
    return late.drop("batch_id")


def read_rejects(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/rejects").drop("batch_id")


def corrected_windows(report: DataFrame, late: DataFrame) -> DataFrame:
    """Windows that lost rows to lateness, with those rows counted:
    ``(window_start, type, area, time, reported, late, count)``.

    ``late`` has the late-data topic's columns ``msg_id, event_ms, type, area``;
    a row that was published twice counts once. Its text line isn't used, as a
    type or area may hold a tab.
    """
    event = F.timestamp_millis("event_ms")
    missed = (late.dropDuplicates(["msg_id"])
              .groupBy(floor_micros(event, REPORT_WINDOW).alias("window_start"), "type", "area")
              .agg(F.count("*").alias("late"), format_utc(F.max(event)).alias("late_time")))
    return (missed.join(report.select(*KEY, "time", F.col("count").alias("reported")), KEY, "left")
            .withColumn("reported", F.coalesce("reported", F.lit(0)))
            .select(*KEY, F.greatest("time", "late_time").alias("time"), "reported", "late",
                    (F.col("reported") + F.col("late")).alias("count")))


def repair_report(spark: SparkSession, state: str, on_documents: Callable[[DataFrame], None]) -> DataFrame:
    """Fold the late rows so far into the documents of their windows.

    Corrections start from the report's totals, which stay as they are, and never
    from a corrected document. So a repair can run again at any time: it upserts
    the same documents, or newer ones if more rows were late.
    """
    # Both the documents and the caller use the corrections.
    corrected = checkpointed(corrected_windows(read_report(spark, state), read_late_rows(spark, state)))
    on_documents(documents_from_report(corrected))
    return corrected


def audit_late_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report over the topic, then repair the windows that lost rows. The
    documents of both go to one folder, in which a later one replaces an earlier."""
    state = scratch_path(spark, "repaired-report")

    def upsert(documents: DataFrame) -> None:
        documents.write.mode("append").parquet(f"{state}/documents")

    run_exact_report(table_stream(spark, folder, "audit_log"), state, f"{state}/checkpoint", on_documents=upsert)
    return repair_report(spark, state, upsert)
