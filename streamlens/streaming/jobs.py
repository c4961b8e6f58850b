"""Streaming jobs. Each ``*_stream`` function builds the streaming DataFrame;
the ``(spark, folder)`` jobs run it over a table read as a stream and return
the result written by the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.times import format_utc
from streamlens.operators.barrier import evaluate_once
from streamlens.plans.audit import accepted_messages
from streamlens.plans.corpus import whitespace_tokens
from streamlens.plans.payments import parse_payments
from streamlens.session import scratch_path
from streamlens.streaming.io import (folder_stream, read_appended, read_upserted, run_available, run_batches,
                                     table_stream)
from streamlens.tables import read_table

#: CSV files hold strings as they are, edge spaces, quotes and line breaks
#: included; only an empty string comes back as null.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}
#: Watermark delays on arrival time (the arrival-time streams are close to
#: ordered; these only bound the state kept for open windows).
ARRIVAL_DELAY = "1 minute"
#: Seconds for which the word count keeps a word's arrivals together.
WORD_SPAN = 600


def windowed_word_count_stream(lines: DataFrame) -> DataFrame:
    """Word counts over 5 s windows sliding every second, on arrival time.

    The state has a row for each word and span of :data:`WORD_SPAN` seconds, not
    for each of its many windows: the seconds at which the word arrived. A new
    occurrence gives all windows anew that start in the span and hold the word.
    """
    words = (lines.withWatermark("ingest_ts", ARRIVAL_DELAY)
             .select("ingest_ts", F.explode(whitespace_tokens(F.col("line"))).alias("word")))
    # The last windows of a span reach 4 seconds into the next one.
    span = F.window("ingest_ts", f"{WORD_SPAN + 4} seconds", f"{WORD_SPAN} seconds")
    second = F.unix_seconds("ingest_ts") - F.unix_seconds("span.start")
    seen = (words.select(span.alias("span"), "word", "ingest_ts").select("span", "word", second.cast("int").alias("second"))
            .groupBy("span", "word").agg(F.collect_list("second").alias("seconds")))
    inside = F.flatten(F.transform("seconds", lambda s: F.sequence(F.greatest(s - 4, F.lit(0)), F.least(s, F.lit(WORD_SPAN - 1)))))
    starts = evaluate_once(seen.select("span", "word", F.sort_array(inside).alias("starts")), ("span", "word"))
    # Equal starts are neighbours: a window's count is the distance to the next other start.
    size, start = F.size("starts"), F.get("starts", F.col("at"))
    firsts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~F.get("starts", i).eqNullSafe(F.get("starts", i - 1)))
    bounds = evaluate_once(starts.select("span", "word", "starts", F.concat(firsts, F.array(size)).alias("bounds")),
                           ("span", "word", "starts"))
    last = F.size("bounds") - 1
    windows = bounds.select("span", "word", "starts", F.inline(F.arrays_zip(
        F.slice("bounds", 1, last).alias("at"), F.slice("bounds", 2, last).alias("end"))).alias("at", "end"))
    window_start = F.timestamp_seconds(F.unix_seconds("span.start") + start)
    return windows.select(window_start.alias("window_start"), (window_start + F.expr("interval 5 seconds")).alias("window_end"),
                          "word", (F.col("end") - F.col("at")).cast("long").alias("count"))


def spend_by_window_stream(raw_lines: DataFrame) -> DataFrame:
    """Spend per account in 10 s arrival-time windows."""
    p = parse_payments(raw_lines).filter(F.col("reason").isNull())
    agg = (p.withWatermark("ingest_ts", ARRIVAL_DELAY)
           .groupBy("id", F.window("ingest_ts", "10 seconds").alias("w"))
           .agg(F.sum("money").alias("total"), F.count(F.lit(1)).alias("payments")))
    return agg.select("id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "total", "payments")


def native_report_stream(raw: DataFrame, delay: str = "40 seconds") -> DataFrame:
    """The audit report under Spark's own watermark: one delay covering the
    10 s disorder plus 30 s lateness; rows behind it are dropped silently."""
    a = accepted_messages(raw)
    agg = (a.withWatermark("event_ts", delay)
           .groupBy(F.window("event_ts", "30 seconds").alias("w"), "type", "area")
           .agg(F.count(F.lit(1)).alias("count"), F.max("event_ts").alias("_latest")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "type", "area",
                      format_utc(F.col("_latest")).alias("time"), "count")


def resumable_counts_stream(raw: DataFrame) -> DataFrame:
    """Running counts of accepted audit messages per type and area."""
    return accepted_messages(raw).groupBy("type", "area").agg(F.count(F.lit(1)).alias("count"))


def _run_update(spark, stream, name, keys):
    out, ckpt = scratch_path(spark, name), scratch_path(spark, name + "-checkpoint")
    run_available(stream, out, ckpt, output_mode="update")
    return read_upserted(spark, out, keys)


def _run_append(spark, stream, name):
    out, ckpt = scratch_path(spark, name), scratch_path(spark, name + "-checkpoint")
    run_available(stream, out, ckpt, output_mode="append")
    return read_appended(spark, out)


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sliding-window word counts over the corpus lines."""
    stream = windowed_word_count_stream(table_stream(spark, folder, "corpus_lines"))
    return _run_update(spark, stream, "windowed_word_count", ["window_start", "word"]).select(
        "window_start", "window_end", "word", "count")


def spend_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming spend per account and 10 s window, appended to a CSV folder.

    A window is written once the watermark passes its end, which the last lines
    of a finite input don't do. A closing line an hour after them does; its own
    window stays open and is never written.
    """
    lines = table_stream(spark, folder, "payment_lines").select("line_id", "ingest_ts", "line")
    root = scratch_path(spark, "spend_by_window")
    (read_table(spark, folder, "payment_lines").agg((F.max("ingest_ts") + F.expr("interval 1 hour")).alias("ingest_ts"))
     .select(F.lit(None).cast("long").alias("line_id"), "ingest_ts", F.lit("closing,0").alias("line"))
     .write.parquet(f"{root}/closing"))
    closing = folder_stream(spark, f"{root}/closing", lines.schema)
    run_spend_by_window(lines.unionByName(closing), f"{root}/csv", f"{root}/quarantine", f"{root}/checkpoint")
    schema = "id string, window_start timestamp, window_end timestamp, total long, payments long"
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(f"{root}/csv")


def audit_report_native(spark: SparkSession, folder: str) -> DataFrame:
    """The audit report under the engine's own watermark handling."""
    stream = native_report_stream(table_stream(spark, folder, "audit_log"))
    return _run_update(spark, stream, "audit_report_native",
                       ["window_start", "type", "area"]).select(
        "window_start", "window_end", "type", "area", "time", "count")


def all_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics read as streams and merged into one stream of messages."""
    audit = table_stream(spark, folder, "audit_log").select(
        F.lit("audit").alias("topic"), "msg_id", "ingest_ts", "value")
    logs = table_stream(spark, folder, "country_logs").select(
        F.lit("log").alias("topic"), "msg_id", "ingest_ts", "value")
    return _run_append(spark, audit.unionByName(logs), "all_topic_messages").select(
        "topic", "msg_id", "ingest_ts", "value")


def write_csv_stream(stream: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Append a stream to a CSV folder (Spark's exactly-once file sink)."""
    w = (stream.writeStream.format("csv").options(**CSV_OPTIONS).outputMode("append")
         .option("checkpointLocation", checkpoint))
    q = (w.trigger(availableNow=True) if once else w).start(path)
    if once:
        q.awaitTermination()
    return q


def counter_source(spark: SparkSession, folder: str, instances: int = 2) -> DataFrame:
    """The parallel counter source run as a stream: each instance emits 1..n,
    where n is the number of sensor lines."""
    from streamlens.sources.counter import counter_stream
    n = read_table(spark, folder, "sensor_lines").count()
    return _run_append(spark, counter_stream(spark, instances, n), "counter_source").select(
        "instance", "value")


def resumable_counts_run(spark: SparkSession, input_path: str, schema, totals: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         batches: int | None = None) -> DataFrame:
    """One incremental run: read only files not yet processed (the checkpoint
    remembers the rest and the running state), fold them into the per
    (type, area) totals and write the updated totals; returns all totals.
    With ``batches`` the run stops after that many micro-batches, leaving the
    remaining input for the next run."""
    stream = resumable_counts_stream(folder_stream(spark, input_path, schema, max_files_per_trigger))
    if batches is None:
        run_available(stream, totals, checkpoint, output_mode="update")
    else:
        run_batches(stream, totals, checkpoint, batches, output_mode="update")
    return read_upserted(spark, totals, ["type", "area"]).select("type", "area", "count")


def replay_lines_run(spark: SparkSession, input_path: str, schema, sink: str,
                     checkpoint: str) -> DataFrame:
    """One run of a replayable line stream into Spark's exactly-once file
    sink; a restart on the same checkpoint continues where it stopped."""
    stream = folder_stream(spark, input_path, schema, max_files_per_trigger=1).select("line_id", "line")
    q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(sink))
    q.awaitTermination()
    return spark.read.parquet(sink).select("line_id", "line")


#: Views and statements of the streaming SQL jobs.
PAYMENTS_A_VIEW, PAYMENTS_B_VIEW, UNION_VIEW = "payments_a", "payments_b", "payments_large_small"
STREAM_UNION_SQL = f"""
SELECT line_id, id, money FROM {PAYMENTS_A_VIEW} WHERE money > 200
UNION ALL
SELECT line_id, id, money FROM {PAYMENTS_B_VIEW} WHERE money < 20"""
STREAM_CHAIN_SQL = f"SELECT line_id, id, money FROM {UNION_VIEW} WHERE money > 300 OR money < 10"


def sql_stream_union_of(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """Register two payment streams as views and union large and small payments in SQL."""
    a.createOrReplaceTempView(PAYMENTS_A_VIEW)
    b.createOrReplaceTempView(PAYMENTS_B_VIEW)
    return spark.sql(STREAM_UNION_SQL)


def sql_stream_chain_of(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """Register the union's result as a view and query it again."""
    sql_stream_union_of(spark, a, b).createOrReplaceTempView(UNION_VIEW)
    return spark.sql(STREAM_CHAIN_SQL)


def run_to_csv(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Append a stream to a CSV folder and read the folder back."""
    out, ckpt = scratch_path(spark, name), scratch_path(spark, name + "-checkpoint")
    write_csv_stream(stream, out, ckpt)
    return spark.read.schema(stream.schema).options(**CSV_OPTIONS).csv(out)


def run_spend_by_window(raw_lines: DataFrame, csv_path: str, quarantine_path: str,
                        checkpoint: str, once: bool = True):
    """Append finished 10 s spend windows to a CSV folder (a window is written
    once the arrival-time watermark passes its end) and write malformed lines
    to a quarantine folder; two queries on one input, each with its own
    checkpoint under ``checkpoint``."""
    spend = write_csv_stream(spend_by_window_stream(raw_lines), csv_path,
                             f"{checkpoint}/spend", once=once)
    bad = parse_payments(raw_lines).filter(F.col("reason").isNotNull()).select("line_id", "reason")
    w = (bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
         .outputMode("append"))
    q = (w.trigger(availableNow=True) if once else w).start(quarantine_path)
    if once:
        q.awaitTermination()
    return spend, q
