"""Moderation-report jobs over the audit topic.

Messages are JSON objects ``{"dt", "type", "username", "area"}`` in arrival
order ``(ingest_ts, msg_id)``. A message is *accepted* when it is a JSON
object whose ``dt`` is strict ``yyyy-MM-dd HH:mm:ss`` text (read as UTC, after
the epoch) and whose ``type`` and ``area`` are JSON strings. The flagship
report counts accepted messages per 30-second event-time window, type and
area with a 10 s bounded-disorder watermark and 30 s allowed lateness; rows
past the lateness go to a side output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions import jsonfields as J
from streamlens.functions.times import (SECOND_PATTERN, floor_micros, format_utc, parse_utc_seconds,
                                        utc_date)
from streamlens.operators.barrier import evaluate_once
from streamlens.operators.ranking import top_n_per_group
from streamlens.operators.lateness import (DROPPED, LATE, ON_TIME, SECOND,
                                           with_watermark_status)
from streamlens.operators.sequence import HOUR_MICROS
from streamlens.operators.routing import read_branches, write_branches
from streamlens.session import checkpointed, scratch_path
from streamlens.tables import read_table

#: Report parameters: 30 s tumbling windows, 10 s disorder, 30 s lateness.
REPORT_WINDOW = 30 * SECOND
REPORT_DISORDER = 10 * SECOND
REPORT_LATENESS = 30 * SECOND
#: Index that receives the report documents.
REPORT_INDEX = "auditindex"
#: Arrival order of the topic.
ARRIVAL = ("ingest_ts", "msg_id")

REJECT_REASONS = ("null_value", "bad_json", "bad_dt", "null_type", "null_area")


def parse_messages(raw: DataFrame, extra=()) -> DataFrame:
    """Parse audit messages; ``reason`` is NULL for accepted ones.

    Output: msg_id, ingest_ts, value, event_ts, event_ms, type, area,
    username, reason (first failing check, in :data:`REJECT_REASONS` order),
    plus the ``extra`` input columns unchanged.
    """
    J.accept_repeated_keys(raw.sparkSession)
    f = J.object_fields(F.col("value"), ("dt", "type", "area", "username"))
    extra = tuple(extra)
    fields = (raw.select("msg_id", "ingest_ts", "value", *extra, f.alias("_f"))
              .select("msg_id", "ingest_ts", "value", *extra,
                      F.col("_f").isNotNull().alias("_is_obj"),
                      J.as_string(F.col("_f.dt")).alias("_dt"),
                      J.as_string(F.col("_f.type")).alias("type"),
                      J.as_string(F.col("_f.area")).alias("area"),
                      J.as_string(F.col("_f.username")).alias("username")))
    parsed = fields.select("msg_id", "ingest_ts", "value", *extra, "_is_obj",
                           parse_utc_seconds(F.col("_dt")).alias("event_ts"),
                           "type", "area", "username")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_is_obj"), F.lit("bad_json"))
              .when(F.col("event_ts").isNull() | (F.unix_micros("event_ts") <= 0), F.lit("bad_dt"))
              .when(F.col("type").isNull(), F.lit("null_type"))
              .when(F.col("area").isNull(), F.lit("null_area")))
    return evaluate_once(parsed.select(
        "msg_id", "ingest_ts", "value", "event_ts",
        F.unix_millis("event_ts").alias("event_ms"),
        "type", "area", "username", reason.alias("reason"), *extra),
        passthrough=("msg_id", "ingest_ts", "value", *extra))


def accepted_messages(raw: DataFrame, extra=()) -> DataFrame:
    """Accepted messages as typed columns (see :func:`parse_messages`)."""
    return (parse_messages(raw, extra).filter(F.col("reason").isNull())
            .select("msg_id", "ingest_ts", "event_ts", "event_ms", "type", "area", "username",
                    *extra))


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_messages(read_table(spark, folder, "audit_log"))


def report_statuses(accepted: DataFrame, window_micros: int = REPORT_WINDOW,
                    lateness_micros: int = REPORT_LATENESS) -> DataFrame:
    """Accepted rows with the watermark they see and their lateness status."""
    return with_watermark_status(
        accepted, event="event_ts", order=ARRIVAL, window_micros=window_micros,
        disorder_micros=REPORT_DISORDER, lateness_micros=lateness_micros)


def read_statuses(spark: SparkSession, folder: str, window_micros: int = REPORT_WINDOW,
                  lateness_micros: int = REPORT_LATENESS, columns: Sequence[str] = ("type", "area")) -> DataFrame:
    """:func:`report_statuses` of the topic, with the named fields.

    Messages are parsed in the scan. Both passes of the watermark scan read one
    shuffle of typed columns, provided that the result uses all of ``columns``.
    """
    accepted = read_accepted(spark, folder).select("msg_id", "ingest_ts", "event_ts", *columns)
    return report_statuses(accepted, window_micros, lateness_micros)


def report_from_statuses(statuses: DataFrame) -> DataFrame:
    """Counted rows per (window, type, area) with the latest event time."""
    return (statuses.filter(F.col("status") != DROPPED)
            .groupBy("window_start", "window_end", "type", "area")
            .agg(F.count(F.lit(1)).alias("count"), F.max("event_ts").alias("_latest"))
            .select("window_start", "window_end", "type", "area",
                    format_utc(F.col("_latest"), SECOND_PATTERN).alias("time"), "count"))


def late_rows_from_statuses(statuses: DataFrame) -> DataFrame:
    """Dropped rows as tab-separated ``event_ms, type, area`` lines."""
    return (statuses.filter(F.col("status") == DROPPED)
            .select("msg_id", F.unix_millis("event_ts").alias("event_ms"), "type", "area",
                    F.concat_ws("\t", F.unix_millis("event_ts").cast("string"), "type", "area").alias("line")))


def documents_from_report(report: DataFrame) -> DataFrame:
    """Search documents with ids stable across re-firings of a window."""
    doc_id = F.concat_ws("-", format_utc(F.col("window_start"), "yyyy-MM-dd_HH:mm:ss"),
                         F.col("type"), F.col("area"))
    source = F.to_json(F.struct("time", "type", "area", "count"))
    return report.select(doc_id.alias("doc_id"), source.alias("source"))


# ---------------------------------------------------------------- the jobs

def audit_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted audit messages as typed columns with event time."""
    return read_accepted(spark, folder)


def audit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the report cannot use, with the first reason each fails, as
    written to the quarantine table."""
    path = scratch_path(spark, "audit-quarantine")
    (parse_messages(read_table(spark, folder, "audit_log")).filter(F.col("reason").isNotNull())
     .select("msg_id", "reason", "value").write.parquet(path))
    return spark.read.parquet(path)


def audit_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark seen by each accepted row and its status for 30 s windows."""
    return (read_statuses(spark, folder, columns=())
            .select("msg_id", "event_ts", "watermark", "window_start", "status"))


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: counts per 30 s window, type and area, exact lateness."""
    return report_from_statuses(read_statuses(spark, folder))


def audit_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of the report: rows past their window's allowed lateness."""
    return late_rows_from_statuses(read_statuses(spark, folder))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The report shaped as search documents for upsert by id."""
    return documents_from_report(audit_report(spark, folder))


def audit_window_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every emission of the report.

    The watermark never decreases, so a key's on-time rows all arrive before
    the row that closes its window and its late rows after: the on-time
    firing holds exactly the on-time rows, and the k-th late row re-fires with
    the on-time rows plus the first k late rows. One running count and
    maximum per key in arrival order therefore gives every firing.
    """
    counted = read_statuses(spark, folder).filter(F.col("status") != DROPPED)
    key = ["window_start", "type", "area"]
    is_late = (F.col("status") == LATE).cast("int")
    w = Window.partitionBy(*key).orderBy(is_late, F.col("ingest_ts"), F.col("msg_id"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.select(
        *key, "status", is_late.alias("_late"), "ingest_ts", "msg_id",
        F.count(F.lit(1)).over(upto).alias("_n"), F.max("event_ts").over(upto).alias("_latest"),
        F.lead("status").over(w).alias("_next"))
    last_on_time = (F.col("status") == ON_TIME) & (F.col("_next").isNull() | (F.col("_next") != ON_TIME))
    firings = running.filter((F.col("status") == LATE) | last_on_time)
    return firings.select(*key, F.row_number().over(w).alias("seq"), F.col("_n").alias("count"),
                          format_utc(F.col("_latest"), SECOND_PATTERN).alias("time"))


def audit_lateness_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and UTC day: on-time, late and dropped row counts."""
    s = read_statuses(spark, folder, columns=["area"])
    return (s.groupBy("area", utc_date(F.col("event_ts")).alias("day"))
            .agg(*[F.count(F.when(F.col("status") == st, 1)).alias(st)
                   for st in (ON_TIME, LATE, DROPPED)]))


def audit_hourly_area_type(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts per area and type, distinct users and delayed rows."""
    a = read_accepted(spark, folder)
    delayed = F.col("ingest_ts") > F.col("event_ts") + F.expr("INTERVAL 60 SECONDS")
    return (a.groupBy(floor_micros(F.col("event_ts"), HOUR_MICROS).alias("hour"), "area", "type")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count_distinct("username").alias("users"),
                 F.count(F.when(delayed, 1)).alias("delayed")))


def audit_daily_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled daily counts over every (day, type, area) combination.

    The grid is generated by exploding three distinct-value lists (days,
    types, areas; small sets gathered by one aggregation) rather than joining
    rows with rows; the counts then join onto it by key.
    """
    a = read_accepted(spark, folder).select(utc_date(F.col("event_ts")).alias("day"), "type", "area")
    counts = a.groupBy("day", "type", "area").agg(F.count(F.lit(1)).alias("count"))
    dims = counts.agg(F.collect_set("day").alias("days"), F.collect_set("type").alias("types"),
                      F.collect_set("area").alias("areas"))
    grid = (dims.select(F.explode("days").alias("day"), "types", "areas").repartition("day")
            .select("day", F.explode("types").alias("type"), "areas")
            .select("day", "type", F.explode("areas").alias("area")))
    return (grid.join(counts, ["day", "type", "area"], "left")
            .select("day", "type", "area", F.coalesce("count", F.lit(0)).alias("count")))


def audit_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted actions per moderator, type and area (NULL user kept)."""
    return read_accepted(spark, folder).groupBy("username", "type", "area").agg(
        F.count(F.lit(1)).alias("count"))


def audit_unique_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct message values, byte for byte, with first id and copies."""
    return (read_table(spark, folder, "audit_log").filter(F.col("value").isNotNull())
            .groupBy("value").agg(F.min("msg_id").alias("first_msg_id"),
                                  F.count(F.lit(1)).alias("copies")))


def audit_from_timestamp(spark: SparkSession, folder: str,
                         start_ts: str = "2024-03-08 00:00:00") -> DataFrame:
    """Messages from a broker time on (the filter reaches the Parquet scan)."""
    start = parse_utc_seconds(F.lit(start_ts))
    return (read_table(spark, folder, "audit_log")
            .filter(F.col("ingest_ts") >= start)
            .select("msg_id", "ingest_ts", "value"))


def audit_route_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages written to one output for each area, verbatim."""
    path = scratch_path(spark, "audit-by-area")
    write_branches(read_accepted(spark, folder).select("msg_id", F.col("area").alias("branch")), "branch", path)
    return read_branches(spark, path)


def audit_total_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Unkeyed counts per one-minute event-time window, with distinct users."""
    w = F.window("event_ts", "1 minute")
    return (read_accepted(spark, folder).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("username").alias("users"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "count", "users"))


def audit_window_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and one-minute window: bounds and row count."""
    w = F.window("event_ts", "1 minute")
    return (read_accepted(spark, folder).groupBy("area", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("area", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))


def audit_key_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per moderator and 3 s window: count, earliest, latest and bounds.

    Rows dropped under 3 s windows with no allowed lateness are excluded.
    """
    s = read_statuses(spark, folder, window_micros=3 * SECOND, lateness_micros=0, columns=["username"])
    return (s.filter((F.col("status") != DROPPED) & F.col("username").isNotNull())
            .groupBy("username", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("count"), F.min("event_ts").alias("earliest"),
                 F.max("event_ts").alias("latest"))
            .select("username", "window_start", "window_end", "count", "earliest", "latest"))


def moderator_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per moderator and day: actions, per-type counts, first and last time."""
    a = (read_accepted(spark, folder).filter(F.col("username").isNotNull())
         .withColumn("day", utc_date(F.col("event_ts"))))
    per_type = (a.groupBy("username", "day", "type")
                .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("f"),
                     F.max("event_ts").alias("l")))
    return (per_type.groupBy("username", "day")
            .agg(F.sum("n").alias("actions"),
                 F.map_from_entries(F.collect_list(F.struct("type", "n"))).alias("by_type"),
                 F.min("f").alias("first_ts"), F.max("l").alias("last_ts")))


def moderator_sessions(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    """Sessions per moderator with a five-minute inactivity gap.

    Sessions are built per moderator and hour and merged across hours (see
    ``operators.sessions``), so neither a moderator with a large share of the
    rows nor a busy hour is processed by a single task.
    """
    from streamlens.operators.sessions import sessions
    a = read_accepted(spark, folder).filter(F.col("username").isNotNull())
    s = sessions(a, keys=["username"], time="event_ts", gap_seconds=gap_seconds, distinct=["type"])
    return s.select("username", "session_start", "session_end",
                    F.col("rows").alias("actions"), F.col("type_distinct").alias("types"))


def first_messages_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """First three accepted actions of every moderator in arrival order.

    ``row_number() <= 3`` is planned with a per-partition group limit before
    the shuffle, so the hot moderator sends only three rows per map task.
    """
    a = read_accepted(spark, folder).filter(F.col("username").isNotNull())
    first = top_n_per_group(a, ["username"], [F.col("ingest_ts"), F.col("msg_id")], 3)
    return first.select("username", "rank", "msg_id", "type", "area")


def audit_dedup(spark: SparkSession, folder: str, horizon_micros: int = 600 * SECOND) -> DataFrame:
    """Reader-side removal of re-sent copies: the first copy of each value
    within ten minutes of arrival is kept (see ``operators.dedup``)."""
    from streamlens.operators.dedup import drop_resent
    return drop_resent(read_table(spark, folder, "audit_log"), horizon_micros=horizon_micros)


def partition_hash(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Audit messages hash-partitioned by moderator, rows unchanged.

    The moderator is read from the message (NULL when absent, which forms its
    own partition key); all rows of one moderator land in one partition.
    """
    raw = read_table(spark, folder, "audit_log")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    user = J.as_string(J.object_fields(F.col("value"), ("username",))["username"])
    return (raw.withColumn("_user", user).repartition(n, "_user")
            .select("msg_id", "ingest_ts", "value"))


#: Time attributes a job can window on.
TIME_ATTRIBUTES = ("event", "ingestion", "processing")


def with_time_attribute(accepted: DataFrame, kind: str) -> DataFrame:
    """Add ``time``: the event time parsed from the message, the broker's
    arrival time, or the time the query runs (processing time)."""
    if kind == "event":
        return accepted.withColumn("time", F.col("event_ts"))
    if kind == "ingestion":
        return accepted.withColumn("time", F.col("ingest_ts"))
    if kind == "processing":
        return accepted.withColumn("time", F.current_timestamp())
    raise ValueError(f"unknown time attribute {kind!r}; use one of {TIME_ATTRIBUTES}")


def time_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted actions per one-minute window under each time attribute."""
    a = read_accepted(spark, folder)
    out = None
    for kind in TIME_ATTRIBUTES:
        w = F.window("time", "1 minute")
        counts = (with_time_attribute(a, kind).groupBy(w.alias("w"))
                  .agg(F.count(F.lit(1)).alias("count"))
                  .select(F.lit(kind).alias("attribute"), F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "count"))
        out = counts if out is None else out.unionByName(counts)
    return out


def apply_to_groups(df: DataFrame, keys: dict[str, Column], logic: Callable[[pd.DataFrame], dict],
                    columns: dict[str, str]) -> DataFrame:
    """One row per group, made by the caller's ``logic`` from the group's rows.

    ``keys`` names and defines the grouping columns, ``columns`` the results of
    ``logic`` with their types. Each group is held in memory by one task, so keys
    should bound it, by time for example.
    """
    keyed = df.select("*", *(column.alias(name) for name, column in keys.items()))
    kinds = {name: keyed.schema[name].dataType.simpleString() for name in keys}
    schema = ", ".join(f"{name} {kind}" for name, kind in {**kinds, **columns}.items())
    names = [*keys, *columns]

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = logic(rows)
        return pd.DataFrame([[*key, *(found[c] for c in columns)]], columns=names)

    return keyed.groupBy(*keys).applyInPandas(run, schema)


def delay_summary(rows: pd.DataFrame) -> dict:
    """Messages of a group and the median of their delays in seconds."""
    return {"count": len(rows), "median_delay_s": float(rows["delay"].median())}


def udf_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and median arrival delay per area and hour of event time, worked
    out by :func:`delay_summary` as an example of a caller's logic."""
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    messages = read_accepted(spark, folder).select("area", "event_ts", delay.alias("delay"))
    out = apply_to_groups(messages.withColumnRenamed("area", "_area"),
                          {"area": F.col("_area"), "window_start": F.window("event_ts", "1 hour").start},
                          delay_summary, {"count": "long", "median_delay_s": "double"})
    return out.select("area", "window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
                      "count", "median_delay_s")


def gap_summary(seconds: Column) -> dict[str, Column]:
    """Of ascending times: their number, and the median and the largest gap
    between neighbours; null for a single one."""
    n = F.size(seconds)
    gaps = F.sort_array(F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.get(seconds, i) - F.get(seconds, i - 1)))
    middle = (F.get(gaps, F.floor((n - 2) / 2).cast("int")) + F.get(gaps, F.floor((n - 1) / 2).cast("int"))) / 2
    return {"actions": n.cast("long"), "median_gap": F.when(n > 1, middle), "longest_gap": F.when(n > 1, F.array_max(gaps))}


def moderator_pace(spark: SparkSession, folder: str,
                   logic: Callable[[Column], dict[str, Column]] = gap_summary) -> DataFrame:
    """Per moderator and day, what the caller's ``logic`` makes of the times of
    their actions. Copies of a message that was sent again count as one action."""
    accepted = read_accepted(spark, folder).where("username is not null").select("msg_id", "username", "event_ts")
    values = read_table(spark, folder, "audit_log").select("msg_id", "value")
    days = (accepted.join(values, "msg_id").dropDuplicates(["value"])
            .groupBy("username", utc_date(F.col("event_ts")).alias("day"))
            .agg(F.sort_array(F.collect_list(F.unix_seconds("event_ts"))).alias("seconds")))
    return days.select("username", "day", *(column.alias(name) for name, column in logic(F.col("seconds")).items()))


def preview(df: DataFrame, rows: int = 20, schema: bool = True) -> DataFrame:
    """Print the schema and the first ``rows`` rows of ``df``; returns ``df``."""
    if schema:
        df.printSchema()
    df.show(rows, truncate=False)
    return df


def preview_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed audit messages, previewed on the console."""
    return preview(read_accepted(spark, folder))


def moderator_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each moderator's actions by type, beside how many their areas would lead one
    to expect: the share of the type there times the moderator's actions there.
    Re-sent copies of a message count once."""
    messages = read_table(spark, folder, "audit_log").groupBy("value").agg(
        F.min("msg_id").alias("msg_id"), F.min("ingest_ts").alias("ingest_ts"))
    counts = (accepted_messages(messages).where("username is not null")
              .groupBy("username", "type", "area").agg(F.count("*").alias("n")).transform(checkpointed))
    per_area = counts.groupBy("area").agg(F.sum("n").alias("total"))
    shares = (counts.groupBy("area", "type").agg(F.sum("n").alias("n")).join(per_area, "area")
              .select("area", "type", (F.col("n") / F.col("total")).alias("share")))
    expected = (counts.groupBy("username", "area").agg(F.sum("n").alias("n")).join(shares, "area")
                .groupBy("username", "type").agg(F.sum(F.col("n") * F.col("share")).alias("expected")))
    actual = counts.groupBy("username", "type").agg(F.sum("n").alias("actions"))
    return expected.join(actual, ["username", "type"], "left").select(
        "username", "type", F.coalesce("actions", F.lit(0)).alias("actions"), "expected")
