"""Streaming forms equal their batch forms, across micro-batches and restarts."""

import pytest
from pyspark.sql import functions as F

from streamlens.plans import audit, logs
from streamlens.session import scratch_path
from streamlens.streaming import logs as log_stream
from streamlens.streaming import report
from streamlens.streaming.io import folder_stream
from tests.oracle import normalized_rows


def _slices(df, ts, n):
    lo, hi = df.agg(F.min(F.unix_micros(ts)), F.max(F.unix_micros(ts))).first()
    width = (hi - lo) // n + 1
    idx = ((F.unix_micros(ts) - F.lit(lo)) / F.lit(width)).cast("long")
    return [df.filter(idx == i) for i in range(n)]


def _same(a, b):
    assert normalized_rows([tuple(r) for r in a.collect()], a.columns) == \
        normalized_rows([tuple(r) for r in b.select(*a.columns).collect()], a.columns)


def test_exact_report_stream_equals_batch(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/audit_log.parquet")
    drops, state, ckpt = (scratch_path(spark, n) for n in ("drops", "state", "ckpt"))
    parts = _slices(raw, "ingest_ts", 4)
    docs, late = scratch_path(spark, "docs"), scratch_path(spark, "late-topic")

    def upsert(df):
        df.write.mode("append").parquet(docs)

    def publish(df):
        df.select(F.col("msg_id").cast("string").alias("key"), F.col("line").alias("value")) \
            .write.mode("append").parquet(late)

    # Two runs: the second restarts from the checkpoint after more input arrived.
    for run_parts in (parts[:2], parts[2:]):
        for p in run_parts:
            p.write.mode("append").parquet(drops)
        report.run_exact_report(folder_stream(spark, drops, raw.schema, max_files_per_trigger=1),
                                state, ckpt, on_late=publish, on_documents=upsert)
    _same(audit.audit_report(spark, sf001), report.read_report(spark, state))
    # Upserting every emitted document leaves exactly the batch documents.
    # A window's count only grows across firings, so its latest document is
    # the one with the largest count.
    emitted = spark.read.parquet(docs)
    last = (emitted.groupBy("doc_id")
            .agg(F.max_by("source", F.get_json_object("source", "$.count").cast("long")).alias("source")))
    _same(audit.audit_documents(spark, sf001), last)
    assert spark.read.parquet(late).count() == audit.audit_late_rows(spark, sf001).count()
    _same(audit.audit_late_rows(spark, sf001), report.read_late_rows(spark, state))
    _same(audit.audit_rejects(spark, sf001), report.read_rejects(spark, state))


def test_log_clean_stream_equals_batch(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/country_logs.parquet")
    drops, out, ckpt = (scratch_path(spark, n) for n in ("log-drops", "log-out", "log-ckpt"))
    for p in _slices(raw, "ingest_ts", 3):
        p.write.mode("append").parquet(drops)
        log_stream.run_log_clean(folder_stream(spark, drops, raw.schema, max_files_per_trigger=1),
                                 f"{sf001}/area_snapshots.parquet", out, ckpt)
    batch = logs.log_clean(spark, sf001)
    _same(batch, log_stream.read_cleaned(spark, out))


def test_log_clean_stream_with_equal_offsets_in_two_partitions(spark, sf001):
    from streamlens.sources.topics import topic_messages
    good = '{"dt":"2024-03-01 00:00:00","countryCode":"US","data":[{"type":"01","score":1},{"type":""},{"score":2}]}'
    records = [(0, 5, good), (1, 5, good + " trailing"), (1, 6, good)]  # made-up topic records
    raw = spark.createDataFrame(records, "partition int, offset long, value string").withColumn(
        "timestamp", F.lit("2024-03-02").cast("timestamp"))
    drops, out, ckpt = (scratch_path(spark, n) for n in ("two-drops", "two-out", "two-ckpt"))
    messages = topic_messages(raw)
    messages.write.parquet(drops)
    sent = []
    log_stream.run_log_clean(folder_stream(spark, drops, messages.schema), f"{sf001}/area_snapshots.parquet", out, ckpt,
                             on_records=lambda rows: sent.extend(rows.collect()))
    first, second = 5, (1 << 48) + 6
    assert {r.key for r in sent} == {f"{m}:{i}" for m in (first, second) for i in range(3)}
    assert {(r.msg_id, r.type) for r in log_stream.read_cleaned(spark, out).collect()} == {
        (m, t) for m in (first, second) for t in ("01", "", None)}
    assert all('"type":"01"' in r.value for r in sent if r.key.endswith(":0"))
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.msg_id, r.value) for r in bad] == [((1 << 48) + 5, good + " trailing")]


@pytest.mark.parametrize("job", ["spend_by_window", "windowed_word_count", "all_topic_messages",
                                 "audit_report_native"])
def test_tables_of_one_and_of_several_files_stream_alike(spark, sf001, job):
    from streamlens.streaming import jobs
    folder = scratch_path(spark, "several-files")
    for name in ("payment_lines", "corpus_lines", "audit_log", "country_logs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    _same(getattr(jobs, job)(spark, sf001), getattr(jobs, job)(spark, folder))


def test_counter_source_resumes_after_restart(spark):
    from streamlens.sources.counter import counter_stream
    out, ckpt = scratch_path(spark, "counter"), scratch_path(spark, "counter-ckpt")
    for limit in (40, 75):
        q = (counter_stream(spark, 2, limit).writeStream.format("parquet")
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
        q.awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == sorted((i, v) for i in range(2) for v in range(1, 76))


@pytest.mark.parametrize("files", [1, 3])
def test_windowed_word_count_in_several_batches(spark, sf001, files):
    from streamlens.plans import corpus_sql
    from streamlens.streaming.io import read_upserted, run_available
    from streamlens.streaming.jobs import windowed_word_count_stream
    from tests.oracle import assert_same
    raw = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    drops, out, ckpt = (scratch_path(spark, n) for n in ("wc-drops", "wc-out", "wc-ckpt"))
    for p in _slices(raw, "ingest_ts", files):
        p.write.mode("append").parquet(drops)
    stream = windowed_word_count_stream(folder_stream(spark, drops, raw.schema, max_files_per_trigger=1))
    run_available(stream, out, ckpt, output_mode="update")
    got = read_upserted(spark, out, ["window_start", "word"]).select(
        "window_start", "window_end", "word", "count")
    assert_same(got, corpus_sql.WINDOWED_WORD_COUNT_SQL, sf001)


def test_keyed_pair_sums_stream_equals_batch(spark, sf001):
    from streamlens.plans import sensors
    from streamlens.plans.sensors import parse_sensors
    from streamlens.streaming.io import read_appended, run_available
    from streamlens.streaming.keyed import count_blocks_stream
    raw = spark.read.parquet(f"{sf001}/sensor_lines.parquet")
    drops, out, ckpt = (scratch_path(spark, n) for n in ("pair-drops", "pair-out", "pair-ckpt"))
    parts = _slices(raw, "ingest_ts", 4)
    for run_parts in (parts[:2], parts[2:]):
        for p in run_parts:
            p.write.mode("append").parquet(drops)
        readings = parse_sensors(folder_stream(spark, drops, raw.schema, max_files_per_trigger=1))
        readings = readings.filter(F.col("reason").isNull())
        stream = count_blocks_stream(readings, key="sensor_id", order=["ingest_ts", "line_id"],
                                     value="car_count", size=2)
        run_available(stream, out, ckpt)
    got = read_appended(spark, out).withColumnRenamed("block", "pair")
    _same(sensors.sensor_pair_sums(spark, sf001), got.select("sensor_id", "pair", "total"))


@pytest.mark.parametrize("size,every,job", [(100, 10, "sensor_count_sliding"),
                                            (None, 2, "sensor_cumulative_every2")])
def test_keyed_count_windows_stream_equals_batch(spark, sf001, size, every, job):
    from streamlens.plans import sensors
    from streamlens.plans.sensors import parse_sensors
    from streamlens.streaming.io import read_appended, run_available
    from streamlens.streaming.keyed import count_windows_stream
    raw = spark.read.parquet(f"{sf001}/sensor_lines.parquet")
    drops, out, ckpt = (scratch_path(spark, n) for n in ("cw-drops", "cw-out", "cw-ckpt"))
    parts = _slices(raw, "ingest_ts", 4)
    for run_parts in (parts[:2], parts[2:]):
        for p in run_parts:
            p.write.mode("append").parquet(drops)
        readings = parse_sensors(folder_stream(spark, drops, raw.schema, max_files_per_trigger=1))
        stream = count_windows_stream(readings.filter(F.col("reason").isNull()), key="sensor_id",
                                      order=["ingest_ts", "line_id"], value="car_count",
                                      size=size, every=every)
        run_available(stream, out, ckpt)
    got = read_appended(spark, out)
    want = getattr(sensors, job)(spark, sf001)
    cols = want.columns
    renamed = got.withColumnRenamed("rows", "readings") if "readings" in cols else got
    _same(want, renamed.select(*cols))


def test_spend_windows_append_finished_windows_and_quarantine(spark, sf001):
    from streamlens.plans import payments
    from streamlens.streaming.jobs import run_spend_by_window
    raw = spark.read.parquet(f"{sf001}/payment_lines.parquet")
    drops, csv, bad, ckpt = (scratch_path(spark, n) for n in ("sp-drops", "sp-csv", "sp-bad", "sp-ckpt"))
    for p in _slices(raw, "ingest_ts", 2):
        p.write.mode("append").parquet(drops)
        run_spend_by_window(folder_stream(spark, drops, raw.schema, max_files_per_trigger=1),
                            csv, bad, ckpt)
    written = (spark.read.option("header", True)
               .schema("id string, window_start timestamp, window_end timestamp, total long, payments long")
               .csv(csv))
    # Every written window is final and equals the batch result for that window.
    batch = payments.read_payments(spark, sf001).groupBy(
        "id", F.window("ingest_ts", "10 seconds").start.alias("window_start")).agg(
        F.sum("money").alias("batch_total"))
    joined = written.join(batch, ["id", "window_start"], "left")
    assert written.count() > 0
    assert joined.filter(~F.col("total").eqNullSafe(F.col("batch_total"))).count() == 0
    rejected = payments.payment_parse(spark, sf001).filter(F.col("reason").isNotNull()).count()
    assert spark.read.parquet(bad).count() == rejected


def test_word_count_keeps_a_row_for_a_word_not_for_its_windows(spark):
    import datetime as dt
    from streamlens.streaming.io import read_upserted, run_available
    from streamlens.streaming.jobs import windowed_word_count_stream
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    drops, out, ckpt = (scratch_path(spark, n) for n in ("span-drops", "span-out", "span-ckpt"))
    seconds = [100, 100, 102, 300, 599]
    lines = spark.createDataFrame([(start + dt.timedelta(seconds=s), "a") for s in seconds], "ingest_ts timestamp, line string")
    lines.coalesce(1).write.parquet(drops)
    query = run_available(windowed_word_count_stream(folder_stream(spark, drops, lines.schema)), out, ckpt, output_mode="update")
    assert max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]) == 1
    # Windows reach over the end of the span of 600 seconds.
    lines = spark.createDataFrame([(start + dt.timedelta(seconds=s), "a") for s in (600, 603, 604)], lines.schema)
    lines.coalesce(1).write.mode("append").parquet(drops)
    run_available(windowed_word_count_stream(folder_stream(spark, drops, lines.schema)), out, ckpt, output_mode="update")
    found = {(r.window_start.replace(tzinfo=None) - dt.datetime(2024, 3, 1)).total_seconds(): r["count"]
             for r in read_upserted(spark, out, ["window_start", "word"]).collect()}
    seconds += [600, 603, 604]
    expected = {s: sum(s <= t < s + 5 for t in seconds) for s in range(90, 610)}
    assert found == {s: n for s, n in expected.items() if n}
