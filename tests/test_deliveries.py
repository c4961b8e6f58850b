"""Stores that several runs add to: repeated, late and retried deliveries of
messages made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from streamlens.plans import logs
from streamlens.session import scratch_path
from streamlens.streaming import records, report
from streamlens.streaming.charges import run_merchant_spend
from streamlens.streaming.io import folder_stream
from streamlens.streaming.records import read_records, run_record_store, store_batch


def record(kind):
    return json.dumps({"type": kind, "score": 0.5, "level": None, "area": "A", "dt": ""})


def test_a_record_is_stored_once_however_late_its_copy(spark):
    root = scratch_path(spark, "record-runs")
    runs = [[("1:0", "01"), ("1:0", "01"), ("1:1", "1"), ("2:0", None), ("2:1", "")], [("3:0", "É"), ("1:1", "1")],
            [("1:0", "01"), ("4:0", "é"), ("3:0", "É"), (None, "x")]]
    for run in runs:
        rows = spark.createDataFrame([(k, record(t)) for k, t in run], "key string, value string")
        rows.write.mode("append").parquet(f"{root}/topic")
        run_record_store(folder_stream(spark, f"{root}/topic", rows.schema), f"{root}/store", f"{root}/checkpoint")
    expected = {("1:0", "01"), ("1:1", "1"), ("2:0", None), ("2:1", ""), ("3:0", "É"), ("4:0", "é")}
    store_batch(f"{root}/store")(rows, 2)  # the last batch runs again after a failure
    found = read_records(spark, f"{root}/store").collect()
    assert len(found) == len(expected) == len({(r.record_key, r.type) for r in found} & expected)
    assert {(r.score, r.level, r.area, r.dt) for r in found} == {(0.5, None, "A", "")}


def test_large_batches_of_records_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 50)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(100 * usual).selectExpr(f"cast(id % {50 * usual} as string) key", "cast(id as string) value")
    assert records.by_key(rows).rdd.getNumPartitions() == 2 * usual + 1
    path = scratch_path(spark, "large-batch")
    store_batch(path)(rows, 0)
    assert read_records(spark, path).select("record_key").distinct().count() == read_records(spark, path).count() == 50 * usual


def messages(spark, rows):
    """(id, event second, type) in arrival order, in 2024."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)
    return spark.createDataFrame([
        (i, start + dt.timedelta(seconds=i), json.dumps({"dt": f"{start + dt.timedelta(seconds=s):%Y-%m-%d %H:%M:%S}",
                                                         "type": t, "area": "x"})) for i, s, t in rows],
        "msg_id long, ingest_ts timestamp, value string")


def test_a_batch_of_the_report_takes_few_jobs(spark):
    state = scratch_path(spark, "few-jobs")
    run = report.exact_report_batch(state, on_late=lambda rows: rows.write.mode("append").parquet(f"{state}/topic"),
                                    on_documents=lambda rows: rows.write.mode("append").parquet(f"{state}/documents"))
    run(messages(spark, [(0, 1, "a"), (1, 90, "a"), (2, 2, "a")]), 0)
    second = messages(spark, [(3, 91, "a"), (4, 3, "a"), (5, 200, None)])
    spark.sparkContext.setJobGroup("second-batch", "a small batch")
    try:
        run(second, 1)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("second-batch")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 16
    assert [r.msg_id for r in spark.read.parquet(f"{state}/topic").orderBy("msg_id").collect()] == [2, 4]
    assert [(r.msg_id, r.reason) for r in report.read_rejects(spark, state).collect()] == [(5, "null_type")]


def test_totals_and_repairs_can_run_again(spark):
    state = scratch_path(spark, "totals")
    documents = {}

    def upsert(rows):
        documents.update((r.doc_id, json.loads(r.source)["count"]) for r in rows.collect())

    run = report.exact_report_batch(state, on_documents=upsert)
    first = messages(spark, [(0, 1, "a"), (1, 2, "a"), (2, 3, "t\tb")])
    second = messages(spark, [(3, 4, "a"), (4, 100, "a"), (5, 5, "a"), (6, 6, "t\tb"), (7, 7, "new")])
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        run(batch, batch_id)
    counts = {(r.window_start.second, r.window_start.minute, r.type): r["count"] for r in report.read_report(spark, state).collect()}
    assert counts == {(0, 0, "a"): 3, (0, 0, "t\tb"): 1, (30, 1, "a"): 1}
    changes = report.read_report_changes(spark, state).where("batch_id = 1").collect()
    assert sorted((r.type, r.time[-5:], r["count"]) for r in changes) == [("a", "00:04", 3), ("a", "01:40", 1)]
    for _ in range(2):
        repaired = report.repair_report(spark, state, upsert).collect()
        assert sorted((r.type, r.time[-5:], r.reported, r.late, r["count"]) for r in repaired) == [
            ("a", "00:05", 3, 1, 4), ("new", "00:07", 0, 1, 1), ("t\tb", "00:06", 1, 1, 2)]
        assert sorted(documents.values()) == [1, 1, 2, 4]


def test_a_batch_reads_only_totals_that_can_grow(spark):
    state, start = scratch_path(spark, "open-windows"), 1709251200
    run = report.exact_report_batch(state)
    # The second batch adds a late row to a window of the day before; the third is too late for that.
    for batch_id, rows in enumerate([[(0, 9, "a"), (1, 86380, "a"), (2, 86439, "a")], [(3, 86381, "a")],
                                     [(4, 86440, "a"), (5, 86382, "a")], [(6, 5, None)]]):
        run(messages(spark, rows), batch_id)
        assert report.previous_mark(spark, state, batch_id + 1) == (start + (86439 if batch_id < 2 else 86440)) * 1_000_000
    seconds = lambda rows: sorted((int(r.window_start.timestamp()) - start, r["count"]) for r in rows.collect())
    assert seconds(report.read_report(spark, state)) == [(0, 1), (86370, 2), (86430, 2)]
    before = report.open_totals(spark, state, (start + 86439) * 1_000_000)
    assert seconds(before) == [(86370, 1), (86370, 2), (86430, 1), (86430, 2)]
    assert "GreaterThan(window_start" in before._jdf.queryExecution().executedPlan().toString()
    assert seconds(report.open_totals(spark, state, (start + 86440) * 1_000_000)) == [(86430, 1), (86430, 2)]


def test_corrections_are_worked_out_once(spark):
    state, plans = scratch_path(spark, "corrections"), []
    plan = lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString())
    report.exact_report_batch(state)(messages(spark, [(0, 1, "a"), (1, 100, "a"), (2, 2, "a")]), 0)
    repaired = report.repair_report(spark, state, plan)
    plan(repaired)
    assert len(plans) == 2 and not [p for p in plans if "Join" in p]
    assert [(r.reported, r.late, r["count"]) for r in repaired.collect()] == [(1, 1, 2)]


def test_charges_count_however_late(spark):
    root = scratch_path(spark, "charges")
    names = spark.createDataFrame([("t1", "M"), ("t1", "M"), ("t2", None)],
                                  "unique_transaction_id string, merchant_name_v4 string")
    kind = "unique_transaction_id string, charged_ts timestamp, amount_cents long"
    hour = dt.datetime(2024, 3, 1, 5, tzinfo=dt.UTC)
    runs = [[("t1", hour, 5), ("t2", hour, 1), (None, hour, 2), ("t1", None, 9), ("t1", hour, None)],
            [("t1", hour + dt.timedelta(days=9), 7)], [("t1", hour + dt.timedelta(minutes=59), -3), ("t9", hour, 4)]]
    for charges in runs:
        rows = spark.createDataFrame(charges, kind)
        rows.write.mode("append").parquet(f"{root}/feed")
        found = run_merchant_spend(folder_stream(spark, f"{root}/feed", rows.schema), names, f"{root}/spend").collect()
    assert sorted((str(r.merchant), r.window_start.day, r.charges, r.spend_cents) for r in found) == [
        ("M", 1, 2, 2), ("M", 10, 1, 7), ("None", 1, 3, 7)]
    assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in found)


def test_the_next_snapshot_with_a_code_repairs_its_records(spark):
    day = lambda n: dt.datetime(2024, 3, n, 6, tzinfo=dt.UTC)
    mapping = spark.createDataFrame([(day(2), "US", "A"), (day(9), "US", "B"), (day(9), "FR", "C"), (day(12), "FR", "D")],
                                    "snapshot_ts timestamp, country_code string, area string")
    arrived = [("US", day(1), None), ("US", day(2), None), ("US", day(3), None), ("US", day(9), None), ("FR", day(1), None),
               ("FR", day(10), None), ("FR", day(11), "kept"), ("us", day(1), None), (None, day(1), None)]
    records = spark.createDataFrame([(i, *row) for i, row in enumerate(arrived)],
                                    "msg_id int, country string, ingest_ts timestamp, area string")
    found = {r.msg_id: (r.area, r.snapshot_ts.day) for r in logs.backfilled(records, mapping).collect()}
    assert found == {0: ("A", 2), 1: ("B", 9), 2: ("B", 9), 4: ("C", 9), 5: ("D", 12)}
    assert logs.backfilled(records, mapping.where("false")).count() == 0


def test_the_report_keeps_no_text_of_accepted_messages(spark, monkeypatch):
    batch, kept = messages(spark, [(0, 1, "a"), (1, 2, None)]), []
    persist = type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: (kept.append(df), persist(df, *level))[1])
    state = scratch_path(spark, "kept")
    report.exact_report_batch(state)(batch, 0)
    texts = {r.msg_id: r.value for df in kept if "value" in df.columns for r in df.collect()}
    assert texts[0] is None and '"type": null' in texts[1]
    assert [(r.msg_id, r.value) for r in report.read_rejects(spark, state).collect()] == [(1, texts[1])]
