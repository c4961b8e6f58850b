import datetime as dt

import pytest

from streamlens.plans import audit, audit_sql
from tests.oracle import assert_same

JOBS = [
    ("audit_parsed", ()), ("audit_rejects", ()), ("audit_watermarks", ()),
    ("audit_report", ()), ("audit_late_rows", ()), ("audit_documents", ("source",)),
    ("audit_window_firings", ()), ("audit_lateness_by_area", ()),
    ("audit_hourly_area_type", ()), ("audit_daily_grid", ()), ("audit_user_counts", ()),
    ("audit_unique_messages", ()), ("audit_from_timestamp", ()), ("audit_route_by_area", ()),
    ("audit_total_per_window", ()), ("audit_window_bounds", ()),
    ("audit_key_window_summary", ()), ("moderator_daily_activity", ()),
    ("moderator_sessions", ()), ("first_messages_per_user", ()),
]


@pytest.mark.parametrize("name,json_cols", JOBS)
def test_matches_reference_sql(spark, sf001, name, json_cols):
    df = getattr(audit, name)(spark, sf001)
    assert_same(df, getattr(audit_sql, f"{name.upper()}_SQL"), sf001, json_cols)


@pytest.mark.parametrize("name", ["audit_report", "audit_rejects", "audit_window_firings",
                                  "moderator_sessions"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(audit, name)(spark, odd)
    assert_same(df, getattr(audit_sql, f"{name.upper()}_SQL"), odd)


def _messages(spark, rows):
    """Made-up audit messages: (msg_id, arrival second, event second, type)."""
    base = dt.datetime(2024, 3, 1)
    data = []
    for msg_id, arrive, event, typ in rows:
        value = ('{"dt":"%s","type":"%s","area":"A"}'
                 % ((base + dt.timedelta(seconds=event)).strftime("%Y-%m-%d %H:%M:%S"), typ))
        data.append((msg_id, base + dt.timedelta(seconds=arrive), value))
    return spark.createDataFrame(data, "msg_id long, ingest_ts timestamp, value string")


def test_lateness_trace(spark):
    # One key, 30 s windows, 10 s disorder, 30 s lateness; times in seconds.
    raw = _messages(spark, [(1, 1, 1, "t"), (2, 2, 41, "t"), (3, 3, 5, "t"), (4, 4, 71, "t"),
                            (5, 5, 6, "t"), (6, 6, 7, "t"), (7, 7, 200, "t")])
    s = audit.report_statuses(audit.accepted_messages(raw))
    got = {r.msg_id: r.status for r in s.collect()}
    assert got == {1: "on_time", 2: "on_time", 3: "late", 4: "on_time", 5: "dropped",
                   6: "dropped", 7: "on_time"}
    report = {(r.window_start.second + 60 * r.window_start.minute, r["count"])
              for r in audit.report_from_statuses(s).collect()}
    assert report == {(0, 2), (30, 1), (60, 1), (180, 1)}


def test_reject_reasons(spark):
    # Made-up messages, one per rejection reason, plus one accepted.
    rows = [(1, None), (2, '{"dt":"2024-03-01'), (3, '[1,2]'),
            (4, '{"dt":"2024-13-01 00:00:00","type":"a","area":"b"}'),
            (5, '{"dt":"2024-03-01T00:00:00","type":"a","area":"b"}'),
            (6, '{"dt":"2024-3-01 00:00:00","type":"a","area":"b"}'),
            (7, '{"dt":"1970-01-01 00:00:00","type":"a","area":"b"}'),
            (8, '{"dt":"2024-03-01 00:00:00 UTC","type":"a","area":"b"}'),
            (9, '{"dt":"2024-03-01 00:00:00","type":5,"area":"b"}'),
            (10, '{"dt":"2024-03-01 00:00:00","type":"a"}'),
            (11, '{"dt":"2024-03-01 00:00:00","type":"a","area":"b"}'),
            (12, '{"dt":"2024-02-30 00:00:00","type":"a","area":"b"}')]
    raw = spark.createDataFrame(
        [(i, dt.datetime(2024, 3, 1), v) for i, v in rows],
        "msg_id long, ingest_ts timestamp, value string")
    got = {r.msg_id: r.reason for r in audit.parse_messages(raw).collect()}
    assert got == {1: "null_value", 2: "bad_json", 3: "bad_json", 4: "bad_dt", 5: "bad_dt",
                   6: "bad_dt", 7: "bad_dt", 8: "bad_dt", 9: "null_type", 10: "null_area",
                   11: None, 12: "bad_dt"}


def test_firings_count_late_rows_once_each(spark):
    raw = _messages(spark, [(1, 1, 1, "t"), (2, 2, 41, "t"), (3, 3, 5, "t"), (4, 4, 6, "t")])
    s = audit.report_statuses(audit.accepted_messages(raw))
    assert [r.status for r in s.orderBy("msg_id").collect()] == ["on_time", "on_time", "late", "late"]
