"""Streams with state for each key: whole results wherever deliveries are cut, and
nothing remembered for longer than needed."""

import datetime as dt

import pandas as pd
import pytest
from streamlens.session import scratch_path
from streamlens.streaming import spending
from streamlens.streaming.io import folder_stream

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "line_id long, ingest_ts timestamp, line string"
MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000


def delivered(spark, run, deliveries):
    """Run a job once for each delivery of ``(minutes since the start, line)`` rows."""
    drops, out, checkpoint = (scratch_path(spark, n) for n in ("drops", "out", "checkpoint"))
    number, result = 0, None
    for lines in deliveries:
        rows = [(number + i, START + dt.timedelta(minutes=m), line) for i, (m, line) in enumerate(lines)]
        number += len(rows)
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(drops)
        result = run(folder_stream(spark, drops, SCHEMA, max_files_per_trigger=1), out, checkpoint)
    return result


PAYMENTS = [(0, "a,300"), (10, "a,200"), (10, "a,1"), (20, "a,50"), (20, "a,-60"), (30, "b,501"), (30, " a,900"),
            (40, "a,20"), (1440, "a,400"), (1441, "a,bad"), (1450, "a,1"), (5000, "b,500"), (5001, "b,1")]


@pytest.mark.parametrize("cuts", [[], [2], [4, 9]])
def test_spend_alerts_wherever_cut(spark, cuts):
    parts = [PAYMENTS[a:b] for a, b in zip([0, *cuts], [*cuts, len(PAYMENTS)])]
    found = delivered(spark, spending.run_spend_alerts, parts)
    # Line 8 comes a day after line 0, which no longer counts: 211 + 400.
    assert {(r.line_id, r.id, r.spent) for r in found.collect()} == {
        (2, "a", 501), (5, "b", 501), (6, " a", 900), (7, "a", 511), (8, "a", 611), (12, "b", 501)}


def test_payments_are_forgotten():
    step = spending.overspending(500)
    rows = pd.DataFrame({"line_id": [1, 2], "us": [0, HOUR], "money": [1, 2]})
    _, kept, wake = step("a", rows, None, 0)
    assert kept == ([0, HOUR], [1, 2]) and wake == DAY
    _, kept, wake = step("a", None, kept, DAY)
    assert kept == ([HOUR], [2]) and wake == HOUR + DAY
    assert step("a", None, kept, wake)[1:] == (None, None)
