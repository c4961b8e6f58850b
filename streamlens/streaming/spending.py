"""Alerts on accounts that spend much within a day."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.plans.payments import parse_payments
from streamlens.streaming.io import read_appended, run_available
from streamlens.streaming.states import CLOCK, Step, keyed_stream, with_clock

DAY_MICROS = 86_400_000_000
#: Spending within :data:`DAY_MICROS` above this raises an alert.
SPENDING_LIMIT = 500


def overspending(limit: int, span: int = DAY_MICROS) -> Step:
    """Report a payment that takes an account's total of the last ``span`` over
    ``limit``. Payments are remembered until they are that old."""
    def step(account, payments, remembered, now):
        times, amounts = (np.array(column, dtype=np.int64) for column in remembered or ([], []))
        found = None
        if payments is not None:
            old = len(times)
            times = np.concatenate([times, payments["us"].to_numpy()])
            amounts = np.concatenate([amounts, payments["money"].to_numpy(dtype=np.int64)])
            sums = np.concatenate([[0], np.cumsum(amounts)])
            first = np.searchsorted(times, times[old:] - span, side="right")
            spent = sums[old + 1:] - sums[first]
            alert = (spent > limit) & (spent - amounts[old:] <= limit)
            found = payments.loc[alert, ["line_id", "us"]].assign(id=account, spent=spent[alert])
            now = times[-1]
        recent = times > now - span
        if not recent.any():
            return found, None, None
        times, amounts = times[recent].tolist(), amounts[recent].tolist()
        return found, (times, amounts), times[0] + span

    return step


def run_spend_alerts(lines: DataFrame, path: str, checkpoint: str, limit: int = SPENDING_LIMIT) -> DataFrame:
    """Take in the payment lines available now; returns all alerts so far:
    ``(line_id, ingest_ts, id, spent)``. An account that stays above the limit raises
    no second one."""
    payments = (parse_payments(with_clock(lines), keep=("line_id", "ingest_ts", CLOCK))
                .filter(F.col("reason").isNull()).drop("reason"))
    stream = keyed_stream(payments, "id", overspending(limit), result="line_id long, us long, id string, spent long",
                          state="times array<long>, amounts array<long>")
    run_available(stream, path, checkpoint)
    return read_appended(lines.sparkSession, path).select(
        "line_id", F.timestamp_micros("us").alias("ingest_ts"), "id", "spent")
