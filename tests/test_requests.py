"""Account history over deliveries, and erasure from the archive."""

import datetime as dt
import uuid

import pytest

from streamlens.plans import audit, audit_sql, logs, logs_sql, merchants, merchants_sql
from tests.oracle import assert_same

START = dt.datetime(2024, 3, 1)
# Made up for the test: account 1 changes its name and back, 2 its age, 3 nothing.
LINES = [(1, "A", 20), (1, "A", 20), (2, "x", 30), (1, "B", 20), (3, "c", 9), (1, "A", 20), (2, "x", 31), (3, "c", 9)]


@pytest.mark.parametrize("module,sql,name", [
    (logs, logs_sql, "country_code_coverage"), (merchants, merchants_sql, "matcher_scorecard"),
    (merchants, merchants_sql, "merchant_keyword_suggestions"), (audit, audit_sql, "moderator_action_mix")])
def test_jobs_match_reference_sql(spark, sf001, odd, module, sql, name):
    for folder in (sf001, odd):
        assert_same(getattr(module, name)(spark, folder), getattr(sql, f"{name.upper()}_SQL"), folder)
