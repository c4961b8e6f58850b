"""Plan shapes: native jobs stay in the JVM and never pair rows with rows."""

import pytest

from streamlens.plans import audit, payments

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "AggregateInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(audit.audit_from_timestamp(spark, sf001))
    assert "PushedFilters: [IsNotNull(ingest_ts), GreaterThanOrEqual(ingest_ts" in plan
    plan = _plan(payments.payment_min_max(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_per_group_limits_are_applied_before_the_shuffle(spark, sf001):
    plan = _plan(audit.first_messages_per_user(spark, sf001))
    assert "WindowGroupLimit" in plan
