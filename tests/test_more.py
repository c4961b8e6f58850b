import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamlens.plans import (audit, audit_sql, corpus, lines_sql, logs, logs_sql, merchants, merchants_sql,
                              payments)
from tests.oracle import assert_same, duck


def _brute_dedup(rows, horizon=dt.timedelta(minutes=10)):
    kept, last = [], {}
    for msg_id, ts, value in sorted(rows, key=lambda r: (r[1], r[0])):
        if value is None:
            continue
        prev = last.get(value)
        if prev is None or ts - prev > horizon:
            kept.append(msg_id)
            last[value] = ts
    return sorted(kept)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_matches_sequential_rule(spark, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(r.msg_id for r in audit.audit_dedup(spark, folder).collect())
    rows = duck(folder).execute(
        "SELECT msg_id, timezone('UTC', ingest_ts), value FROM audit_log").fetchall()
    assert got == _brute_dedup(rows)


def test_dedup_long_chains(spark):
    # Made-up copies of one value every 4 minutes: kept at 0, 12, 24 minutes.
    base = dt.datetime(2024, 3, 1)
    rows = [(i, base + dt.timedelta(minutes=4 * i), "v") for i in range(8)]
    rows += [(100, base, "w"), (101, base + dt.timedelta(minutes=10), "w"),
             (102, base + dt.timedelta(minutes=10, seconds=1), "w")]
    df = spark.createDataFrame(rows, "msg_id long, ingest_ts timestamp, value string")
    from streamlens.operators.dedup import drop_resent
    got = sorted(r.msg_id for r in drop_resent(df).collect())
    assert got == _brute_dedup(rows) == [0, 3, 6, 100, 102]


def test_raw_line_union(spark, sf001):
    assert_same(payments.raw_line_union(spark, sf001), lines_sql.RAW_LINE_UNION_SQL, sf001)


def test_partition_hash_keeps_moderators_together(spark, sf001):
    from streamlens.functions import jsonfields as J
    df = audit.partition_hash(spark, sf001, partitions=5)
    user = J.as_string(J.object_fields(F.col("value"), ("username",))["username"])
    placed = df.select(user.alias("u"), F.spark_partition_id().alias("p"))
    spread = placed.groupBy("u").agg(F.count_distinct("p").alias("n"))
    assert spread.filter(F.col("n") > 1).count() == 0
    assert df.count() == spark.read.parquet(f"{sf001}/audit_log.parquet").count()


def test_map_partitions_counts_words(spark, sf001):
    out = {r.line_id: r.words for r in corpus.corpus_map_partitions(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/corpus_lines.parquet").collect():
        assert out[r.line_id] == len(r.line.split())


def test_udf_aggregate_and_time_attribute(spark, sf001):
    u = audit.udf_aggregate(spark, sf001)
    assert u.count() > 0 and u.filter(F.col("median_delay_s").isNull()).count() == 0
    t = audit.time_attribute(spark, sf001)
    totals = {r.attribute: r.total for r in t.groupBy("attribute").agg(F.sum("count").alias("total")).collect()}
    n = audit.audit_parsed(spark, sf001).count()
    assert totals == {"event": n, "ingestion": n, "processing": n}


def test_lines_per_file_from_literal_rows(spark, sf001):
    files = corpus.literal_table(spark, [("file_p0_00001.txt",), ("no_such_file",)], "file_name string")
    got = {r.file_name: r.lines for r in corpus.lines_per_file(corpus.read_lines(spark, sf001), files).collect()}
    assert got["no_such_file"] == 0 and got["file_p0_00001.txt"] > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(audit.moderator_pace, audit_sql.MODERATOR_PACE_SQL),
                                     (logs.area_daily_overview, logs_sql.AREA_DAILY_OVERVIEW_SQL),
                                     (merchants.merchant_assignment, merchants_sql.MERCHANT_ASSIGNMENT_SQL),
                                     (payments.payment_rejects_by_reason, lines_sql.PAYMENT_REJECTS_BY_REASON_SQL)])
def test_reports_match_sql(spark, scale, job, sql):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), sql, folder)
