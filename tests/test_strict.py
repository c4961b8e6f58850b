"""Parsers take nothing but what they say, on a few made-up values each."""

import datetime as dt
import time

from pyspark.sql import functions as F

from streamlens.functions.jsonfields import is_json_object
from streamlens.functions.numbers import strict_int
from streamlens.functions.text import java_split
from streamlens.functions.times import format_utc, parse_utc_seconds
from streamlens.plans import audit, merchants
from streamlens.session import scratch_path


def evaluate(spark, values, column, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.x for r in rows.select("i", column(F.col("v")).alias("x")).orderBy("i").collect()]


def test_json_objects(spark):
    good = ['{"a": 1}', ' {"a": [1, {"b": "}"}]}\n', "{}"]
    bad = ['{"a": 1} xyz', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", "[1]", "1", "", None, '{"a": 1', '{"a": 1},']
    assert evaluate(spark, good + bad, is_json_object) == [True] * len(good) + [False] * len(bad)


def test_integers(spark):
    values = ["7", "-7", "7\n", "7\r", "7\r\n", "+7", " 7", "2147483648", "٧", ""]
    assert evaluate(spark, values, strict_int) == [7, -7] + [None] * 8


def test_times(spark):
    values = ["2024-03-01 10:20:30", "2024-03-01 10:20:30\n", "2024-13-01 10:20:30", "2024-03-01 24:00:00"]
    found = evaluate(spark, values, lambda c: F.unix_seconds(parse_utc_seconds(c)))
    assert found == [int(dt.datetime(2024, 3, 1, 10, 20, 30, tzinfo=dt.UTC).timestamp()), None, None, None]


def test_utc_text_in_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 05:30 and 06:30 UTC are both 01:30 in New York on this day.
        found = evaluate(spark, [1730611800, 1730615400], lambda c: format_utc(F.timestamp_seconds(c)), "long")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2024-11-03 05:30:00", "2024-11-03 06:30:00"]


def test_split_drops_trailing_empty_tokens_in_linear_time(spark):
    values = ["a b ", "", " ", "  a", "a \u0085", "x \u2028 ", None]
    expected = [["a", "b"], [""], [], ["", "", "a"], ["a", "\u0085"], ["x", "\u2028"], None]
    assert evaluate(spark, values, lambda c: java_split(c, r"\s")) == expected
    began = time.monotonic()
    assert len(evaluate(spark, [" " * 200_000 + "x"], lambda c: java_split(c, r"\s"))[0]) == 200_001
    assert time.monotonic() - began < 10


def test_pipe_files_keep_values(spark):
    values = [("a\nb", " x ", 'say "hi"'), ("c|d", "\\", None), ("é", "1", "\ttab")]
    path = scratch_path(spark, "pipes")
    merchants.write_pipe_csv(spark.createDataFrame(values, "a string, b string, c string"), path)
    assert sorted(map(tuple, merchants.read_pipe_csv(spark, path, "a string, b string, c string").collect())) == sorted(values)


def test_groups_run_the_callers_logic(spark, sf001):
    rows = audit.udf_aggregate(spark, sf001).collect()
    assert sum(r["count"] for r in rows) == audit.audit_parsed(spark, sf001).count()
    seconds = spark.createDataFrame([("a", s) for s in (0, 10, 10, 40)] + [("b", 5)], "who string, second long")
    found = audit.apply_to_groups(seconds.withColumnRenamed("who", "_who"), {"who": F.col("_who")},
                                  lambda rows: {"span": int(rows["second"].max() - rows["second"].min())},
                                  {"span": "long"}).collect()
    assert sorted(map(tuple, found)) == [("a", 40), ("b", 0)]


def test_tokens_function_is_callable_from_sql(spark):
    merchants.register_tokens_function(spark)
    found = spark.sql(f"SELECT x, pos, token FROM VALUES ('ab 12 cd'), ('99'), (NULL) v(x), "
                      f"LATERAL {merchants.TOKENS_FUNCTION}(x)").collect()
    assert sorted(map(tuple, found)) == [("ab 12 cd", 0, "ab"), ("ab 12 cd", 1, "cd")]


def test_payment_lines_end_at_their_last_field(spark):
    from streamlens.plans.payments import parse_payments
    lines = ["a,7", "a,", "a,7,", "a,7,,", ",7", ",,", "", "a,7,b", "a\nb,7", ",7,"]
    raw = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").withColumn("ingest_ts", F.current_timestamp())
    found = {r.line_id: (r.id, r.money, r.reason) for r in parse_payments(raw).collect()}
    paid, bad = ("a", 7, None), (None, None, "field_count")
    assert [found[i] for i in range(len(lines))] == [
        paid, bad, paid, paid, (None, None, "empty_id"), bad, bad, bad, ("a\nb", 7, None), (None, None, "empty_id")]


def test_objects_with_a_repeated_key(spark):
    from streamlens.plans.logs import clean_elements, parse_logs
    text = '{"dt":"x","dt":"2024-03-01 00:00:00","type":"a","area":"b","countryCode":"US","data":[{"type":"t","type":"u"}]}'
    raw = spark.createDataFrame([(1, text)], "msg_id long, value string").withColumn("ingest_ts", F.current_timestamp())
    row = audit.parse_messages(raw).first()
    assert (row.reason, format(row.event_ts, "%Y-%m-%d")) == (None, "2024-03-01")
    elements = clean_elements(parse_logs(raw).withColumn("area", F.lit(None).cast("string"))).collect()
    assert [(r.type, r.dt) for r in elements] == [("u", "2024-03-01 00:00:00")]


def test_csv_streams_keep_line_breaks(spark):
    from streamlens.streaming.io import folder_stream
    from streamlens.streaming.jobs import run_to_csv
    values = [("a\nb", 1), ("c\r\nd", 2), (' "e", ', 3), (None, 4)]
    drops = scratch_path(spark, "breaks")
    spark.createDataFrame(values, "id string, n int").write.parquet(drops)
    back = run_to_csv(spark, folder_stream(spark, drops, "id string, n int"), "breaks-csv")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == values
