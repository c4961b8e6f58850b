"""Jobs over ``"account,money"`` payment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.numbers import strict_int
from streamlens.functions.times import utc_date
from streamlens.operators.ranking import top_n, top_n_per_group
from streamlens.operators.records import field, parse_delimited
from streamlens.operators.routing import set_apart
from streamlens.session import scratch_path
from streamlens.tables import read_table

#: Payments strictly above this amount are kept by the threshold job.
THRESHOLD = 100


def parse_payments(raw: DataFrame, keep=("line_id", "ingest_ts")) -> DataFrame:
    """``keep`` columns, id, money, reason (NULL when accepted).

    Fields are not trimmed, and empty ones at the end don't count: ``a,7,`` is a
    payment. Money is an optional ``-`` and ASCII digits that fit a 32-bit integer.
    """
    return parse_delimited(
        raw, n_fields=2, keep=keep, drop_empty_end=True,
        checks=[("empty_id", lambda f: field(f, 0) != ""),
                ("bad_money", lambda f: strict_int(field(f, 1)).isNotNull())],
        outputs={"id": lambda f: field(f, 0), "money": lambda f: strict_int(field(f, 1))})


def read_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted payments: line_id, ingest_ts, id, money."""
    return (parse_payments(read_table(spark, folder, "payment_lines"))
            .filter(F.col("reason").isNull()).drop("reason"))


def payment_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment line, typed, with the reason it was rejected if it was.
    Rejected lines are written to an output of their own."""
    return set_apart(parse_payments(read_table(spark, folder, "payment_lines")), scratch_path(spark, "payments"))


def payment_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected payment lines per UTC day and reason."""
    rejected = parse_payments(read_table(spark, folder, "payment_lines")).filter(F.col("reason").isNotNull())
    return rejected.groupBy(utc_date(F.col("ingest_ts")).alias("day"), "reason").agg(F.count("*").alias("lines"))


def payments_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted payments above :data:`THRESHOLD`."""
    return (read_payments(spark, folder).filter(F.col("money") > THRESHOLD)
            .select("line_id", "id", "money"))


def payment_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total money and number of accepted payments."""
    return read_payments(spark, folder).agg(
        F.sum("money").alias("total"), F.count(F.lit(1)).alias("payments"))


def payment_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: total, smallest, largest and number of payments."""
    return read_payments(spark, folder).groupBy("id").agg(
        F.sum("money").alias("total"), F.min("money").alias("smallest"),
        F.max("money").alias("largest"), F.count(F.lit(1)).alias("payments"))


def top_accounts_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the largest totals (a global top-k)."""
    totals = read_payments(spark, folder).groupBy("id").agg(F.sum("money").alias("total"))
    top = top_n(totals, [F.col("total").desc(), F.col("id").asc()], 10)
    return top.select("rank", "id", "total")


def top_payments_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest payments of every account (per-group top-k)."""
    top = top_n_per_group(read_payments(spark, folder), ["id"],
                          [F.col("money").desc(), F.col("line_id").asc()], 3)
    return top.select("id", "rank", "line_id", "money")


def payment_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the list a head-push of every amount builds: newest first.

    The amounts of one account form one output value, so that account's
    amounts meet in one task; they are sorted once there.
    """
    p = read_payments(spark, folder)
    entries = F.sort_array(F.collect_list(F.struct("ingest_ts", "line_id", "money")), asc=False)
    return p.groupBy("id").agg(
        F.transform(entries, lambda e: e["money"].cast("string")).alias("amounts"))


def rebalance(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Payment lines spread round-robin over partitions, rows unchanged."""
    raw = read_table(spark, folder, "payment_lines")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(n)


def sort_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted payments sorted inside each partition by id, then money desc."""
    return (read_payments(spark, folder).select("line_id", "id", "money")
            .sortWithinPartitions(F.col("id").asc(), F.col("money").desc()))


def raw_line_union(spark: SparkSession, folder: str) -> DataFrame:
    """Payment and sensor lines in one table, tagged with their origin."""
    pay = read_table(spark, folder, "payment_lines").select(
        F.lit("payment").alias("source"), "line_id", "ingest_ts", "line")
    sen = read_table(spark, folder, "sensor_lines").select(
        F.lit("sensor").alias("source"), "line_id", "ingest_ts", "line")
    return pay.unionByName(sen)
