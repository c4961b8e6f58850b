import pytest
from pyspark.sql import functions as F

from streamlens.plans import lines_sql, payments, sensors
from tests.oracle import assert_same, duck

PAYMENT_JOBS = ["payment_parse", "payments_over_threshold", "payment_grand_total",
                "payment_min_max", "top_accounts_by_spend", "top_payments_per_account",
                "payment_lists"]
SENSOR_JOBS = ["sensor_parse", "sensor_totals", "sensor_even_odd_sums", "sensor_running_totals",
               "sensor_count_blocks", "sensor_count_sliding", "sensor_cumulative_every2",
               "sensor_pair_sums", "sensor_pair_average", "sensor_tumbling_counts",
               "sensor_sliding_counts", "sensor_window_evict", "sensor_keyed_summary",
               "sensor_queue_messages"]


@pytest.mark.parametrize("name", PAYMENT_JOBS)
def test_payments_match_reference_sql(spark, sf001, name):
    assert_same(getattr(payments, name)(spark, sf001),
                getattr(lines_sql, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", SENSOR_JOBS)
def test_sensors_match_reference_sql(spark, sf001, name):
    assert_same(getattr(sensors, name)(spark, sf001),
                getattr(lines_sql, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", ["payment_parse", "sensor_parse", "sensor_count_sliding"])
def test_odd_rows(spark, odd, name):
    mod = payments if name.startswith("payment") else sensors
    assert_same(getattr(mod, name)(spark, odd), getattr(lines_sql, f"{name.upper()}_SQL"), odd)


def _brute_fold(values):
    acc = values[0]
    for v in values[1:]:
        acc = acc + v if acc % 2 == 0 else acc * v
        acc = (acc + 2**63) % 2**64 - 2**63
    return acc


def test_even_odd_fold_matches_sequential_fold(spark, sf001):
    got = {r.sensor_id: (r.folded, r.readings)
           for r in sensors.sensor_even_odd_fold(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(lines_sql.SENSORS_CTE + """
        SELECT sensor_id, list(car_count ORDER BY ingest_ts, line_id) FROM readings GROUP BY 1
    """).fetchall()
    want = {sid: (_brute_fold(vals), len(vals)) for sid, vals in rows}
    assert got == want


def test_fold_small_sequences(spark):
    import datetime as dt
    from streamlens.operators.folds import even_odd_fold
    base = dt.datetime(2024, 3, 1)
    # Key 1 spans three hourly chunks; key 2 overflows 64 bits.
    rows = [(1, base + dt.timedelta(minutes=50 * i), i, v) for i, v in enumerate(range(1, 8))]
    big = [3, 2**31 - 1, 2**31 - 1, 2**31 - 1, 7, 2**31 - 1, 5]
    rows += [(2, base + dt.timedelta(minutes=40 * i), 100 + i, v) for i, v in enumerate(big)]
    df = spark.createDataFrame(rows, "k int, ts timestamp, seq long, v long")
    got = {r.k: r.folded for r in even_odd_fold(df, keys=["k"], order=["ts", "seq"], value="v").collect()}
    assert got == {1: 157, 2: _brute_fold(big)}


def test_count_windows_on_one_key(spark):
    import datetime as dt
    from streamlens.operators.sequence import arrival_scan
    base = dt.datetime(2024, 3, 1)
    df = spark.createDataFrame([(i, base + dt.timedelta(hours=i), v) for i, v in enumerate([3, 5, 7, 4, 2])],
                               "seq long, ts timestamp, v int")
    s = arrival_scan(df.withColumn("k", F.lit(1)), keys=["k"], order=["ts", "seq"], ordinal="n",
                     running_sums={"running": "v"}, prior_max={"prior": "v"})
    rows = sorted((r.n, r.running, r.prior) for r in s.collect())
    assert rows == [(1, 3, None), (2, 8, 3), (3, 15, 5), (4, 19, 7), (5, 21, 7)]


def test_parity_partitions_layout(spark, sf001):
    df = sensors.sensor_parity_partitions(spark, sf001)
    assert df.rdd.getNumPartitions() == 2
    bad = df.withColumn("_p", F.spark_partition_id()).filter(F.col("_p") != F.col("partition"))
    assert bad.count() == 0


def test_range_partitions_are_disjoint(spark, sf001):
    df = sensors.partition_range(spark, sf001, partitions=4)
    bounds = (df.withColumn("_p", F.spark_partition_id()).groupBy("_p")
              .agg(F.min("sensor_id").alias("lo"), F.max("sensor_id").alias("hi"))
              .orderBy("lo").collect())
    for a, b in zip(bounds, bounds[1:]):
        assert a.hi < b.lo
    assert df.count() == sensors.read_readings(spark, sf001).count()


def test_rebalance_and_sort_keep_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/payment_lines.parquet")
    spread = payments.rebalance(spark, sf001, partitions=4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, raw.collect()))
    parts = payments.sort_partitions(spark, sf001).rdd.glom().collect()
    for part in parts:
        keys = [(r.id, -r.money) for r in part]
        assert keys == sorted(keys)


def test_fold_property_random_sequences(spark):
    import datetime as dt
    import random
    from streamlens.operators.folds import even_odd_fold
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows, want = [], {}
    for k in range(6):
        vals = [rng.choice([-3, -2, 0, 1, 2, 3, 5, 2**40 + 1, -(2**33)]) for _ in range(rng.randint(1, 60))]
        want[k] = _brute_fold(vals)
        rows += [(k, base + dt.timedelta(seconds=i), i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k int, ts timestamp, seq long, v long")
    for parts in (1, 3, 17):
        got = {r.k: r.folded for r in even_odd_fold(df, keys=["k"], order=["ts", "seq"], value="v",
                                                     partitions=parts).collect()}
        assert got == want
