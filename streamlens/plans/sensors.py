"""Jobs over ``"sensor_id,car_count"`` traffic-sensor lines: totals, time
windows on arrival time, and per-sensor count windows in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.numbers import strict_int
from streamlens.functions.times import format_utc
from streamlens.operators.folds import even_odd_fold
from streamlens.operators.records import field, parse_delimited
from streamlens.operators.routing import set_apart
from streamlens.operators.sequence import arrival_scan
from streamlens.session import scratch_path
from streamlens.tables import read_table

ARRIVAL = ("ingest_ts", "line_id")
#: Queue that receives accepted sensor lines.
SENSOR_QUEUE = "sensor_readings"


def parse_sensors(raw: DataFrame, keep=("line_id", "ingest_ts")) -> DataFrame:
    """``keep`` columns, sensor_id, car_count, reason (NULL when accepted)."""
    return parse_delimited(
        raw, n_fields=2, keep=keep,
        checks=[("bad_sensor", lambda f: strict_int(field(f, 0)).isNotNull()),
                ("bad_count", lambda f: strict_int(field(f, 1)).isNotNull())],
        outputs={"sensor_id": lambda f: strict_int(field(f, 0)),
                 "car_count": lambda f: strict_int(field(f, 1))})


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings: line_id, ingest_ts, sensor_id, car_count."""
    return (parse_sensors(read_table(spark, folder, "sensor_lines"))
            .filter(F.col("reason").isNull()).drop("reason"))


def numbered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with ``n`` (1-based per sensor, arrival order) and ``running``
    (sum of the sensor's counts up to this reading)."""
    return arrival_scan(read_readings(spark, folder), keys=["sensor_id"], order=ARRIVAL,
                        ordinal="n", running_sums={"running": "car_count"})


def sensor_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor line, typed, with the reason it was rejected if it was.
    Rejected lines are written to an output of their own."""
    return set_apart(parse_sensors(read_table(spark, folder, "sensor_lines")), scratch_path(spark, "sensors"))


def sensor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total cars and readings per sensor."""
    return read_readings(spark, folder).groupBy("sensor_id").agg(
        F.sum("car_count").alias("total"), F.count(F.lit(1)).alias("readings"))


def sensor_even_odd_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of even and of odd counts per sensor, in one aggregation."""
    even = F.pmod(F.col("car_count"), F.lit(2)) == 0
    return read_readings(spark, folder).groupBy("sensor_id").agg(
        F.coalesce(F.sum(F.when(even, F.col("car_count").cast("long"))), F.lit(0)).alias("even_sum"),
        F.coalesce(F.sum(F.when(~even, F.col("car_count").cast("long"))), F.lit(0)).alias("odd_sum"))


def sensor_even_odd_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Order-dependent even/odd fold of each sensor's counts."""
    return even_odd_fold(read_readings(spark, folder), keys=["sensor_id"], order=ARRIVAL,
                         value="car_count", out="folded", count="readings")


def sensor_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per sensor on every reading."""
    return numbered_readings(spark, folder).select("line_id", "sensor_id", "n", "running")


def sensor_count_blocks(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Total of each full block of ``size`` readings per sensor."""
    r = numbered_readings(spark, folder).withColumn(
        "block", F.floor((F.col("n") - 1) / size).cast("long") + 1)
    return (r.groupBy("sensor_id", "block")
            .agg(F.sum("car_count").alias("total"), F.count(F.lit(1)).alias("_k"),
                 F.max_by("line_id", "n").alias("last_line_id"))
            .filter(F.col("_k") == size).select("sensor_id", "block", "total", "last_line_id"))


def sensor_count_sliding(spark: SparkSession, folder: str, size: int = 100,
                         every: int = 10) -> DataFrame:
    """On every ``every``-th reading, the total of the last ``size`` or fewer.

    ``total(n) = running(n) - running(n - size)``, where the second term is an
    equi-join on ``(sensor_id, n - size)`` among the firing rows.
    """
    fire = (numbered_readings(spark, folder).filter(F.col("n") % every == 0)
            .select("sensor_id", "n", "running"))
    if size % every:
        raise ValueError("size must be a multiple of every")
    earlier = fire.select("sensor_id", (F.col("n") + size).alias("n"),
                          F.col("running").alias("_before"))
    return (fire.join(earlier, ["sensor_id", "n"], "left")
            .select("sensor_id", "n",
                    (F.col("running") - F.coalesce("_before", F.lit(0))).alias("total"),
                    F.least(F.col("n"), F.lit(size)).cast("long").alias("readings")))


def sensor_cumulative_every2(spark: SparkSession, folder: str, every: int = 2) -> DataFrame:
    """Cumulative total on every ``every``-th reading, never reset."""
    return (numbered_readings(spark, folder).filter(F.col("n") % every == 0)
            .select("sensor_id", "n", F.col("running").alias("total")))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    r = numbered_readings(spark, folder).withColumn(
        "pair", F.floor((F.col("n") + 1) / 2).cast("long"))
    return (r.groupBy("sensor_id", "pair")
            .agg(F.sum("car_count").alias("total"), F.count(F.lit(1)).alias("_k"))
            .filter(F.col("_k") == 2))


def sensor_pair_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each full consecutive pair per sensor, then reset."""
    return _pairs(spark, folder).select("sensor_id", "pair", "total")


def sensor_pair_average(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean (truncated toward zero) of each full pair per sensor."""
    return _pairs(spark, folder).select(
        "sensor_id", "pair", F.expr("total div 2").alias("average"))


def sensor_tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per sensor in one-minute tumbling arrival-time windows."""
    w = F.window("ingest_ts", "1 minute")
    return (read_readings(spark, folder).groupBy("sensor_id", w.alias("w"))
            .agg(F.sum("car_count").alias("total"), F.count(F.lit(1)).alias("readings"))
            .select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "total", "readings"))


def sensor_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per sensor over one-minute windows starting every 30 seconds."""
    w = F.window("ingest_ts", "1 minute", "30 seconds")
    return (read_readings(spark, folder).groupBy("sensor_id", w.alias("w"))
            .agg(F.sum("car_count").alias("total"), F.count(F.lit(1)).alias("readings"))
            .select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "total", "readings"))


def sensor_window_evict(spark: SparkSession, folder: str, trigger: int = 100,
                        keep: int = 10) -> DataFrame:
    """Sliding one-hour windows (every 30 min) with a count trigger and an
    evictor: the ``trigger``-th, ``2*trigger``-th ... reading of a sensor in a
    window emits the total of that window's last ``keep`` readings.

    Readings are numbered per (sensor, window); blocks of ``keep`` readings
    ending at a multiple of ``trigger`` are exactly the evicted-to sets.
    """
    if trigger % keep:
        raise ValueError("trigger must be a multiple of keep")
    r = read_readings(spark, folder).withColumn(
        "w", F.window("ingest_ts", "1 hour", "30 minutes"))
    r = r.withColumn("window_start", F.col("w.start")).drop("w")
    numbered = arrival_scan(r, keys=["sensor_id", "window_start"], order=ARRIVAL, ordinal="k")
    blocks = (numbered.withColumn("_blk", F.floor((F.col("k") - 1) / keep).cast("long"))
              .groupBy("sensor_id", "window_start", "_blk")
              .agg(F.max("k").alias("k"), F.count(F.lit(1)).alias("_c"),
                   F.sum("car_count").alias("total")))
    return (blocks.filter((F.col("_c") == keep) & (F.col("k") % trigger == 0))
            .select("sensor_id", "window_start", "k", "total"))


def sensor_keyed_summary(spark: SparkSession, folder: str, recent: int = 5) -> DataFrame:
    """Per sensor: last ``recent`` counts in arrival order, the maximum, and a
    map from UTC arrival hour to the hour's total."""
    r = read_readings(spark, folder)
    w = Window.partitionBy("sensor_id").orderBy(F.col("ingest_ts").desc(), F.col("line_id").desc())
    last = (r.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= recent)
            .groupBy("sensor_id")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_rn").alias("rn"), "car_count")),
                              asc=False).alias("_last")))
    hourly = (r.groupBy("sensor_id", format_utc(F.col("ingest_ts"), "yyyy-MM-dd HH").alias("h"))
              .agg(F.sum("car_count").alias("t"), F.max("car_count").alias("m"))
              .groupBy("sensor_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("h", "t"))).alias("hourly"),
                   F.max("m").alias("largest")))
    return (last.join(hourly, "sensor_id")
            .select("sensor_id", F.transform("_last", lambda e: e["car_count"]).alias("recent"),
                    "largest", "hourly"))


def sensor_parity_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Readings laid out in two partitions: even sensor ids in partition 0,
    odd in 1 (``partition`` is the id modulo 2, taken non-negative)."""
    r = read_readings(spark, folder).select(
        "line_id", "sensor_id", F.pmod(F.col("sensor_id"), F.lit(2)).alias("partition"))
    return r.repartitionById(2, F.col("partition"))


def partition_range(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Readings range-partitioned on sensor id: partitions hold disjoint id
    ranges (bounds are sampled), rows unchanged."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_readings(spark, folder).repartitionByRange(n, "sensor_id")


def sensor_queue_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages to publish: every accepted line, unchanged, for the sensor queue."""
    parsed = parse_sensors(read_table(spark, folder, "sensor_lines"), keep=("line",))
    return (parsed.filter(F.col("reason").isNull())
            .select(F.lit(SENSOR_QUEUE).alias("queue"), F.col("line").alias("body")))
