"""Detection-log cleaning: nested JSON logs flattened to one record per data
element and enriched with the area of the message's country code, looked up
in the country-to-area dimension snapshot in effect at arrival.

The dimension arrives as snapshots of ``(area, "code,code,...")`` rows; a
snapshot with no code at all is never published, and each published one
replaces the previous whole. Lookups are an as-of join: every mapping row is
valid from its snapshot time until the next published snapshot, and the
(small, non-growing) dimension is broadcast when its size allows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions import jsonfields as J
from streamlens.functions.text import comma_items
from streamlens.functions.times import bucket_index, parse_utc_seconds, utc_date
from streamlens.operators.barrier import evaluate_once
from streamlens.session import checkpointed, scratch_path
from streamlens.tables import read_table


DAY_MICROS = 86_400_000_000


def area_mapping(snapshots: DataFrame) -> DataFrame:
    """Published snapshots inverted: (snapshot_ts, country_code, area, n_areas).

    Codes are trimmed and upper-cased, blanks dropped; a code listed by
    several areas maps to the smallest area name.
    """
    codes = snapshots.select(
        "snapshot_ts", "area",
        F.explode(comma_items(F.col("codes"), normalize=F.upper)).alias("country_code"))
    return (codes.groupBy("snapshot_ts", "country_code")
            .agg(F.min("area").alias("area"),
                 F.count_distinct("area").cast("int").alias("n_areas")))


def published_snapshots(mapping: DataFrame) -> DataFrame:
    """(snapshot_ts, valid_to, previous_ts) of every published snapshot; the
    dimension is small, so one ordered window over it is cheap."""
    w = Window.orderBy("snapshot_ts")
    ts = mapping.select("snapshot_ts").distinct()
    return ts.select("snapshot_ts", F.lead("snapshot_ts").over(w).alias("valid_to"),
                     F.lag("snapshot_ts").over(w).alias("previous_ts"))


def mapping_validity(snapshots: DataFrame) -> DataFrame:
    """Mapping rows with their validity interval ``[snapshot_ts, valid_to)``."""
    mapping = area_mapping(snapshots)
    return mapping.join(published_snapshots(mapping).select("snapshot_ts", "valid_to"),
                        "snapshot_ts")


def parse_logs(raw: DataFrame) -> DataFrame:
    """Messages with their top-level fields: msg_id, ingest_ts, value, is_obj,
    country (countryCode when a JSON string), dt (when a JSON string), and
    data (the elements when data is a JSON array)."""
    J.accept_repeated_keys(raw.sparkSession)
    f = J.object_fields(F.col("value"), ("dt", "countryCode", "data"))
    staged = raw.select("msg_id", "ingest_ts", "value", f.alias("_f"))
    return evaluate_once(staged.select(
        "msg_id", "ingest_ts", "value",
        F.col("_f").isNotNull().alias("is_obj"),
        J.as_string(F.col("_f.countryCode")).alias("country"),
        J.as_string(F.col("_f.dt")).alias("dt"),
        J.as_array(F.col("_f.data")).alias("data")), passthrough=("msg_id", "ingest_ts", "value"))


def clean_elements(messages: DataFrame) -> DataFrame:
    """One row per JSON-object element of ``data``: msg_id, ingest_ts,
    country, area, pos, type, score, level, dt."""
    exploded = (messages.filter(F.col("is_obj") & F.col("data").isNotNull())
                .select("msg_id", "ingest_ts", "country", "area", "dt",
                        F.posexplode("data").alias("pos", "_e")))
    return (exploded.filter(J.is_object(F.col("_e")))
            .select("msg_id", "ingest_ts", "country", "area", "pos",
                    J.as_string(F.try_variant_get("_e", "$.type", "variant")).alias("type"),
                    J.as_number(F.try_variant_get("_e", "$.score", "variant")).alias("score"),
                    J.as_string(F.try_variant_get("_e", "$.level", "variant")).alias("level"),
                    "dt"))


def enrich(messages: DataFrame, validity: DataFrame) -> DataFrame:
    """Left as-of join, once per message: the area of ``country`` in the snapshot in effect at
    ``ingest_ts`` (NULL before the first published snapshot or when the code
    is not mapped)."""
    dim = validity.select(
        F.col("country_code").alias("_code"), F.col("area"),
        F.col("snapshot_ts").alias("_from"), F.col("valid_to").alias("_to"))
    cond = ((messages.country == dim._code) & (messages.ingest_ts >= dim._from)
            & (dim._to.isNull() | (messages.ingest_ts < dim._to)))
    return messages.join(dim, cond, "left").drop("_code", "_from", "_to")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """log_clean rows plus ingest_ts and country."""
    validity = mapping_validity(read_table(spark, folder, "area_snapshots"))
    return clean_elements(enrich(parse_logs(read_table(spark, folder, "country_logs")), validity))


# ---------------------------------------------------------------- the jobs

def log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One enriched record per data element of every detection log."""
    return cleaned(spark, folder).select("msg_id", "pos", "type", "score", "level", "area", "dt")


def topic_records(rows: DataFrame) -> DataFrame:
    """Cleaned rows as keyed topic records: key ``msg_id:pos``, JSON value
    with every field present (NULL as JSON null)."""
    value = F.to_json(F.struct("type", "score", "level", "area", "dt"), {"ignoreNullFields": "false"})
    return rows.select(F.concat_ws(":", F.col("msg_id").cast("string"), F.col("pos").cast("string")).alias("key"),
                       value.alias("value"))


def cleaned_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """All cleaned rows as records for the cleaned topic."""
    return topic_records(cleaned(spark, folder))


def backfilled(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Records without an area whose ``country`` a later snapshot lists, with the
    ``area`` and ``snapshot_ts`` of the first one that does.

    A listing of a code repairs what arrived since the code was last listed. These
    spans are cut into days, so a record only meets those of its code and day.
    """
    first = mapping.agg(F.min("snapshot_ts")).first()[0]
    last = F.lag("snapshot_ts").over(Window.partitionBy("country_code").orderBy("snapshot_ts"))
    start = bucket_index(F.coalesce("since", F.lit(first)), DAY_MICROS)
    listings = (mapping.select(F.col("country_code").alias("country"), F.col("area").alias("new_area"), "snapshot_ts",
                               last.alias("since"))
                .withColumn("day", F.explode(F.sequence(start, bucket_index(F.col("snapshot_ts"), DAY_MICROS)))))
    missing = (records.where("area is null and country is not null")
               .withColumn("day", bucket_index(F.greatest("ingest_ts", F.lit(first)), DAY_MICROS)))
    arrived = (F.col("since").isNull() | (F.col("ingest_ts") >= F.col("since"))) & (F.col("ingest_ts") < F.col("snapshot_ts"))
    return (missing.join(listings, ["country", "day"]).where(arrived)
            .withColumn("area", F.col("new_area")).drop("new_area", "since", "day"))


def log_area_backfill(spark: SparkSession, folder: str,
                      publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Repair records that were published before their country code was mapped.

    ``publish`` receives the repaired records under their old keys, for example
    to send them to the cleaned topic; without it they go to a folder.
    """
    mapping = area_mapping(read_table(spark, folder, "area_snapshots"))
    repaired = backfilled(cleaned(spark, folder), mapping).transform(checkpointed)
    records = topic_records(repaired)
    if publish:
        publish(records)
    else:
        records.write.parquet(scratch_path(spark, "repaired-records"))
    return repaired.select("msg_id", "pos", F.col("country").alias("country_code"), "area", "snapshot_ts")


def log_score_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: scored elements and the product of (1 - score)."""
    c = cleaned(spark, folder).filter(F.col("score").isNotNull())
    return c.groupBy("area").agg(F.count(F.lit(1)).alias("elements"),
                                 F.product(F.lit(1.0) - F.col("score")).alias("product"))


def country_log_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per area and type: elements, scored elements, mean score and
    per-level counts, over rows with a valid ``dt``."""
    c = (cleaned(spark, folder).withColumn("_ts", parse_utc_seconds(F.col("dt")))
         .filter(F.col("_ts").isNotNull()).withColumn("day", utc_date(F.col("_ts"))))
    per_level = (c.groupBy("day", "area", "type", "level")
                 .agg(F.count(F.lit(1)).alias("_n"), F.count("score").alias("_scored"),
                      F.sum("score").alias("_sum")))
    return per_level.groupBy("day", "area", "type").agg(
        F.sum("_n").alias("elements"), F.sum("_scored").alias("scored"),
        (F.sum("_sum") / F.sum("_scored")).alias("mean_score"),
        F.map_from_entries(F.collect_list(
            F.when(F.col("level").isNotNull(), F.struct("level", "_n")))).alias("levels"))


def area_code_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Each published snapshot inverted to country code -> area."""
    return area_mapping(read_table(spark, folder, "area_snapshots")).select(
        "snapshot_ts", "country_code", "area", "n_areas")


def area_mapping_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes whose area differs between consecutive published snapshots."""
    mapping = area_mapping(read_table(spark, folder, "area_snapshots"))
    snaps = published_snapshots(mapping)
    current = (mapping.join(snaps.filter(F.col("previous_ts").isNotNull()), "snapshot_ts")
               .select("snapshot_ts", "country_code", F.col("area").alias("new_area")))
    previous = (mapping.join(snaps.filter(F.col("valid_to").isNotNull()), "snapshot_ts")
                .select(F.col("valid_to").alias("snapshot_ts"), "country_code",
                        F.col("area").alias("old_area")))
    both = current.join(previous, ["snapshot_ts", "country_code"], "full")
    return (both.filter(~F.col("old_area").eqNullSafe(F.col("new_area")))
            .select("snapshot_ts", "country_code", "old_area", "new_area"))


def country_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each published snapshot, the log messages that arrived while it was in
    effect, and those whose country code it doesn't list: the gap in enrichment."""
    mapping = area_mapping(read_table(spark, folder, "area_snapshots"))
    snapshots = mapping.select("snapshot_ts").distinct()
    times = F.array(*[F.lit(r[0]) for r in snapshots.select(F.unix_micros("snapshot_ts")).collect()]).cast("array<long>")
    in_effect = F.timestamp_micros(F.array_max(F.filter(times, lambda t: t <= F.unix_micros("ingest_ts"))))
    codes = (parse_logs(read_table(spark, folder, "country_logs")).where("is_obj")
             .groupBy(in_effect.alias("snapshot_ts"), F.col("country").alias("country_code")).agg(F.count("*").alias("n")))
    unmapped = F.col("country_code").isNotNull() & F.col("area").isNull()
    counted = codes.join(mapping, ["snapshot_ts", "country_code"], "left").groupBy("snapshot_ts").agg(
        F.sum("n").alias("messages"), F.sum(F.when(unmapped, F.col("n"))).alias("unmapped"),
        F.count(F.when(unmapped, 1)).alias("unmapped_codes"),
        F.sum(F.when(F.col("country_code").isNull(), F.col("n"))).alias("no_code"))
    return snapshots.join(counted, "snapshot_ts", "left").fillna(0)


def country_area_current(spark: SparkSession, folder: str) -> DataFrame:
    """Every country code seen in the logs, with message count and its area in
    the newest published snapshot (a broadcast lookup)."""
    msgs = parse_logs(read_table(spark, folder, "country_logs"))
    codes = (msgs.filter(F.col("is_obj") & F.col("country").isNotNull())
             .groupBy(F.col("country").alias("country_code"))
             .agg(F.count(F.lit(1)).alias("messages")))
    mapping = area_mapping(read_table(spark, folder, "area_snapshots"))
    newest = mapping.join(published_snapshots(mapping).filter(F.col("valid_to").isNull()),
                          "snapshot_ts").select("country_code", "area")
    return codes.join(newest, "country_code", "left").select(
        "country_code", "messages", "area")


def area_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Detections beside moderation actions, per day and area. Both sides are
    added up in one grouping, so a day or area of either side has its row."""
    from streamlens.plans.audit import read_accepted
    detections = cleaned(spark, folder).withColumn("_ts", parse_utc_seconds(F.col("dt"))).filter("_ts is not null")
    nothing = F.lit(None)
    both = detections.select(utc_date(F.col("_ts")).alias("day"), "area", "score", F.lit(1).alias("detection"),
                             nothing.cast("int").alias("action"), nothing.cast("string").alias("username")).unionByName(
        read_accepted(spark, folder).select(
            utc_date(F.col("event_ts")).alias("day"), "area", nothing.cast("double").alias("score"),
            nothing.cast("int").alias("detection"), F.lit(1).alias("action"), "username"))
    return both.groupBy("day", "area").agg(
        F.count("detection").alias("detections"), F.avg("score").alias("mean_score"),
        F.count("action").alias("actions"), F.count_distinct("username").alias("moderators"))


def audit_country_connect(spark: SparkSession, folder: str) -> DataFrame:
    """Two differently shaped topics mapped to one tagged record: accepted
    audit messages labelled by type, JSON-object logs by country code."""
    from streamlens.plans.audit import read_accepted
    audit = read_accepted(spark, folder).select(
        F.lit("audit").alias("source"), "msg_id", "ingest_ts", F.col("type").alias("label"))
    logs = (parse_logs(read_table(spark, folder, "country_logs")).filter(F.col("is_obj"))
            .select(F.lit("log").alias("source"), "msg_id", "ingest_ts",
                    F.col("country").alias("label")))
    return audit.unionByName(logs)


def all_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics merged into one stream of raw messages, tagged by topic."""
    audit = read_table(spark, folder, "audit_log").select(
        F.lit("audit").alias("topic"), "msg_id", "ingest_ts", "value")
    logs = read_table(spark, folder, "country_logs").select(
        F.lit("log").alias("topic"), "msg_id", "ingest_ts", "value")
    return audit.unionByName(logs)


def log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Detection-log messages that yield no records, with the reason:
    ``null_value``, ``bad_json`` (not a JSON object) or ``no_data`` (an object
    whose ``data`` is missing or not an array)."""
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("is_obj"), F.lit("bad_json"))
              .when(F.col("data").isNull(), F.lit("no_data")))
    return (parse_logs(read_table(spark, folder, "country_logs")).select("msg_id", reason.alias("reason"), "value")
            .filter(F.col("reason").isNotNull()))
