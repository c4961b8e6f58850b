"""Reading the job inputs: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Raw inputs of the moderation, log-cleaning, archive and merchant jobs.
TABLES = (
    "audit_log", "country_logs", "area_snapshots", "archive_lines",
    "payment_lines", "sensor_lines", "corpus_lines", "account_lines",
    "card_transactions", "card_charges", "merchant_rules",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Parquet scans prune columns and push filters down, so callers select only
    what they use and Catalyst trims the read.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
