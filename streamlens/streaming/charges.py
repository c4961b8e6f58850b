"""Spend per merchant from the stream of card charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import scratch_path
from streamlens.streaming.io import read_upserted, run_available, table_stream
from streamlens.streaming.jobs import CSV_OPTIONS
from streamlens.tables import read_table


def merchant_spend_stream(charges: DataFrame, transactions: DataFrame) -> DataFrame:
    """Charges and spend per merchant and hour of ``charged_ts``.

    The stream is joined with the transactions' table as it is when a batch
    starts; transactions exported twice count once, and charges without one go
    under merchant null. There is no watermark, so no charge comes too late: the
    state has one row for each merchant and hour.
    """
    merchants = transactions.groupBy("unique_transaction_id").agg(F.min("merchant_name_v4").alias("merchant"))
    counted = charges.where("charged_ts is not null and amount_cents is not null")
    return (counted.join(merchants, "unique_transaction_id", "left")
            .groupBy("merchant", F.window("charged_ts", "1 hour").alias("w"))
            .agg(F.count("*").alias("charges"), F.sum("amount_cents").alias("spend_cents"))
            .select("merchant", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "charges", "spend_cents"))


def run_merchant_spend(charges: DataFrame, transactions: DataFrame, path: str) -> DataFrame:
    """Count the charges that have arrived since the last run, and write all
    windows as comma-separated text to ``path``/csv."""
    spark = charges.sparkSession
    spend = merchant_spend_stream(charges, transactions)
    run_available(spend, f"{path}/windows", f"{path}/checkpoint", output_mode="update")
    windows = read_upserted(spark, f"{path}/windows", ["merchant", "window_start"]).select(spend.columns)
    windows.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path}/csv")
    return spark.read.schema(spend.schema).options(**CSV_OPTIONS).csv(f"{path}/csv")


def merchant_spend_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per merchant and hour, from the feed of charges and the export of transactions."""
    return run_merchant_spend(table_stream(spark, folder, "card_charges"), read_table(spark, folder, "card_transactions"),
                              scratch_path(spark, "merchant-spend"))
