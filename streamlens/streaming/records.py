"""A store of the cleaned topic that holds every record once.

A retried write repeats records, next to the first copy or much later. Each
micro-batch therefore drops what it holds twice and what any earlier batch has
stored. The stored records are their own index: of them a batch reads the keys
only, and they can't disagree with what is there. A batch that runs again after
a failure replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import path_exists

FIELDS = "type string, score double, level string, area string, dt string"
STORED = f"record_key string, {FIELDS}, batch_id long"
#: Records that a task sorts by key to find their copies.
RECORDS_PER_TASK = 500_000


def stored_records(spark: SparkSession, path: str) -> DataFrame:
    """All records with the batch that stored them."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(path)


def by_key(records: DataFrame) -> DataFrame:
    """The records with all copies of a key in one partition. A large batch gets more
    partitions than are usual, so that none holds many more than :data:`RECORDS_PER_TASK`."""
    partitions = records.count() // RECORDS_PER_TASK + 1
    if partitions > int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return records.repartition(partitions, "key")
    return records.repartition("key")


def store_batch(path: str):
    """``foreachBatch`` function that stores the new records among ``key, value``.

    Each type has folders of its own, named so that null, text and upper case
    stay apart on any storage; the ``type`` itself is in the files.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = stored_records(spark, path).where(F.col("batch_id") != batch_id).select(F.col("record_key").alias("key"))
        value = F.from_json("value", FIELDS)
        new = (by_key(batch.where("key is not null")).dropDuplicates(["key"]).join(earlier, "key", "left_anti")
               .select(F.col("key").alias("record_key"), value.alias("value")).select("record_key", "value.*"))
        folder = F.coalesce(F.concat(F.substring("type", 1, 40), F.lit("-"), F.hex(F.crc32("type"))), F.lit("none"))
        (new.withColumn("type_folder", folder).write.mode("overwrite").partitionBy("type_folder")
         .parquet(f"{path}/batch_id={batch_id}"))
    return run


def run_record_store(records: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Store the records of a stream with ``key`` and ``value``, from where the
    last run on the same checkpoint ended."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store_batch(path))
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The stored records."""
    return stored_records(spark, path).select("record_key", "type", "score", "level", "area", "dt")
