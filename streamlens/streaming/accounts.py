"""Account lines loaded into a relational table once a minute, each insert
batch stamped with its load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.plans.accounts import parse_accounts
from streamlens.sinks.jdbc import write_jdbc


def account_load_batch(url: str, table: str, quarantine: str | None = None):
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_accounts(batch).persist()
        try:
            ok = (parsed.filter(F.col("reason").isNull())
                  .select("line_id", "id", "username", "password", "age",
                          F.current_timestamp().alias("load_ts")))
            write_jdbc(ok, url, table)
            if quarantine:
                (parsed.filter(F.col("reason").isNotNull()).select("line_id", "reason")
                 .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        finally:
            parsed.unpersist()
    return run


def run_account_load(lines: DataFrame, url: str, table: str, checkpoint: str,
                     every: str = "1 minute", once: bool = False, quarantine: str | None = None):
    """Insert accepted account lines in one batch per ``every``. An insert
    retried after a failure can repeat rows (plain inserts are at-least-once)."""
    w = (lines.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(account_load_batch(url, table, quarantine)))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=every)
    q = w.start()
    if once:
        q.awaitTermination()
    return q
