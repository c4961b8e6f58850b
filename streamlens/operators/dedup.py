"""Reader-side removal of re-sent copies within a time horizon.

Rule: in arrival order, a message is kept unless an earlier *kept* copy (same
value, byte for byte) arrived at most ``horizon`` before it. The kept copies
form a greedy chain, so in general the rule is sequential per value. It is
split so that only the rare hard case runs sequentially:

1. one aggregation per value (map-side combined, so a hot value costs one
   partial row per task) gives its copy count, first copy and arrival span;
   values whose copies all arrive within ``horizon`` of the first keep just
   the first copy - no further work;
2. the remaining values are cut into *clusters* at gaps longer than
   ``horizon`` (a cluster's first copy is always kept); clusters spanning at
   most ``horizon`` again keep only their first copy;
3. only clusters longer than ``horizon`` run the greedy chain, one cluster per
   pandas call, jumping from kept copy to kept copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _greedy(horizon_us: int):
    """Kept copies of one cluster: from each kept copy, jump (binary search)
    to the first copy more than the horizon later. The loop runs once per
    kept copy, at most ``span / horizon`` times."""
    def keep(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_us", "msg_id"], kind="stable").reset_index(drop=True)
        us = pdf["_us"].to_numpy()
        kept, i = [], 0
        while i < len(us):
            kept.append(i)
            i = int(np.searchsorted(us, us[i] + horizon_us, side="right"))
        return pdf.loc[kept, ["msg_id", "ingest_ts", "value"]]
    return keep


def drop_resent(df: DataFrame, *, value: str = "value", horizon_micros: int = 600_000_000) -> DataFrame:
    """Keep the first copy of each value within ``horizon_micros`` of arrival.

    ``df`` has msg_id, ingest_ts and ``value``; arrival order is
    ``(ingest_ts, msg_id)``. Returns msg_id, ingest_ts, value of kept rows.
    """
    rows = df.filter(F.col(value).isNotNull()).select(
        "msg_id", "ingest_ts", F.col(value).alias("value"))
    first = F.min_by(F.struct("msg_id", "ingest_ts"), F.struct("ingest_ts", "msg_id"))
    stats = rows.groupBy("value").agg(
        first.alias("_first"), F.min("ingest_ts").alias("_lo"), F.max("ingest_ts").alias("_hi"))
    span_us = F.unix_micros("_hi") - F.unix_micros("_lo")
    easy = (stats.filter(span_us <= horizon_micros)
            .select(F.col("_first.msg_id").alias("msg_id"),
                    F.col("_first.ingest_ts").alias("ingest_ts"), "value"))

    hard_values = stats.filter(span_us > horizon_micros).select("value")
    hard = rows.join(hard_values, "value", "left_semi").withColumn("_us", F.unix_micros("ingest_ts"))
    w = Window.partitionBy("value").orderBy("_us", "msg_id")
    starts = F.coalesce((F.col("_us") - F.lag("_us").over(w)) > horizon_micros, F.lit(True))
    clustered = (hard.withColumn("_start", starts.cast("int"))
                 .withColumn("_cluster", F.sum("_start").over(
                     w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    cw = Window.partitionBy("value", "_cluster")
    clustered = clustered.withColumn("_span", F.max("_us").over(cw) - F.min("_us").over(cw))
    short = (clustered.filter((F.col("_span") <= horizon_micros) & (F.col("_start") == 1))
             .select("msg_id", "ingest_ts", "value"))
    long_ = (clustered.filter(F.col("_span") > horizon_micros)
             .select("msg_id", "ingest_ts", "value", "_us", "_cluster")
             .groupBy("value", "_cluster")
             .applyInPandas(_greedy(horizon_micros), "msg_id long, ingest_ts timestamp, value string"))
    return easy.unionByName(short).unionByName(long_)
