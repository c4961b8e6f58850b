"""A parallel user-defined source: each of ``instances`` emits its own
1, 2, 3, ... up to ``limit``.

It is a Python data source with replayable offsets: the offset is the last
value emitted per instance, so a query restarted from its checkpoint resumes
every instance after its last committed value, and a replayed micro-batch
emits exactly the same rows. Each micro-batch reads one input partition per
instance, so instances run in parallel tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "streamlens_counter"
SCHEMA = "instance int, value long"


class _Range(InputPartition):
    def __init__(self, instance: int, start: int, end: int):
        self.instance, self.start, self.end = instance, start, end


class CounterStreamReader(DataSourceStreamReader):
    def __init__(self, instances: int, limit: int):
        self.instances, self.limit = instances, limit

    def initialOffset(self) -> dict:
        return {"emitted": [0] * self.instances}

    def latestOffset(self) -> dict:
        return {"emitted": [self.limit] * self.instances}

    def partitions(self, start: dict, end: dict):
        return [_Range(i, s, e) for i, (s, e) in enumerate(zip(start["emitted"], end["emitted"]))
                if e > s]

    def read(self, partition: _Range):
        for v in range(partition.start + 1, partition.end + 1):
            yield (partition.instance, v)

    def commit(self, end: dict) -> None:
        pass


class CounterSource(DataSource):
    """Options: ``instances`` (default 2), ``limit`` (values per instance)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> CounterStreamReader:
        return CounterStreamReader(int(self.options.get("instances", 2)),
                                   int(self.options["limit"]))

    def reader(self, schema):
        raise NotImplementedError("use spark.range for a bounded counter")


def register(spark: SparkSession) -> None:
    spark.dataSource.register(CounterSource)


def counter_stream(spark: SparkSession, instances: int, limit: int) -> DataFrame:
    register(spark)
    return (spark.readStream.format(SOURCE_NAME).option("instances", instances)
            .option("limit", limit).load())
