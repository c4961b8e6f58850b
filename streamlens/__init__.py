"""streamlens: batch and streaming analytics for event logs on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``streamlens.functions`` - column expressions (strict parsing, JSON typing,
  Java-compatible splitting, masking, time formats);
* ``streamlens.operators`` - relational building blocks (delimited-record
  parsing, arrival-order sequencing at scale, lateness classification, count
  and time windows, joins, ranking, layout);
* ``streamlens.sources`` / ``streamlens.sinks`` - file, JDBC and message-system
  connectors, written as per-partition writers;
* ``streamlens.streaming`` - Structured Streaming forms of the jobs;
* ``streamlens.plans`` - the named jobs (moderation report, log cleaning,
  topic archive, merchant matching, corpus and sensor analytics), each taking
  ``(spark, folder)`` and returning a DataFrame.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Serialize this package's functions by value in Spark tasks, so Python
    workers need no installed copy of the library."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
