"""Writers. File sinks use Spark's writers; external systems are written
from ``foreachPartition`` with one client per partition and batched sends."""
