"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``(id, component_id)``.

    ``links`` has the columns ``a`` and ``b``; order and repeats don't matter.
    In turns, every id's larger and then its smaller neighbours are tied to the
    smallest one near it, until each component is a star around its smallest
    id. The number of links never grows, and the turns grow with the logarithm
    of a component's size. Each turn is fixed in the checkpoint folder.
    """
    def tied(edges: DataFrame) -> DataFrame:
        """Each id, its neighbours and the smallest of them all."""
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return edges.join(least, "u")

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, before = edges.transform(checkpointed), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = tied(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = tied(large)
        edges = (near.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(near.select("u", F.col("m").alias("v"))).distinct().transform(checkpointed))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
        before = now
