"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """The smallest id of each node's component: (id, root), for nodes ``a`` and ``b`` of ``edges``.

    In turn, all greater neighbours of a node and then all smaller ones are tied
    to its smallest neighbour, until every component is a star. Edges never grow
    in number, and the rounds follow the logarithm of the longest path.
    """
    stars = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("root"))).distinct()
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        stars = stage(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "edges")
        low = stage(stars.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        tied = stars.join(low, "a")
        stars = stage(tied.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*").where("a != b").distinct(), "edges")
