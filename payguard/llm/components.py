"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of the links ``a, b``; the component is its smallest id.

    Alternates two steps that keep the components and make them stars around their
    smallest ids: every node hands its larger neighbours to its smallest one, then
    its smaller neighbours. The number of rounds grows with the logarithm of the
    longest path. A table without links gives no rows.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.where("least < high").select("high", F.col("least").alias("low"))
        ).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low"))
        )
        links = stored(small.where("low != high").distinct(), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
