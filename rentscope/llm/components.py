"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import settled


def smallest_reachable(links: DataFrame) -> DataFrame:
    """From rows (a, b) of linked ids, one row (id, component) per id with the smallest id reachable from it.

    Links are redirected in alternating steps until every id points at the
    smallest one of its component: first each id passes its own smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    steps grows with the logarithm of the longest chain, and links never grow in number.
    """
    links = settled(_downward(links.select("a", "b")))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = _downward(outward)
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = settled(_downward(inward.unionByName(least.withColumnRenamed("least", "b"))))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
