"""Connected components of a link table, by alternating star contractions.

Each round moves every link towards the smallest neighbour of its ends: first the links
to larger neighbours, then those to smaller ones. Components end as stars around their
smallest member after a few rounds, each of them plain aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adoptscope.llm.texts import saved


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min(F.least("node", "near")).alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a")
    return (moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(moved.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, over any number of links).

    ``links`` has two columns of node ids. Nodes without a link to another node do not
    appear in the result. Each round is written to the shared folder.
    """
    first, second = (links[name] for name in links.columns)
    links = saved(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                  .where("a > b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = saved(_small_star(_large_star(links)).where("a > b").distinct(), "links")
    return (links.toDF("node", "component")
            .union(links.select("b", "b").distinct()))
