"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import saved


def _least(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node of the edges `a, b`; the component is its smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours to the smallest of those. Chains shorten by a
    factor each round, and no node's neighbours are ever gathered in one
    place. Rounds end when nothing changes. Null ends are ignored.
    """
    links = saved(edges.filter("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(_turned(links))
        larger = both.filter("b > a").join(_least(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = both.join(_least(both), "a").filter("a <> low and b < a").select("a", F.col("low").alias("b"))
        star = larger.unionByName(lowest).filter("a <> b").distinct()
        small = star.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(
            star.join(small, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a <> b").distinct(),
            "links",
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
