"""Connected components of links between keys, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import work_dir


def _stored(links: DataFrame, path: str) -> DataFrame:
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest key that each linked key can reach.

    ``links`` has two key columns, ``a`` and ``b``; keys without links are not in the result.
    Rounds alternate two steps: every key hands its larger neighbours to its smallest one, then
    its smaller ones. The links turn into one star per component after about as many rounds as
    the logarithm of the longest chain. Only a count and a checksum reach the driver, each round
    is a stored table, and a key's many links are never gathered in one place.
    """
    root = work_dir(links.sparkSession, "components")
    a, b = F.col("a"), F.col("b")
    edges = _stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .distinct(), f"{root}/0")
    state, step = None, 0
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").where(b > a)
                 .select(b.alias("a"), F.col("m").alias("b")).where(a != b).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where(a != b)
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        step += 1
        edges = _stored(small, f"{root}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return (edges.select(a.alias("node"), b.alias("component"))
                    .unionByName(edges.select(b.alias("node"), b.alias("component")).distinct()))
        state = now
