"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stages import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``edges`` has two ``bigint`` columns ``a`` and ``b`` in any order; loops and
    repeats are allowed, rows with a null are ignored. Returns ``id`` and
    ``component`` for every id that has a link to another one; an empty table
    gives an empty result.

    Every pass hangs each id's links on its smallest neighbour, first among all
    neighbours, then among the smaller ones. This halves long chains, so a few
    passes are enough, and each is a grouped minimum with map-side combining
    and a join that adaptive execution splits where an id is hot.
    """
    links = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = written(large.where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v")),
        )).alias("e")).select("e.*")
        after = written(small.where("u <> v").distinct())
        if _same(links, after):
            return after.select(F.col("u").alias("id"), F.col("v").alias("component"))
        links = after


def _same(a: DataFrame, b: DataFrame) -> bool:
    total = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.sum("v")).first()
    return total(a) == total(b)
