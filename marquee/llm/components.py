"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import Stages


def connected(links: DataFrame, stages: Stages) -> DataFrame:
    """The smallest id each linked id can reach: columns ``id`` and ``component``.

    ``links`` holds pairs of long ids ``a`` and ``b``.  Alternating star contraction: every
    id first hands its larger neighbours to its smallest one, then its smaller
    neighbours.  Links end as stars around the smallest ids.  Minima are taken by partial
    aggregation and joined back, so an id with very many links needs no task of its own.
    Ids without a link to another id are not listed.
    """
    edges = stages.save(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.where("v > u").join(least, "u").where("v != low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))))
            .select("col.u", "col.v").where("u != v").distinct())
        contracted = stages.save(small)
        stages.drop(edges)
        edges = contracted
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now
