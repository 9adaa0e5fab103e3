"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the lowest of itself and its ``v``.

    A minimum is combined before the shuffle, and the join that follows can split a
    node's links over tasks, so a node may have any share of all links.
    """
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    low = _lowest(edges)  # here every u is the larger end
    moved = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v")))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the lowest id reachable) for every id that ``links`` (u, v) name.

    Large-star and small-star alternate until the links no longer change: then each
    node is linked to its component's lowest id alone. Links of an id to itself and
    links with a null end count for nothing.
    """
    edges = (links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        edges = stored(spark, edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = _small_star(_large_star(edges).distinct()).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component")))
