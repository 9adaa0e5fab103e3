"""Mix sources to target weights, with at most so many epochs of any source.

Water-filling: the mix is shared out by weight; a source whose share exceeds its
cap is clamped there and the excess goes to the others by weight, until none is
above its cap. Each source is then repeated whole as often as its target allows,
and the fraction left is filled with documents in a seeded random order.

Texts never move: the order is a hash, and what a source needs to know of it is
one cut-off value. Running totals are taken over hash ranges first and then within
them, so a source with a third of all documents is summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.storage import shuffle_partitions, stored

RANGES_PER_PARTITION = 4


def source_key(source: Column) -> Column:
    """A text that is never null and differs for each source, the null one included."""
    return F.when(source.isNull(), "null").otherwise(F.concat(F.lit("="), source.cast("string")))


def fill_targets(spark: SparkSession, sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source_size``, ``weight``): the capped share of ``budget``.

    Every round clamps at least one more source or ends; only sums over the sources
    reach the driver. If all caps together are below the budget, every source is at
    its cap. A weight of 0 or null takes nothing.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.coalesce("weight", F.lit(0.0))
    level = 0.0
    while True:
        clamped = cap <= weight * F.lit(level)
        fixed, free = sources.agg(F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0.0)),
                                  F.coalesce(F.sum(F.when(~clamped, weight)), F.lit(0.0))).first()
        raised = max(0.0, budget - fixed) / free if free else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, weight * F.lit(level)))
        level = raised


def mix_sources(spark: SparkSession, docs: DataFrame, weights, size: Column, source: str = "source",
                total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Say how often the mix takes each document.

    ``size`` is what counts, such as the number of words. ``weights`` takes the
    DataFrame of sources (``source``, ``source_size``) and returns it with ``weight``.
    The mix has ``total_share`` times the size of all documents, and no source
    exceeds ``max_epochs`` times its own.

    Returns the columns of ``docs`` and ``size``, ``source_size``, ``target`` (its
    source's) and ``copies``; columns of ``docs`` with those names are replaced. Null
    is a source like others. Documents of size 0 are taken in whole repetitions
    alone. Repeated rows are taken alike. The same rows and seed give the same mix.
    An empty table gives an empty result.
    """
    made = ["size", "source_size", "target", "copies"]
    columns = [c for c in docs.columns if c not in made]
    names = [F.col(f"`{c}`") for c in columns]
    draw = F.xxhash64(F.lit(seed), *names)
    sized = docs.select(F.struct(*names).alias("doc"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                        draw.alias("draw"), F.col(f"`{source}`").alias("source"))
    sized = sized.withColumn("key", source_key(F.col("source")))

    light = stored(spark, sized.select("key", "source", "size", "draw"), "mix-sizes")
    sources = light.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    sources = stored(spark, weights(sources), "mix-sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    sources = fill_targets(spark, sources, total_share * total, max_epochs)
    sources = sources.select("key", "source_size", "target",
                             F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9)))
                             .otherwise(0).alias("whole"))
    sources = sources.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))

    n_ranges = RANGES_PER_PARTITION * shuffle_partitions(spark)
    ranged = light.where("size > 0").withColumn("range", F.floor((F.col("draw") / F.lit(2.0 ** 64) + 0.5) * n_ranges))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("key", "range").agg(F.sum("size").alias("range_size"))
              .withColumn("start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
              .join(sources.select("key", "rest"), "key")
              .where("start <= rest and rest < start + range_size"))
    # One range of each source holds its cut-off; only that range's documents are ordered.
    within = Window.partitionBy("key").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (ranged.join(starts.select("key", "range", "start", "rest"), ["key", "range"])
            .withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .groupBy("key").agg(F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("last"),
                                F.min("draw").alias("first")))
    plan = stored(spark, sources.join(cuts, "key", "left").select(
        "key", "source_size", "target", "whole", F.coalesce("last", F.col("first") - 1).alias("cut")), "mix-plan")
    extra = F.when((F.col("size") > 0) & (F.col("draw") <= F.col("cut")), 1).otherwise(0)
    return (sized.join(plan, "key")
            .select(*[F.col("doc").getField(c).alias(c) for c in columns], "size", "source_size", "target",
                    (F.col("whole") + extra).cast("int").alias("copies")))
