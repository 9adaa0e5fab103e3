"""Join documents whose sets of word n-grams overlap, by vertical partitioning.

All n-grams have one global order, that of their hashes, and it is cut into fragments. A
document's set falls into one segment per fragment, and two documents' overlap is the sum
of what their segments share, counted apart and added up per pair. So a long text
is spread over as many tasks as it has segments.

Most documents leave early. Of n n-grams, a similar document may lack (1 - t) * n. One that lacks more
among those of the first fragments alone, because no other document has them, is
linked with nothing. Equal sets count once.

The others are joined twice. First each meets, for each of its segments' lowest n-grams, only the
most typical document that has it, so a group of thousands of near copies costs a comparison each
instead of one for each pair. After that, links are missing only between
documents that lie in different components by now; these are found by their rarest n-grams
(see ``_pairs_between``). No link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.arrow_rows import map_rows
from coursepulse.llm.components import connected_components
from coursepulse.llm.near_dedup import shingle_hashes
from coursepulse.llm.storage import stored

PROFILE = 64  # classes in which a set's n-grams are counted
FRAGMENT_BITS = 3  # eight fragments
BITMAP_BITS = 1 << 27  # 16 MB; beyond some hundred million near documents, more sets are cut than are needed
FIRST = 2  # how many of them decide whether a document may be similar to any other


def _list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(values))


def _sketch(width: int):
    """Size, key and first fragments of each text's set."""
    bound = np.uint64(FIRST << (64 - FRAGMENT_BITS))

    def work(texts: pa.Array) -> list[pa.Array]:
        sets = [shingle_hashes(x, width) for x in texts.to_pylist()]
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                _list_array([s[:np.searchsorted(s, bound)] for s in sets])]
    return work


def _bit(doc_id) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(BITMAP_BITS))


def _bitmap(documents: DataFrame) -> np.ndarray:
    """A row of ``BITMAP_BITS`` bits in which each document's is set, whatever their number."""
    bits = documents.select((_bit("id") + 1).alias("bit"))  # these functions count bits and parts from 1
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, own in parts.toLocalIterator():
        at = (part - 1) * len(own)
        found[at:at + len(own)] = np.frombuffer(bytes(own), np.uint8)[:len(found) - at]
    return found


def _segments(width: int, wanted):
    """The set of each text whose bit is ``wanted``, cut into fragments of the global order; null for the others."""
    cuts = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)

    def work(texts: pa.Array, bits: pa.Array) -> list[pa.Array]:
        bits = bits.to_numpy()
        needed = (wanted.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
        sets = [shingle_hashes(x, width) if need else np.zeros(0, np.uint64) for x, need in zip(texts.to_pylist(), needed)]
        parts = _list_array([part for s in sets for part in np.split(s, np.searchsorted(s, cuts))])
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) << FRAGMENT_BITS, pa.int32()), parts)]
    return work


def _may_be_similar(documents: DataFrame, threshold: int) -> DataFrame:
    """``row`` and ``typical`` of the documents that may be similar to one of another part.

    ``documents`` has row, part, n and the first fragments' n-grams as ``grams``, in one list or
    several. ``typical`` is higher the more documents share them. Sets so small
    that even the smallest difference is too much are left out.
    """
    documents = documents.where(f"{100 - threshold} * n >= {threshold}")
    grams = documents.select("row", "part", F.explode("grams").alias("gram"))
    common = (grams.groupBy("gram").agg(F.count("*").alias("holders"), F.min("part").alias("low"), F.max("part").alias("high"))
              .where("low < high").select("gram", F.log2("holders").alias("weight")))
    shared = grams.select("row", "gram").join(common, "gram").groupBy("row").agg(F.count("*").alias("shared"), F.sum("weight").alias("weight"))
    sizes = documents.groupBy("row", "n").agg(F.sum(F.size("grams")).alias("size"))
    # Where the first fragments hold few n-grams, these may all be missing elsewhere.
    few = sizes.where(f"100 * size <= {100 - threshold} * n").select("row", F.lit(0.0).alias("typical"))
    many = sizes.join(shared, "row").where(f"100 * size > {100 - threshold} * n and 100 * (size - shared) <= {100 - threshold} * n")
    return many.select("row", (F.col("weight") / F.col("size")).alias("typical")).unionByName(few)


def _pairs_with_typical(segments: DataFrame, documents: DataFrame, threshold: int) -> DataFrame:
    """Each document (id, typical) with the most typical ones that have its segments' lowest n-grams."""
    lowest = segments.where("size(grams) > 0").join(documents, "id").select("id", "n", "typical", F.array_min("grams").alias("gram"))
    top = lowest.groupBy("gram").agg(F.max(F.struct("typical", (-F.col("id")).alias("id"), "n")).alias("top"))
    sizes_fit = f"100 * least(n, top.n) >= {threshold} * greatest(n, top.n)"
    pairs = lowest.join(top, "gram").where(f"id <> -top.id and {sizes_fit}")
    return pairs.select(F.col("id").alias("u"), (-F.col("top.id")).alias("v")).distinct()


def _pairs_between(spark: SparkSession, segments: DataFrame, documents: DataFrame, threshold: int) -> DataFrame:
    """Pairs (u, v) of ``documents`` (id, part) in different parts that may be similar; none that is gets lost.

    Here the n-grams are in another order: those of one part only come first, which no pair can share,
    then the others, rarest first. From the first n-gram that a pair shares, both documents must have
    as many left as they need to share: t of either's n, and t / (1 + t) of both together.

    Copies with a few edits each meet at the edits that some have in common. So each set's n-grams are
    also counted by ``PROFILE`` classes of their hashes: in no class can a pair share more than the lower count.
    """
    grams = segments.join(documents, "id").select("id", "row", "part", "n", F.explode("grams").alias("gram"))
    common = (grams.groupBy("gram").agg(F.count("*").alias("holders"), F.min("part").alias("low"), F.max("part").alias("high"))
              .where("low < high").select("gram", "holders"))
    own = Window.partitionBy("row")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("holders", "gram")) + 1
    profile = F.array(*[F.count_if(F.pmod("gram", F.lit(PROFILE)) == i) for i in range(PROFILE)])
    keys = grams.join(common, "gram").withColumn("left", left).where(f"100 * left >= {threshold} * n")
    keys = keys.join(grams.groupBy("row").agg(profile.alias("profile")), "row")
    keys = stored(spark, keys.select("gram", "id", "part", "n", "left", "profile"), "rare-grams")
    enough = " and ".join(f"{100 + threshold} * {most} >= {threshold} * (x.n + y.n)" for most in (
        "least(x.left, y.left)", "aggregate(zip_with(x.profile, y.profile, (a, b) -> least(a, b)), 0L, (s, a) -> s + a)"))
    return (keys.alias("x").join(keys.alias("y"), F.expr(f"x.gram = y.gram and x.part <> y.part and x.id > y.id and {enough}"))
            .select(F.col("x.id").alias("u"), F.col("y.id").alias("v")).distinct())


def overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """How many n-grams the sets of each pair (u, v) ``shared``, with the sets' sizes; pairs without any are left out.

    ``segments`` holds id, row, n, fragment and grams. Each fragment's overlap is counted apart.
    """
    u, v = [segments.select("fragment", *[F.col(c).alias(to) for c, to in zip(["id", "row", "n", "grams"], [side, f"row_{side}", f"n_{side}", f"grams_{side}"])])
            for side in "uv"]
    both = pairs.join(u, "u").join(v, ["v", "fragment"])
    shared = F.sum(F.size(F.array_intersect("grams_u", "grams_v"))).alias("shared")
    return both.groupBy("u", "v", "row_u", "row_v", "n_u", "n_v").agg(shared)


def _links(pairs: DataFrame, segments: DataFrame, threshold: int) -> DataFrame:
    return overlaps(pairs, segments).where(f"100 * shared >= {threshold} * (n_u + n_v - shared)").select("u", "v")


def join_similar(spark: SparkSession, docs: DataFrame, width: int = 5, threshold: int = 80,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose sets of ``width``-word n-grams share ``threshold`` percent of their union or more.

    Returns ``doc_id``, ``n_shingles`` (the set's size) and ``component_id`` (the lowest
    id that a chain of links reaches, its own included) for each row of ``docs``. A-Z count as
    a-z; a text with fewer words is one n-gram. A text without words has an empty set and
    is linked with nothing. Ids are integers; rows that share an id are one document to the
    links. A row with a null id is linked with nothing and has a null component. An
    empty table gives an empty result.
    """
    bodies = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("body"))
    sketches = map_rows(bodies, ["body"], lambda: _sketch(width), "n long, set_key binary, grams array<long>")
    sketches = stored(spark, sketches.withColumn("row", F.monotonically_increasing_id()), "sketches")
    usable = sketches.where("n > 0 and id is not null")
    first = usable.groupBy("set_key").agg(F.min("id").alias("first"))
    classes = stored(spark, usable.select("id", "row", "set_key").join(first, "set_key").select("id", "row", "first"), "equal-sets")
    copies = classes.where("id <> first").select(F.col("id").alias("u"), F.col("first").alias("v"))

    near = _may_be_similar(usable.select("row", F.xxhash64("set_key").alias("part"), "n", "grams"), threshold)
    near = classes.where("id = first").join(near, "row").groupBy("id").agg(F.max("typical").alias("typical"))
    near = stored(spark, near, "near-documents")
    wanted = spark.sparkContext.broadcast(_bitmap(near))
    cut = map_rows(bodies.where("id is not null").withColumn("bit", _bit("id")), ["body", "bit"], lambda: _segments(width, wanted),
                   "n long, segments array<array<long>>")
    cut = cut.where("n > 0").withColumn("row", F.monotonically_increasing_id())
    segments = stored(spark, cut.select("id", "row", "n", F.posexplode("segments").alias("fragment", "grams")), "segments")
    pairs = stored(spark, _pairs_with_typical(segments, near, threshold), "pairs")
    parts = connected_components(spark, copies.unionByName(_links(pairs, segments, threshold)))

    apart = near.select("id").join(parts, "id", "left").select("id", F.coalesce("component", "id").alias("part"))
    apart = segments.where(F.col("fragment") < FIRST).join(apart, "id")
    apart = stored(spark, apart.join(_may_be_similar(apart, threshold), "row").select("id", "part").distinct(), "documents-apart")
    late = _links(stored(spark, _pairs_between(spark, segments, apart, threshold), "late-pairs"), segments, threshold)
    for side in "uv":
        late = late.join(apart.select(F.col("id").alias(side), F.col("part").alias(f"{side}_part")), side)
    merged = connected_components(spark, late.select(F.col("u_part").alias("u"), F.col("v_part").alias("v")))

    out = sketches.select("id", "n").join(parts, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    out = out.join(merged.withColumnRenamed("id", "part"), "part", "left")
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "part").alias("component_id"))
