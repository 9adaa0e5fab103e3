"""Find near-duplicate documents by MinHash.

Texts become sets of word shingles. Documents with equal sets form a class, and one of
each class goes on. Universal hash minima of its set are grouped into bands, and those
that share a band's minima are candidates. Each bucket of candidates is compared with
its lowest document only, first by signature, then on the full sets, so a bucket of n
documents costs n comparisons.

That finds all links but those between two documents of a bucket when one of them is no
match for the lowest. So documents whose bucket still falls into several components are
searched once more, for links between components only. Their shingles are put in one order,
rarest first; two similar sets then have a shingle in common near the start of both, which
keeps texts that merely share a long passage from meeting (see ``_pairs_between``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.arrow_rows import slices
from coursepulse.llm.components import connected_components
from coursepulse.llm.storage import stored

BANDS, ROWS = 32, 4
# How far a signature's agreement may lie below the threshold: over six standard errors of 128 minima.
SIGNATURE_SLACK = 0.25

_draw = np.random.default_rng(20240229)
FACTORS = _draw.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; A-Z count as a-z.

    A text of fewer than ``width`` words is one shingle, one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def minima(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the lowest value that any shingle takes (32 bits)."""
    low = np.full(len(FACTORS), 2**32 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096, None] * FACTORS
        part += OFFSETS
        part >>= np.uint64(32)
        np.minimum(low, part.min(0), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima, different in each band."""
    rows, keys = low.reshape(BANDS, ROWS), np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = (keys ^ rows[:, i]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays) if arrays else [], kind))


def _sketches(width: int):
    def run(batches):
        for batch in (part for whole in batches for part in slices(whole, "body")):
            sets = [shingle_hashes(x, width) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                _lists([band_keys(minima(s)) if len(s) else np.zeros(0, np.int64) for s in sets], pa.int64())],
                ["id", "n", "set_key", "bands"])
    return run


def _full_sets(width: int):
    def run(batches):
        for batch in (part for whole in batches for part in slices(whole, "body")):
            sets = [shingle_hashes(x, width) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), _lists([s.view(np.int64) for s in sets], pa.int64()),
                _lists([minima(s).astype(np.uint32).view(np.int32) for s in sets], pa.int32())],
                ["id", "shingles", "signature"])
    return run


def _links(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (u, v) that are similar: by signature first, then on the full sets."""
    sides = [sets.select(F.col("id").alias(name), F.col("shingles").alias(f"s{i}"), F.col("signature").alias(f"m{i}"))
             for i, name in enumerate(["v", "u"])]
    both = pairs.join(sides[0], "v").join(sides[1], "u")
    agree = F.aggregate(F.zip_with("m0", "m1", lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    shared = F.size(F.array_intersect("s0", "s1"))
    exact = F.lit(100) * shared >= F.lit(threshold) * (F.size("s0") + F.size("s1") - shared)
    likely = agree >= F.lit(BANDS * ROWS * (threshold / 100 - SIGNATURE_SLACK))
    return both.where(F.when(likely, exact).otherwise(False)).select("u", "v")


def _unsettled(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``id`` and ``part`` of the documents compared with a hub whose group has several components."""
    part = F.coalesce("component", "id").alias("part")
    members = pairs.select(F.col("v").alias("hub"), F.col("u").alias("id")).join(parts, "id", "left").select("hub", "id", part)
    open_hubs = members.groupBy("hub").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return members.join(open_hubs, "hub", "left_semi").select("id", "part").distinct()


def _pairs_between(spark: SparkSession, sets: DataFrame, documents: DataFrame, threshold: int) -> DataFrame:
    """Pairs (u, v) of ``documents`` (id, part) in different parts that may be similar; none that is gets lost.

    Sets of m and n shingles are similar if they share at least t / (1 + t) * (m + n). All
    sets are in one order: first the shingles that only one part has, which no pair can
    share, then the others, rarest first. From the first shingle a pair shares, both
    must have that many left. So a set's first n * (1 - t) / t + 1 shingles will do as keys.
    """
    shingles = sets.join(documents, "id").select("id", "row", "part", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    common = (shingles.groupBy("key").agg(F.count("*").alias("holders"), F.min("part").alias("low"), F.max("part").alias("high"))
              .where("low < high").select("key", "holders"))
    own = Window.partitionBy("row")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("holders", "key")) + 1
    keys = shingles.join(common, "key").withColumn("left", left).where(f"{threshold} * (n - left) <= {100 - threshold} * n")
    keys = stored(spark, keys.select("key", "id", "part", "n", "left"), "keys")
    # The smaller set of a pair needs fewer keys still.
    smaller = keys.where(f"{100 + threshold} * left >= {2 * threshold} * n")
    enough = f"{100 + threshold} * least(x.left, y.left) >= {threshold} * (x.n + y.n)"
    between = "x.key = y.key and x.part <> y.part and (x.n > y.n or x.n = y.n and x.id > y.id)"
    return (keys.alias("x").join(smaller.alias("y"), F.expr(f"{between} and {enough}"))
            .select(F.col("x.id").alias("u"), F.col("y.id").alias("v")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, threshold: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by ``threshold`` percent of their union or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id that a chain of
    links reaches, its own included) and ``kept`` (it is that id) for each row of
    ``docs``. Texts without words are linked with nothing. Ids are integers; rows that
    share an id are one document to the links. A row with a null id is linked with
    nothing, has a null component and is kept. An empty table gives an empty result.
    """
    bodies = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("binary").alias("body"))
    sketches = stored(spark, bodies.mapInArrow(_sketches(width), "id long, n long, set_key binary, bands array<long>"), "sketches")
    usable = sketches.where("n > 0 and id is not null")
    first = usable.groupBy("set_key").agg(F.min("id").alias("first"))
    copies = stored(spark, usable.select("id", "set_key").join(first, "set_key").where("id <> first")
                    .select(F.col("id").alias("u"), F.col("first").alias("v")), "copies")
    banded = usable.join(first.select("set_key", F.col("first").alias("id")), ["set_key", "id"]).select("id", F.explode("bands").alias("band"))
    banded = stored(spark, banded, "bands")
    hubs = banded.groupBy("band").agg(F.min("id").alias("v"), F.max("id").alias("top")).where("v < top").select("band", "v")
    pairs = stored(spark, banded.join(hubs, "band").where("id <> v").select(F.col("id").alias("u"), "v").distinct(), "pairs")

    named = pairs.select(F.col("u").alias("id")).unionByName(pairs.select(F.col("v").alias("id"))).distinct()
    sets = bodies.join(stored(spark, named, "candidates"), "id").mapInArrow(
        _full_sets(width), "id long, shingles array<long>, signature array<int>")
    sets = stored(spark, sets.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    parts = connected_components(spark, copies.unionByName(_links(pairs, sets, threshold)))

    unsettled = stored(spark, _unsettled(pairs, parts), "unsettled")
    late = stored(spark, _pairs_between(spark, sets, unsettled, threshold), "late-pairs")
    of = lambda name: unsettled.select(F.col("id").alias(name), F.col("part").alias(f"{name}_part"))
    late = _links(late, sets, threshold).join(of("u"), "u").join(of("v"), "v")
    merged = connected_components(spark, late.select(F.col("u_part").alias("u"), F.col("v_part").alias("v")))

    out = sketches.select("id", "n").join(parts, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    out = out.join(merged.withColumnRenamed("id", "part"), "part", "left")
    component = F.coalesce("component", "part")
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
