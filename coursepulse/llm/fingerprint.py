"""Fingerprints of documents that can be added and subtracted.

Each paragraph is hashed to a wide vector and a document's fingerprint is their sum,
lane by lane, modulo a power of two. So the order of paragraphs doesn't matter, and a
paragraph is added or removed by adding or subtracting its vector. The first four lanes
(64 bits) are hashes of the whole paragraph and tell texts apart. The other lanes
(32 bits, more than one text can fill) sum the signs of its different word pairs, each in one
lane, and tell how alike two documents are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.storage import shuffle_partitions

EXACT, LANES = 4, 128


class Fingerprint:
    """A sum of paragraph vectors."""

    def __init__(self, exact: np.ndarray | None = None, lanes: np.ndarray | None = None):
        self.exact = np.zeros(EXACT, np.uint64) if exact is None else exact
        self.lanes = np.zeros(LANES, np.int32) if lanes is None else lanes

    @classmethod
    def of(cls, text: str | None) -> Fingerprint:
        """The sum over the text's paragraphs, its lines; a null text is one empty paragraph."""
        exact, at = np.zeros(EXACT, np.uint64), []
        for paragraph in (text or "").encode().split(b"\n"):
            exact += np.frombuffer(xxhash.xxh3_128_digest(paragraph, 1) + xxhash.xxh3_128_digest(paragraph, 2), np.uint64)
            words = np.array([xxhash.xxh3_64_intdigest(w) for w in paragraph.split()], np.uint64)
            if len(words) > 1:
                words = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[1:]
            at.append(np.unique(words))
        mixed = np.concatenate(at) * np.uint64(0xD6E8FEB86659FD93)
        slots = np.bincount((mixed >> np.uint64(56)).astype(np.int64), minlength=2 * LANES)
        return cls(exact, (slots[:LANES] - slots[LANES:]).astype(np.int32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.lanes + other.lanes)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.lanes - other.lanes)

    def __str__(self) -> str:
        return self.exact.tobytes().hex() + self.lanes.tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """About the share of word pairs that two documents have in common; 1 for equal fingerprints."""
        if (self.exact == other.exact).all():
            return 1.0
        a, b = self.lanes.astype(float), other.lanes.astype(float)
        size = a @ a + b @ b
        return float(min(1.0, max(0.0, 2 * (a @ b) / size))) if size else 0.0


def with_next(spark: SparkSession, docs: DataFrame, order: str, run, schema: str) -> DataFrame:
    """Give ``run`` an iterator of rows, each with the row that follows by ``order``, then the text.

    ``docs`` has the columns ``order`` and ``text``. After the last row comes the first;
    nulls are last. Rows move once: each goes to the task of its range, and each range's
    first row also to the range before it.
    """
    n = shuffle_partitions(spark)
    bounds = docs.agg(F.percentile_approx(order, [i / n for i in range(1, n)], 10_000)).first()[0] if n > 1 else []
    bounds = np.unique(np.array(bounds or [], np.int64))

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        out = np.full(len(ids), len(bounds) + 1, np.int32)
        out[known] = np.searchsorted(bounds, ids[known].to_numpy(np.int64), side="right")
        return pd.Series(out)

    heads = sorted((r["range"], r["id"]) for r in docs.select(place(order).alias("range"), F.col(order).alias("id"))
                   .groupBy("range").agg(F.min("id").alias("id")).collect())
    guests = [(heads[i - 1][0], head) for i, (_, head) in enumerate(heads)]
    guests = spark.createDataFrame(guests, "guest_of int, head long")  # one row for each shuffle partition at most
    placed = docs.withColumn("range", place(order)).join(F.broadcast(guests), F.col(order).eqNullSafe(F.col("head")), "left")
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest"))
    dealt = placed.select(order, "text", F.explode(F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest))).alias("to"))
    dealt = dealt.select("to.range", "to.guest", order, "text").repartitionByRange(n, "range")
    dealt = dealt.sortWithinPartitions("range", "guest", F.col(order).asc_nulls_last(), "text")

    def rows(batches):
        before = None
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if before is not None and not before[1]:
                    yield before[2], before[3] or "", row[3] or ""
                before = row

    return dealt.mapInArrow(lambda batches: run(rows(batches)), schema)


def edit_with_next(text: str, following: str) -> str:
    """The text with its second half, rounded down, replaced by the next one's beginning."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]
