"""Drop lines that many documents share.

Distinct line hashes are split into shards. Each shard holds a minimal perfect
hash over its lines, and three arrays in its order: a 32-bit fingerprint, the number
of documents with the line and the block of the first of them. Documents look their lines up in those
arrays, so no table of lines is ever joined to the documents.

Documents are handled in blocks of a bounded size, at least a few per shuffle partition. A block
asks for each of its distinct lines once: a line found in a third of all
documents costs one probe per block, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.storage import shuffle_partitions, stored

WHITE = b" \t\n\x0b\x0c\r"
BLOCKS_PER_PARTITION, BYTES_PER_BLOCK = 4, 32 << 20
LINES_PER_SHARD = 1_000_000
INDEX_SCHEMA = "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary, owners binary"


def line_keys(text: bytes | None) -> list[int | None]:
    """A 64-bit hash for each line, None where nothing but white space is left.

    A line's key is the line stripped of ASCII white space with A-Z lower-cased.
    """
    return [xxhash.xxh3_64_intdigest(k) if (k := line.strip(WHITE)) else None
            for line in (text or b"").lower().split(b"\n")]


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(11)) % np.uint64(size)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """A minimal perfect hash: n distinct 64-bit keys to 0..n-1, about 3 bits a key.

    Level by level, keys that are alone in their slot set its bit; the others go
    on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.cumsum(bits, dtype=np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = max(16, 2 * len(keys))
            slots = _slots(keys, len(sizes), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 where no level has a bit for it."""
        out = np.full(len(keys), -1, np.int64)
        left, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _slots(keys[left], level, size).astype(np.int64) + offset
            found = self.bits[at]
            out[left[found]] = self.rank[at[found]] - 1
            left, offset = left[~found], offset + size
        return out


def _build_shard(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("first", "ascending"), ("block", "ascending")])  # nulls last
    lines, first, where = np.unique(rows["line"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    counts = np.zeros(len(lines), np.int64)
    np.add.at(counts, where, rows["documents"].to_numpy())
    index = PerfectHash.build(lines)
    at = index.numbers(lines)
    prints, by_number, owners = np.zeros(len(lines), np.uint32), np.zeros(len(lines), np.int64), np.zeros(len(lines), np.int64)
    prints[at], by_number[at], owners[at] = _fingerprint(lines), counts, rows["block"].to_numpy()[first]
    return pa.table({"shard": [key[0].as_py()], "sizes": [index.sizes],
                     "bits": [np.packbits(index.bits).tobytes()],
                     "fingerprints": [prints.tobytes()], "counts": [by_number.tobytes()],
                     "owners": [owners.tobytes()]},
                    schema=pa.schema([("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()),
                                      ("fingerprints", pa.binary()), ("counts", pa.binary()), ("owners", pa.binary())]))


def look_up(lines: np.ndarray, shard: dict) -> tuple[np.ndarray, np.ndarray]:
    """In how many documents each line is and the first one's block; 0 and -1 for lines the shard doesn't hold."""
    total = sum(shard["sizes"])
    index = PerfectHash(shard["sizes"], np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=total).astype(bool))
    at = index.numbers(lines)
    known = at >= 0
    known[known] = np.frombuffer(shard["fingerprints"], np.uint32)[at[known]] == _fingerprint(lines[known])
    counts, owners = np.zeros(len(lines), np.int64), np.full(len(lines), -1, np.int64)
    counts[known] = np.frombuffer(shard["counts"], np.int64)[at[known]]
    owners[known] = np.frombuffer(shard["owners"], np.int64)[at[known]]
    return counts, owners


def block_count(n_bytes: int, partitions: int) -> int:
    """Blocks for texts of ``n_bytes`` in all: a task holds one at a time, whatever the table's size."""
    return max(BLOCKS_PER_PARTITION * partitions, -(-n_bytes // BYTES_PER_BLOCK))


def _block_lines(batches):
    for batch in batches:
        rows, lines = [], []
        for row, text in enumerate(batch.column("body").to_pylist()):
            own = set(line_keys(text))
            own.discard(None)
            rows += [row] * len(own)
            lines += own
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("block").take(rows), pa.array(np.array(lines, np.uint64).view(np.int64)), batch.column("first").take(rows)],
            ["block", "line", "first"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, min_documents: int = 10, text: str = "text",
                      keep_first_by: str | None = None) -> DataFrame:
    """Remove every line whose key is in at least ``min_documents`` documents.

    With ``keep_first_by``, a column of ids, such a line stays in one document: the one
    with the lowest id that has it. Null ids come last.

    Returns the columns of ``docs`` with ``text`` rewritten, then ``n_lines`` (before
    dropping) and ``n_dropped``; columns of ``docs`` with those names are replaced.
    Lines of white space alone always stay. A null text counts as empty, which is
    one empty line. Repeated rows count as documents of their own. An empty table
    gives an empty result.
    """
    docs = docs.drop("n_lines", "n_dropped")
    others = [c for c in docs.columns if c != text]
    body = F.col(f"`{text}`")
    n_blocks = block_count(docs.agg(F.sum(F.octet_length(body))).first()[0] or 0, shuffle_partitions(spark))
    keyed = docs.select(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.lit(n_blocks)).alias("block"),
                        (F.col(f"`{keep_first_by}`") if keep_first_by else F.lit(None).cast("long")).alias("first"),
                        body.cast("binary").alias("body"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))

    lines = keyed.select("block", F.lit(0).cast("long").alias("line"), "first").schema
    found = (keyed.select("block", "first", "body").mapInArrow(_block_lines, lines)
             .groupBy("block", "line").agg(F.count("*").alias("documents"), F.min("first").alias("first")))
    found = stored(spark, found, "block-lines")
    n_shards = max(n_blocks, found.count() // LINES_PER_SHARD + 1)
    found = found.withColumn("shard", F.pmod("line", F.lit(n_shards)))
    index = stored(spark, found.groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA), "line-index")

    def probe(left: pa.Table, right: pa.Table) -> pa.Table:
        found = left.select(["block", "line"])
        if right.num_rows == 0:
            return found.append_column("first_here", pa.array([False] * len(found), pa.bool_())).slice(0, 0)
        counts, owners = look_up(found["line"].to_numpy().view(np.uint64), right.to_pylist()[0])
        found = found.append_column("first_here", pa.array(owners == found["block"].to_numpy()))
        return found.filter(pa.array(counts >= min_documents))

    shared = (found.groupBy("shard").cogroup(index.groupBy("shard"))
              .applyInArrow(probe, "block long, line long, first_here boolean"))

    def clean(left: pa.Table, right: pa.Table) -> pa.Table:
        drop = set(right["line"].to_numpy().view(np.uint64).tolist())
        unseen, order = set(), range(left.num_rows)
        if keep_first_by:
            unseen = set(right.filter(right["first_here"])["line"].to_numpy().view(np.uint64).tolist())
            order = pc.sort_indices(left["first"]).to_pylist()
        bodies = left["body"].to_pylist()
        texts, n_lines, n_dropped = [b""] * len(bodies), [0] * len(bodies), [0] * len(bodies)
        for i in order:
            lines, keys = (bodies[i] or b"").split(b"\n"), line_keys(bodies[i])
            kept = [line for line, key in zip(lines, keys) if key not in drop or key in unseen]
            unseen.difference_update(keys)
            texts[i], n_lines[i], n_dropped[i] = b"\n".join(kept), len(lines), len(lines) - len(kept)
        return pa.table({"others": left["others"], "body": pa.array(texts, pa.binary()),
                         "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

    schema = keyed.select("others", "body").schema.add("n_lines", "long").add("n_dropped", "long")
    cleaned = keyed.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(clean, schema)
    return cleaned.select(*[(F.col("body").cast("string") if c == text else F.col("others").getField(c)).alias(c)
                            for c in docs.columns], "n_lines", "n_dropped")
