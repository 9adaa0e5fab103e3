"""Align the tokens that two tokenizers make of the same texts.

Where a token of each ends at the same byte of a text, the two are linked, and the text is cut
there into groups. All of this is work on Arrow columns: the texts' tokens are flattened
into one column with their text's number, running sums of the tokens' lengths give their ends within the
text, and a hash join on (text, end) finds the links. Each task counts its links by pair of ids, and
Spark adds the counts up.

Of two linked tokens, the shorter one is how the longer one ends. So a token is linked with at most
as many kinds of tokens as it has bytes, or others as bytes that end in it, and all
pairs number at most twice the sum of both vocabularies' lengths, whatever the corpus
holds. That bound allows to send the counts to every task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.arrow_rows import map_rows
from coursepulse.llm.bpe import byte_letters
from coursepulse.llm.storage import stored

# Splits of byte-level models: contractions, letters, digits and others with the space before them.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS = "a_ids array<int>, a_ends array<boolean>, b_ids array<int>, b_ends array<boolean>"
PENDING_PAIRS = 500_000
# Rows that travel to Python at once: a row has thousands of tokens, and Spark's own limit counts rows alone.
BATCH_ROWS, BATCH_SETTING = 500, "spark.sql.execution.arrow.maxRecordsPerBatch"


class ByteLevelTokenizer:
    """A byte-level BPE model in the tokenizers library's JSON format; special tokens count as plain text."""

    def __init__(self, model: str):
        import tiktoken
        parts = json.loads(model)["model"]
        value = {c: b for b, c in enumerate(byte_letters())}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parts["merges"]]
        made = [parts["vocab"][a + b] for a, b in pairs]
        if made != sorted(made):
            raise ValueError("the model's merges must be in the order of the ids they make")
        self.bytes = {i: bytes(value[c] for c in t) if all(c in value for c in t) else t.encode() for t, i in parts["vocab"].items()}
        used = {*made, *(parts["vocab"][c] for c in value)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, special_tokens={},
                                          mergeable_ranks={b: i for i, b in self.bytes.items() if i in used})

        self.model = model

    def encode(self, texts: list[str]) -> list:
        """The ids of each text with a space before it."""
        return [self._encode(" " + x) for x in texts]

    def _encode(self, text: str):
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # hundreds of thousands of blanks in a row exceed that library's stack
            import tokenizers
            slow = tokenizers.Tokenizer.from_str(self.model)
            slow.encode_special_tokens = True
            return slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A sentencepiece BPE model that puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = {i: self.model.id_to_piece(i) for i in range(self.model.get_piece_size())}
        self.bytes = {i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, which begin with the added space."""
        return self.model.encode(texts, num_threads=1)


class Tokens:
    """The tokens of a slice of texts, as Arrow columns."""

    def __init__(self, ids: list, spelled: pa.Array, texts: list[bytes]):
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = pa.array(np.concatenate([np.zeros(0, np.int32), *[np.asarray(x, np.int32) for x in ids]]))
        spoken = spelled.take(flat)
        ends = np.frombuffer(spoken.buffers()[1], np.int64, len(flat) + 1)[np.append(0, np.cumsum(sizes))].tolist()
        joined = memoryview(spoken.buffers()[2] or b"")
        self.faithful = np.array([bytes(joined[a:b]) == t for a, b, t in zip(ends, ends[1:], texts)], bool)
        self.sizes, self.flat, self.lengths = sizes, flat, pc.binary_length(spoken)

    def keep(self, texts: np.ndarray) -> None:
        """Leave the other texts without tokens."""
        if not texts.all():
            chosen = pa.array(np.repeat(texts, self.sizes))
            self.flat, self.lengths = self.flat.filter(chosen), self.lengths.filter(chosen)
            self.sizes = np.where(texts, self.sizes, 0)
        self.bounds = pa.array(np.append(0, np.cumsum(self.sizes)), pa.int32())

    def ends(self, name: str) -> pa.Table:
        """Each token's text, its end there in bytes, and its place in the slice, as column ``name``."""
        text = pc.list_parent_indices(pa.ListArray.from_arrays(self.bounds, self.flat))
        running = pc.cumulative_sum(self.lengths.cast(pa.int64()))
        before = pa.concat_arrays([pa.array([0], pa.int64()), running]).take(self.bounds)
        return pa.table({"text": text, "end": pc.subtract(running, before.take(text)), name: np.arange(len(self.flat))})

    def columns(self, linked: pa.ChunkedArray) -> list[pa.Array]:
        """Ids of each text, and which of them are linked."""
        flags = np.zeros(len(self.flat), bool)
        flags[linked.to_numpy()] = True
        return [pa.ListArray.from_arrays(self.bounds, x) for x in (self.flat, pa.array(flags))]


def _link(a, b) -> Callable[[pa.Array], list[pa.Array]]:
    spelled = [pa.array([t.bytes.get(i, b"") for i in range(max(t.bytes) + 1)], pa.large_binary()) for t in (a, b)]

    def work(texts: pa.Array) -> list[pa.Array]:
        texts = texts.cast(pa.string()).fill_null("").to_pylist()
        whole = [b" " + x.encode() if x else b"" for x in texts]
        sides = [Tokens([ids if x else [] for ids, x in zip(t.encode(texts), texts)], s, whole) for t, s in zip((a, b), spelled)]
        for side in sides:
            side.keep(sides[0].faithful & sides[1].faithful)
        links = sides[0].ends("a").join(sides[1].ends("b"), ["text", "end"], join_type="inner", use_threads=False)
        return sides[0].columns(links["a"]) + sides[1].columns(links["b"])
    return work


def _linked(ids: pa.ListArray, ends: pa.ListArray) -> pa.Array:
    return ids.flatten().filter(ends.flatten())


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links by pair of ids; a task holds each pair once, and a bounded number of links besides."""
    total = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
    merged = 0
    for batch in batches:
        a, b = _linked(*batch.columns[:2]), _linked(*batch.columns[2:])
        own = pa.table({"a": a, "b": b}).group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
        total = pa.concat_tables([total, own.select(["a", "b", "count_all"]).rename_columns(["a", "b", "n"])])
        if len(total) > merged + PENDING_PAIRS:
            total = _added_up(total)
            merged = len(total)
    yield from _added_up(total).to_batches()


def _added_up(pairs: pa.Table) -> pa.Table:
    return pairs.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).select(["a", "b", "n_sum"]).rename_columns(["a", "b", "n"])


class PairCounts:
    """How often each pair of ids is linked, and whether that is the most for its b."""

    def __init__(self, a: np.ndarray, b: np.ndarray, n: np.ndarray):
        keys = a.astype(np.int64) << 32 | b
        order = np.argsort(keys)
        most = np.zeros(b.max(initial=0) + 1, np.int64)
        np.maximum.at(most, b, n)
        self.keys, self.counts, self.best = keys[order], n[order], (n == most[b])[order]

    def find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, a.astype(np.int64) << 32 | b)
        return self.counts[at], self.best[at]


def _describe(counts, max_id: int) -> Callable[..., list[pa.Array]]:
    # Each id as it is written before "," within a side, "|" between sides, ";" between groups, and at a text's end.
    written = pa.array([f"{i}{mark}" for i in range(max_id + 1) for mark in (",", "|", ";", "")], pa.large_string())

    def work(a_ids: pa.Array, a_ends: pa.Array, b_ids: pa.Array, b_ends: pa.Array) -> list[pa.Array]:
        n_a, n_b = (x.value_lengths().to_numpy().astype(np.int64) for x in (a_ids, b_ids))
        a, b = (x.flatten().to_numpy() for x in (a_ids, b_ids))
        a_last, b_last = (x.flatten().to_numpy(zero_copy_only=False) for x in (a_ends, b_ends))
        links = pc.list_parent_indices(a_ends).to_numpy()[a_last]
        count, best = counts.value.find(a[a_last], b[b_last])
        n_links = np.bincount(links, minlength=len(n_a))
        first = np.append(0, np.cumsum(n_links))
        sums = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[first])

        # A group's a-tokens stand before its b-tokens.
        a_before, b_before = (np.append(0, np.flatnonzero(x) + 1) for x in (a_last, b_last))
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_before[a_group]] = a * np.int64(4) + a_last
        b_mark = b_last * 2
        b_mark[np.cumsum(n_b)[n_b > 0] - 1] = 3
        order[np.arange(len(b)) + a_before[b_group + 1]] = b * np.int64(4) + b_mark
        spoken = written.take(pa.array(order))
        ends = np.frombuffer(spoken.buffers()[1], np.int64, len(order) + 1)[np.append(0, np.cumsum(n_a + n_b))]
        groups = pa.LargeStringArray.from_buffers(len(n_a), pa.py_buffer(ends), spoken.buffers()[2])
        return [pa.array(n_a), pa.array(n_b), pa.array(n_links, pa.int64()), pa.array(sums(best)), pa.array(sums(count)), groups.cast(pa.string())]
    return work


def align_tokens(spark: SparkSession, docs: DataFrame, a_model: str | None = None, b_model: str | None = None,
                 text: str = "text") -> DataFrame:
    """Link the tokens of a byte-level BPE model (a) with those of a sentencepiece BPE model (b).

    The models' paths are by default byte_bpe_50k.json and piece_bpe_32k.model in the
    folder that TOKENIZER_DIR names. The calling program reads them and sends them along with the
    tasks. Both sides encode the text with a space before it.

    Returns the other columns of ``docs`` with ``n_a`` and ``n_b`` (tokens), ``n_links``
    (places where a token of both ends), ``n_best`` (links whose pair of ids is as frequent
    in all texts as any of the same b), ``count_sum`` (how often each link's pair is
    linked in all texts, added up) and ``groups``: the ids of both sides between two
    such places, as ``a1,a2|b1;a3|b2,b3``. Columns of ``docs`` with these names are replaced. A
    null or empty text, and one that either model can't give back byte by byte, has no tokens.
    An empty table gives an empty result.

    The session's Arrow batches are limited to ``BATCH_ROWS`` rows from then on, unless they are smaller.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_model or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        a_file = f.read()
    with open(b_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        b_file = f.read()
    models = spark.sparkContext.broadcast((a_file, b_file))

    def start():
        a, b = models.value
        return _link(ByteLevelTokenizer(a), PieceTokenizer(b))

    inputs = ["a_ids", "a_ends", "b_ids", "b_ends"]
    linked = stored(spark, map_rows(docs, [text], start, TOKENS), "linked-tokens")
    pairs = linked.select(*inputs).mapInArrow(_count_pairs, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
    counts = spark.sparkContext.broadcast(PairCounts(*[pairs[c].to_numpy() for c in ("a", "b", "n")]))
    max_id = max(ByteLevelTokenizer(a_file).bytes | PieceTokenizer(b_file).bytes)
    return map_rows(linked, inputs, lambda: _describe(counts, max_id),
                    "n_a long, n_b long, n_links long, n_best long, count_sum long, groups string")
