"""Byte-pair encoding and decoding as streaming state machines.

Encoding reads a word once, from left to right. For every prefix exactly one token
can be the last: the one whose pair with the token before it is stable, meaning that
merging the two tokens' characters afresh gives the same two tokens back. A later
token starts inside the last ``lookahead`` characters, the length of the longest
token that the merge list can build. So as soon as all prefixes that end there share
their earlier tokens, these are final and are emitted. What is kept doesn't grow with
the length of a word or text. A prefix's last token is worked out when it is first asked
for, and remembered for other words that begin alike.

Decoding takes ids one after the other. Where it gives text back, each token's characters
become bytes that go to an incremental UTF-8 decoder, which keeps at most three of them.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from coursepulse.llm.arrow_rows import map_rows

END = "</w>"
STOP = " "  # stands for END where words are matched; no byte letter is a space
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Characters that every version of Unicode treats alike: Latin letters, some punctuation, kana, common ideographs.
# In texts with others, which may be newer letters or combine with their neighbours, the tokenizers library finds the words.
UNSETTLED = re.compile("[^\0-\x1b\x20-ɏ‐-‧ぁ-ゖァ-ヺ一-龥]")
CACHED_WORDS, CACHED_PREFIXES, CACHED_PAIRS = 200_000, 400_000, 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Splits one word, given in byte letters, into the merge list's tokens."""

    def __init__(self, vocab: dict[str, int], merges: list):
        closed = lambda token: token.removesuffix(END) + STOP if token.endswith(END) else token
        pairs = [tuple(map(closed, m.split(" ") if isinstance(m, str) else m)) for m in merges]
        self.ranks = {p: i for i, p in enumerate(pairs)}
        self.made_of = {a + b: (a, b) for a, b in pairs}
        self.ids = {t: i for t, i in ((closed(t), i) for t, i in vocab.items()) if t in self.made_of or len(t.removesuffix(STOP)) == 1}
        self.lookahead = max([1, *(len(t.removesuffix(STOP)) for t in self.made_of)]) + 1
        self.edges: tuple[dict, dict] = {}, {}
        self.stable: dict[tuple[str, str], bool] = {}
        self.known: dict[str, str] = {}  # last token of words' beginnings

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at the token's left (0) or right (1) edge while it is built, and the merge that ends it."""
        if token not in self.edges[side]:
            found, piece, ends = [], token, float("inf")
            while piece:
                found.append((piece, ends))
                ends = self.ranks.get(self.made_of.get(piece), 0)
                piece = self.made_of[piece][side] if piece in self.made_of else ""
            self.edges[side][token] = found
        return self.edges[side][token]

    def _is_stable(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before those that build the two tokens."""
        known = self.stable.get((left, right))
        if known is None:
            if len(self.stable) >= CACHED_PAIRS:
                self.stable.clear()
            # Of equal merges the leftmost comes first, which is the one across the border if the right token has the other.
            known, rank = True, self.ranks.get
            for a, a_ends in self._edge(left, 1):
                for b, b_ends in self._edge(right, 0):
                    merge = rank((a, b))
                    if merge is not None and merge < a_ends and merge <= b_ends:
                        known = False
            self.stable[left, right] = known
        return known

    def _last(self, read: str, before: str | None, known: dict[str, str]) -> str:
        """The one token that can end ``read``, which follows the token ``before`` or begins a word."""
        token = known.get(read)
        if token is None:
            for start in range(max(0, len(read) - self.lookahead), len(read)):
                token = read[start:]
                if token in self.ids:
                    left = self._last(read[:start], before, known) if start else before
                    if left is None or self._is_stable(left, token):
                        break
            known[read] = token
        return token

    def _path(self, read: str, before: str | None, known: dict[str, str]) -> list[str]:
        path = []
        while read:
            path.append(self._last(read, before, known))
            read = read[:-len(path[-1])]
        return path[::-1]

    def read(self, word: str) -> Iterator[int]:
        """The ids of ``word`` in order, each as soon as no later letter can change it."""
        if len(self.known) >= CACHED_PREFIXES:
            self.known.clear()
        rest, before, known = word + STOP, None, self.known
        window = 4 * self.lookahead
        while len(rest) > window:
            ends = set(range(window - self.lookahead, window + 1))
            while len(ends) > 1:
                end = max(ends)
                ends.remove(end)
                ends.add(end - len(self._last(rest[:end], before, known)))
            (final,) = ends
            if not final:
                window += self.lookahead
                continue
            path = self._path(rest[:final], before, known)
            yield from map(self.ids.__getitem__, path)
            rest, before, known, window = rest[final:], path[-1], {}, 4 * self.lookahead
        yield from map(self.ids.__getitem__, self._path(rest, before, known))


class Encoder(dict):
    """Texts to ids; as a dict, it keeps the ids of white-space separated pieces."""

    def __init__(self, model: dict):
        self.model, self.words = model, WordEncoder(model["model"]["vocab"], model["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pattern, self.bytes = regex.compile(WORDS), byte_letters()
        self.split: Callable[[str], list[str]] | None = None

    def __missing__(self, piece: str) -> list[int]:
        words = self.pattern.findall(piece)
        if words == [piece]:
            out = list(self.words.read(piece if piece.isascii() and piece.isprintable() else "".join([self.bytes[b] for b in piece.encode()])))
        else:
            out = [i for word in words for i in self[word]]
        self[piece] = out
        return out

    def _library_words(self, text: str) -> list[str]:
        """The words of a text in byte letters, by the tokenizers library."""
        if self.split is None:
            import tokenizers
            library = tokenizers.Tokenizer.from_str(json.dumps(self.model))
            self.split = lambda text: [w for w, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))]
        return self.split(text)

    def encode(self, text: str | None) -> list[int]:
        if len(self) > CACHED_WORDS:
            self.clear()
        text, ids = text or "", []
        for part in self.cut.split(text) if self.cut and "<|" in text else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif UNSETTLED.search(part):
                for word in self._library_words(part):
                    ids += self.words.read(word)
            else:
                for piece in part.lower().split():
                    ids += self[piece]
        return ids


class Decoder:
    """Ids to text, piece by piece.

    ``spaced`` gives the vocabulary's own token strings with a space between, which is
    how the tokenizers library decodes a file that names no decoder. Otherwise bytes
    become text and each word's end a space.
    """

    def __init__(self, model: dict, spaced: bool = True):
        self.tokens = {i: t for t, i in model["model"]["vocab"].items()} | {t["id"]: t["content"] for t in model.get("added_tokens", [])}
        self.special, self.spaced = {t["content"] for t in model.get("added_tokens", [])}, spaced
        self.bytes = {c: b for b, c in enumerate(byte_letters())}

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        if self.spaced:
            gap = ""
            for some in batched(ids, 1024):
                yield gap + " ".join([self.tokens[i] for i in some])
                gap = " "
            return
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.tokens[i]
            if token in self.special:
                yield utf8.decode(b"", True) + token
                utf8.reset()
                continue
            ended = token.endswith(END) and len(token) > len(END)
            yield utf8.decode(bytes(self.bytes[c] for c in (token[:-len(END)] if ended else token)), ended) + " " * ended
        yield utf8.decode(b"", True)


def tokenize(spark: SparkSession, docs: DataFrame, model_path: str | None = None, text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    ``model_path`` is a tokenizers JSON file of a BPE model with word ends; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. The calling program reads
    it and sends it along with the tasks.

    Returns the other columns of ``docs`` with ``n_tokens``, ``ids`` (decimal, joined by a
    space) and ``decoded``; columns of ``docs`` with those names are replaced. A null
    or blank text has no tokens and decodes to an empty text. An empty table gives an
    empty result.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = spark.sparkContext.broadcast(f.read())

    def start():
        model = json.loads(source.value)
        encoder, decoder = Encoder(model), Decoder(model)
        written = {i: str(i) for i in decoder.tokens}

        def work(texts: pa.Array) -> list[pa.Array]:
            counts, ids, decoded = [], [], []
            for value in texts.cast(pa.string()).to_pylist():
                own = encoder.encode(value)
                counts.append(len(own))
                ids.append(" ".join([written[i] for i in own]))
                decoded.append("".join(decoder.decode(own)))
            return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
        return work

    return map_rows(docs, [text], start, "n_tokens long, ids string, decoded string")
