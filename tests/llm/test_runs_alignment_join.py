"""Periodic runs, token alignment and the n-gram join against brute-force versions on small made-up rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from coursepulse.llm.ngram_join import join_similar
from coursepulse.llm.periodic_runs import collapse_runs
from coursepulse.llm.token_alignment import ByteLevelTokenizer, align_tokens

# Texts made up for these tests: nulls, blanks, odd white space, other scripts, special tokens' names.
ODD = [None, "", " \n\t", "one", "a  b c", "▁mark", "<0x41> <s> <|endoftext|>", "é漢\x85 zß \x1c x", "x" * 3000, "\n" * 50 + "end"]


def _runs(w, least):
    found = {}
    for p in range(1, len(w) // 2 + 1):
        i = 0
        while i + p < len(w):
            start = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            if i + p - start >= max(least, 2 * p):
                found.setdefault((start, i + p - start), p)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_runs_of_random_and_looping_words(spark, least):
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(150):
        words = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.choice([1, 11, 12, 40, 90]))
        at, period = rng.randrange(len(words)), rng.randint(1, 9)
        texts.append(" ".join(words[:at] + [words[at:][(i % period) % len(words[at:])] for i in range(len(words) - at)]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[:20])], "doc_id long, text string, runs string")
    out = collapse_runs(docs, least)
    assert out.columns == ["doc_id", "runs", "collapsed"] and collapse_runs(docs.limit(0)).count() == 0
    rows = out.collect()
    assert len(rows) == len(texts) + 20
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id % len(texts)] or "")
        runs = _runs(words, least)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_a_million_equal_words_are_one_run(spark):
    docs = spark.createDataFrame([("a " * 1_000_000,)], "text string")
    assert collapse_runs(docs).first() == ([(0, 1_000_000, 1)], "a")


def test_alignment_equals_the_libraries_token_by_token(spark):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = [chr(c) for c in [*range(33, 127), *range(161, 173), *range(174, 256)]]
    value = dict(zip(letters, [*range(33, 127), *range(161, 173), *range(174, 256)]))
    value |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in value.values())}
    texts = [*ODD, *["The cat's 12 hats, naïve — ok!  New\n\nlines " * n for n in (1, 3)], "one"]

    expect, pairs = [], Counter()
    for text in texts:
        whole, sides = (" " + (text or "")).encode(), []
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        sides.append([(i, bytes(value[c] for c in a.id_to_token(i))) for i in ids])
        ids = b.encode(text) if text else []
        sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in ids for p in [b.id_to_piece(i)]])
        if any(b"".join(t for _, t in side) != whole for side in sides):
            sides = [[], []]
        ends = [np.cumsum([len(t) for _, t in side], dtype=int).tolist() for side in sides]
        common = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups = [[[i for (i, _), e in zip(side, at) if low < e <= high] for side, at in zip(sides, ends)] for low, high in zip(common, common[1:])]
        links = [(x[-1], y[-1]) for x, y in groups]
        pairs.update(links)
        expect.append((len(sides[0]), len(sides[1]), links, ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups)))
    most = {y: max(n for (_, z), n in pairs.items() if z == y) for _, y in pairs}

    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n_a string, a_ids string")
    rows = align_tokens(spark, docs).collect()
    assert len(rows) == len(texts) and align_tokens(spark, docs.limit(0)).count() == 0
    for r in rows:
        n_a, n_b, links, groups = expect[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (n_a, n_b, len(links), groups)
        assert r.count_sum == sum(pairs[x] for x in links) and r.n_best == sum(pairs[x] == most[x[1]] for x in links)


def test_a_very_long_row_of_blanks_has_tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = ByteLevelTokenizer(f.read())
    ids = model.encode([" " * 1_000_000 + "x"])[0]
    assert b"".join(model.bytes[i] for i in ids) == b" " * 1_000_001 + b"x"


def _components(rows, width, threshold):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.setdefault(doc_id, []).append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            linked = any(x and y and 100 * len(x & y) >= threshold * len(x | y) for x in sets[a] for y in sets[b])
            if a < b and linked and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return part


@pytest.mark.parametrize(("width", "threshold"), [(4, 85), (2, 80), (1, 60)])
def test_join_finds_every_link(spark, width, threshold):
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(400)}"
    texts = list(ODD) + ["Short text", "short TEXT", "a b c d", "a b c d e f g h i j", "a b c d e f g h i j k"]
    passage = [word() for _ in range(40)]
    for size in (12, 30, 90, 200):
        base = [word() for _ in range(size)]
        for edits in [0, 0, *range(1, 14)]:
            own = list(base)
            for _ in range(edits):
                at = rng.randrange(len(own))
                own[at:at + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
            texts.append(" ".join(own + passage * rng.randint(0, 1)))
    rng.shuffle(texts)
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[40]), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*rows, (None, texts[7])]], "doc_id long, text string, id string")
    out = join_similar(spark, docs, width, threshold).collect()
    expect = _components(rows, width, threshold)
    assert len(out) == len(rows) + 1 and join_similar(spark, docs.limit(0)).count() == 0
    assert {(r.doc_id, r.component_id) for r in out} == {(i, expect[i]) for i, _ in rows} | {(None, None)}
    assert 1 < len({r.component_id for r in out}) < len(set(expect))
