"""Quality measures, source mixing and fingerprints against plain loops over small odd tables."""

import hashlib
import random
import re
from collections import Counter

import pytest

from coursepulse.llm import queries
from coursepulse.llm.fingerprint import Fingerprint

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows():
    """Documents made up for these tests: nulls, empty and long texts, repeated ones, odd blanks and letters."""
    draw = random.Random(5)
    words = ["a", "The", "end.", "#x", "é", " ", "𝒳y", "$1|2", "menu", " ", "ok!"]
    texts = [None, "", " \n\t ", "\n\n", "a b\x0bc\x1cd", "one two three four five six seven eight nine ten.",
             "same line here.\n" * 12, "a b c d e f a b c d e f g", "x " * 5_000]
    texts += ["".join(draw.choice(words) + draw.choice([" ", "  ", "\n", "\t", "\r\n"]) for _ in range(draw.randrange(90))) for _ in range(60)]
    texts += texts[-3:]
    sources = ["web", "books", None, "Code", "é", "", "null"]
    return [(7 * i - 50, t, "web" if i % 3 == 0 else sources[i % len(sources)]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    frame = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    frame.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_quality_measures(spark, folder):
    found = {r.doc_id: r for r in queries.quality_rules(spark, folder).collect()}
    assert len(found) == len(rows())
    for doc_id, text, _ in rows():
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_targets_of_the_mix(spark, folder):
    sizes = Counter()
    for _, text, source in rows():
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    # Share out by weight; whoever is above the cap stays there, and the rest is shared out again.
    capped, target = set(), {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: 2 * sizes[s] if s in capped else left * weight[s] / free for s in order}
        above = {s for s in order if s not in capped and target[s] > 2 * sizes[s]}
        if not above:
            break
        capped |= above
    found = queries.source_mixing(spark, folder).collect()
    source_of = {doc_id: source for doc_id, _, source in rows()}
    taken, largest = Counter(), Counter()
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert r.taken <= 2 * r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    assert len(found) == len(rows()) and all(abs(taken[s] - target[s]) <= largest[s] for s in order)
    assert sorted(found) == sorted(queries.source_mixing(spark, folder).collect())


def test_fingerprints_of_edited_texts(spark, folder):
    found = {r.doc_id: r for r in queries.fingerprints(spark, folder).collect()}
    ordered = sorted((doc_id, text or "") for doc_id, text, _ in rows())
    assert len(found) == len(ordered)
    for i, (doc_id, text) in enumerate(ordered):
        following = ordered[(i + 1) % len(ordered)][1]
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (str(Fingerprint.of(text)), str(Fingerprint.of(edited)))
        assert (r.near_next == 1) >= (text == following) and 0 <= r.near_edited <= 1
    by_print = {}
    for doc_id, text in ordered:
        by_print.setdefault(found[doc_id].fingerprint, set()).add("\n".join(sorted(text.split("\n"))))
    assert all(len(texts) == 1 for texts in by_print.values())


def test_tables_without_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    for query in (queries.quality_rules, queries.source_mixing, queries.fingerprints):
        assert query(spark, str(tmp_path)).count() == 0
