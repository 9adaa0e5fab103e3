"""Corpus operators on long texts and on pages made up to be badly built."""

import random
import time

import pytest

from coursepulse.llm.html_wrapper import extract_group
from coursepulse.llm.license_scan import Scanner
from coursepulse.llm.secret_scan import scan_secrets
from coursepulse.llm.toxicity import Lexicon, learn_lexicon


def test_deeply_nested_page():
    assert extract_group(["<div>" * 10_000 + "deep text" + "</div>" * 10_000]) == ["deep text"]


@pytest.mark.parametrize("open_", ["<script ", "<a '", "<div ", '<a ">" ', "<!-- ", "<b"])
def test_a_megabyte_of_tags_left_open(open_):
    start = time.process_time()
    extract_group(["<p>text</p>" + open_ * (1_000_000 // len(open_)) + end for end in ("", '">')])
    assert time.process_time() - start < 20


def test_headings_that_all_articles_share_stay():
    page = "<body><nav>menu</nav><article><h2>Summary</h2><p>By Jane</p><p>story {}</p></article><p>imprint</p></body>"
    assert extract_group([page.format(i) for i in range(8)]) == [f"Summary\n\nBy Jane\n\nstory {i}" for i in range(8)]


def test_template_is_left_out_where_no_element_marks_the_article():
    page = "<body><div><p>Site name</p><p>story {}</p><p>imprint</p></div></body>"
    assert extract_group([page.format(i) for i in range(8)]) == [f"story {i}" for i in range(8)]


def test_long_texts_full_of_licenses_and_insults():
    start = time.process_time()
    found = Scanner().scan(b"Licensed under the MIT license. " * 30_000)
    assert found["n_base"] == 30_000 and found["last_word"] == 29_999 * 5 + 1 and found["labels"] == "mit"
    lexicon = Lexicon()
    assert lexicon.density(lexicon.matcher(), "idiot proof " * 50_000) == 0 < lexicon.density(lexicon.matcher(), "idiot proof idiot " * 50_000)
    assert time.process_time() - start < 20


def test_secrets_in_long_strings(spark):
    # Random characters made up for the test, not a credential.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    image = "".join(random.Random(1).choices(letters, k=50_000))
    docs = spark.createDataFrame([(image,), ("password = abcdefgh12 " * 600,)], "text string")
    spans = [r.secrets for r in scan_secrets(docs).select("secrets").collect()]
    assert [(s.start, s.end) for s in spans[0]] == [(0, 50_000)]
    assert [(s.start, s.end) for s in spans[1]] == [(22 * i, 22 * i + 21) for i in range(600)]


def test_lexicon_doesnt_depend_on_the_order_of_rows(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=12) + ["grumblefoot"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(150)]
    rows += [(1000 + i, text, 1 - toxic) for i, text, toxic in rows[:20]] + [(2000, None, 1), (2001, "no label", None)]
    learned = []
    for _ in range(2):
        rng.shuffle(rows)
        learned.append(learn_lexicon(spark, spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(5)))
    assert learned[0].weights == learned[1].weights and any("grumblefoot".startswith(stem) for stem in learned[0].weights)
