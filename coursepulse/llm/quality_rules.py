"""Line-first cleaning: drop bad lines, then documents that lost too much.

All of it is built-in functions, evaluated in the scan. Arrays that a lambda needs as a
whole are bound once with ``let``; otherwise the optimizer may compute them again for
each element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
TERMINAL = r"[.!?…。！？:;][\"'”’»)\]*]*[\x20\x09-\x0D]*$"
BOILERPLATE = (r"(?i)\b(enable javascript|javascript is (disabled|required)|use of cookies|uses cookies|cookie policy|"
               r"privacy policy|terms of (use|service)|all rights reserved|lorem ipsum|subscribe to our|sign up for our|"
               r"click here to|share (this )?on|add to cart|skip to (main )?content|page not found)\b")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def symbols_in(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words stand in a window of ``width`` words that the text has twice or more."""
    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[w[i + k] for k in range(width)]))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        def again(s: Column) -> Column:
            twin = lambda x, i: (F.get(s, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, i + 1)["h"].eqNullSafe(x["h"]))
            return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["i"]))
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(let(ordered, again), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(width), i - a["last"])).alias("n")), lambda a: a["n"])

    return F.when(F.size(words) < width, 0).otherwise(let(words, count))


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, decoration, boilerplate or no sentence.

    Navigation: two or more separators, one for every five words at least. Decoration: a
    symbol for every ten words at least, or more than one double exclamation mark for
    every four. No sentence: five words or more in which no sentence ends, neither inside
    nor at the end.
    """
    def judge(n: Column) -> Column:
        bars = F.regexp_count(line, F.lit(r"[|»›•·]"))
        return (((bars >= 2) & (bars * 5 >= n)) | (symbols_in(line) * 10 > n) | (F.regexp_count(line, F.lit("!!")) * 4 > n)
                | line.rlike(BOILERPLATE) | ((n >= 5) & ~line.rlike(TERMINAL) & ~line.rlike(r"[.!?]\x20")))
    return let(F.regexp_count(line, F.lit(WORD)), judge)


def clean_lines(docs: DataFrame, text: str = "text", max_lost_percent: int = 50, min_words: int = 10,
                max_repeated_percent: int = 20) -> DataFrame:
    """Judge every document by what is left of it after bad lines are removed.

    Returns the columns of ``docs`` and ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
    ``clean_text``, ``lost_chars`` and ``kept``; columns of ``docs`` with those names are
    replaced. A null text has no words and a null ``clean_text``. An empty table gives
    an empty result.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "lost_chars", "kept"]
    docs = docs.drop(*made)
    body = F.col(f"`{text}`")
    empty = F.array().cast("array<string>")
    lines = F.split(body, "\n", -1)
    filled = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.withColumns({
        "n_words": F.coalesce(F.regexp_count(body, F.lit(WORD)), F.lit(0)).cast("long"),
        "word_chars": F.coalesce(F.length(F.translate(body, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long"),
        "n_symbols": F.coalesce(symbols_in(body), F.lit(0)).cast("long"),
        "n_dup_lines": F.coalesce(let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long"),
        "n_repeat_words": repeated_words(F.coalesce(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), empty)).cast("long"),
        "clean_text": F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n"),
    })
    judged = measured.withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent))
    judged = judged.withColumn("lost_chars", F.col("word_chars") - F.coalesce(F.length(F.translate("clean_text", " \t\n\x0b\x0c\r", "")), F.lit(0)))
    kept = ~F.col("base_failed") & (F.col("lost_chars") * 100 <= F.col("word_chars") * max_lost_percent)
    return judged.withColumn("kept", kept).select(*docs.columns, *made)
