"""Find secrets in texts: known forms, and strings that look random.

All of it is built-in functions, evaluated in the scan. A string looks random if the
Shannon entropy of some window of it is high for its class of characters. The sum that
entropy needs is carried from window to window: only the character that leaves and the
one that enters are counted. Placeholders on an allow-list are spared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.quality_rules import let

ASSIGNMENT = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY, HEX_RUN = "AKIA[A-Z0-9]{12,}", "[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
MATCHES_AT_ONCE = 256
# Least bits a character in some window of 20, by character class.
MIN_ENTROPY = (("^[0-9a-fA-F]+$", 3.0), ("^[A-Za-z0-9]+$", 3.6), ("", 3.8))
ALLOWED = (r"(?i)example|sample|dummy|placeholder|changeme|your[_-]?(api|key|token|secret)|x{6,}|0{8,}|1234567890|abcdefghij|"
           r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0-9+/_=-]+$")


def match_spans(text: Column, pattern: str, kind: int) -> Column:
    """Every match, leftmost first and none overlapping: start and end in code points, kind, value.

    The text between the matches gives their places.
    """
    spans = "array<struct<start:int,kind:int,end:int,value:string>>"
    none, no_lists = F.expr(f"cast(array() as {spans})"), F.expr(f"cast(array() as array<{spans}>)")
    state_of = lambda at, found: F.struct(at.alias("at"), found.alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return state_of(end, F.concat(state["found"], F.array(span)))

    # A list is copied when it grows, so matches are gathered in short lists first.
    def add_list(state: Column, some: Column) -> Column:
        return let(F.aggregate(some, state_of(state["at"], none), add),
                   lambda s: state_of(s["at"], F.concat(state["found"], F.array(s["found"]))))

    def gather(pairs: Column) -> Column:
        lists = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / MATCHES_AT_ONCE).cast("int")),
                            lambda i: F.slice(pairs, i * MATCHES_AT_ONCE + 1, F.lit(MATCHES_AT_ONCE)))
        return F.flatten(F.aggregate(lists, state_of(F.lit(0), no_lists), add_list, lambda s: s["found"]))

    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(text.rlike(pattern), let(F.filter(pairs, lambda p: p["value"].isNotNull()), gather)).otherwise(none)


def peak_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any 20 characters in a row."""
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    count = lambda window, char: F.size(F.filter(window, lambda c: c == char))

    def of(s: Column) -> Column:
        head = F.slice(s, 1, WINDOW)
        total = F.aggregate(F.array_distinct(head), F.lit(0.0), lambda n, c: n + terms[count(head, c)])

        def slide(state: Column, i: Column) -> Column:
            window, out, new = F.slice(s, i, F.lit(WINDOW)), F.get(s, i - 1), F.get(s, i + WINDOW - 1)
            left = count(window, out)
            stay = count(window, new) - F.when(new == out, 1).otherwise(0)
            now = state["sum"] - terms[left] + terms[left - 1] + terms[stay + 1] - terms[stay]
            return F.struct(now.alias("sum"), F.least(state["low"], now).alias("low"))

        steps = F.when(F.size(s) > WINDOW, F.sequence(F.lit(1), F.size(s) - WINDOW)).otherwise(F.array().cast("array<int>"))
        low = let(total, lambda t: F.aggregate(steps, F.struct(t.alias("sum"), t.alias("low")), slide, lambda x: x["low"]))
        return F.lit(math.log2(WINDOW)) - low / WINDOW
    return let(F.array_remove(F.split(value, ""), ""), of)


def looks_random(value: Column) -> Column:
    needed = F.lit(MIN_ENTROPY[-1][1])
    for pattern, bits in reversed(MIN_ENTROPY[:-1]):
        needed = F.when(value.rlike(pattern), bits).otherwise(needed)
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(ALLOWED) & (peak_entropy(value) >= needed)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known`` and ``secrets`` to ``docs``: arrays of (start, kind, end, value), in order.

    ``known`` has assignments to a secret's name (8 characters or more), access keys and
    runs of hexadecimal digits; ``secrets`` has those and random-looking strings outside
    them. ``kind`` counts through ``KINDS``. Columns of ``docs`` with those names are
    replaced. A null or empty text has none. An empty table gives an empty result.
    """
    docs = docs.drop("known", "secrets")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    assigned = F.filter(match_spans(body, ASSIGNMENT, 0), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 8)
    known = F.sort_array(F.concat(assigned, match_spans(body, ACCESS_KEY, 1), match_spans(body, HEX_RUN, 2)))
    found = docs.withColumn("known", known)
    extra = lambda spans: F.filter(match_spans(body, CANDIDATE, 3), lambda s: ~F.exists(
        spans, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & looks_random(s["value"]))
    return found.withColumn("secrets", F.sort_array(F.concat("known", extra(F.col("known")))))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
