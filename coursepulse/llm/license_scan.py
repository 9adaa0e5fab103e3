"""Find license statements by ordered signature rules.

Texts become words of letters and digits joined by single spaces, so that one pattern
covers all punctuation. A keyword automaton passes over each text once, and only rules
whose keyword occurs are tried. Where detections overlap, the rule with the higher
priority wins, and a detection inside another one's interval is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# What stands between a name and its number: 'v2', ' v2', ' version 2', ' 2' or nothing.
V = r"(?: ?v| version)? ?"
L = "licen[cs]e"
# Licenses: label, beginning of a word or phrase that any mention has, pattern of the name in normalised words.
LICENSES = [
    ("mit", "mit", r"mit(?: x11)?"),
    ("apache-1", "apache", rf"apache(?: software)?(?: {L})?{V}1(?: [01])?"),
    ("apache-2", "apache", rf"apache(?: software)?(?: {L})?{V}2(?: 0)?"),
    ("gpl-2", "gpl", rf"(?:gnu )?gpl{V}2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", rf"(?:gnu )?gpl{V}3(?: 0)?(?: only| or later)?"),
    ("gpl-2", "general public", rf"(?:gnu )?general public {L}(?: gpl)?{V}2(?: 0)?"),
    ("gpl-3", "general public", rf"(?:gnu )?general public {L}(?: gpl)?{V}3(?: 0)?"),
    ("lgpl-2", "lgpl", rf"(?:gnu )?lgpl{V}2(?: [01])?(?: only| or later)?"),
    ("lgpl-3", "lgpl", rf"(?:gnu )?lgpl{V}3(?: 0)?(?: only| or later)?"),
    ("lgpl-2", "lesser general", rf"(?:gnu )?lesser general public {L}(?: lgpl)?{V}2(?: [01])?"),
    ("lgpl-3", "lesser general", rf"(?:gnu )?lesser general public {L}(?: lgpl)?{V}3(?: 0)?"),
    ("agpl-3", "agpl", rf"(?:gnu )?agpl(?:{V}3(?: 0)?)?(?: only| or later)?"),
    ("agpl-3", "affero", rf"(?:gnu )?affero general public {L}(?: agpl)?(?:{V}3(?: 0)?)?"),
    ("bsd-2", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-4", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("mpl-1", "mpl", rf"mpl{V}1(?: [01])?"),
    ("mpl-2", "mpl", rf"mpl{V}2(?: 0)?"),
    ("mpl-1", "mozilla", rf"mozilla public {L}(?: mpl)?{V}1(?: [01])?"),
    ("mpl-2", "mozilla", rf"mozilla public {L}(?: mpl)?{V}2(?: 0)?"),
    ("epl-1", "epl", rf"epl{V}1(?: 0)?"),
    ("epl-2", "epl", rf"epl{V}2(?: 0)?"),
    ("epl-1", "eclipse", rf"eclipse public {L}(?: epl)?{V}1(?: 0)?"),
    ("epl-2", "eclipse", rf"eclipse public {L}(?: epl)?{V}2(?: 0)?"),
    ("cddl", "cddl", rf"cddl(?:{V}1(?: [01])?)?"),
    ("cddl", "common development", rf"common development and distribution {L}(?: cddl)?(?:{V}1(?: [01])?)?"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("artistic-2", "artistic", rf"artistic(?: {L})?{V}2(?: 0)?"),
    ("boost-1", "bsl", rf"bsl{V}1 0"),
    ("boost-1", "boost", rf"boost software(?: {L})?(?:{V}1(?: 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1", "ofl", rf"(?:sil )?ofl(?:{V}1 [01])?"),
    ("ofl-1", "open font", rf"(?:sil )?open font {L}(?: ofl)?(?:{V}1 [01])?"),
    ("eupl", "eupl", rf"eupl(?:{V}1 [012])?"),
    ("eupl", "european union public", rf"european union public {L}(?: eupl)?(?:{V}1 [012])?"),
    ("gfdl", "gfdl", rf"(?:gnu )?gfdl(?:{V}1 [123])?(?: only| or later)?"),
    ("gfdl", "free documentation", rf"(?:gnu )?free documentation {L}(?: gfdl)?(?:{V}1 [123])?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by", "cc by", r"cc by(?! (?:nc|sa|nd))(?: [1234] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?! (?:sa|nd))(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1234] [05])?"),
    ("cc-by", "creative commons", r"creative commons attribution(?! (?:non|share|no))(?: [1234] [05])?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative|ativ)e?s?(?: works)?(?: [1234] [05])?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?! (?:share|no))(?: [1234] [05])?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative|ativ)e?s?(?: works)?(?: [1234] [05])?"),
]
# Ways to state one, surest first: pattern around the name, confidence.
STATEMENTS = [
    (r"spdx license identifier {}", 1.0),
    (r"permission is hereby granted under the {}(?: licen[cs]e)?", 1.0),
    (r"(?:re)?licen[cs]ed under (?:the |a )?(?:terms of the )?{}(?: licen[cs]e)?", 0.95),
    (r"(?:released|distributed|published|available|redistributed) under (?:the |a )?(?:terms of the )?{}(?: licen[cs]e)?", 0.95),
    (r"(?:subject to|governed by|according to) the (?:terms of the )?{}(?: licen[cs]e)?", 0.85),
    (r"under (?:the |a )?(?:terms of the )?{} licen[cs]e", 0.8),
    (r"licen[cs]e {}", 0.7),
    (r"{} licen[cs]e", 0.6),
]
# Whole phrases of license texts and notices.
NOTICES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("bsd-3", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted", 0.9),
    ("apache-2", "apache org", r"(?:www )?apache org licenses license 2 0", 0.9),
    ("isc", "permission to use copy", r"permission to use copy modify and or distribute this software for any purpose", 0.9),
    *[(f"{label}-{number}", "free software foundation", rf"{name} general public {L} as published by the free software foundation(?: either)? version {number}(?: [01])?", 0.95)
      for label, name, numbers in (("gpl", "gnu", "23"), ("lgpl", "gnu lesser", "23"), ("agpl", "gnu affero", "3")) for number in numbers],
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|in to|into|to) the public domain", 0.8),
    ("proprietary", "all rights reserved", r"all rights reserved", 0.5),
    ("proprietary", "without permission", r"may not be (?:reproduced|copied|redistributed) without(?: prior)?(?: written)? permission", 0.7),
]

# A-Z to a-z, everything else in ASCII but a-z and 0-9 to spaces.
NORMALISE = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: re.Pattern
    confidence: float


def build_rules() -> list[Rule]:
    """All rules, highest priority first: surer statements before vaguer ones."""
    whole = lambda p: re.compile(rf"(?<= )(?:{p})(?= )")
    rules = [Rule(label, keyword, whole(text), sure) for label, keyword, text, sure in NOTICES]
    rules += [Rule(label, keyword, whole(shape.format(name)), sure) for shape, sure in STATEMENTS for label, keyword, name in LICENSES]
    return sorted(rules, key=lambda r: -r.confidence)


class Scanner:
    def __init__(self):
        self.rules, self.keywords = build_rules(), ahocorasick.Automaton()
        by_keyword: dict[str, list[int]] = {}
        for i, rule in enumerate(self.rules):
            by_keyword.setdefault(rule.keyword, []).append(i)
        for word, rules in by_keyword.items():
            self.keywords.add_word(f" {word}", (None, rules))
        for phrase in PHRASES:
            self.keywords.add_word(f" {phrase} ", (phrase, []))
        self.keywords.make_automaton()

    def scan(self, text: bytes | None) -> dict:
        words = (text or b"").translate(NORMALISE).split(b" ")
        words = [w for w in words if w]
        joined = f" {b' '.join(words).decode()} "
        begins = list(accumulate((len(w.decode()) + 1 for w in words), initial=1))
        base, tried = [], set()
        for end, (phrase, rules) in self.keywords.iter(joined):
            tried.update(rules)
            if phrase:
                base.append((bisect_left(begins, end - len(phrase)), PHRASES[phrase]))
        taken: list[tuple[int, int, str, float]] = []  # in order, none overlapping
        for i in sorted(tried):
            rule = self.rules[i]
            for m in rule.pattern.finditer(joined):
                first = bisect_right(taken, m.start(), key=lambda t: t[1])
                after = bisect_left(taken, m.end(), lo=first, key=lambda t: t[0])
                met = taken[first:after]
                if not met or m.start() <= met[0][0] and met[-1][1] <= m.end() and met[0][:2] != m.span():
                    taken[first:after] = [(*m.span(), rule.label, rule.confidence)]
        starts = [x for x, _ in base]
        return {"n_words": len(words), "n_base": len(base), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted({x for _, x in base})),
                "labels": ",".join(sorted({x for _, x in base} | {t[2] for t in taken})),
                "score": max([1.0 if base else 0.0, *(t[3] for t in taken)])}


SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``licenses`` to ``docs``; a column of that name is replaced.

    It has the number of words, the places of the phrases that always count (number,
    first and last word, labels), all labels and the surest detection's confidence. A
    null or empty text has no words and no labels. An empty table gives an empty result.
    """
    docs = docs.drop("licenses")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").cast("binary").alias("body"))
    schema = packed.select("row", F.lit(None).cast(f"struct<{SCHEMA.replace(' ', ':').replace(',:', ',')}>").alias("licenses")).schema
    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def scan(batches):
        scanner = Scanner()
        for batch in batches:
            found = pa.array([scanner.scan(x) for x in batch.column("body").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], ["row", "licenses"])

    return packed.mapInArrow(scan, schema).select(*[F.col("row").getField(c).alias(c) for c in docs.columns], "licenses")
