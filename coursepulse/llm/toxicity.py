"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits to plain letters,
punctuation to spaces. An Aho-Corasick automaton then finds the lexicon's word stems
at the start of words in one pass. Stems inside an exception phrase don't count. The
sum of the weights, normalised by length, becomes a probability.

The lexicon starts from general insults; stems and weights are learned from labelled
texts, so inflected and foreign words are found as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.arrow_rows import slices
from coursepulse.llm.storage import stored

# Insults that need no evidence from labels.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "imbecile", "dumbass",
           "asshole", "bastard", "bitch", "retard", "cretin", "vermin", "subhuman", "fuck", "shithead", "degenerate")
# Phrases in which such words are harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "class clown", "clown fish", "rodeo clown", "idiot proof",
              "idiot light", "stupid simple", "pond scum", "fire retard", "flame retard", "loser bracket", "sore loser")
# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(zip("авеікмнорстухѕјαβεικνορτυχ0134579@$", "abeikmhopctyxsjabeikvoptyxoieastga" + "s"))
INVISIBLE = [0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]
INSULT_WEIGHT, STEM_LETTERS = 3.0, range(3, 11)
# Weights in a long text are summed over so many words on average.
LONG_TEXT_WORDS = 100

_ascii_spaces = {i: " " for i in range(128) if not chr(i).isalnum()}
_wide = {0xFF21 + i: chr(97 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}
FOLD = _ascii_spaces | _wide | {ord(a): b for a, b in LOOKALIKES.items()} | dict.fromkeys(INVISIBLE)


def fold(text: str | None) -> str:
    return (text or "").lower().translate(FOLD)


def word_stems(text: str | None) -> set[str]:
    words = set(fold(text).split())
    return {w[:k] for w in words for k in STEM_LETTERS if k <= len(w)}


@dataclass
class Lexicon:
    """Stems with weights, exception phrases, and the line that turns a sum into log-odds."""

    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT))
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 4.0
    offset: float = -3.0

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(" " + stem, (len(stem) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(" " + " ".join(fold(phrase).split()), (len(phrase) + 1, None))
        if len(found):
            found.make_automaton()
        return found

    def density(self, matcher: ahocorasick.Automaton, text: str | None) -> float:
        """Weight of the stems found, by length: for texts of up to about 1,000 words over the
        logarithm of their number, for longer ones over the number itself, so that a few insults
        scattered in a book count for little."""
        folded = fold(text)
        if not len(matcher):
            return 0.0
        words = folded.split()
        total, hits, spared = 0.0, [], []
        for end, (size, weight) in matcher.iter(" " + " ".join(words)):
            (spared if weight is None else hits).append((end - size + 1, end, weight))
        # Both lists are in order of their ends; from the last on, an exception spares what begins after it does.
        first = len(folded) + 1
        for start, end, weight in reversed(hits):
            while spared and spared[-1][1] >= end:
                first = min(first, spared.pop()[0])
            if first > start:
                total += weight
        return total / max(math.log2(len(words) + 2), len(words) / LONG_TEXT_WORDS)

    def probability(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * density + self.offset))))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a slight pull to 0, by Newton's method."""
    rows, beta = np.column_stack([np.minimum(x, 5), np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2) * 0.01, rows.T @ (y - p) - 0.01 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def _stems(batches):
    for batch in (part for whole in batches for part in slices(whole, "text")):
        found = [word_stems(text) for text in batch.column("text").to_pylist()]
        toxic = np.repeat(batch.column("toxic").to_numpy(), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([pa.array([s for f in found for s in f], pa.string()), pa.array(toxic, pa.int32())], ["stem", "toxic"])


def learn_lexicon(spark: SparkSession, labelled: DataFrame, max_rows: int = 10_000, evidence: float = 15.0) -> Lexicon:
    """Learn stems and weights from ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    At most ``max_rows`` texts are used, picked by a hash of their ids. A stem enters the
    lexicon if three toxic texts have it, and more than chance explains: its log-likelihood ratio
    must reach ``evidence``. Of nested stems the strongest stays, the longer one in a tie.
    Equal texts count once, with the label that most of them have, or in a tie the lowest
    id's. Rows with a null label or text are left out. Without toxic or without clean rows the
    general lexicon is returned.
    """
    label = F.when(F.avg("toxic") == 0.5, F.min_by("toxic", F.struct("doc_id", "toxic"))).otherwise(F.round(F.avg("toxic")))
    texts = labelled.where("toxic is not null and text is not null").groupBy("text").agg(label.cast("int").alias("toxic"), F.min("doc_id").alias("doc_id"))
    sample = stored(spark, texts.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_rows).select("text", "toxic"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Lexicon()
    sample = sample.repartition(max(4, min(64, (bad + good) // 200)))

    share = bad / (bad + good)
    counted = sample.mapInArrow(_stems, "stem string, toxic int").groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    ratio = F.expr(f"2 * (a * ln(a / ((a + b) * {share!r}D)) + if(b > 0, b * ln(b / ((a + b) * {(1 - share)!r}D)), 0))")
    weight = F.expr(f"ln((a + 0.5D) / {bad + 1}) - ln((b + 0.5D) / {good + 1})")
    telling = counted.where("a >= 3").select("stem", ratio.alias("ratio"), weight.alias("weight")).where(f"ratio >= {evidence} and weight >= 2.5").collect()
    ranked = [(-round(r["ratio"], 9), -len(r["stem"]), r["stem"], r["weight"]) for r in telling]
    weights: dict[str, float] = {}
    begun: set[str] = set()  # every beginning of a stem that was taken
    for _, _, stem, weight in sorted(ranked):
        if stem not in begun and not any(stem[:k] in weights for k in STEM_LETTERS):
            weights[stem] = weight
            begun.update(stem[:k] for k in range(1, len(stem) + 1))
    for stem in INSULTS:
        if stem not in begun and not any(stem[:k] in weights for k in STEM_LETTERS):
            weights[stem] = INSULT_WEIGHT
    lexicon = Lexicon(weights)

    def densities(batches):
        matcher = lexicon.matcher()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield pa.RecordBatch.from_arrays([pa.array([lexicon.density(matcher, t) for t in batch.column("text").to_pylist()], pa.float64()),
                                              batch.column("toxic")], ["density", "toxic"])

    points = np.array([tuple(r) for r in sample.mapInArrow(densities, "density double, toxic int").collect()], float)
    slope, offset = _fit_line(points[:, 0], points[:, 1])
    return Lexicon(weights, slope=slope, offset=offset) if slope > 0 else lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``; a column of that name is replaced.

    A null or empty text has no match and gets the lexicon's lowest score. An empty
    table gives an empty result.
    """
    docs = docs.drop("toxicity")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("body"))

    def score(batches):
        matcher = lexicon.matcher()
        for batch in (part for whole in batches for part in slices(whole, "body")):
            scores = [lexicon.probability(lexicon.density(matcher, t)) for t in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "toxicity"])

    out = packed.mapInArrow(score, packed.select("row").schema.add("toxicity", "double"))
    return out.select(*[F.col("row").getField(c).alias(c) for c in docs.columns], "toxicity")
