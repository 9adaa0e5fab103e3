"""Find stretches of words that repeat with a period, as loops of a generator or a scraper leave them.

The words of many texts lie in one row, each text closed by a mark of its own, and
are put into suffix order by doubling: each round ranks stretches twice as long, and
only those that still have an equal go on. Suffixes that share their first d words
are neighbours there, an interval of depth d. Where an interval splits in two, the suffixes of its
smaller side are tested: does the suffix d words later (or earlier) lie on the other side?
Then two equal stretches of d words adjoin, and the next word breaks the period. Each such
square is rotated to the left as far as its period holds, which gives the run; squares of a run with
a multiple of its period end in the same run, and the smallest period stays.

As only smaller sides are tested, n words need about n log n tests, whatever the text repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coursepulse.llm.arrow_rows import map_rows

TESTS_AT_ONCE = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixOrder:
    """Suffixes of a row of integers whose texts end with a number found nowhere else."""

    def __init__(self, codes: np.ndarray):
        order = np.argsort(codes, kind="stable")
        rank = np.empty(len(codes), np.int32)
        rank[order] = self._first_of_equals(codes[order])
        self.levels, step = [rank], 1  # levels[i] ranks stretches of 2**i words; equals share a rank
        open_ = self._with_equals(rank)
        while len(open_):
            own, later = rank[open_].astype(np.int64), rank[open_ + step]
            order = np.argsort(own * len(codes) + later)
            open_, own, later = open_[order], own[order], later[order]
            place = np.arange(len(open_)) - self._first_of_equals(own)
            new = np.append(True, (own[1:] != own[:-1]) | (later[1:] != later[:-1]))
            rank = rank.copy()
            rank[open_] = own + place[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))]
            self.levels.append(rank)
            step *= 2
            new = np.append(new, True)
            open_ = open_[~(new[:-1] & new[1:])]
        self.rank = rank
        self.suffixes = np.empty(len(codes), np.int32)
        self.suffixes[rank] = np.arange(len(codes), dtype=np.int32)

    @staticmethod
    def _first_of_equals(ordered: np.ndarray) -> np.ndarray:
        new = np.append(True, ordered[1:] != ordered[:-1])
        return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))

    @staticmethod
    def _with_equals(rank: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)

    def shared_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are equal."""
        shared = np.zeros(len(a), np.int64)
        for i in range(len(self.levels) - 1, -1, -1):
            last = len(self.rank) - 1
            shared += (self.levels[i][np.minimum(a + shared, last)] == self.levels[i][np.minimum(b + shared, last)]).astype(np.int64) << i
        return shared

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b``, the later place, are equal."""
        shared = np.zeros(len(a), np.int64)
        for i in range(len(self.levels) - 1, -1, -1):
            at = a - shared - (1 << i)
            equal = (at >= 0) & (self.levels[i][np.maximum(at, 0)] == self.levels[i][np.maximum(at, 0) + b - a])
            shared += equal.astype(np.int64) << i
        return shared


def _splits(depth: list[int]) -> tuple[list[int], list[int]]:
    """For each place, the last lower depth before it and the first one after it that isn't higher."""
    before, after, open_ = [0] * len(depth), [len(depth)] * len(depth), []
    for k, d in enumerate(depth):
        while open_ and depth[open_[-1]] >= d:
            after[open_.pop()] = k
        if open_:
            before[k] = open_[-1]
        open_.append(k)
    return before, after


def _squares(order: SuffixOrder, places: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each pair of equal neighbours that the next word breaks.

    ``depth`` says how many words the suffixes at ``places`` and just before them share.
    """
    before, after = map(np.array, _splits(depth.tolist()))
    split = depth > 0
    middle, depth = places[split], depth[split]
    low, high = places[before[split]], places[after[split] - 1] + 1
    left = middle - low <= high - middle
    size = np.minimum(middle - low, high - middle)
    first, other_low, other_high = np.where(left, low, middle), np.where(left, middle, low), np.where(left, high, middle)
    found, total = [], np.cumsum(size)
    done = 0
    while done < len(size):
        stop = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + TESTS_AT_ONCE, "right")))
        which = np.repeat(np.arange(done, stop), size[done:stop])
        suffix = order.suffixes[first[which] + np.arange(len(which)) - np.repeat(total[done:stop] - size[done:stop] - (total[done] - size[done]), size[done:stop])].astype(np.int64)
        for start, partner in ((suffix, suffix + depth[which]), (suffix - depth[which], suffix - depth[which])):
            inside = (partner >= 0) & (partner < len(order.rank))
            rank = order.rank[np.where(inside, partner, 0)]
            hit = inside & (rank >= other_low[which]) & (rank < other_high[which])
            found.append((start[hit], depth[which][hit]))
        done = stop
    return tuple(np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in (0, 1))


def find_runs(codes: np.ndarray, owner: np.ndarray, min_length: int) -> np.ndarray:
    """Start, end and period of each run in a row of texts, in order.

    ``codes`` numbers the words so that texts have no number in common and each ends with one
    found nowhere else; the texts' numbers ascend. ``owner`` is each word's text.
    """
    order = SuffixOrder(codes)
    none = np.zeros((0, 3), np.int64)
    # A run has two equal stretches of half its length at least, so most texts can't have any.
    level = max(1, -(-min_length // 2)).bit_length() - 1
    if level >= len(order.levels):
        return none
    repeats = np.zeros(owner[-1] + 1, bool)
    repeats[owner[order._with_equals(order.levels[level])]] = True
    places = np.flatnonzero(repeats[owner[order.suffixes]])
    if not len(places):
        return none
    # Places are whole texts, and a text's first suffix shares nothing with the one before it.
    here, previous = order.suffixes[places].astype(np.int64), order.suffixes[np.maximum(places - 1, 0)].astype(np.int64)
    depth = np.zeros(len(places), np.int64)
    same = np.flatnonzero((order.levels[0][here] == order.levels[0][previous]) & (places > 0))
    depth[same] = order.shared_after(previous[same], here[same])
    edge = (depth > 0) | (np.append(depth[1:], 0) > 0)
    start, period = _squares(order, places[edge], depth[edge])
    end = start + 2 * period
    start = start - order.shared_before(start, start + period)
    long = end - start >= min_length
    runs = np.stack([start, end, period], 1)[long]
    runs = runs[np.lexsort(runs.T[::-1])]
    same = (runs[1:, 0] == runs[:-1, 0]) & (runs[1:, 1] == runs[:-1, 1])
    runs = runs[np.append(True, ~same)[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(min_length: int):
    def work(texts: pa.Array) -> list[pa.Array]:
        words = [(x or b"").split() for x in texts.to_pylist()]
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(words)), sizes)
        known = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
        codes = np.full(len(owner), len(known.dictionary), np.int64)
        is_word = np.ones(len(owner), bool)
        is_word[ends - 1] = False
        codes[is_word] = known.indices.to_numpy()
        runs = find_runs(codes + owner * (len(known.dictionary) + 1), owner, min_length)

        change = np.zeros(len(owner) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        dropped = np.cumsum(change) > 0
        collapsed = []
        with_runs = set(owner[runs[:, 0]].tolist())
        for i, own in enumerate(words):
            if i in with_runs:
                gone = dropped[ends[i] - sizes[i]:ends[i]]
                own = [own[k] for k in np.flatnonzero(~gone[:-1]).tolist()]
            collapsed.append(b" ".join(own))
        text = owner[runs[:, 0]]
        fields = [runs[:, 0] - (ends - sizes)[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
        rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], ["start", "length", "period"])
        bounds = np.append(0, np.cumsum(np.bincount(text, minlength=len(words))))
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
                pa.array(collapsed, pa.binary()).cast(pa.string())]
    return work


def collapse_runs(docs: DataFrame, min_length: int = 12, text: str = "text") -> DataFrame:
    """Runs of repeating words in each text, and the text with one period of each.

    Words are what stands between ASCII white space, compared exactly. A run is a
    stretch of at least ``min_length`` words and two periods that no neighbouring word
    continues; its period is the smallest it has.

    Returns the other columns of ``docs`` with ``runs`` (start, length and period in words,
    by start and period) and ``collapsed``, the words that no run contains after its
    first period, joined by a space. A null, empty or blank text has no runs and
    collapses to an empty text. Columns of ``docs`` with the new names are replaced. An
    empty table gives an empty result.
    """
    return map_rows(docs, [text], lambda: _collapse(min_length), f"runs {RUNS}, collapsed string")
