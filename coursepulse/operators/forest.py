"""Random forests whose trees finish in a task of their own.

Feature values are replaced by the numbers of their bins and the rows packed into blocks.
While a node holds more rows than a task should, every block counts its rows there and
the split is chosen from the sums. The rows of a smaller node are dealt to one task, which
grows all that is below it. So what is moved follows the rows that each tree draws, not the
number of nodes times the number of bins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import ensure_checkpoint_dir

BLOCK_ROWS = 8192
# Rows drawn for a node, up to which one task grows everything below it.
SUBTREE_ROWS = 1_000_000
# The bin number of a leaf, which no value exceeds.
_LEAF = 255
# Gains below this share of a node's own score are rounding.
_ROUNDING = 1e-12


@dataclass
class Tree:
    """Node i sends values up to bin ``code[i]`` of ``feature[i]`` to node ``left[i]``, others to the next one.

    A leaf sends everything to itself.
    """
    feature: np.ndarray
    code: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gains: np.ndarray  # what the splits on each feature gained

    def leaves(self, codes: np.ndarray, depth: int) -> np.ndarray:
        """The leaf of each row, whose bins are a column of ``codes``."""
        rows, at = np.arange(codes.shape[1]), np.zeros(codes.shape[1], np.int32)
        for _ in range(depth if len(self.left) > 1 else 0):
            at = self.left[at] + (codes[self.feature[at], rows] > self.code[at])
        return at

    def graft(self, leaf: int, other: Tree) -> None:
        """Put ``other`` in the place of a leaf."""
        shift = len(self.left) - 1  # the other's root takes the leaf's place
        left = np.where(other.left == 0, leaf, other.left + shift).astype(np.int32)
        for name, values in (("feature", other.feature), ("code", other.code), ("left", left), ("value", other.value)):
            own = getattr(self, name)
            own[leaf] = values[0]
            setattr(self, name, np.concatenate([own, values[1:]]))
        self.gains = self.gains + other.gains


def _parts(trees: list[Tree]) -> list[tuple]:
    """The trees' arrays, which workers can read without this package."""
    return [tuple(vars(t).values()) for t in trees]


def fit_cuts(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """The upper bounds of each feature's bins but the last.

    ``rows`` has the features as array ``x``. A feature with no more values than ``bins`` has a bin for each,
    others have bins of about equally many rows.
    """
    values = rows.select(F.posexplode("x").alias("at", "value"))
    found = values.groupBy("at").agg(F.percentile_approx("value", [i / bins for i in range(1, bins)]).alias("cuts"),
                                     F.approx_count_distinct("value").alias("n")).orderBy("at").collect()
    few = {r["at"]: [] for r in found if r["n"] <= 2 * bins}
    for at, value in values.where(F.col("at").isin(list(few))).distinct().collect():
        few[at].append(value)
    return [np.sort(few[r["at"]])[:-1] if 0 < len(few.get(r["at"], [])) <= bins else np.unique(r["cuts"]) for r in found]


def bin_codes(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of each value, with a row for each feature."""
    return np.stack([np.searchsorted(c, column).astype(np.uint8) for c, column in zip(cuts, x.T)])


def best_splits(histogram, tried: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, bin and gain of each node's best split; the gain is 0 where none helps.

    ``tried`` has each node's candidate features and ``histogram(j)`` gives, for the one at j, the weight and the
    weighted targets by node and bin. ``totals`` has them by node. The gain is what squared errors
    lose, which for indicators of classes is the loss of Gini impurity.
    """
    nodes = np.arange(len(tried))
    own = (totals[1:]**2).sum(0) / totals[0]
    feature, code, gain = np.zeros(len(tried), np.int16), np.full(len(tried), _LEAF, np.uint8), own * _ROUNDING
    for j in range(tried.shape[1]):
        left = histogram(j).cumsum(-1)[..., :-1]
        if not left.shape[-1]:
            continue
        right = totals[..., None] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            score = (left[1:]**2).sum(0) / left[0] + (right[1:]**2).sum(0) / right[0]
        score[(left[0] <= 0) | (right[0] <= 0)] = -np.inf
        at = score.argmax(1)
        won = score[nodes, at] - own
        better = won > gain
        feature[better], code[better], gain[better] = tried[better, j], at[better], won[better]
    return feature, code, np.where(code == _LEAF, 0.0, gain)


@dataclass(frozen=True)
class Grower:
    """What all tasks of a forest know."""
    bins: tuple[int, ...]  # of each feature
    classes: int  # 0 for a number as label
    tried: int  # features tried for a split
    depth: int
    seed: int

    def terms(self, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weights and weighted targets; a class label has an indicator for each class."""
        targets = labels == np.arange(self.classes)[:, None] if self.classes else labels[None]
        return np.concatenate([weights[None], weights * targets]).astype("float64")

    def draws(self, tree: int, block: int, n: int) -> np.ndarray:
        """How often the tree draws each row of a block."""
        return np.random.default_rng((self.seed, 0, tree, block)).poisson(1, n).astype(np.uint8)

    def choices(self, tree: int, node: int) -> np.random.Generator:
        """Draws the features that are tried from this node on."""
        return np.random.default_rng((self.seed, 1, tree, node))

    def candidates(self, rng: np.random.Generator, nodes: int) -> np.ndarray:
        features = len(self.bins)
        if self.tried == features:
            return np.tile(np.arange(features), (nodes, 1))
        return rng.random((nodes, features)).argpartition(self.tried, 1)[:, :self.tried]

    def grow(self, codes: np.ndarray, terms: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
        """A tree on the given rows, level by level."""
        levels, first, gains = [], 0, np.zeros(len(self.bins))
        node, totals = np.zeros(codes.shape[1], np.int64), terms.sum(1)[:, None]
        while True:
            n = totals.shape[1]
            feature, code, gain = np.zeros(n, np.int16), np.full(n, _LEAF, np.uint8), np.zeros(n)
            if len(levels) < depth:
                tried = self.candidates(rng, n)

                def histogram(j):
                    same = self.tried == len(self.bins)
                    bins = self.bins[j] if same else max(self.bins)
                    cell = node * bins + (codes[j] if same else codes[tried[node, j], np.arange(len(node))])
                    return np.stack([np.bincount(cell, t, n * bins) for t in terms]).reshape(-1, n, bins)

                feature, code, gain = best_splits(histogram, tried, totals)
            splits = gain > 0
            child = 2 * (np.cumsum(splits) - 1)
            levels.append((feature, code, np.where(splits, first + n + child, first + np.arange(n)).astype(np.int32), (totals[1:] / totals[0]).T))
            if not splits.any():
                return Tree(*[np.concatenate(part) for part in zip(*levels)], gains)
            gains += np.bincount(feature[splits], gain[splits], len(gains))
            kept = splits[node]
            codes, terms, node = codes[:, kept], terms[:, kept], node[kept]
            node = child[node] + (codes[feature[node], np.arange(len(node))] > code[node])
            first, totals = first + n, np.stack([np.bincount(node, t, 2 * splits.sum()) for t in terms])


def _block(row, features: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.codes, np.uint8).reshape(features, -1), np.frombuffer(row.labels, "float64")


def _packed(rows: DataFrame, n: int, cuts: list[np.ndarray]) -> DataFrame:
    """Blocks of rows (block, codes, labels), stored, so that every pass draws the same."""
    def pack(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"codes": [bin_codes(np.vstack(batch["x"].to_numpy()), cuts).tobytes()],
                                    "labels": [batch["label"].to_numpy("float64").tobytes()]})

    packed = rows.repartition(max(1, math.ceil(n / BLOCK_ROWS))).mapInPandas(pack, "codes binary, labels binary")
    return packed.select(F.monotonically_increasing_id().alias("block"), "*").checkpoint()


def _split_large(blocks: DataFrame, grower: Grower, trees: list[Tree], large: dict[tuple[int, int], int]) -> list:
    """The best split of each node in ``large``, with the weights and targets of both sides."""
    context = blocks.sparkSession.sparkContext
    shared = context.broadcast((_parts(trees), large))
    features, widest = len(grower.bins), max(grower.bins)

    def count(batches):
        parts, large = shared.value
        trees, sums = [Tree(*p) for p in parts], {}
        for row in (r for batch in batches for r in batch.itertuples()):
            codes, labels = _block(row, features)
            for tree in {t for t, _ in large}:
                terms = grower.terms(labels, grower.draws(tree, row.block, len(labels)))
                leaf = trees[tree].leaves(codes, grower.depth)
                for node in (n for t, n in large if t == tree):
                    own_codes, own_terms = codes[:, leaf == node], terms[:, leaf == node]
                    own = sums.setdefault((tree, node), np.zeros((len(terms), features, widest)))
                    for f in range(features):
                        own[:, f] += [np.bincount(own_codes[f], t, widest) for t in own_terms]
        for (tree, node), own in sums.items():
            yield pd.DataFrame({"tree": [tree], "node": [node], "sums": [own.tobytes()]})

    def choose(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        own = sum(np.frombuffer(s, "float64") for s in parts["sums"]).reshape(-1, features, widest)
        totals = own[:, 0].sum(-1)
        tried = grower.candidates(grower.choices(*key), 1)
        (feature,), (code,), (gain,) = best_splits(lambda j: own[:, tried[:, j]], tried, totals[:, None])
        left = own[:, feature, :code + 1].sum(-1)
        return pd.DataFrame({"tree": [key[0]], "node": [key[1]], "feature": [feature], "code": [code], "gain": [gain],
                             "sides": [[left.tolist(), (totals - left).tolist()]]})

    return blocks.mapInPandas(count, "tree int, node int, sums binary").groupBy("tree", "node").applyInPandas(
        choose, "tree int, node int, feature int, code int, gain double, sides array<array<double>>").collect()


def _grow_small(blocks: DataFrame, grower: Grower, trees: list[Tree], small: dict[tuple[int, int], int]) -> DataFrame:
    """A tree (tree, node, feature, code, left, value, gains) for each node in ``small``, which has their levels."""
    shared = blocks.sparkSession.sparkContext.broadcast((_parts(trees), small))
    features = len(grower.bins)

    def deal(batches):
        tops, small = shared.value
        trees = [Tree(*t) for t in tops]
        for row in (r for batch in batches for r in batch.itertuples()):
            codes, labels = _block(row, features)
            for tree in range(len(trees)):
                drawn = grower.draws(tree, row.block, len(labels))
                leaf = np.where(drawn > 0, trees[tree].leaves(codes, grower.depth), -1)
                parts = [(node, leaf == node) for node in np.unique(leaf).tolist() if (tree, node) in small]
                yield pd.DataFrame([(tree, node, row.block, codes[:, own].tobytes(), labels[own].tobytes(), drawn[own].tobytes())
                                    for node, own in parts], columns=["tree", "node", "block", "codes", "labels", "drawn"])

    def grow(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("block")
        codes, labels = [np.concatenate(part, -1) for part in zip(*[_block(r, features) for r in parts.itertuples()])]
        drawn = np.frombuffer(b"".join(parts["drawn"]), np.uint8)
        tree = grower.grow(codes, grower.terms(labels, drawn), grower.depth - shared.value[1][key], grower.choices(*key))
        return pd.DataFrame({"tree": [key[0]], "node": [key[1]], **{name: [part.tobytes()] for name, part in vars(tree).items()}})

    dealt = blocks.mapInPandas(deal, "tree int, node int, block long, codes binary, labels binary, drawn binary")
    # A fixed number of partitions, since a packed node is small but means much work.
    return dealt.repartition(len(small), "tree", "node").groupBy("tree", "node").applyInPandas(
        grow, "tree int, node int, feature binary, code binary, left binary, value binary, gains binary")


@dataclass(frozen=True)
class ForestModel:
    """The mean of the trees: a number, or the share of each class."""
    trees: list[Tree]
    cuts: list[np.ndarray]
    depth: int
    classes: int
    range: tuple[float, float]  # of the training labels or shares, which rounding must not leave
    featureImportances: DenseVector
    features: str

    def transform(self, df: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast((_parts(self.trees), self.cuts, self.depth, self.range))

        @F.pandas_udf("array<double>")
        def mean(x: pd.Series) -> pd.Series:
            parts, cuts, depth, bounds = shared.value
            if not len(x):
                return pd.Series([], dtype=object)
            codes = bin_codes(np.vstack(x.to_numpy()), cuts)
            total = sum(t.value[t.leaves(codes, depth)] for t in (Tree(*p) for p in parts))
            return pd.Series(list(np.clip(total / len(parts), *bounds)))

        out = df.withColumn("_mean", mean(vector_to_array(self.features)))
        if not self.classes:
            return out.withColumn("prediction", F.col("_mean")[0]).drop("_mean")
        return out.withColumns({"prediction": (F.array_position("_mean", F.array_max("_mean")) - 1).cast("double"),
                                "probability": array_to_vector("_mean")}).drop("_mean")


@dataclass(frozen=True)
class RandomForest:
    """Fits trees on bootstrap samples; each split takes the best of some features drawn for it.

    ``classes`` is the number of classes 0, 1, ... of the label, or 0 for a regression.
    """

    classes: int = 0
    trees: int = 200
    depth: int = 12
    tried: str = "all"  # or "sqrt": that many features for a split
    bins: int = 64
    seed: int = 42
    label: str = "label"
    features: str = "features"
    subtree_rows: int = SUBTREE_ROWS

    def fit(self, train: DataFrame) -> ForestModel:
        ensure_checkpoint_dir(train.sparkSession)
        rows = train.select(vector_to_array(self.features).alias("x"), F.col(self.label).cast("double").alias("label"))
        n, low, high = rows.agg(F.count("*"), F.min("label"), F.max("label")).first()
        cuts = fit_cuts(rows, self.bins)
        features = len(cuts)
        grower = Grower(tuple(len(c) + 1 for c in cuts), self.classes, math.ceil(math.sqrt(features)) if self.tried == "sqrt" else features,
                        self.depth, self.seed)
        blocks = _packed(rows, n, cuts)
        outputs = self.classes or 1
        leaf = lambda values: Tree(np.zeros(len(values), np.int16), np.full(len(values), _LEAF, np.uint8),
                                   np.arange(len(values), dtype=np.int32), np.array(values), np.zeros(features))
        trees = [leaf([[np.nan] * outputs]) for _ in range(self.trees)]
        # Nodes by tree and number, with their levels.
        roots = {(t, 0): 0 for t in range(self.trees)}
        large, small = (roots, {}) if n > self.subtree_rows and self.depth else ({}, roots)
        while large:
            below = {}
            for r in _split_large(blocks, grower, trees, large):
                tree, level = trees[r.tree], large[r.tree, r.node] + 1
                if not r.gain:
                    small[r.tree, r.node] = self.depth  # stays a leaf
                    continue
                at = len(tree.left)
                pair = leaf([[s / side[0] for s in side[1:]] for side in r.sides])
                split = Tree(np.array([r.feature, 0, 0], np.int16), np.array([r.code, _LEAF, _LEAF], np.uint8),
                             np.array([1, 1, 2], np.int32), np.concatenate([pair.value[:1], pair.value]), np.zeros(features))
                split.gains[r.feature] = r.gain
                tree.graft(r.node, split)
                for i, side in enumerate(r.sides):
                    (below if side[0] > self.subtree_rows and level < self.depth else small)[r.tree, at + i] = level
            large = below
        grown = [False] * self.trees
        for r in _grow_small(blocks, grower, trees, small).collect():
            part = Tree(*[np.frombuffer(r[name], dtype) for name, dtype in (("feature", np.int16), ("code", np.uint8), ("left", np.int32))],
                        np.frombuffer(r.value).reshape(-1, outputs), np.frombuffer(r.gains))
            trees[r.tree].graft(r.node, part)
            grown[r.tree] = True
        trees = [t for t, any_row in zip(trees, grown) if any_row]  # of very few rows, a tree may draw none
        shares = sum(t.gains / (t.gains.sum() or 1) for t in trees)
        return ForestModel(trees, cuts, self.depth, self.classes, (0.0, 1.0) if self.classes else (low, high),
                           DenseVector(shares / (shares.sum() or 1)), self.features)
