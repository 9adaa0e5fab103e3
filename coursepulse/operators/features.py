"""Feature matrix, scaling and exact seeded train/test splits.

Fitted steps (vocabulary, scaler) are small immutable objects computed by one
aggregate each; applying them is a projection. Splits rank rows by a seeded
hash of their key, so the same seed gives the same split whatever the
partitioning or row order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.session import ensure_checkpoint_dir


# --- one-hot vocabulary ------------------------------------------------------

@dataclass(frozen=True)
class Vocabulary:
    """Kept levels per categorical column: sorted, first level dropped."""
    levels: tuple[tuple[str, tuple[str, ...]], ...]
    prefixes: tuple[tuple[str, str], ...]

    def features(self) -> list[tuple[str, str, str]]:
        prefix = dict(self.prefixes)
        return [(col, lvl, f"{prefix[col]}_{lvl}") for col, lvls in self.levels for lvl in lvls]

    def names(self) -> list[str]:
        return [f for _, _, f in self.features()]

    def columns(self) -> list[Column]:
        """One 0/1 indicator per kept level, named <prefix>_<level>."""
        return [(F.col(col) == F.lit(lvl)).cast("double").alias(name)
                for col, lvl, name in self.features()]


def fit_vocabulary(df: DataFrame, columns: list[str], prefixes: dict[str, str] | None = None
                   ) -> Vocabulary:
    """Distinct levels of each column in code-point order, first one dropped.

    One aggregate of per-column distinct sets; only the level lists (model
    metadata, a few dozen values) reach the driver.
    """
    prefixes = prefixes or {c: c for c in columns}
    if not columns:
        return Vocabulary((), ())
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c)
                   for c in columns]).first()
    levels = tuple((c, tuple(sorted(row[c] or [])[1:])) for c in columns)
    return Vocabulary(levels, tuple((c, prefixes[c]) for c in columns))


def level_table(df: DataFrame, columns: list[str], prefixes: dict[str, str] | None = None,
                first_position: int = 1) -> DataFrame:
    """source_column, level, feature and position of each level that has an indicator.

    Columns come in the given order and levels in code-point order, without each column's first.
    However many levels free text brings, they are sorted and numbered by many tasks:
    ranges of levels are counted, and each level's position is its place in its range
    after all earlier ranges.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    prefixes = prefixes or {c: c for c in columns}
    structs = [F.struct(F.lit(i).alias("i"), F.lit(c).alias("source_column"), F.lit(prefixes[c]).alias("prefix"),
                        F.col(c).cast("string").alias("level")) for i, c in enumerate(columns)]
    levels = df.select(F.inline(F.array(*structs))).where("level is not null").distinct()
    first = levels.groupBy("i").agg(F.min("level").alias("first"))
    kept = levels.join(F.broadcast(first), "i").where("level <> first").drop("first")  # a row for each column
    # Stored, since another run could cut the ranges elsewhere.
    kept = kept.repartitionByRange("i", "level").withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = kept.groupBy("range").count()
    earlier = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("i", "level"))
    return kept.join(F.broadcast(earlier), "range").select(
        "source_column", "level", F.concat_ws("_", "prefix", "level").alias("feature"),
        (F.col("earlier") + place + (first_position - 1)).cast("int").alias("position"))


def sparse_indicators(df: DataFrame, columns: list[str], levels: DataFrame, out: str = "indicators") -> DataFrame:
    """Add one sparse vector with an entry for each row of ``levels`` (see ``level_table``), in order of position.

    A row has a 1 at each of its levels. Nulls, first levels and levels that aren't in the table
    have no entry. Rows are joined with the table, so neither a plan nor the driver lists the levels.
    """
    ranges = {r.source_column: r for r in levels.groupBy("source_column").agg(
        F.min("position").alias("low"), F.count("*").alias("n")).collect()}
    columns = [c for c in columns if c in ranges]
    if not columns:
        return df.withColumn(out, array_to_vector(F.array().cast("array<double>")))
    coded = df
    for c in columns:
        own = levels.where(F.col("source_column") == c).select(F.col("level").alias(f"_level_{c}"), F.col("position").alias(f"_at_{c}"))
        n = ranges[c].n
        # The encoder leaves out the last code, which stands for all that has no indicator.
        nominal = {"ml_attr": {"type": "nominal", "num_vals": n + 1}}
        code = F.coalesce(F.col(f"_at_{c}") - ranges[c].low, F.lit(n)).cast("double")
        coded = coded.join(own, F.col(c).cast("string") == F.col(f"_level_{c}"), "left")
        coded = coded.select(*df.columns, *[f"_code_{d}" for d in columns[:columns.index(c)]], code.alias(f"_code_{c}", metadata=nominal))
    encoder = OneHotEncoder(inputCols=[f"_code_{c}" for c in columns], outputCols=[f"_vector_{c}" for c in columns], dropLast=True)
    vectors = encoder.fit(coded).transform(coded)
    return VectorAssembler(inputCols=encoder.getOutputCols(), outputCol=out).transform(vectors).select(*df.columns, out)


# --- scaling -------------------------------------------------------------------

@dataclass(frozen=True)
class Scaler:
    """Per-column mean and population standard deviation."""
    columns_in: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def columns(self) -> list[Column]:
        out = []
        for name, mean, sd in zip(self.columns_in, self.means, self.stds):
            if not sd:
                out.append(F.lit(0.0).alias(name))
            else:
                out.append(((F.col(name) - F.lit(mean)) / F.lit(sd)).alias(name))
        return out


def fit_scaler(df: DataFrame, names: list[str]) -> Scaler:
    """Mean and population std of each column, as one grouped aggregate in long form."""
    if not names:
        return Scaler((), (), ())
    structs = [F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x"))
               for i, c in enumerate(names)]
    rows = (df.select(F.inline(F.array(*structs))).groupBy("i")
            .agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).collect())
    got = {r["i"]: r for r in rows}
    return Scaler(tuple(names),
                  tuple((got[i]["m"] if i in got else None) or 0.0 for i in range(len(names))),
                  tuple((got[i]["s"] if i in got else None) or 0.0 for i in range(len(names))))


@dataclass(frozen=True)
class FeatureSpec:
    """How to turn rows into the model matrix: numeric columns then indicators."""
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    prefixes: tuple[tuple[str, str], ...] = ()


def slot(i: int) -> str:
    """Internal column name of matrix position i (0-based).

    Feature names such as region_North and region_north differ only in case,
    which Spark's column resolution does not distinguish, so the matrix is
    held in positional columns and the names travel as metadata.
    """
    return f"_f{i}"


@dataclass(frozen=True)
class FittedFeatures:
    spec: FeatureSpec
    vocabulary: Vocabulary
    scaler: Scaler

    @property
    def names(self) -> list[str]:
        return list(self.spec.numeric) + self.vocabulary.names()

    @property
    def slots(self) -> list[str]:
        return [slot(i) for i in range(len(self.names))]

    def raw(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Unscaled matrix in positional columns; any remaining gap becomes 0."""
        nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.spec.numeric]
        dummies = [F.coalesce(c, F.lit(0.0)) for c in self.vocabulary.columns()]
        return df.select(*keep, *[c.alias(slot(i)) for i, c in enumerate(nums + dummies)])

    def scaled(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return self.raw(df, keep).select(*keep, *self.scaler.columns())

    def vectors(self, df: DataFrame, keep: list[str], out: str = "features") -> DataFrame:
        """Scaled matrix as an MLlib vector column, assembled on the JVM."""
        scaled = self.scaled(df, keep)
        return scaled.select(*keep, array_to_vector(F.array(*self.slots)).alias(out))


def level_shares(df: DataFrame, vocabulary: Vocabulary) -> list[float]:
    """The share of all rows that each indicator is 1 for, in the vocabulary's order."""
    columns = [c for c, _ in vocabulary.levels]
    if not columns:
        return []
    structs = [F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("level")) for i, c in enumerate(columns)]
    counts = {(r["i"], r["level"]): r["count"] for r in df.select(F.inline(F.array(*structs))).groupBy("i", "level").count().collect()}
    n = sum(k for (i, _), k in counts.items() if i == 0)  # a null level is counted too
    return [counts.get((i, level), 0) / n for i, (_, levels) in enumerate(vocabulary.levels) for level in levels]


def fit_features(df: DataFrame, spec: FeatureSpec) -> FittedFeatures:
    """Levels, means and deviations of the matrix.

    An indicator's mean and deviation follow from how often its level occurs. So a row is counted
    once for each categorical column, not for each of their levels.
    """
    vocab = fit_vocabulary(df, list(spec.categorical), dict(spec.prefixes) or None)
    numeric = FittedFeatures(spec, Vocabulary((), ()), Scaler((), (), ()))
    numbers = fit_scaler(numeric.raw(df, []), numeric.slots)
    shares = level_shares(df, vocab)
    scaler = Scaler(tuple(FittedFeatures(spec, vocab, numbers).slots), (*numbers.means, *shares),
                    (*numbers.stds, *[math.sqrt(p * (1 - p)) for p in shares]))
    return FittedFeatures(spec, vocab, scaler)


def long_features(scaled: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per row and feature: feature, 1-based position, value."""
    structs = [F.struct(F.lit(n).alias("feature"), F.lit(i + 1).alias("position"),
                        F.col(slot(i)).cast("double").alias("value"))
               for i, n in enumerate(names)]
    return scaled.select(*keys, F.inline(F.array(*structs)))


# --- exact seeded splits --------------------------------------------------------------

def train_quotas(counts: dict, n_test: int) -> dict:
    """Train rows per class by largest remainder; ties go to the smaller label."""
    n = sum(counts.values())
    n_train = n - n_test
    base = {c: (n_train * k) // n for c, k in counts.items()}
    rest = n_train - sum(base.values())
    order = sorted(counts, key=lambda c: (-((n_train * counts[c]) % n), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def can_stratify(counts: dict) -> bool:
    """Stratify only with 2+ classes and 2+ rows in every class 0..max label."""
    if len(counts) < 2:
        return False
    labels = [c for c in counts if c is not None]
    if len(labels) != len(counts) or any(not isinstance(c, int) for c in labels):
        return all(k >= 2 for k in counts.values())
    return all(counts.get(c, 0) >= 2 for c in range(0, max(labels) + 1))


def _bucket_bits(n: int, target_rows: int = 100_000) -> int:
    return int(min(20, max(1, math.ceil(math.log2(max(2, n / target_rows))))))


def exact_cut(units: DataFrame, group: str, order_key: Column, tie_cols: list[str],
              weight: str, quotas: dict, total: int | None = None) -> DataFrame:
    """Mark the first ``quotas[g]`` weight of each group, in ``order_key`` order.

    Adds ``take`` (how much of the unit's weight falls inside the quota). The
    seeded hash is cut into ordered buckets; cumulative weights are computed over
    the small (group, bucket) table and the ordering window runs only over the
    one bucket per group that straddles its quota, so no task sorts a class.
    """
    spark = units.sparkSession
    n = total if total is not None else (units.agg(F.sum(weight)).first()[0] or 0)
    bits = _bucket_bits(n)
    tagged = units.withColumn("_h", order_key) \
        .withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    per_bucket = tagged.groupBy(group, "_b").agg(F.sum(weight).alias("_w"))
    cum = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_cum", F.sum("_w").over(cum))
    quota_df = spark.createDataFrame([(g, int(q)) for g, q in quotas.items()],
                                     f"{group} {units.schema[group].dataType.simpleString()}, _q long")
    bounds = (per_bucket.join(F.broadcast(quota_df), group)
              .where((F.col("_cum") - F.col("_w") < F.col("_q")) & (F.col("_cum") >= F.col("_q")))
              .select(group, F.col("_b").alias("_bb"),
                      (F.col("_q") - (F.col("_cum") - F.col("_w"))).alias("_rem")))
    joined = tagged.join(F.broadcast(bounds), group, "left")
    inside = joined.where(F.col("_b") == F.col("_bb"))
    outside = joined.where(F.col("_bb").isNull() | (F.col("_b") != F.col("_bb")))
    w_in = Window.partitionBy(group).orderBy("_h", *tie_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(weight).over(w_in), F.lit(0))
    inside = inside.withColumn(
        "take", F.least(F.col(weight), F.greatest(F.lit(0), F.col("_rem") - before)).cast("long"))
    outside = outside.withColumn(
        "take", F.when(F.col("_bb").isNotNull() & (F.col("_b") < F.col("_bb")), F.col(weight))
        .otherwise(F.lit(0)).cast("long"))
    return inside.unionByName(outside).drop("_h", "_b", "_bb", "_rem")


@dataclass(frozen=True)
class SplitPlan:
    n: int
    n_test: int
    stratified: bool
    quotas: dict


def plan_split(df: DataFrame, label: str | None, test_fraction: float = 0.25,
               stratify: bool = True, weight: str | None = None) -> SplitPlan:
    """Class counts (a few rows) and the train quota of each class."""
    w = F.sum(weight) if weight else F.count(F.lit(1))
    if label is None:
        counts = {0: df.agg(w.alias("k")).first()["k"] or 0}
    else:
        counts = {r[0]: r[1] for r in df.groupBy(label).agg(w.alias("k")).collect()}
    n = sum(counts.values())
    n_test = math.ceil(test_fraction * n)
    strat = stratify and label is not None and can_stratify(counts)
    quotas = train_quotas(counts, n_test) if strat else {"all": n - n_test}
    return SplitPlan(n, n_test, strat, quotas)


def seeded_split(df: DataFrame, key_cols: list[str], label: str | None, seed: int = 42,
                 test_fraction: float = 0.25, stratify: bool = True) -> tuple[DataFrame, SplitPlan]:
    """Add ``side`` ('train'/'test') to rows with a unique key.

    Exactly ceil(test_fraction * n) test rows; stratified quotas by largest
    remainder when the classes allow it.
    """
    plan = plan_split(df, label, test_fraction, stratify)
    group = F.col(label) if plan.stratified else F.lit("all")
    units = df.withColumn("_g", group).withColumn("_w", F.lit(1))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    cut = exact_cut(units, "_g", key, key_cols, "_w", plan.quotas, plan.n)
    out = cut.withColumn("side", F.when(F.col("take") > 0, "train").otherwise("test"))
    return out.drop("_g", "_w", "take"), plan


# Copies per expansion chunk when a unit of identical rows is written back out.
_COPY_CHUNK = 10_000


def seeded_split_multiset(df: DataFrame, label: str | None, seed: int = 42,
                          test_fraction: float = 0.25, stratify: bool = True
                          ) -> tuple[DataFrame, SplitPlan]:
    """As seeded_split for rows without a key; identical rows are interchangeable.

    Identical rows collapse to one unit with a copy count (combined map-side, so
    a huge group of copies costs one row), the cut may give part of a unit's
    copies to train, and the copies are expanded again in bounded chunks.
    """
    cols = df.columns
    units = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w"))
    plan = plan_split(units, label, test_fraction, stratify, weight="_w")
    units = units.withColumn("_g", F.col(label) if plan.stratified else F.lit("all"))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    cut = exact_cut(units, "_g", key, cols, "_w", plan.quotas, plan.n)
    sides = cut.select(*cols, F.inline(F.array(
        F.struct(F.lit("train").alias("side"), F.col("take").alias("copies")),
        F.struct(F.lit("test").alias("side"), (F.col("_w") - F.col("take")).alias("copies")))))
    sides = sides.where(F.col("copies") > 0)
    chunks = sides.select(*cols, "side", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("copies") - 1) / _COPY_CHUNK).cast("long"))).alias("_c"), "copies")
    sizes = F.least(F.lit(_COPY_CHUNK), F.col("copies") - F.col("_c") * _COPY_CHUNK)
    expanded = chunks.select(*cols, "side", F.explode(F.array_repeat(F.lit(1), sizes.cast("int"))))
    return expanded.drop("col"), plan
