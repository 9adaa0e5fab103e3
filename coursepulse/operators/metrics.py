"""Evaluation metrics over any predictions table.

Every metric takes optional grouping columns (task, model, ...) so one pass
scores all models at once. Counting runs as distributed aggregates; only the
per-model confusion counts (a few rows per class) are combined afterwards.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.DoubleType())
def _round4_exact(values):
    return values.map(lambda v: None if v is None or v != v else round(float(v), 4))


def round_half_even(col: Column, places: int = 4) -> Column:
    """Round half to even on the exact binary value, as Python's round().

    Spark's bround rounds the shortest decimal text of the double instead, so a
    value such as 2.675 would round up. Reports are a few rows per model, so the
    exact rounding runs as a vectorised pandas function on that small table.
    """
    if places != 4:
        raise ValueError("only four places are supported")
    return _round4_exact(col)


def confusion_counts(pred: DataFrame, y: str, yhat: str, by: list[str]) -> DataFrame:
    """Non-zero (actual, predicted) counts per group."""
    return pred.groupBy(*by, F.col(y).alias("actual"), F.col(yhat).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(pred: DataFrame, y: str, yhat: str, by: list[str],
                     class_names: dict | None = None) -> DataFrame:
    """Dense actual-by-predicted counts over the sorted union of seen labels.

    The label grid is built per group from the distinct labels (a handful per
    model), then the observed counts are joined onto it; zero cells stay.
    """
    counts = confusion_counts(pred, y, yhat, by)
    labels = (counts.select(*by, F.col("actual").alias("label"))
              .union(counts.select(*by, F.col("predicted").alias("label")))
              .where(F.col("label").isNotNull()).distinct())
    # Every (actual, predicted) pair of a group's labels: a grid of at most
    # (classes x classes) cells per group, joined on the group columns.
    keyed = labels.withColumn("_all", F.lit(0))
    on = [*by, "_all"]
    grid = (keyed.withColumnRenamed("label", "actual")
            .join(keyed.withColumnRenamed("label", "predicted"), on).drop("_all"))
    dense = grid.join(counts, [*by, "actual", "predicted"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    cols = [*by, F.col("actual").cast("int").alias("actual"),
            F.col("predicted").cast("int").alias("predicted")]
    if class_names is not None:
        names = F.create_map(*[x for k, v in class_names.items() for x in (F.lit(k), F.lit(v))])
        cols += [F.try_element_at(names, F.col("actual")).alias("actual_name"),
                 F.try_element_at(names, F.col("predicted")).alias("predicted_name")]
    return dense.select(*cols, "n")


def binary_confusion(pred: DataFrame, y: str, yhat: str, by: list[str],
                     positive=1) -> DataFrame:
    """TP, FP, TN, FN for one positive label; every other label is negative."""
    is_y = F.col(y).eqNullSafe(F.lit(positive))
    is_p = F.col(yhat).eqNullSafe(F.lit(positive))
    return pred.groupBy(*by).agg(
        F.count_if(is_y & is_p).alias("tp"), F.count_if(~is_y & is_p).alias("fp"),
        F.count_if(~is_y & ~is_p).alias("tn"), F.count_if(is_y & ~is_p).alias("fn"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_f1(confusion: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the positive class; rounding comes last."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(2 * precision * recall, precision + recall)
    return confusion.select(
        "*", round_half_even(precision).alias("precision"),
        round_half_even(recall).alias("recall"), round_half_even(f1).alias("f1"))


def macro_metrics(pred: DataFrame, y: str, yhat: str, by: list[str]) -> DataFrame:
    """Unweighted means of per-label precision, recall and F1 over seen labels."""
    counts = confusion_counts(pred, y, yhat, by)
    tp = counts.where(F.col("actual") == F.col("predicted")) \
        .select(*by, F.col("actual").alias("label"), F.col("n").alias("tp"))
    act = counts.groupBy(*by, F.col("actual").alias("label")).agg(F.sum("n").alias("n_true"))
    prd = counts.groupBy(*by, F.col("predicted").alias("label")).agg(F.sum("n").alias("n_pred"))
    per = (act.join(prd, [*by, "label"], "full").join(tp, [*by, "label"], "left")
           .where(F.col("label").isNotNull())
           .select(*by, "label", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                   for c in ["tp", "n_true", "n_pred"]]))
    per = per.select(
        *by,
        _ratio(F.col("tp"), F.col("n_pred")).alias("p"),
        _ratio(F.col("tp"), F.col("n_true")).alias("r"),
        _ratio(2 * F.col("tp"), F.col("n_true") + F.col("n_pred")).alias("f"))
    return per.groupBy(*by).agg(F.avg("p").alias("precision_macro"),
                                F.avg("r").alias("recall_macro"),
                                F.avg("f").alias("f1_macro"))


def accuracy(pred: DataFrame, y: str, yhat: str, by: list[str]) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(y).eqNullSafe(F.col(yhat)).cast("double")).alias("accuracy"))


# Distinct scores per ordering window in the exact ROC area, and the most ranges.
AUC_SCORES_PER_RANGE = 200_000
AUC_MAX_RANGES = 20_000


def _score_ranges(counts: DataFrame, by: list[str], ranges: int) -> DataFrame:
    """Tag each distinct score with the index of its quantile range, per group.

    Cut points come from one approximate-quantile aggregate per group; the index
    is found by binary search (MLlib's Bucketizer), so the cost per score is
    logarithmic in the number of ranges. Equal scores always share a range.
    """
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(10_000, 10 * ranges)
    cut_rows = counts.groupBy(*by).agg(
        F.percentile_approx("s", probs, accuracy).alias("cuts")).collect()
    parts = []
    for row in cut_rows:
        cuts = sorted(set(row["cuts"] or []))
        splits = [float("-inf")] + cuts + [float("inf")]
        cond = F.lit(True)
        for c in by:
            cond = cond & F.col(c).eqNullSafe(F.lit(row[c]))
        part = counts.where(cond)
        parts.append(Bucketizer(splits=splits, inputCol="s", outputCol="_bk")
                     .transform(part).withColumn("bucket", F.col("_bk").cast("int"))
                     .drop("_bk"))
    return reduce(DataFrame.unionByName, parts)


def roc_auc(pred: DataFrame, y: str, score: str, by: list[str],
            buckets: int | None = None) -> DataFrame:
    """Exact ROC area: P(score of a positive > score of a negative), ties half.

    Rows are first reduced to (score, positives, negatives) with map-side
    combining, so a score shared by many rows is one row. When a group has more
    distinct scores than one ordering window should hold, the scores are cut
    into quantile ranges; running negative counts are taken over the small
    per-range totals and then within each range, so no window spans all scores
    of a model. Null unless both labels occur.
    """
    s = F.col(score).cast("double")
    counts = pred.where(F.col(score).isNotNull() & F.col(y).isin(0, 1)).groupBy(*by, s.alias("s")).agg(
        F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) == 0).alias("neg"))
    if buckets is None:
        largest = counts.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
        buckets = min(AUC_MAX_RANGES, max(1, math.ceil(largest / AUC_SCORES_PER_RANGE)))
    tagged = counts.withColumn("bucket", F.lit(0)) if buckets <= 1 else \
        _score_ranges(counts, by, buckets)
    totals = tagged.groupBy(*by, "bucket").agg(F.sum("neg").alias("bneg"))
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("neg_before", F.coalesce(F.sum("bneg").over(before), F.lit(0)))
    inside = Window.partitionBy(*by, "bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (tagged.join(totals.drop("bneg"), [*by, "bucket"])
              .withColumn("below", F.col("neg_before") +
                          F.coalesce(F.sum("neg").over(inside), F.lit(0))))
    out = ranked.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") / 2.0)).alias("u"))
    return out.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                      .alias("auc"))


def regression_metrics(pred: DataFrame, y: str, yhat: str, by: list[str]) -> DataFrame:
    """MSE, RMSE and R squared; with a constant label R squared is 1 or 0."""
    err = F.pow(F.col(y).cast("double") - F.col(yhat).cast("double"), 2)
    agg = pred.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"),
                                F.var_pop(F.col(y).cast("double")).alias("v"))
    return agg.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), r2(F.col("mse"), F.col("v")))


def r2(mse: Column, var: Column) -> Column:
    return (F.when(var == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(1.0 - mse / var).alias("r2"))


def label_error_metrics(pred: DataFrame, y: str, yhat: str, by: list[str]) -> DataFrame:
    """MSE and R squared of hard 0/1 predictions against the label."""
    return regression_metrics(pred, y, yhat, by).select(*by, "mse", "r2")
