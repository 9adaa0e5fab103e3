"""Metric operators against published confusion counts and brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.operators import metrics as mx
from coursepulse.operators import reporting as rp

# Published binary confusion counts (tp, fp, tn, fn) with their positive-class
# F1 (4 places), macro F1 and R squared of the hard predictions.
BINARY = {
    "logistic_regression": ((2804, 639, 3663, 1043), 0.7693, 0.7912750319, 0.1717952501),
    "random_forest": ((3240, 886, 3416, 607), 0.8127, 0.8167018342, 0.2648574961),
    "gradient_boosting": ((3267, 897, 3405, 580), 0.8156, 0.8186987733, 0.2727357815),
}
# Published ordinal confusion rows: actual class -> counts predicted as 0..3, and macro F1.
ORDINAL = {
    "logistic_regression": ([[2006, 186, 347, 0], [927, 290, 546, 0], [353, 191, 2528, 19],
                             [39, 25, 672, 20]], 0.4186319569),
    "random_forest": ([[1734, 364, 440, 1], [625, 468, 670, 0], [190, 151, 2717, 33],
                       [19, 13, 677, 47]], 0.4615244643),
    "gradient_boosting": ([[1755, 307, 475, 2], [639, 404, 719, 1], [163, 128, 2779, 21],
                           [21, 8, 697, 30]], 0.4464365607),
}


def _binary_rows():
    rows = []
    for model, ((tp, fp, tn, fn), *_rest) in BINARY.items():
        for y, p, k in [(1, 1, tp), (0, 1, fp), (0, 0, tn), (1, 0, fn)]:
            rows += [(model, y, p)] * k
    return rows


def _ordinal_rows():
    rows = []
    for model, (matrix, _) in ORDINAL.items():
        for y, counts in enumerate(matrix):
            for p, k in enumerate(counts):
                rows += [(model, y, p)] * k
    return rows


@pytest.fixture(scope="module")
def binary_preds(spark):
    return spark.createDataFrame(_binary_rows(), "modelo string, y int, y_pred int").cache()


def test_binary_golden(binary_preds):
    by = ["modelo"]
    conf = {r.modelo: r for r in mx.binary_f1(
        mx.binary_confusion(binary_preds, "y", "y_pred", by)).collect()}
    macro = {r.modelo: r for r in mx.macro_metrics(binary_preds, "y", "y_pred", by).collect()}
    err = {r.modelo: r for r in mx.label_error_metrics(binary_preds, "y", "y_pred", by).collect()}
    acc = {r.modelo: r for r in mx.accuracy(binary_preds, "y", "y_pred", by).collect()}
    for model, ((tp, fp, tn, fn), f1, f1_macro, r2) in BINARY.items():
        assert (conf[model].tp, conf[model].fp, conf[model].tn, conf[model].fn) == (tp, fp, tn, fn)
        assert conf[model].f1 == f1
        assert math.isclose(macro[model].f1_macro, f1_macro, abs_tol=1e-10)
        assert math.isclose(err[model].r2, r2, abs_tol=1e-10)
        assert math.isclose(err[model].mse, 1 - acc[model].accuracy, abs_tol=1e-12)


def test_ordinal_golden(spark):
    preds = spark.createDataFrame(_ordinal_rows(), "modelo string, y int, y_pred int")
    macro = {r.modelo: r.f1_macro for r in mx.macro_metrics(preds, "y", "y_pred", ["modelo"]).collect()}
    for model, (_, f1_macro) in ORDINAL.items():
        assert math.isclose(macro[model], f1_macro, abs_tol=1e-10)
    best = rp.best_model(mx.macro_metrics(preds, "y", "y_pred", ["modelo"])
                         .withColumn("tarea", F.lit("clasificacion_ordinal")),
                         "f1_macro", list(ORDINAL)).first()
    assert best.mejor == "random_forest"


def test_dense_confusion_keeps_zero_cells(spark):
    preds = spark.createDataFrame([("m", 0, 0), ("m", 0, 2), ("m", 2, 2)],
                                  "modelo string, y int, y_pred int")
    cells = {(r.actual, r.predicted): r.n for r in
             mx.confusion_matrix(preds, "y", "y_pred", ["modelo"]).collect()}
    assert cells == {(0, 0): 1, (0, 2): 1, (2, 0): 0, (2, 2): 1}


def test_no_positive_predictions_give_zero(spark):
    preds = spark.createDataFrame([("m", 1, 0), ("m", 0, 0)], "modelo string, y int, y_pred int")
    r = mx.binary_f1(mx.binary_confusion(preds, "y", "y_pred", ["modelo"])).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_first_declared_wins_ties(spark):
    m = spark.createDataFrame([("t", "b", 0.5), ("t", "a", 0.5)],
                              "tarea string, modelo string, f1_macro double")
    assert rp.best_model(m, "f1_macro", ["a", "b"]).first().mejor == "a"


def _auc_brute(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    return sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 4, 256])
def test_auc_matches_brute_force(spark, buckets):
    rnd = random.Random(buckets)
    rows = [(rnd.randint(0, 1), rnd.choice([0.0, 0.0, 0.25, 0.5, rnd.random()])) for _ in range(600)]
    df = spark.createDataFrame(rows, "y int, p double")
    got = mx.roc_auc(df, "y", "p", [], buckets=buckets).first()
    assert math.isclose(got.auc, _auc_brute(rows), abs_tol=1e-12)
    rev = mx.roc_auc(df.selectExpr("y", "-p AS p"), "y", "p", [], buckets=buckets).first()
    assert math.isclose(rev.auc, 1 - got.auc, abs_tol=1e-12)


def test_auc_edge_cases(spark):
    tied = spark.createDataFrame([(1, 0.3), (0, 0.3), (1, 0.3)], "y int, p double")
    assert mx.roc_auc(tied, "y", "p", []).first().auc == 0.5
    one = spark.createDataFrame([(1, 0.3), (1, 0.9)], "y int, p double")
    assert mx.roc_auc(one, "y", "p", []).first().auc is None


def test_regression_constant_label(spark):
    df = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, p double")
    assert mx.regression_metrics(df, "y", "p", []).first().r2 == 1.0
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 5.0)], "y double, p double")
    assert mx.regression_metrics(df, "y", "p", []).first().r2 == 0.0


def _silhouette_brute(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab.tolist()) if c != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_auc_per_group_with_ranges(spark):
    rnd = random.Random(9)
    rows = [(m, rnd.randint(0, 1), round(rnd.random(), 2)) for m in ["a", "b"] for _ in range(400)]
    df = spark.createDataFrame(rows, "modelo string, y int, p double")
    got = {r.modelo: r.auc for r in mx.roc_auc(df, "y", "p", ["modelo"], buckets=8).collect()}
    for m in ["a", "b"]:
        want = _auc_brute([(y, p) for mm, y, p in rows if mm == m])
        assert math.isclose(got[m], want, abs_tol=1e-12)
