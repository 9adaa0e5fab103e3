"""Laws the trained tasks must satisfy on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.operators import models as md
from coursepulse.plans import modeling as mo

FAST = md.ModelSettings(forest_trees=60, boosting_stages=40)


@pytest.fixture(scope="module")
def binary(spark, sf01):
    return mo.binary_task(spark, sf01, FAST)


def test_binary_task_laws(binary):
    rows = binary.metrics.collect()
    assert [r.modelo for r in sorted(rows, key=lambda r: md.CLASSIFIER_ORDER.index(r.modelo))] \
        == md.CLASSIFIER_ORDER
    test = binary.predictions.where(F.col("modelo") == "logistic_regression")
    n_test = test.count()
    majority = max(r["count"] for r in test.groupBy("y_test").count().collect()) / n_test
    n = binary.n_train + binary.n_test
    assert n_test == binary.n_test == math.ceil(0.25 * n)
    for r in rows:
        assert math.isclose(r.mse, 1 - r.accuracy, abs_tol=1e-12)
        assert r.tp + r.fp + r.tn + r.fn == n_test
        assert r.accuracy > majority
        assert 0.5 < r.roc_auc <= 1
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].f1_macro == max(r.f1_macro for r in rows)
    imps = binary.importances.groupBy("modelo").agg(F.sum("importance").alias("s"),
                                                    F.count(F.lit(1)).alias("k")).collect()
    for r in imps:
        assert r.k == len(binary.matrix.names)
        if r.modelo != "logistic_regression":
            assert math.isclose(r.s, 1.0, abs_tol=1e-9)


def test_regression_task_laws(spark, sf01):
    task = mo.regression_task(spark, sf01, FAST)
    for r in task.metrics.collect():
        assert math.isclose(r.rmse ** 2, r.mse, rel_tol=1e-12)
        assert r.r2 > 0
    forest = task.predictions.where(F.col("modelo") == "random_forest")
    train_labels = task.split.where("side = 'train'").agg(F.min("label"), F.max("label")).first()
    lo, hi = forest.agg(F.min("y_pred"), F.max("y_pred")).first()
    assert train_labels[0] <= lo and hi <= train_labels[1]


def test_ordinal_task_laws(spark, sf01):
    task = mo.ordinal_task(spark, sf01, FAST)
    for r in task.metrics.collect():
        assert r.roc_auc is None
        for m in ["precision_macro", "recall_macro", "f1_macro", "accuracy"]:
            assert 0 <= r[m] <= 1
    preds = task.predictions.select("y_pred").distinct().collect()
    assert {r.y_pred for r in preds} <= {0, 1, 2, 3}
    cells = task.confusion.groupBy("modelo").agg(F.sum("n").alias("n")).collect()
    assert all(r.n == task.n_test for r in cells)


def test_kmeans_laws(spark, sf01):
    table, assignments = mo.cluster_sweep_result(spark, sf01, ks=(3,), restarts=2)
    row = table.first()
    assert -1 <= row.silhouette <= 1 and row.inertia > 0
    pts = assignments[3]
    x = np.array([r.x for r in pts.select("x").collect()])
    c = np.array([r.cluster for r in pts.select("cluster").collect()])
    centres = np.array([x[c == k].mean(axis=0) for k in range(3)])
    assert len(set(c.tolist())) == 3
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), c] <= d.min(axis=1) + 1e-9).all()
    assert math.isclose(row.inertia, float(d[np.arange(len(x)), c].sum()), rel_tol=1e-6)
