"""Splits, scaling, vocabulary and model invariants on small built inputs."""

import math
import threading

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from coursepulse.operators import features as fe
from coursepulse.operators import models as md
from coursepulse.session import at_once


def test_published_stratified_sizes():
    counts = {0: 10156, 1: 7052, 2: 12361, 3: 3024}
    n = sum(counts.values())
    n_test = math.ceil(0.25 * n)
    quotas = fe.train_quotas(counts, n_test)
    assert {c: counts[c] - quotas[c] for c in counts} == {0: 2539, 1: 1763, 2: 3091, 3: 756}


def test_split_exact_disjoint_and_stable(spark):
    rows = [(i, int(i % 7 == 0) + int(i % 11 == 0)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id long, y int")
    a, plan = fe.seeded_split(df, ["id"], "y", seed=42)
    b, _ = fe.seeded_split(df.repartition(9).orderBy(F.rand(3)), ["id"], "y", seed=42)
    test_a = {r.id for r in a.where("side = 'test'").collect()}
    test_b = {r.id for r in b.where("side = 'test'").collect()}
    assert len(test_a) == plan.n_test == 500 and test_a == test_b
    assert a.count() == 2000 and a.select("id").distinct().count() == 2000
    other, _ = fe.seeded_split(df, ["id"], "y", seed=7)
    assert {r.id for r in other.where("side = 'test'").collect()} != test_a


def test_split_falls_back_without_enough_rows(spark):
    # a class with one row, and labels 0 and 2 only: both unstratified
    one = spark.createDataFrame([(i, 0) for i in range(10)] + [(99, 1)], "id long, y int")
    assert not fe.plan_split(one, "y").stratified
    gap = spark.createDataFrame([(i, 0 if i < 5 else 2) for i in range(10)], "id long, y int")
    assert not fe.plan_split(gap, "y").stratified


def test_multiset_split_keeps_copies(spark):
    rows = [("a", 1)] * 40 + [("b", 0)] * 25 + [("c", 1), ("d", 0)] * 3
    out, plan = fe.seeded_split_multiset(spark.createDataFrame(rows, "g string, y int"), "y")
    assert out.count() == len(rows) and out.where("side='test'").count() == plan.n_test
    counts = {(r.g, r.side): r["count"] for r in out.groupBy("g", "side").count().collect()}
    assert sum(v for (g, _), v in counts.items() if g == "a") == 40


def test_vocabulary_and_scaling(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", None), ("b", 4.0)], "cat string, x double")
    fitted = fe.fit_features(df, fe.FeatureSpec(("x",), ("cat",)))
    assert fitted.names == ["x", "cat_b", "cat_c"]
    scaled = np.array([[r[c] for c in fitted.slots] for r in fitted.scaled(df, []).collect()])
    assert np.allclose(scaled.mean(axis=0), 0) and np.allclose(scaled.std(axis=0), 1)
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    f2 = fe.fit_features(const, fe.FeatureSpec(("x",), ()))
    assert [r[0] for r in f2.scaled(const, []).collect()] == [0.0, 0.0]


def _logistic_optimum(x, y, c=1.0, iters=50):
    """Newton's method on 0.5|w|^2 + C sum(logloss), intercept unpenalised."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1]) / c
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return 1 / (1 + np.exp(-xb @ w))


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    logits = 2.0 * x[:, 0] - 0.5 * x[:, 1]
    y = (rng.random(400) < 1 / (1 + np.exp(-logits))).astype(float)
    df = spark.createDataFrame([(i, [float(v) for v in x[i]], float(y[i])) for i in range(400)],
                               "id long, x array<double>, label double") \
        .withColumn("features", array_to_vector("x")).cache()
    return x, y, df


def test_logistic_matches_reference_optimum(planted):
    x, y, df = planted
    model = md.make_classifier("logistic_regression", len(y), 2, md.ModelSettings()).fit(df)
    got = np.array([r.p for r in md.predict_classes(model, df, 2).orderBy("id")
                    .select(F.col("p_pos").alias("p")).collect()])
    assert np.max(np.abs(got - _logistic_optimum(x, y))) < 1e-4


def test_logistic_of_four_classes_needs_few_passes(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(500, 3)) * [1, 1, 30]
    y = (2 * x[:, 0] + rng.normal(size=500)).round().clip(-1, 2) + 1
    df = spark.createDataFrame([(float(b), Vectors.dense(a)) for a, b in zip(x, y)], ["label", "features"])
    settings = md.ModelSettings(logistic_max_iter=12)
    model = md.make_classifier("logistic_regression", 500, 4, settings).fit(df)
    # At the optimum the penalty balances the loss: weights equal the sum of (truth - probability) * features.
    p = np.array([r.probability.toArray() for r in model.transform(df).select("probability").collect()])
    missed = (y[:, None] == np.arange(4)) - p
    assert np.allclose(missed.T @ x, model.coefficientMatrix.toArray(), atol=1e-5)
    assert np.allclose(missed.sum(0), 0, atol=1e-5)


def test_linear_regression_matches_least_squares(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(i, [float(v) for v in x[i]], float(y[i])) for i in range(200)],
                               "id long, x array<double>, label double") \
        .withColumn("features", array_to_vector("x"))
    model = md.make_regressor("linear_regression", md.ModelSettings()).fit(df)
    coef, *_ = np.linalg.lstsq(np.hstack([x, np.ones((200, 1))]), y, rcond=None)
    assert np.allclose(model.coefficients.toArray(), coef[:3], atol=1e-6)
    assert math.isclose(model.intercept, coef[3], abs_tol=1e-6)


def test_tree_importances_rank_planted_feature(planted):
    _, _, df = planted
    settings = md.ModelSettings(forest_trees=30, boosting_stages=10)
    for name in ["random_forest", "gradient_boosting"]:
        model = md.make_classifier(name, 400, 2, settings).fit(df)
        imps = dict(md.importances(model, ["a", "b", "c"]))
        assert math.isclose(sum(imps.values()), 1.0, abs_tol=1e-9)
        assert max(imps, key=imps.get) == "a"


from hypothesis import given, settings as hsettings, strategies as st


@hsettings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 6), st.integers(1, 10_000), min_size=1, max_size=7))
def test_train_quotas_are_exact_and_proportional(counts):
    n = sum(counts.values())
    n_test = math.ceil(0.25 * n)
    quotas = fe.train_quotas(counts, n_test)
    assert sum(quotas.values()) == n - n_test
    for c, k in counts.items():
        exact = (n - n_test) * k / n
        assert math.floor(exact) <= quotas[c] <= math.floor(exact) + 1
        assert 0 <= quotas[c] <= k


def test_linear_regression_rank_deficient_is_min_norm(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(100, 2))
    design = np.hstack([x, x[:, :1], np.zeros((100, 1))])  # a repeated and a constant column
    y = 1 + x @ np.array([2.0, -1.0]) + rng.normal(scale=0.1, size=100)
    df = spark.createDataFrame([([float(v) for v in design[i]], float(y[i])) for i in range(100)],
                               "x array<double>, label double") \
        .withColumn("features", array_to_vector("x"))
    model = md.make_regressor("linear_regression", md.ModelSettings()).fit(df)
    centred = design - design.mean(axis=0)
    w = np.linalg.pinv(centred) @ (y - y.mean())
    assert np.allclose(model.coefficients.toArray(), w, atol=1e-6)
    pred = np.array([r.prediction for r in model.transform(df).collect()])
    assert np.allclose(pred, centred @ w + y.mean(), rtol=1e-6, atol=1e-6)


def test_linear_regression_ignores_constant_columns(spark):
    rng = np.random.default_rng(8)
    x = np.column_stack([np.full(60, -0.1387), rng.normal(size=60), np.zeros(60), np.full(60, 0.5), rng.normal(size=60)])
    y = 3 + 2 * x[:, 1] - x[:, 4] + rng.normal(size=60)
    df = spark.createDataFrame([(float(b), Vectors.dense(a)) for a, b in zip(x, y)], ["label", "features"])
    model = md.make_regressor("linear_regression", md.ModelSettings()).fit(df)
    expect = np.linalg.lstsq(np.column_stack([x[:, [1, 4]], np.ones(60)]), y, rcond=None)[0]
    assert np.allclose(model.coefficients.toArray(), [0, expect[0], 0, 0, expect[1]], atol=1e-9)
    unseen = spark.createDataFrame([(Vectors.dense([40.0, 1.0, 7.0, 9.0, 2.0]),)], ["features"])
    assert abs(md.predict_values(model, unseen).first()["y_pred"] - expect @ [1, 2, 1]) < 1e-9


def test_ordinal_task_with_two_outcomes_keeps_its_columns(spark, sf001, tmp_path):
    from coursepulse.plans import modeling as mo
    table = mo.analytic_table(spark, sf001).where("target_ord < 2")
    task = mo.store_task(spark, mo.classify(mo.matrix_of(table), "target_ord", mo.TASK_ORDINAL, mo.K,
                                            models=["logistic_regression"]), str(tmp_path))
    row = task.metrics.first()
    assert row["roc_auc"] is None and "tp" not in task.metrics.columns
    lines = spark.read.option("header", "true").csv(f"{tmp_path}/predictions/ordinal/csv")
    assert lines.count() == row["n_test"] == spark.read.parquet(f"{tmp_path}/predictions/ordinal/keyed").count()
    assert spark.read.parquet(f"{tmp_path}/ordinal/confusion").count() == 4
    assert spark.read.parquet(f"{tmp_path}/ordinal/importances").select("modelo").distinct().count() == 1


def test_learners_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=60)

    def job(n):
        both.wait()  # breaks unless the other job has begun too
        return spark.range(n).count()

    assert at_once(spark, lambda: job(3), lambda: job(5)) == [3, 5]
