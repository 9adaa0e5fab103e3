"""Forests whose large nodes are split by many tasks, against the same forests grown by one task for each tree."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from coursepulse.operators.forest import RandomForest


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.normal(size=(600, 2)), rng.integers(0, 2, 600), np.zeros(600)])
    y = np.where(x[:, 0] > 0, 20.0, 5.0) + 3 * x[:, 2] + rng.integers(0, 3, 600)
    rows = [(i, [float(v) for v in r], float(t)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id int, x array<double>, label double").withColumn("features", array_to_vector("x")).cache()


def test_splitting_large_nodes_by_many_tasks_gives_the_same_trees(points):
    forests = [RandomForest(trees=6, depth=6, subtree_rows=rows).fit(points) for rows in (10_000, 90)]
    whole, spread = [np.array([r.prediction for r in f.transform(points).orderBy("id").collect()]) for f in forests]
    assert np.allclose(whole, spread, atol=1e-9)
    assert np.allclose(forests[0].featureImportances.toArray(), forests[1].featureImportances.toArray())
    labels = np.array([r.label for r in points.orderBy("id").collect()])
    assert ((whole - labels)**2).mean() < 0.05 * labels.var()
    assert labels.min() <= whole.min() and whole.max() <= labels.max()


@pytest.mark.parametrize("rows", [10_000, 90])
def test_class_shares_add_up_and_find_the_class(points, rows):
    classes = points.withColumn("label", F.when(F.col("x")[0] > 0, 2.0).otherwise(F.col("x")[2]))
    model = RandomForest(4, trees=15, depth=8, tried="sqrt", subtree_rows=rows).fit(classes)
    out = model.transform(classes).withColumn("p", vector_to_array("probability")).collect()
    assert np.allclose([sum(r.p) for r in out], 1) and {len(r.p) for r in out} == {4}
    assert all(r.prediction == int(np.argmax(r.p)) for r in out)
    assert np.mean([r.prediction == r.label for r in out]) > 0.97


def test_a_tree_sees_each_of_few_values(spark):
    # One row in a hundred has the value that matters, so no hundredth of the rows ends there.
    rows = [([float(i % 100 == 0)], 50.0 * (i % 100 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "x array<double>, label double").withColumn("features", array_to_vector("x"))
    model = RandomForest(trees=5, depth=2).fit(df)
    assert {(r.x[0], r.prediction) for r in model.transform(df).collect()} == {(0.0, 0.0), (1.0, 50.0)}
