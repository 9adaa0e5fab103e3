"""Values of the report tables and of the files behind them."""

import glob
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.operators.reporting import best_model_summary, metrics_long
from coursepulse.plans import modeling, run
from coursepulse.plans.enrolment import materialized_analytic_table
from coursepulse.schemas import PROFILED_COLUMNS


@pytest.fixture(scope="module")
def task(spark):
    """A classification task with results made up for the tests."""
    metrics = spark.createDataFrame(
        [("a", 0.5, 0.6, 3, 1, False), ("b", 0.75, None, 4, 0, True)],
        "modelo string, f1_macro double, roc_auc double, tp long, fp long, is_best boolean") \
        .withColumns({"n_train": F.lit(30), "n_test": F.lit(10), "tn": F.lit(5), "fn": F.lit(1)})
    importances = [("b", f"f{i:02}", i % 9 / 7) for i in range(20)] + [("a", "f00", 99.0)]
    return modeling.TaskResult(modeling.TASK_BINARY, metrics, None,
                               spark.createDataFrame(importances, "modelo string, feature string, importance double"), 30, 10)


def test_long_metrics_keep_missing_values(task):
    rows = {tuple(r) for r in metrics_long(task.metrics, ["f1_macro", "roc_auc"], "t").collect()}
    assert rows == {("t", "a", "f1_macro", 0.5), ("t", "a", "roc_auc", 0.6), ("t", "b", "f1_macro", 0.75), ("t", "b", "roc_auc", None)}


def test_features_of_the_best_model_are_ranked(task):
    expect = sorted(((f"f{i:02}", i % 9 / 7) for i in range(20)), key=lambda x: (-x[1], x[0]))
    ranking = modeling.importance_ranking_from(task)
    rows = ranking.orderBy("rank").collect()
    assert [(r["rank"], r.modelo, r.feature, r.importance) for r in rows] == [(i + 1, "b", *x) for i, x in enumerate(expect)]
    top = modeling.top_features_from(ranking).orderBy("rank").collect()
    assert [(r["rank"], r.feature, r.importance) for r in top] == [(i + 1, f, round(v, 4)) for i, (f, v) in enumerate(expect[:15])]


def test_summary_names_the_best_model(task):
    (row,) = best_model_summary([task]).collect()
    assert tuple(row) == (modeling.TASK_BINARY, "b", "f1_macro", 0.75, 30, 10, 4, 0, 5, 1)


def test_exploratory_report_against_the_table(spark, sf001):
    table = materialized_analytic_table(spark, sf001)
    frame = table.toPandas()
    report = {(r.section, r.item, r.metric): r.value for r in run.eda_report_of(table).collect()}
    for column in PROFILED_COLUMNS:
        values = frame[column].astype(float).dropna()
        assert report["describe", column, "count"] == len(values)
        assert report["describe", column, "mean"] == pytest.approx(values.mean())
        assert report["describe", column, "q75"] == pytest.approx(values.quantile(0.75))
        assert report["moments", column, "skew"] == pytest.approx(values.skew(), nan_ok=True)
        assert report["moments", column, "kurtosis"] == pytest.approx(values.kurt(), nan_ok=True)
    assert {i: n for (s, i, _), n in report.items() if s == "outcome_counts"} == frame["final_result"].value_counts().to_dict()
    scores = frame["score_medio"].dropna()
    bins = [v for (s, _, m), v in report.items() if s == "score_histogram" and m == "n"]
    assert sum(bins) == len(scores) == report["scatter", "points", "n"]
    both = frame[["vle_total_clics", "score_medio"]].astype(float).dropna()
    assert report["correlation", "vle_total_clics|score_medio", "r"] == pytest.approx(np.corrcoef(both.T)[0, 1])
