"""Boosting from the mean, clusterings that share their passes, and full runs that go on where they broke off."""

import json

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from coursepulse.plans import modeling, run


def _rows(spark, x, y=None):
    rows = [([float(v) for v in r], float(t)) for r, t in zip(x, y if y is not None else np.zeros(len(x)))]
    return spark.createDataFrame(rows, "x array<double>, label double").withColumn("features", array_to_vector("x"))


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    scores = []
    for i, own in enumerate(labels):
        same = (labels == own).sum() - 1
        a = d[i][labels == own].sum() / same if same else 0
        b = min(d[i][labels == c].mean() for c in set(labels.tolist()) - {own})
        scores.append((b - a) / max(a, b) if same else 0.0)
    return np.mean(scores)


def test_a_broken_run_goes_on_after_its_last_finished_task(spark, sf001, scratch_dir, monkeypatch):
    settings = modeling.md.ModelSettings(forest_trees=3, forest_depth=3, boosting_stages=2, logistic_max_iter=5)
    trained = []

    def noted(name, fails=False):
        task = getattr(modeling, name)

        def train(*args, **kwargs):
            trained.append(name)
            if fails:
                raise RuntimeError("lost")
            return task(*args, **kwargs)
        return train

    names = ["binary_task", "ordinal_task", "regression_task", "research_task"]
    with monkeypatch.context() as broken:
        for name in names:
            broken.setattr(modeling, name, noted(name, fails=name == "regression_task"))
        with pytest.raises(RuntimeError):
            run.full_run_output(spark, sf001, f"{scratch_dir}/run", settings)
    for name in names:
        monkeypatch.setattr(modeling, name, noted(name))
    out = run.full_run_output(spark, sf001, f"{scratch_dir}/run", settings)
    assert trained == [*names[:3], *names[2:]]

    report = {(r.tarea, r.modelo, r.metrica): r.valor for r in out.report.collect()}
    summary = json.loads(out.summary.first()[0])
    assert len({task for task, _, _ in report}) == 5 and set(summary["resultados"]) == {*modeling.TASK_FOLDERS, "no_supervisado"}
    for task in out.tasks:
        for r in task.metrics.collect():
            metric = "r2" if task.tarea == modeling.TASK_REGRESSION else "accuracy"
            assert report[task.tarea, r.modelo, metric] == r[metric] == summary["resultados"][task.tarea]["metricas"][r.modelo][metric]
        assert task.predictions.count() == task.n_test * 3
    assert summary["eda"]["n_filas"] == out.table.count() == sum(summary["eda"]["distribucion_final_result"].values())
    mean = out.table.agg(F.avg("vle_total_clics")).first()[0]
    assert summary["eda"]["describe"]["vle_total_clics"]["mean"] == pytest.approx(mean, abs=1e-4)
    with pytest.raises(ValueError):
        run.full_run_output(spark, sf001, f"{scratch_dir}/run")
