"""The full run: build, explore, model, report, write.

One call reads the source tables, writes the analytic table and reuses the
written copy for every later stage, trains and scores all tasks, then writes
predictions, the long metrics report and a JSON summary below one output
folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import enrolment as en
from coursepulse.operators import reporting as rp
from coursepulse.operators import stats
from coursepulse.plans import modeling as mo
from coursepulse.plans.enrolment import ENROLMENT_SOURCES
from coursepulse.schemas import PROFILED_COLUMNS
from coursepulse.session import has_path, scratch_path
from coursepulse.sources import sinks
from coursepulse.sources.tables import read_table

# Statistic columns of describe and their names in the summary document.
DESCRIBE_KEYS = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                 ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max")]
CLASSIFICATION_METRICS = ["precision_macro", "recall_macro", "f1_macro", "accuracy", "roc_auc"]
BINARY_EXTRA = ["mse", "r2"]


def eda_report_of(table: DataFrame) -> DataFrame:
    """Every exploratory statistic as long rows (section, item, metric, value)."""
    desc = stats.describe(table, PROFILED_COLUMNS)
    moments = stats.skew_kurtosis(table, PROFILED_COLUMNS)
    parts = [
        rp.metrics_long(desc.withColumnRenamed("column_name", "modelo"),
                        ["count", "mean", "std", "min", "q25", "q50", "q75", "max"], "describe"),
        rp.metrics_long(moments.withColumnRenamed("column_name", "modelo"),
                        ["skew", "kurtosis"], "moments"),
        rp.metrics_long(stats.value_counts(table, "final_result").withColumnRenamed("value", "modelo"),
                        ["n"], "outcome_counts"),
        rp.metrics_long(stats.histogram(table, "score_medio")
                        .withColumn("modelo", F.col("bin").cast("string")),
                        ["lower", "upper", "n"], "score_histogram"),
        rp.metrics_long(stats.density_curve(table, "score_medio")
                        .withColumn("modelo", F.col("point").cast("string")),
                        ["x", "density", "count"], "score_density"),
        rp.metrics_long(stats.box_stats(table, "vle_total_clics", "final_result")
                        .withColumnRenamed("final_result", "modelo"),
                        ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"],
                        "click_box"),
        rp.metrics_long(stats.correlation(table, PROFILED_COLUMNS)
                        .select(F.concat_ws("|", "a", "b").alias("modelo"), "r"), ["r"],
                        "correlation"),
        rp.metrics_long(table.where(F.col("score_medio").isNotNull())
                        .agg(F.count(F.lit(1)).alias("n")).withColumn("modelo", F.lit("points")),
                        ["n"], "scatter"),
    ]
    return rp.union_all(parts).select(F.col("tarea").alias("section"),
                                      F.col("modelo").alias("item"),
                                      F.col("metrica").alias("metric"),
                                      F.col("valor").alias("value"))


def eda_report(spark: SparkSession, base: str) -> DataFrame:
    """Exploratory report over the analytic table, in long form."""
    from coursepulse.plans.enrolment import materialized_analytic_table as analytic_table
    return eda_report_of(analytic_table(spark, base))


@dataclass
class RunOutput:
    folder: str
    table: DataFrame
    eda: DataFrame
    tasks: list
    clusters: DataFrame
    report: DataFrame
    predictions: DataFrame
    summary: DataFrame


def task_report(task: mo.TaskResult) -> DataFrame:
    """Long metrics rows of one supervised task."""
    if task.tarea == mo.TASK_REGRESSION:
        return rp.metrics_long(task.metrics, ["mse", "rmse", "r2"], task.tarea)
    if task.tarea == mo.TASK_ORDINAL:
        return rp.metrics_long(task.metrics, CLASSIFICATION_METRICS, task.tarea)
    extra = task.metrics
    names = list(BINARY_EXTRA)
    if task.tarea == mo.TASK_RESEARCH:
        extra = extra.withColumnRenamed("mse", "msePI2").withColumnRenamed("r2", "r2PI2")
        names = ["msePI2", "r2PI2"]
    return rp.metrics_long(extra, CLASSIFICATION_METRICS + names, task.tarea)


def _r4(v):
    """A statistic at four places for the summary; missing stays missing."""
    return None if v is None else round(float(v), 4)


class Results:
    """The results of one run below its folder, each made once.

    Spark marks a folder when all of it is written. A run that broke off can be started
    again with the same folder: what is marked is read back, the rest is made. A folder
    belongs to one source and one set of settings.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: str):
        self.spark, self.folder = spark, folder
        about = f"{folder}/settings"
        if not has_path(spark, f"{about}/_SUCCESS"):
            spark.createDataFrame([(settings,)], "value string").coalesce(1).write.mode("overwrite").text(about)
        elif spark.read.text(about, wholetext=True).first()[0].strip() != settings:
            raise ValueError(f"{folder} holds the results of a run with other settings")

    def once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not has_path(self.spark, f"{path}/_SUCCESS"):
            make().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def task(self, tarea: str, train: Callable[[], mo.TaskResult]) -> mo.TaskResult:
        """A trained task without its models; its metrics are written last."""
        folder = f"tasks/{mo.TASK_FOLDERS[tarea]}"
        trained = cache(train)
        parts = {}
        if not has_path(self.spark, f"{self.folder}/{folder}/metrics/_SUCCESS"):
            for part in ("predictions", "importances", "confusion"):
                if getattr(trained(), part) is not None:
                    getattr(trained(), part).write.mode("overwrite").parquet(f"{self.folder}/{folder}/{part}")
        metrics = self.once(f"{folder}/metrics", lambda: trained().metrics)
        for part in ("predictions", "importances", "confusion"):
            path = f"{self.folder}/{folder}/{part}"
            parts[part] = self.spark.read.parquet(path) if has_path(self.spark, path) else None
        sizes = metrics.select("n_train", "n_test").first()
        return mo.TaskResult(tarea, metrics, n_train=sizes["n_train"], n_test=sizes["n_test"], **parts)


def _summary(table, null_audit, tasks, clusters, eda) -> dict:
    known = {(r["section"], r["item"], r["metric"]): r["value"]
             for r in eda.where(F.col("section").isin("describe", "moments", "outcome_counts")).collect()}
    moment = lambda name: {c: _r4(known["moments", c, name]) for c in PROFILED_COLUMNS}
    counts = {item: int(n) for (section, item, _), n in known.items() if section == "outcome_counts"}
    results = {}
    for t in tasks:
        rows = t.metrics.collect()
        best = next(r["modelo"] for r in rows if r["is_best"])
        metric_cols = [c for c in t.metrics.columns if c not in ("modelo", "is_best", "n_train", "n_test")]
        entry = {"metricas": {r["modelo"]: {c: r[c] for c in metric_cols} for r in rows},
                 "mejor": best, "n_train": t.n_train, "n_test": t.n_test}
        if t.tarea != mo.TASK_RESEARCH:
            imps = t.importances.where(F.col("modelo") == best) \
                .orderBy(F.desc("importance"), "feature").collect()
            entry["importancias"] = {r["feature"]: r["importance"] for r in imps}
        results[t.tarea] = entry
    results["no_supervisado"] = [{"k": r["k"], "silhouette": r["silhouette"],
                                  "inertia": r["inertia"]} for r in clusters.collect()]
    return {
        "eda": {
            "n_filas": table.count(),
            "distribucion_final_result": dict(sorted(counts.items(), key=lambda x: (-x[1], x[0]))),
            "missing_imputados": {r["feature"]: r["n_null"] for r in null_audit.collect()},
            "describe": {c: {label: _r4(known["describe", c, k]) for k, label in DESCRIBE_KEYS} for c in PROFILED_COLUMNS},
            "kurtosis": moment("kurtosis"),
            "skew": moment("skew"),
        },
        "resultados": results,
    }


def full_run_output(spark: SparkSession, base: str, out_root: str | None = None,
                    settings=None) -> RunOutput:
    """All results below ``out_root``; those that an earlier, broken run finished there are kept."""
    settings = settings or mo.md.ModelSettings()
    out = out_root or scratch_path(spark, "full-run")
    results = Results(spark, out, f"{base} {settings}")
    bundle = en.analytic_table(*[read_table(spark, base, n) for n in ENROLMENT_SOURCES])
    table = results.once("analytic_table", lambda: bundle.table)
    null_audit = results.once("null_audit", lambda: bundle.null_audit)
    eda = results.once("eda_report", lambda: eda_report_of(table))

    @cache
    def matrix() -> mo.Matrix:
        """The features of all enrolments, which classification and clustering share."""
        fitted = mo.matrix_of(table)
        return mo.Matrix(results.once("feature_matrix", lambda: fitted.rows), fitted.fitted)

    tasks = [results.task(mo.TASK_BINARY, lambda: mo.binary_task(spark, base, settings, matrix())),
             results.task(mo.TASK_ORDINAL, lambda: mo.ordinal_task(spark, base, settings, matrix())),
             results.task(mo.TASK_REGRESSION, lambda: mo.regression_task(spark, base, settings, table)),
             results.task(mo.TASK_RESEARCH, lambda: mo.research_task(spark, base, settings))]
    clusters = results.once("clusters", lambda: mo.cluster_sweep_result(spark, base, matrix=matrix())[0]).orderBy("k")
    sweep = clusters.select(F.lit("kmeans").alias("tarea"), "modelo", "silhouette")
    report = rp.union_all([task_report(t) for t in tasks] +
                          [rp.metrics_long(sweep, ["silhouette"], "kmeans")])
    report = sinks.write_metrics_report(report, f"{out}/reporte_metricas_general")
    folders = mo.TASK_FOLDERS
    preds = sinks.write_predictions(
        spark, {folders[t.tarea]: t.predictions for t in tasks}, f"{out}/predictions",
        {folders[t.tarea]: [*mo.K, "guid_student_id"] for t in tasks})
    summary = sinks.write_summary_json(spark, _summary(table, null_audit, tasks, clusters, eda),
                                       f"{out}/resumen_resultados")
    return RunOutput(out, table, eda, tasks, clusters, report, preds, summary)


def full_run(spark: SparkSession, base: str) -> DataFrame:
    """Run everything below a fresh folder in the shared checkpoint area; return the report."""
    return full_run_output(spark, base).report


def write_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Train all supervised tasks and write their test predictions."""
    tasks = mo.supervised_tasks(spark, base)
    folders = mo.TASK_FOLDERS
    return sinks.write_predictions(
        spark, {folders[t.tarea]: t.predictions for t in tasks},
        scratch_path(spark, "predictions"),
        {folders[t.tarea]: [*mo.K, "guid_student_id"] for t in tasks})


def write_summary_json(spark: SparkSession, base: str) -> DataFrame:
    """The summary document of a full run."""
    return full_run_output(spark, base).summary
