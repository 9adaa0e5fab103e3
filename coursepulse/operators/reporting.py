"""Model comparison and report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_SCHEMA = "tarea string, modelo string, metrica string, valor double"


def best_model(metrics: DataFrame, metric: str, order: list[str],
               task: str = "tarea") -> DataFrame:
    """Per task, the model with the highest ``metric``; ties go to the first declared."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("modelo"))
    w = Window.partitionBy(task).orderBy(F.desc_nulls_last(metric), pos)
    ranked = metrics.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") == 1).select(
        task, F.col("modelo").alias("mejor"), F.lit(metric).alias("metrica"),
        F.col(metric).cast("double").alias("valor"))


def metrics_long(wide: DataFrame, metrics: list[str], task: str | None = None) -> DataFrame:
    """Rows of (tarea, modelo, metrica, valor) from one row per model; nulls kept."""
    tcol = F.col("tarea") if task is None else F.lit(task).alias("tarea")
    frame = wide.select(tcol, "modelo", *[F.col(m).cast("double").alias(m) for m in metrics])
    return frame.unpivot(["tarea", "modelo"], metrics, "metrica", "valor")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def best_model_summary(results) -> DataFrame:
    """Per supervised task, the winner's headline metric, split sizes and counts."""
    parts = []
    for r in results:
        metric = "r2" if "r2" in r.metrics.columns and "f1_macro" not in r.metrics.columns \
            else "f1_macro"
        counts = [F.col(c).cast("bigint").alias(c) if c in r.metrics.columns
                  else F.lit(None).cast("bigint").alias(c) for c in ["tp", "fp", "tn", "fn"]]
        parts.append(r.metrics.where("is_best").select(
            F.lit(r.tarea).alias("tarea"), F.col("modelo").alias("mejor"),
            F.lit(metric).alias("metrica"), F.col(metric).cast("double").alias("valor"),
            F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), *counts))
    return union_all(parts)
