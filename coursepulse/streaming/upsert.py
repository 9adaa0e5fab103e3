"""Incremental upkeep of the analytic table as click and submission batches land.

Below one root folder lie

* ``spine``: the fixed labelled enrolments with their registration day;
* ``clicks`` and ``scores``: what each batch adds, as sums per enrolment and site, and per
  enrolment. A batch costs what it holds, whatever the history; sums of many
  batches are added up now and then;
* ``ledger``: one marker per finished batch.

The table is the spine joined with the sums of all finished batches. So a batch applied twice,
or again after it broke off at any step, gives the same table. Distinct sites per
enrolment stay exact, since the sums keep (enrolment, site) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators.enrolment import (clean_enrolments, matched_submissions,
                                             registration_days)
from coursepulse.schemas import K
from coursepulse.session import has_path
from coursepulse.streaming.batches import BatchTable, sums_by

OUTPUT_COLUMNS = [*K, "vle_total_clics", "vle_interacciones", "vle_sitios", "score_medio",
                  "n_evaluaciones", "n_banked", "date_registration", "target_bin", "target_ord"]

_KEY = "id_student bigint, code_module string, code_presentation string"
CLICKS = f"{_KEY}, id_site bigint, clicks bigint, rows bigint"
SCORES = f"{_KEY}, score_sum double, score_n bigint, rows bigint, banked bigint"


class AnalyticTableUpsert:
    """Merge click and submission batches into the analytic table by enrolment key."""

    def __init__(self, spark: SparkSession, root: str, student_info: DataFrame,
                 student_registration: DataFrame, assessments: DataFrame, merge_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.assessments = assessments
        self.clicks = BatchTable(f"{self.root}/clicks", T.StructType.fromDDL(CLICKS), sums_by([*K, "id_site"]), merge_every)
        self.scores = BatchTable(f"{self.root}/scores", T.StructType.fromDDL(SCORES), sums_by(K), merge_every)
        spine = (clean_enrolments(student_info)
                 .join(registration_days(student_registration), K, "left")
                 .select(*K, "date_registration", "target_bin", "target_ord"))
        spine.write.mode("overwrite").parquet(f"{self.root}/spine")

    def merged_batches(self) -> set[int]:
        if not has_path(self.spark, f"{self.root}/ledger"):  # no batch merged yet
            return set()
        return {r[0] for r in self.spark.read.schema("batch int").parquet(f"{self.root}/ledger/*")
                .distinct().collect()}

    def apply(self, batch_id: int, clicks: DataFrame, submissions: DataFrame) -> None:
        """Merge one batch; a batch already merged changes nothing. New batches have ascending numbers."""
        merged = self.merged_batches()
        if batch_id in merged:
            return
        if batch_id < max(merged, default=0):
            raise ValueError(f"batch {batch_id} comes after batch {max(merged)}")
        self.clicks.write(clicks.groupBy(*K, "id_site").agg(
            F.sum("sum_click").cast("bigint").alias("clicks"),
            F.count(F.lit(1)).alias("rows")), batch_id)
        self.scores.write(matched_submissions(submissions, self.assessments).groupBy(*K).agg(
            F.sum(F.col("score").cast("double")).alias("score_sum"),
            F.count("score").alias("score_n"), F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("is_banked").cast("bigint")).alias("banked")), batch_id)
        self.spark.createDataFrame([(batch_id,)], "batch int").write.mode("overwrite") \
            .parquet(f"{self.root}/ledger/batch_{batch_id}")

    def current(self) -> DataFrame:
        """The table after all finished batches, with registration days imputed by the median over its rows."""
        last = max(self.merged_batches(), default=-1)
        clicks = self.clicks.rows(self.spark, last).groupBy(*K).agg(
            F.sum("clicks").cast("bigint").alias("vle_total_clics"),
            F.sum("rows").cast("bigint").alias("vle_interacciones"),
            F.count(F.lit(1)).alias("vle_sitios"))
        scores = self.scores.rows(self.spark, last).select(
            *K, F.try_divide("score_sum", "score_n").alias("score_medio"),
            F.col("rows").alias("n_evaluaciones"), F.col("banked").alias("n_banked"))
        spine = self.spark.read.parquet(f"{self.root}/spine")
        median = spine.select(F.median("date_registration")).scalar()
        rows = spine.join(clicks, K, "left").join(scores, K, "left")
        rows = rows.fillna(0, ["vle_total_clics", "vle_interacciones", "vle_sitios"])
        return rows.withColumn(
            "date_registration", F.coalesce(F.col("date_registration").cast("double"), median)
        ).select(*OUTPUT_COLUMNS)
