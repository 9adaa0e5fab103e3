"""Exploratory jobs over the analytic table, and the report that bundles them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import stats
from coursepulse.plans.enrolment import analytic_table, materialized_analytic_table
from coursepulse.schemas import K, PROFILED_COLUMNS
from coursepulse.sources.tables import read_table


def describe(spark: SparkSession, base: str) -> DataFrame:
    return stats.describe(analytic_table(spark, base), PROFILED_COLUMNS)


def skew_kurtosis(spark: SparkSession, base: str) -> DataFrame:
    return stats.skew_kurtosis(analytic_table(spark, base), PROFILED_COLUMNS)


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return stats.value_counts(analytic_table(spark, base), "final_result")


def histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.histogram(materialized_analytic_table(spark, base), "score_medio")


def density_curve(spark: SparkSession, base: str) -> DataFrame:
    return stats.density_curve(materialized_analytic_table(spark, base), "score_medio")


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.box_stats(materialized_analytic_table(spark, base), "vle_total_clics", "final_result")


def correlation(spark: SparkSession, base: str) -> DataFrame:
    return stats.correlation(analytic_table(spark, base), PROFILED_COLUMNS)


def scatter_points(spark: SparkSession, base: str) -> DataFrame:
    return (analytic_table(spark, base).where(F.col("score_medio").isNotNull())
            .select(*K, "vle_total_clics", "score_medio", "target_bin"))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_quantiles(analytic_table(spark, base),
                                  ["vle_total_clics", "score_medio"])


def approx_activity_agg(spark: SparkSession, base: str, log_size: int = 14) -> DataFrame:
    """Per-enrolment activity with a HyperLogLog estimate of distinct sites.

    Totals and record counts stay exact. The estimate's sketch grows with the number of
    sites up to a fixed size, so most enrolments take little memory and none takes much.
    """
    clicks = read_table(spark, base, "student_vle")
    return clicks.groupBy(*K).agg(
        F.sum("sum_click").cast("bigint").alias("vle_total_clics"),
        F.count(F.lit(1)).alias("vle_interacciones"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id_site", log_size)).cast("double").alias("vle_sitios"))
