"""Jobs that build the enrolment-level tables from the source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import enrolment as en
from coursepulse.session import delete_path, ensure_checkpoint_dir, scratch_path
from coursepulse.sources.tables import read_table

ENROLMENT_SOURCES = ["student_info", "student_registration", "student_vle",
                     "student_assessment", "assessments"]


def _sources(spark: SparkSession, base: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in ENROLMENT_SOURCES]


def analytic_table_bundle(spark: SparkSession, base: str) -> en.AnalyticTable:
    return en.analytic_table(*_sources(spark, base))


def analytic_table(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """One clean row per labelled enrolment.

    With ``output`` the table is written there as Parquet, replacing an earlier
    run, and the written copy is returned: later stages then start from storage
    instead of recomputing the joins, and a lost executor costs one re-read.
    """
    table = analytic_table_bundle(spark, base).table
    if output is None:
        return table
    table.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def materialized_analytic_table(spark: SparkSession, base: str) -> DataFrame:
    """The analytic table written once to the shared checkpoint folder.

    Jobs that pass over the table several times (fitting, then applying;
    layout, then counting) read the stored rows instead of recomputing the
    joins on every pass, and a lost executor costs a re-read.
    """
    ensure_checkpoint_dir(spark)
    return analytic_table(spark, base).checkpoint(eager=True)


def unfilled_analytic_table(spark: SparkSession, base: str) -> DataFrame:
    return en.unfilled_analytic_table(*_sources(spark, base))


def activity_agg(spark: SparkSession, base: str) -> DataFrame:
    return en.activity_agg(read_table(spark, base, "student_vle"))


def assessment_agg(spark: SparkSession, base: str) -> DataFrame:
    return en.assessment_agg(read_table(spark, base, "student_assessment"),
                             read_table(spark, base, "assessments"))


def outcome_targets(spark: SparkSession, base: str) -> DataFrame:
    return en.outcome_targets(read_table(spark, base, "student_info"))


def band_codes(spark: SparkSession, base: str) -> DataFrame:
    return en.band_codes(read_table(spark, base, "student_info"))


def registration_imputation(spark: SparkSession, base: str) -> DataFrame:
    return analytic_table_bundle(spark, base).imputation


def null_audit(spark: SparkSession, base: str) -> DataFrame:
    return analytic_table_bundle(spark, base).null_audit


def analytic_view(spark: SparkSession, base: str, view_name: str = "v_tabla_analitica") -> DataFrame:
    """The database-view form, also registered as a temporary view."""
    view = en.analytic_view(*_sources(spark, base))
    view.createOrReplaceTempView(view_name)
    return view


def research_click_agg(spark: SparkSession, base: str) -> DataFrame:
    return en.research_click_agg(read_table(spark, base, "vle_clickstream"))


def research_table(spark: SparkSession, base: str) -> DataFrame:
    return en.research_table(read_table(spark, base, "assess_detail"),
                             read_table(spark, base, "vle_clickstream"))


def weekly_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per course presentation, activity type and week: records, clicks, students."""
    return en.weekly_activity_profile(read_table(spark, base, "student_vle"),
                                      read_table(spark, base, "vle"))


def engagement_timeline(spark: SparkSession, base: str) -> DataFrame:
    """First and last active day per enrolment against its unregistration day."""
    return en.engagement_timeline(read_table(spark, base, "student_info"),
                                  read_table(spark, base, "student_vle"),
                                  read_table(spark, base, "student_registration"))


def build_analytic_table(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Build and store the analytic table with its pre-fill null audit.

    Writes ``<output>/analytic_table`` and ``<output>/null_audit`` (replacing an
    earlier run; a fresh folder below the shared checkpoint folder when no
    output is given) and returns the stored table.
    """
    output = (output or scratch_path(spark, "analytic-table")).rstrip("/")
    joined = scratch_path(spark, "joined-enrolments")  # table and audit both start from it
    unfilled_analytic_table(spark, base).write.parquet(joined)
    unfilled = spark.read.parquet(joined)
    en.fill_analytic_table(unfilled).write.mode("overwrite").parquet(f"{output}/analytic_table")
    en.null_audit(unfilled).write.mode("overwrite").parquet(f"{output}/null_audit")
    delete_path(spark, joined)
    return spark.read.parquet(f"{output}/analytic_table")


def weekly_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Weekly activity per enrolment with running totals up to each week."""
    return en.weekly_engagement(read_table(spark, base, "student_vle"))
