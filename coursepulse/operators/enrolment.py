"""Enrolment-level aggregates and joins: the analytic table and its parts.

Facts (clicks, submissions) are reduced to one row per enrolment key before
they meet the enrolment spine. Every aggregate groups by the same key K, so its
output is already hash-partitioned on K and the left joins that follow reuse
that partitioning instead of shuffling again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions import (clean_category, day_block, day_flag, ordinal_position,
                                   outcome_binary, outcome_ordinal, strip_ws)
from coursepulse.schemas import (AGE_ORDER, IMD_ORDER, K, NUMERIC_FEATURES,
                                 OUTCOME_ORDER, STUDENT_INFO)

CLICK_COLUMNS = ["vle_total_clics", "vle_interacciones", "vle_sitios"]
SCORE_COLUMNS = ["score_medio", "n_evaluaciones", "n_banked"]


def activity_agg(student_vle: DataFrame) -> DataFrame:
    """Per enrolment: total clicks, click records and distinct sites.

    Exact counts. The single distinct aggregate plans as a partial aggregate on
    (K, id_site) followed by one on K, so a hot site or student collapses
    map-side before any shuffle.
    """
    return student_vle.groupBy(*K).agg(
        F.sum("sum_click").cast("bigint").alias("vle_total_clics"),
        F.count(F.lit(1)).alias("vle_interacciones"),
        F.countDistinct("id_site").alias("vle_sitios"),
    )


def matched_submissions(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Submissions with their assessment's course; unknown assessments drop out."""
    catalogue = assessments.select("id_assessment", "code_module", "code_presentation")
    return student_assessment.join(catalogue, "id_assessment", "inner")


def assessment_agg(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per enrolment: unweighted mean score, submission count, banked count."""
    return matched_submissions(student_assessment, assessments).groupBy(*K).agg(
        F.avg(F.col("score").cast("double")).alias("score_medio"),
        F.count(F.lit(1)).alias("n_evaluaciones"),
        F.sum(F.col("is_banked").cast("bigint")).alias("n_banked"),
    )


def registration_days(student_registration: DataFrame) -> DataFrame:
    """One registration row per enrolment; exact repeated rows count once."""
    return student_registration.groupBy(*K).agg(
        F.min("date_registration").alias("date_registration"),
        F.min("date_unregistration").alias("date_unregistration"),
    )


def labelled_outcome() -> Column:
    """The stripped outcome, kept only when it is one of the four levels."""
    return strip_ws("final_result")


def outcome_targets(student_info: DataFrame) -> DataFrame:
    """Binary and ordinal targets of enrolments with a known outcome."""
    fr = labelled_outcome()
    return (student_info
            .where(fr.isin(*OUTCOME_ORDER))
            .select(*K, fr.alias("final_result"),
                    outcome_binary(fr).alias("target_bin"),
                    outcome_ordinal(fr).alias("target_ord")))


def band_codes(student_info: DataFrame) -> DataFrame:
    """Order positions of the deprivation and age bands; -1 when unknown."""
    return student_info.select(
        *K,
        ordinal_position(strip_ws("imd_band"), IMD_ORDER).alias("imd_ord"),
        ordinal_position(strip_ws("age_band"), AGE_ORDER).alias("age_ord"))


def clean_enrolments(student_info: DataFrame) -> DataFrame:
    """Labelled enrolments with stripped categories and the two targets."""
    fr = labelled_outcome()
    cleaned = {c: clean_category(c) for c in ["gender", "region", "highest_education",
                                               "disability"]}
    cleaned["final_result"] = fr
    cols = [cleaned.get(f.name, F.col(f.name)).alias(f.name) for f in STUDENT_INFO.fields]
    return (student_info
            .where(fr.isin(*OUTCOME_ORDER))
            .select(*cols,
                    outcome_binary(fr).alias("target_bin"),
                    outcome_ordinal(fr).alias("target_ord"),
                    ordinal_position(strip_ws("imd_band"), IMD_ORDER).alias("imd_ord"),
                    ordinal_position(strip_ws("age_band"), AGE_ORDER).alias("age_ord")))


ANALYTIC_COLUMNS = [f.name for f in STUDENT_INFO.fields] + [
    "date_registration", "date_unregistration", *CLICK_COLUMNS, *SCORE_COLUMNS,
    "target_bin", "target_ord", "imd_ord", "age_ord"]


def unfilled_analytic_table(student_info: DataFrame, student_registration: DataFrame,
                            student_vle: DataFrame, student_assessment: DataFrame,
                            assessments: DataFrame) -> DataFrame:
    """Labelled enrolments joined to registration, click and score aggregates.

    Nothing is filled yet: click aggregates are null for enrolments without
    clicks and the registration day is null when no registration row matches.
    """
    spine = clean_enrolments(student_info)
    joined = (spine
              .join(registration_days(student_registration), K, "left")
              .join(activity_agg(student_vle), K, "left")
              .join(assessment_agg(student_assessment, assessments), K, "left"))
    return joined.select(*ANALYTIC_COLUMNS)


def null_audit(unfilled: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Missing values per numeric feature before filling; gaps only."""
    counts = unfilled.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features])
    return (counts.unpivot([], list(features), "feature", "n_null")
            .where(F.col("n_null") > 0))


def fill_analytic_table(unfilled: DataFrame) -> DataFrame:
    """Fill click aggregates with 0 and the registration day with its median.

    The median is an uncorrelated scalar subquery over the same plan, so the
    shuffles that built ``unfilled`` are reused rather than recomputed.
    """
    median = unfilled.select(F.median("date_registration")).scalar()
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in CLICK_COLUMNS}
    fills["date_registration"] = F.coalesce(F.col("date_registration").cast("double"), median)
    return unfilled.select(*[fills.get(c, F.col(c)).alias(c) for c in ANALYTIC_COLUMNS])


def registration_imputation(unfilled: DataFrame) -> DataFrame:
    """The median used to fill registration days, and how many rows it filled."""
    return unfilled.agg(
        F.median("date_registration").cast("double").alias("median_registration"),
        F.count_if(F.col("date_registration").isNull()).alias("n_imputed"),
        F.count(F.lit(1)).alias("n_rows"))


@dataclass(frozen=True)
class AnalyticTable:
    """The analytic table and the audit taken before its gaps were filled."""
    table: DataFrame
    null_audit: DataFrame
    imputation: DataFrame


def analytic_table(student_info: DataFrame, student_registration: DataFrame,
                   student_vle: DataFrame, student_assessment: DataFrame,
                   assessments: DataFrame) -> AnalyticTable:
    """One clean row per labelled enrolment; see the module docstring."""
    unfilled = unfilled_analytic_table(student_info, student_registration, student_vle,
                                       student_assessment, assessments)
    return AnalyticTable(fill_analytic_table(unfilled), null_audit(unfilled),
                         registration_imputation(unfilled))


# --- database-view form ------------------------------------------------------

def _db_text(c: Column | str) -> Column:
    """Text as the source database compares it: case-blind, trailing spaces ignored."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def _db_key(prefix: str = "") -> list[Column]:
    return [F.col("id_student").alias(f"{prefix}id_student"),
            _db_text("code_module").alias(f"{prefix}code_module"),
            _db_text("code_presentation").alias(f"{prefix}code_presentation")]


def analytic_view(student_info: DataFrame, student_registration: DataFrame,
                  student_vle: DataFrame, student_assessment: DataFrame,
                  assessments: DataFrame) -> DataFrame:
    """Every enrolment with raw categories, case-based targets and aggregates.

    Mirrors the source database's view: no stripping, imputation or band codes,
    and text compares as the database collation does (case-blind, trailing
    spaces ignored).
    """
    nk = ["_k_id", "_k_mod", "_k_pres"]
    reg = (student_registration
           .select(*[c.alias(n) for c, n in zip(_db_key(), nk)], "date_registration")
           .groupBy(*nk).agg(F.min("date_registration").alias("date_registration")))
    clicks = (student_vle
              .select(*[c.alias(n) for c, n in zip(_db_key(), nk)], "id_site", "sum_click")
              .groupBy(*nk).agg(
                  F.sum("sum_click").cast("bigint").alias("vle_total_clics"),
                  F.count(F.lit(1)).alias("vle_interacciones"),
                  F.countDistinct("id_site").alias("vle_sitios")))
    scores = (matched_submissions(student_assessment, assessments)
              .select(*[c.alias(n) for c, n in zip(_db_key(), nk)], "score")
              .groupBy(*nk).agg(F.avg(F.col("score").cast("double")).alias("score_medio")))
    fr = _db_text("final_result")
    spine = student_info.select(
        *[f.name for f in STUDENT_INFO.fields],
        *[c.alias(n) for c, n in zip(_db_key(), nk)],
        F.when(fr.isin("pass", "distinction"), 1).otherwise(0).alias("target_bin"),
        F.when(fr == "withdrawn", 0).when(fr == "fail", 1).when(fr == "pass", 2)
         .when(fr == "distinction", 3).alias("target_ord"))
    out = (spine.join(reg, nk, "left").join(clicks, nk, "left").join(scores, nk, "left"))
    return out.select(*[f.name for f in STUDENT_INFO.fields], "target_bin", "target_ord",
                      "date_registration", "vle_total_clics", "vle_interacciones",
                      "vle_sitios", "score_medio")


# --- research workbook ---------------------------------------------------------

def research_click_agg(vle_clickstream: DataFrame) -> DataFrame:
    """Per research student: total clicks, non-empty click records, distinct sites."""
    return (vle_clickstream.where(F.col("guid_student_id").isNotNull())
            .groupBy("guid_student_id").agg(
                F.coalesce(F.sum("sum_clics"), F.lit(0)).cast("bigint").alias("vle_total_clics"),
                F.count("sum_clics").alias("vle_sesiones"),
                F.countDistinct("guid_site_id").alias("vle_sitios")))


def research_table(assess_detail: DataFrame, vle_clickstream: DataFrame) -> DataFrame:
    """Assessment-detail rows with the finished label and click aggregates.

    Many assessment rows share a student, so the aggregate side is unique per
    key and a hot student only lengthens the streamed side of the join.
    """
    clicks = research_click_agg(vle_clickstream)
    status = F.lower(strip_ws("status"))
    joined = assess_detail.join(clicks, "guid_student_id", "left")
    return joined.select(
        "guid_student_id",
        F.coalesce((status == "finished").cast("int"), F.lit(0)).alias("y"),
        F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        F.coalesce(F.col("num_of_prev_attempts").cast("double"), F.lit(0.0))
         .alias("num_of_prev_attempts"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["vle_total_clics", "vle_sesiones", "vle_sitios"]],
        F.coalesce(F.col("assessment_type").cast("string"), F.lit("None"))
         .alias("assessment_type"))


# --- course activity profile ------------------------------------------------------------

def weekly_activity_profile(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Clicks per course presentation, activity type and week of the presentation.

    Week is floor(day / 7), so days before the start fall in negative weeks.
    Clicks on sites missing from the catalogue keep a null activity type. The
    site catalogue is broadcast if the planner finds it small; the hot homepage
    groups are combined map-side before the shuffle.
    """
    sites = vle.select("id_site", "activity_type")
    clicks = student_vle.join(sites, "id_site", "left")
    week = F.floor(F.col("date_interaction") / 7).cast("int")
    return clicks.groupBy("code_module", "code_presentation", "activity_type",
                          week.alias("week")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("sum_click").cast("bigint").alias("total_clicks"),
        F.countDistinct("id_student").alias("n_students"))


def engagement_timeline(student_info: DataFrame, student_vle: DataFrame,
                        student_registration: DataFrame) -> DataFrame:
    """Per enrolment: first and last active day, active days, and the gap to unregistration.

    Shows how early a withdrawal is visible in the click log: for unregistered
    enrolments, days_silent_before_unregistration = unregistration day minus the
    last active day (null without clicks or without an unregistration day).
    Active days are kept as bits, 64 to a number, so no task holds a row for each of them.
    """
    blocks = student_vle.groupBy(*K, day_block("date_interaction").alias("block")).agg(
        F.min("date_interaction").alias("first"), F.max("date_interaction").alias("last"),
        F.bit_or(day_flag("date_interaction")).alias("days"))
    activity = blocks.groupBy(*K).agg(
        F.min("first").alias("first_active_day"),
        F.max("last").alias("last_active_day"),
        F.sum(F.bit_count("days")).alias("active_days"))
    unreg = student_registration.groupBy(*K).agg(
        F.min("date_unregistration").alias("date_unregistration"))
    spine = student_info.select(*K, strip_ws("final_result").alias("final_result"))
    out = spine.join(activity, K, "left").join(unreg, K, "left")
    return out.select(
        *K, "final_result", "first_active_day", "last_active_day",
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "date_unregistration",
        (F.col("date_unregistration") - F.col("last_active_day")).cast("int")
        .alias("days_silent_before_unregistration"))


def weekly_engagement(student_vle: DataFrame) -> DataFrame:
    """Per enrolment and active week: that week's activity and running totals.

    Early-warning features: a model trained on rows up to week w sees only what
    was known by then. Clicks are first reduced to one row per enrolment and
    week (map-side), so the running window covers a few dozen rows per
    enrolment however heavy its click log is. The days of a week are bits of one
    number, so counting them needs no rows of their own.
    """
    week = F.floor(F.col("date_interaction") / 7).cast("int").alias("week")
    weekly = student_vle.groupBy(*K, week).agg(
        F.sum("sum_click").cast("bigint").alias("week_clicks"),
        F.count(F.lit(1)).alias("week_records"),
        F.coalesce(F.bit_count(F.bit_or(day_flag("date_interaction"))), F.lit(0)).cast("bigint").alias("week_active_days"))
    upto = Window.partitionBy(*K).orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select(
        *K, "week", "week_clicks", "week_records", "week_active_days",
        F.sum("week_clicks").over(upto).cast("bigint").alias("clicks_to_date"),
        F.sum("week_active_days").over(upto).cast("bigint").alias("active_days_to_date"))
