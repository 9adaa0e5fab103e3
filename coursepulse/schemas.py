"""Declared schemas, key columns, level orders and feature lists.

The source tables are read with these schemas, never inferred, so a drifted
file fails at the scan instead of silently changing a type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Enrolment key: one student taking one module presentation.
K = ["id_student", "code_module", "code_presentation"]

COURSES = T.StructType([
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("module_presentation_length", T.IntegerType()),
])

ASSESSMENTS = T.StructType([
    T.StructField("id_assessment", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("assessment_type", T.StringType()),
    T.StructField("date_due", T.IntegerType()),
    T.StructField("weight", T.FloatType()),
])

VLE = T.StructType([
    T.StructField("id_site", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("week_from", T.ShortType()),
    T.StructField("week_to", T.ShortType()),
])

STUDENT_INFO = T.StructType([
    T.StructField("id_student", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("highest_education", T.StringType()),
    T.StructField("imd_band", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("num_of_prev_attempts", T.ByteType()),
    T.StructField("studied_credits", T.ShortType()),
    T.StructField("disability", T.StringType()),
    T.StructField("final_result", T.StringType()),
])

STUDENT_REGISTRATION = T.StructType([
    T.StructField("id_student", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("date_registration", T.IntegerType()),
    T.StructField("date_unregistration", T.IntegerType()),
])

STUDENT_ASSESSMENT = T.StructType([
    T.StructField("id_assessment", T.LongType()),
    T.StructField("id_student", T.LongType()),
    T.StructField("date_submitted", T.IntegerType()),
    T.StructField("is_banked", T.ByteType()),
    T.StructField("score", T.FloatType()),
])

STUDENT_VLE = T.StructType([
    T.StructField("id_student", T.LongType()),
    T.StructField("id_site", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
    T.StructField("date_interaction", T.IntegerType()),
    T.StructField("sum_click", T.IntegerType()),
])

ASSESS_DETAIL = T.StructType([
    T.StructField("guid_student_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("num_of_prev_attempts", T.IntegerType()),
    T.StructField("assessment_type", T.StringType()),
    T.StructField("date_real_days", T.IntegerType()),
])

VLE_CLICKSTREAM = T.StructType([
    T.StructField("guid_site_id", T.StringType()),
    T.StructField("guid_student_id", T.StringType()),
    T.StructField("sum_clics", T.LongType()),
])

# The seven database tables, in the order the validator reports them.
DATABASE_TABLES = {
    "courses": COURSES,
    "assessments": ASSESSMENTS,
    "student_info": STUDENT_INFO,
    "student_registration": STUDENT_REGISTRATION,
    "student_assessment": STUDENT_ASSESSMENT,
    "vle": VLE,
    "student_vle": STUDENT_VLE,
}

# The research workbook's two sheets.
RESEARCH_TABLES = {
    "assess_detail": ASSESS_DETAIL,
    "vle_clickstream": VLE_CLICKSTREAM,
}

ALL_TABLES = {**DATABASE_TABLES, **RESEARCH_TABLES}

# Declared primary keys; Spark does not enforce them, the joins rely on them.
PRIMARY_KEYS = {
    "courses": ["code_module", "code_presentation"],
    "assessments": ["id_assessment"],
    "student_info": K,
    "student_registration": K,
    "vle": ["id_site"],
}

# Outcome levels in ordinal order (Withdrawn < Fail < Pass < Distinction).
OUTCOME_ORDER = ["Withdrawn", "Fail", "Pass", "Distinction"]
# Outcomes that count as passing for the binary target.
PASSING_OUTCOMES = ["Pass", "Distinction"]
# Class names of the binary target (0 = does not pass, 1 = passes).
BINARY_CLASS_NAMES = ["no_aprueba", "aprueba"]

# Index of multiple deprivation bands, in order.
IMD_ORDER = ["0-10%", "10-20%", "20-30%", "30-40%", "40-50%",
             "50-60%", "60-70%", "70-80%", "80-90%", "90-100%"]
# Age bands, in order.
AGE_ORDER = ["0-35", "35-55", "55<="]

# Numeric model features of the analytic table, in feature-matrix order.
NUMERIC_FEATURES = ["num_of_prev_attempts", "studied_credits", "date_registration",
                    "imd_ord", "age_ord", "vle_total_clics", "vle_interacciones",
                    "vle_sitios"]
# Categorical model features, one-hot encoded after the numeric ones.
CATEGORICAL_FEATURES = ["gender", "region", "highest_education", "disability"]
# Target columns of the analytic table.
TARGETS = ["target_bin", "target_ord", "score_medio"]
# Columns profiled by the exploratory statistics: the numeric features and targets.
PROFILED_COLUMNS = NUMERIC_FEATURES + TARGETS

# Research experiment features; assessment_type is one-hot encoded as atype_<value>.
RESEARCH_NUMERIC_FEATURES = ["weight", "num_of_prev_attempts", "vle_total_clics",
                             "vle_sesiones", "vle_sitios"]
RESEARCH_CATEGORICAL = "assessment_type"
RESEARCH_PREFIX = "atype"
