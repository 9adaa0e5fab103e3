"""Hand-built inputs for the cleaning, statistics and validation edge cases."""

import math

from pyspark.sql import functions as F

from coursepulse.functions import clean_category, ordinal_position, strip_ws
from coursepulse.operators import validation as v
from coursepulse.operators.enrolment import outcome_targets, research_click_agg
from coursepulse.schemas import IMD_ORDER, STUDENT_INFO


def _info(spark, outcomes):
    # made-up enrolment rows for the test
    rows = [(i, "AAA", "2022J", "M", "R", "E", None, "0-35", 0, 60, "N", o)
            for i, o in enumerate(outcomes)]
    return spark.createDataFrame(rows, STUDENT_INFO)


def test_strip_matches_python(spark):
    texts = [" Pass\t", " x　", "\n\x1c y \x85", "plain", None, "  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_ws("t")).collect()]
    assert got == [t.strip() if t is not None else None for t in texts]


def test_outcome_filter_is_case_sensitive(spark):
    df = outcome_targets(_info(spark, [" Pass\t", "pass", None, "?", "Distinction\n", "Withdrawn"]))
    got = sorted((r.final_result, r.target_bin, r.target_ord) for r in df.collect())
    assert got == [("Distinction", 1, 3), ("Pass", 1, 2), ("Withdrawn", 0, 0)]


def test_band_codes(spark):
    df = spark.createDataFrame([(" 0-10% ",), ("10-20",), (None,), ("90-100%",)], "b string")
    got = [r[0] for r in df.select(ordinal_position(strip_ws("b"), IMD_ORDER)).collect()]
    assert got == [0, -1, -1, 9]


def test_null_category_becomes_level(spark):
    df = spark.createDataFrame([(None,), (" F",)], "g string")
    assert [r[0] for r in df.select(clean_category("g")).collect()] == ["None", "F"]


def test_research_clicks_all_null(spark):
    df = spark.createDataFrame([("s1", "a", None), ("s1", "b", None), (None, "a", 5)],
                               "guid_site_id string, guid_student_id string, sum_clics bigint")
    df = df.select(F.col("guid_student_id").alias("guid_site_id"),
                   F.col("guid_site_id").alias("guid_student_id"), "sum_clics")
    row = research_click_agg(df).first()
    assert (row.vle_total_clics, row.vle_sesiones, row.vle_sitios) == (0, 0, 2)


def test_broken_contract_counts_three_problems(spark):
    # courses missing, vle empty and lacking a column, no Distinction outcome
    info = _info(spark, ["Pass", "Fail", "Withdrawn"])
    vle = spark.createDataFrame([], "id_site bigint, code_module string")
    tables = [v.SourceTable("student_info", info), v.SourceTable("vle", vle),
              v.SourceTable("courses", None, "missing")]
    required = {"courses": ["code_module"], "student_info": ["id_student", "final_result"],
                "vle": ["id_site", "activity_type"]}
    rep = {r.subject: r for r in v.database_validation(spark, tables, required).collect()}
    assert rep["courses"].problem and rep["courses"].n_rows is None
    assert rep["vle"].problem and rep["vle"].missing == ["activity_type"]
    assert rep["final_result"].missing == ["Distinction"]
    assert not rep["student_info"].problem
    assert rep["final_result"].n_problems == 3


def test_view_compares_text_as_the_database(spark):
    from coursepulse.operators.enrolment import analytic_view
    from coursepulse.schemas import (ASSESSMENTS, STUDENT_ASSESSMENT, STUDENT_REGISTRATION,
                                     STUDENT_VLE)
    # made-up enrolment, registration and click rows for the test
    info = _info(spark, ["pass ", "Fail\t", None])
    reg = spark.createDataFrame([(0, "aaa", "2022J  ", -5, None)], STUDENT_REGISTRATION)
    vle = spark.createDataFrame([(0, 1, "AAA", "2022j", 3, 4), (0, 2, "AAA", "2022J", 3, None)],
                                STUDENT_VLE)
    sub = spark.createDataFrame([], STUDENT_ASSESSMENT)
    asm = spark.createDataFrame([], ASSESSMENTS)
    rows = {r.id_student: r for r in analytic_view(info, reg, vle, sub, asm).collect()}
    assert (rows[0].target_bin, rows[0].target_ord, rows[0].date_registration) == (1, 2, -5)
    assert (rows[0].vle_total_clics, rows[0].vle_interacciones, rows[0].vle_sitios) == (4, 2, 2)
    assert (rows[1].target_bin, rows[1].target_ord) == (0, None)
    assert (rows[2].target_bin, rows[2].target_ord, rows[2].vle_sitios) == (0, None, None)


def test_unreadable_table_is_reported(spark, sf001, scratch_dir):
    import os
    import shutil

    from coursepulse.plans import validation as vp
    for name in ["courses", "assessments"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    # a deliberately corrupted file, made up for the test
    with open(os.path.join(scratch_dir, "vle.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    tables = vp.open_tables(spark, scratch_dir, ["courses", "assessments", "vle", "student_info"])
    inspected = {r.table_name: r for r in v.database_inspection(spark, tables).collect()}
    assert inspected["courses"].n_rows == 27 and inspected["courses"].error is None
    assert len(inspected["courses"].sample) == 2
    assert inspected["vle"].error is not None and inspected["vle"].n_rows is None
    assert inspected["student_info"].error is not None
    sample = v.table_sample(spark, tables).collect()
    assert sum(1 for r in sample if r.table_name == "assessments" and r.error is None) == 2
    assert [r.row_json for r in sample if r.table_name == "vle"] == [None]


def test_validate_command_fails_on_broken_sources(sf001, scratch_dir):
    import os
    import shutil
    import subprocess
    import sys

    for name in ["courses", "student_info"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    broken = subprocess.run([sys.executable, "-m", "coursepulse", "validate", scratch_dir],
                            env=env, capture_output=True, timeout=600)
    assert broken.returncode == 1
    whole = subprocess.run([sys.executable, "-m", "coursepulse", "validate", sf001],
                           env=env, capture_output=True, timeout=600)
    assert whole.returncode == 0
