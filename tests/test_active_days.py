"""Distinct active days and students, counted from bits instead of rows."""

import re

from coursepulse.operators.enrolment import engagement_timeline, weekly_engagement
from coursepulse.schemas import STUDENT_VLE
from coursepulse.streaming import aggregates as st

DAYS = [-65, -64, -1, 0, 6, 7, 63, 64, 200]


def _clicks(spark, *more):
    """Three students who click twice on each of the days."""
    rows = [(student, 1, "AAA", "2022K", day, 2) for student in (1, 2, 3) for day in DAYS for _ in range(2)]
    frame = spark.createDataFrame([*rows, *more], "id_student long, id_site long, code_module string, code_presentation string, date_interaction int, sum_click int")
    return frame.select(*[frame[f.name].cast(f.dataType) for f in STUDENT_VLE.fields])


def _aggregate_keys(df):
    return re.findall(r"Aggregate\(keys=\[(.*?)\], functions", df._jdf.queryExecution().executedPlan().toString())


def test_active_days_of_an_enrolment_are_exact_and_never_a_key(spark):
    clicks = _clicks(spark, (4, 1, "AAA", "2022K", None, 1))
    info = spark.createDataFrame([(s, "AAA", "2022K", "Pass") for s in (1, 4, 5)], "id_student long, code_module string, code_presentation string, final_result string")
    left = spark.createDataFrame([(1, "AAA", "2022K", 210)], "id_student long, code_module string, code_presentation string, date_unregistration int")
    timeline = engagement_timeline(info, clicks, left)
    found = {r.id_student: (r.first_active_day, r.last_active_day, r.active_days, r.days_silent_before_unregistration) for r in timeline.collect()}
    assert found == {1: (-65, 200, len(DAYS), 10), 4: (None, None, 0, None), 5: (None, None, 0, None)}
    keys = _aggregate_keys(timeline)
    assert keys and not any("date_interaction" in key for key in keys)


def test_active_days_of_a_week_are_exact_and_never_a_key(spark):
    weekly = weekly_engagement(_clicks(spark, (4, 1, "AAA", "2022K", None, 1)))
    weeks = {(r.week, r.week_active_days, r.week_records, r.active_days_to_date) for r in weekly.where("id_student = 2").collect()}
    assert weeks == {(-10, 2, 4, 2), (-1, 1, 2, 3), (0, 2, 4, 5), (1, 1, 2, 6), (9, 2, 4, 8), (28, 1, 2, 9)}
    assert [r.week_active_days for r in weekly.where("id_student = 4").collect()] == [0]
    keys = _aggregate_keys(weekly)
    assert keys and not any("date_interaction" in key for key in keys)


def test_daily_students_are_exact_and_stored_by_block(spark, scratch_dir):
    more = [(None, 1, "AAA", "2022K", 5, None), (7, 1, "AAA", "2022K", None, 3), (None, 1, "AAA", "2022K", None, 4)]
    _clicks(spark).write.parquet(f"{scratch_dir}/in/a")
    source = lambda: st.read_stream(spark, f"{scratch_dir}/in/*", STUDENT_VLE)
    st.run_until_caught_up(st.daily_parts(source(), f"{scratch_dir}/out"))
    # Three students and five blocks of days, and a total for each day.
    assert spark.read.parquet(f"{scratch_dir}/out/students/batches/0").count() == 3 * 5 + len(DAYS)
    _clicks(spark, *more).write.parquet(f"{scratch_dir}/in/b")
    parts = st.daily_parts(source(), f"{scratch_dir}/out")
    st.run_until_caught_up(parts)
    found = {r.date_interaction: (r.n_records, r.total_clicks, r.n_students) for r in st.daily_result(spark, parts).collect()}
    assert found == {day: (12, 24, 3) for day in DAYS} | {5: (1, None, 0), None: (2, 7, 1)}
