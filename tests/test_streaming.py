"""Streaming aggregates: a restart resumes without loss or double counting."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coursepulse.operators.enrolment import activity_agg
from coursepulse.schemas import K, STUDENT_VLE
from coursepulse.streaming import aggregates as st
from coursepulse.streaming.batches import BatchTable, latest_by
from coursepulse.streaming.upsert import AnalyticTableUpsert
from coursepulse.operators.enrolment import analytic_table
from coursepulse.sources.tables import read_table


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_resumes_exactly(spark, sf001):
    clicks = read_table(spark, sf001, "student_vle")
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    parts = clicks.randomSplit([0.25, 0.25, 0.25, 0.25], seed=1)
    for i, p in enumerate(parts[:2]):
        p.write.parquet(os.path.join(landing, f"part{i}"))
    src = st.read_stream(spark, os.path.join(landing, "*"), STUDENT_VLE, max_files_per_trigger=1)
    jobs = st.activity_parts(src, os.path.join(root, "out"))
    st.run_until_caught_up(jobs)
    for i, p in enumerate(parts[2:], start=2):
        p.write.parquet(os.path.join(landing, f"part{i}"))
    # a new run on the same checkpoints picks up only the new files
    src = st.read_stream(spark, os.path.join(landing, "*"), STUDENT_VLE, max_files_per_trigger=1)
    jobs = st.activity_parts(src, os.path.join(root, "out"))
    st.run_until_caught_up(jobs)
    _same(st.activity_result(spark, jobs), activity_agg(clicks))


def test_upsert_matches_full_build_and_replays(spark, sf001):
    names = ["student_info", "student_registration", "student_vle", "student_assessment",
             "assessments"]
    t = {n: read_table(spark, sf001, n) for n in names}
    ups = AnalyticTableUpsert(spark, tempfile.mkdtemp(prefix="upsert-"), t["student_info"],
                              t["student_registration"], t["assessments"])
    clicks = t["student_vle"].randomSplit([0.5, 0.5], seed=2)
    subs = t["student_assessment"].randomSplit([0.5, 0.5], seed=2)
    ups.apply(0, clicks[0], subs[0])
    ups.apply(1, clicks[1], subs[1])
    before = ups.current().collect()
    ups.apply(1, clicks[1], subs[1])
    assert sorted(before) == sorted(ups.current().collect())
    full = analytic_table(*[t[n] for n in names]).table
    _same(ups.current(), full.select(*ups.current().columns))


def test_batches_replay_recover_and_merge(spark, scratch_dir):
    def rows(*values):
        return spark.createDataFrame(values, "k int, v int")

    def now():
        return sorted((r.k, r.v) for r in table.rows(spark).collect())

    table = BatchTable(scratch_dir, rows((1, 1)).schema, latest_by(["k"]), merge_every=2)
    assert now() == []
    table.write(rows((1, 10), (2, 20), (3, 30)), 0)
    table.write(rows((2, 25), (4, 40)), 1)
    table.write(rows((2, 25), (4, 40)), 1)  # replayed
    assert now() == [(1, 10), (2, 25), (3, 30), (4, 40)]
    # A write that broke off has no success marker. It doesn't count until it is replayed.
    rows((1, 11)).withColumn("batch", F.lit(2).cast("long")).write.parquet(f"{scratch_dir}/batches/2")
    os.rename(f"{scratch_dir}/batches/2/_SUCCESS", f"{scratch_dir}/batches/2/_unfinished")
    assert now() == [(1, 10), (2, 25), (3, 30), (4, 40)]
    for batch in range(2, 12):
        table.write(rows((1, batch), (None, batch)), batch)
    assert set(map(tuple, table.rows(spark).select("k", "v").collect())) == {(None, 11), (1, 11), (2, 25), (3, 30), (4, 40)}
    merged = [int(d) for d in os.listdir(f"{scratch_dir}/merged")]
    assert max(merged) >= 8 and len(merged) <= 2
    # A batch that has been merged changes nothing when it is replayed.
    table.write(rows((4, 0)), max(merged))
    assert (4, 40) in set(map(tuple, table.rows(spark).select("k", "v").collect()))


def test_a_small_batch_writes_little_after_a_long_history(spark, sf001, scratch_dir):
    names = ["student_info", "student_registration", "assessments", "student_vle", "student_assessment"]
    info, registration, assessments, clicks, submissions = [read_table(spark, sf001, n) for n in names]
    ups = AnalyticTableUpsert(spark, scratch_dir, info, registration, assessments)
    ups.apply(0, clicks, submissions)
    one = clicks.limit(1)
    before = {r.vle_total_clics for r in ups.current().join(one.select(*K), K).collect()}
    ups.apply(1, one, submissions.limit(0))
    assert spark.read.parquet(f"{scratch_dir}/clicks/batches/1").count() == 1
    after = {r.vle_total_clics for r in ups.current().join(one.select(*K), K).collect()}
    assert after == {n + one.first().sum_click for n in before}
    with pytest.raises(ValueError):
        ups.apply(-1, one, submissions)


def test_streams_keep_no_state_between_batches(spark, sf001, scratch_dir):
    clicks = st.read_stream(spark, st.stream_path(sf001, "student_vle"), STUDENT_VLE)
    for parts in (st.activity_parts(clicks, f"{scratch_dir}/activity"), st.daily_parts(clicks, f"{scratch_dir}/daily")):
        st.run_until_caught_up(parts)
        for part in parts:
            assert not os.path.exists(f"{part.folder}/{part.name}/checkpoint/state")
            assert spark.read.parquet(f"{part.folder}/{part.name}/batches/0").count() > 0
