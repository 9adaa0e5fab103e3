"""Early-outcome features against a plain recount, approximate jobs against exact ones, odd CSV text."""

import bisect
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators import models as md
from coursepulse.plans import eda, enrolment
from coursepulse.schemas import K
from coursepulse.sources.csv_load import load_typed_csv, write_csv
from coursepulse.sources.tables import read_table
from coursepulse.streaming.upsert import AnalyticTableUpsert


def test_site_estimates_are_within_five_percent(spark, sf01):
    exact = enrolment.activity_agg(spark, sf01).withColumnRenamed("vle_sitios", "exact")
    both = eda.approx_activity_agg(spark, sf01).join(exact, [*K, "vle_interacciones"])
    assert both.count() == exact.count()
    assert both.where("abs(vle_sitios - exact) > 0.05 * exact").count() == 0


def test_quantile_ranks_are_within_one_percent(spark, sf01):
    table = enrolment.analytic_table(spark, sf01).select("vle_total_clics", "score_medio").toPandas()
    for r in eda.approx_score_quantiles(spark, sf01).collect():
        values = sorted(table[r.column_name].dropna())
        n = len(values)
        assert bisect.bisect_left(values, r.value) + 1 - 0.01 * n <= r.p * n + 1 and bisect.bisect_right(values, r.value) >= (r.p - 0.01) * n


def test_csv_keeps_empty_text_nulls_and_line_breaks(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("t", T.StringType())])
    # Texts made up for this test.
    rows = spark.createDataFrame([(1, ""), (2, None), (3, 'a\n"b", c'), (4, " x "), (None, "y")], schema)
    root = tempfile.mkdtemp(prefix="csv-")
    write_csv(rows, f"{root}/in/t")
    counts = load_typed_csv(spark, f"{root}/in", f"{root}/out", {"t": schema}).first()
    assert (counts.rows_read, counts.rows_written, counts.rows_rejected) == (5, 5, 0)
    assert set(spark.read.parquet(f"{root}/out/t.parquet").collect()) == set(rows.collect())


def test_upsert_takes_batches_of_one_kind(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ["student_info", "student_registration", "student_vle", "student_assessment", "assessments"]}
    ups = AnalyticTableUpsert(spark, tempfile.mkdtemp(prefix="upsert-"), t["student_info"], t["student_registration"], t["assessments"])
    ups.apply(0, t["student_vle"], t["student_assessment"].limit(0))
    assert ups.current().agg(F.sum("n_evaluaciones")).first()[0] is None
    ups.apply(1, t["student_vle"].limit(0), t["student_assessment"])
    full = enrolment.analytic_table(spark, sf001).select(*ups.current().columns)
    assert ups.merged_batches() == {0, 1}
    assert full.exceptAll(ups.current()).count() == ups.current().exceptAll(full).count() == 0
