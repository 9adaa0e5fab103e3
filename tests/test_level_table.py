"""Indicators of columns with few and with very many levels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.operators import features as fe


def test_sparse_indicators_equal_the_dense_ones(spark):
    values = [("b", "x", 1), ("a", None, 2), ("c", "y", 3), (None, "x", 4), ("B", "", 5), ("b", "z", 6)]
    df = spark.createDataFrame(values, "p string, q string, id int")
    levels = fe.level_table(df, ["p", "q"], {"p": "first", "q": "q"}, 5)
    rows = levels.orderBy("position").collect()
    vocabulary = fe.fit_vocabulary(df, ["p", "q"], {"p": "first", "q": "q"})
    assert [(r.source_column, r.level, r.feature) for r in rows] == vocabulary.features()
    assert [r.position for r in rows] == list(range(5, 5 + len(rows)))
    # Another row, with levels that the table doesn't have.
    more = df.unionByName(spark.createDataFrame([("new", "y", 7)], df.schema))
    sparse = {r.id: r.indicators.toArray() for r in fe.sparse_indicators(more, ["p", "q"], levels).collect()}
    dense = more.select("id", F.array(*[F.coalesce(c, F.lit(0.0)) for c in vocabulary.columns()]).alias("x")).collect()
    assert len(sparse) == 7
    for r in dense:
        np.testing.assert_array_equal(sparse[r.id], r.x)


def test_a_hundred_thousand_levels(spark):
    df = spark.range(100_000).select("id", F.format_string("t%06d", "id").alias("t"), F.lit("same").alias("one"))
    levels = fe.level_table(df, ["t", "one"])
    assert levels.where("position <> cast(substr(level, 2) as int)").count() == 0 and levels.count() == 99_999
    rows = fe.sparse_indicators(df, ["t", "one"], levels).where("id in (0, 1, 99999)").orderBy("id").collect()
    assert [(r.indicators.size, list(r.indicators.indices)) for r in rows] == [(99_999, []), (99_999, [0]), (99_999, [99_998])]


def test_no_levels(spark):
    df = spark.createDataFrame([(1, None)], "id int, t string")
    levels = fe.level_table(df, ["t"])
    assert levels.count() == 0
    assert fe.sparse_indicators(df, ["t"], levels).first().indicators.size == 0


def test_indicators_are_scaled_by_how_often_their_level_occurs(spark):
    rows = [("a", 1.0), ("b", 2.0), ("b", 4.0), ("c", 5.0), (None, 8.0)]
    df = spark.createDataFrame(rows, "kind string, size double")
    fitted = fe.fit_features(df, fe.FeatureSpec(("size",), ("kind",)))
    assert fe.level_shares(df, fitted.vocabulary) == [0.4, 0.2]
    assert fitted.names == ["size", "kind_b", "kind_c"]
    assert fitted.scaler.means == pytest.approx((4.0, 0.4, 0.2))
    assert fitted.scaler.stds == pytest.approx((6**0.5, 0.24**0.5, 0.4))
