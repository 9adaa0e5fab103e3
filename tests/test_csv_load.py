"""CSV files with line breaks inside fields, cut into many ranges."""

import csv

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.sources.csv_load import load_typed_csv, read_typed_csv

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("t", T.StringType()), T.StructField("u", T.StringType())])


@pytest.fixture()
def small_ranges(spark):
    """Ranges of 2 kB, so that a small file is read by many tasks."""
    names = {"spark.sql.files.maxPartitionBytes": "2048", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(["n", "t", "u"])
        writer.writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_over_several_lines_are_read_in_ranges(spark, tmp_path, small_ranges, end):
    # Texts made up for this test. The one of 9,000 characters spans several whole ranges.
    texts = ["plain", 'said "no"\nand left', "a,b\n\n\nc", "\n", '"\n"', "x\ry", "é\n" * 3000, "n,t,u", '","\n","']
    rows = [(i, texts[i % len(texts)] if i % 100 else texts[6], texts[i * 7 % 6]) for i in range(700)]
    (tmp_path / "t").mkdir()
    write(tmp_path / "t" / "a.csv", rows[:500], end)
    write(tmp_path / "t" / "b.csv", rows[500:], end)
    read = read_typed_csv(spark, str(tmp_path / "t"), SCHEMA)
    assert read.where("_corrupt_record is not null").count() == 0
    assert sorted(tuple(r)[:3] for r in read.collect()) == rows
    assert spark.read.text(str(tmp_path / "t")).rdd.getNumPartitions() > 20


def test_rows_that_do_not_parse_are_set_aside(spark, tmp_path):
    (tmp_path / "in" / "t").mkdir(parents=True)
    (tmp_path / "in" / "t" / "a.csv").write_text('n,t,u\n1,"a\nb",c\nx,d,"e\nf"\n2,,""\n', encoding="utf-8")
    counts = load_typed_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), {"t": SCHEMA}).first()
    assert (counts.rows_read, counts.rows_written, counts.rows_rejected) == (3, 2, 1)
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "t.parquet")).collect()} == {(1, "a\nb", "c"), (2, None, "")}
    rejected = spark.read.parquet(str(tmp_path / "out" / "_rejected" / "t"))
    assert rejected.select(F.col("_corrupt_record")).first()[0] == 'x,d,"e\nf"'


def test_quotes_that_do_not_pair_up(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,t,u\n1,5" pipe,a\n2,b,"c\nd"\n', encoding="utf-8")
    read = read_typed_csv(spark, str(tmp_path), SCHEMA)
    assert sorted(tuple(r)[:3] for r in read.collect()) == [(1, '5" pipe', "a"), (2, "b", "c\nd")]
