"""Typed load of header CSV files into columnar tables.

Files are read with the declared schema (never inferred) in permissive mode with
a corrupt-record column, so rows that do not parse are counted and set aside
rather than failing the load or silently turning into nulls.

A quoted field may hold line breaks, so where a record begins depends on all quotes before
it. They are counted per range of a file first; then every range can be read by
a task of its own, however large the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect shared by writer and reader: header row, double-quote quoting and
# escaping, empty field = null, quoted empty field = empty text, and fields may
# span lines (outcomes can carry newlines).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_CORRUPT = "_corrupt_record"
# What the reader gives for a quoted empty field, to tell it from a null.
_EMPTY = "\u0000empty"

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files with the range they lie in and ``n``, which ascends within a range.

    ``odd`` is 1 where a line's quotes open a field without closing it, or close an earlier one.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                        F.monotonically_increasing_id().alias("n"), (F.regexp_count("value", F.lit('"')) % 2).alias("odd"))


def _records(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """The text of each record after the header, joined from its lines.

    ``ranges`` has the number of ``odd`` lines of each range. With an even number of them before it, a
    line begins a record; only records of several lines are grouped.
    """
    in_file, in_range = Window.partitionBy("file").orderBy("start"), Window.partitionBy("file", "start").orderBy("n")
    earlier = ranges.select("file", "start", (F.sum("odd").over(in_file) - F.col("odd")).alias("earlier"))
    lines = lines.join(earlier, ["file", "start"]).withColumns({
        "before": F.col("earlier") + F.sum("odd").over(in_range) - F.col("odd"),
        "header": (F.col("start") == 0) & (F.row_number().over(in_range) == 1)}).where("not header")
    in_one_line = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    parts = lines.where(~in_one_line).groupBy("file", F.floor(F.col("before") / 2).alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("start", "n", "value"))).alias("lines"))
    joined = parts.select(F.array_join("lines.value", "\n").alias("value"))
    records = lines.where(in_one_line).select("value").unionByName(joined)
    return records.select(F.regexp_replace("value", "\r$", "").alias("value")).where("value <> ''")


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files under ``path`` with ``schema`` plus a corrupt-record column.

    Files without line breaks inside fields go straight to Spark's reader. If a file's quotes
    don't pair up, nobody can tell from a part of it where records begin, so each file is read by one task.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    options = {**CSV_OPTIONS, "mode": "PERMISSIVE", "emptyValue": _EMPTY, "columnNameOfCorruptRecord": _CORRUPT}
    lines = _lines(spark, path)
    ranges = lines.groupBy("file", "start").agg(F.sum("odd").alias("odd"), F.max(F.col("value").rlike("(?s)\r.")).alias("returns"))
    ranges = ranges.persist()
    files = ranges.groupBy("file").agg(F.sum("odd").alias("odd"), F.max("returns").alias("returns"))
    found = files.agg(F.max(F.col("odd") % 2).alias("unpaired"), F.max((F.col("odd") > 0) | F.col("returns")).alias("breaks")).first()
    if found.breaks and not found.unpaired:
        declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_corrupt.fields)
        parsed = F.from_csv("value", declared, {**options, "multiLine": "true"})
        rows = _records(lines, ranges).select(parsed.alias("row")).select("row.*")
    else:
        rows = spark.read.options(**options).option("multiLine", bool(found.breaks)).schema(with_corrupt).csv(path)
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def load_typed_csv(spark: SparkSession, csv_root: str, out_root: str,
                   schemas: dict[str, T.StructType]) -> DataFrame:
    """Load ``<csv_root>/<table>/`` into ``<out_root>/<table>.parquet`` per table.

    Each table is written once, replacing earlier output; parsed rows go to the
    table and rejected rows to ``<out_root>/_rejected/<table>``. The result has
    one row per table with rows read, written and rejected, counted from the
    written data.
    """
    results = []
    for name, schema in schemas.items():
        raw = read_typed_csv(spark, f"{csv_root.rstrip('/')}/{name}", schema)
        # Parse once into storage, then count from what was stored: the
        # corrupt-record column cannot be queried straight off a raw CSV scan.
        staged = f"{out_root.rstrip('/')}/_staged/{name}"
        raw.write.mode("overwrite").parquet(staged)
        parsed = spark.read.parquet(staged)
        good = parsed.where(F.col(_CORRUPT).isNull()).drop(_CORRUPT)
        good.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}.parquet")
        parsed.where(F.col(_CORRUPT).isNotNull()).select(_CORRUPT) \
            .write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/_rejected/{name}")
        written = spark.read.parquet(f"{out_root.rstrip('/')}/{name}.parquet")
        results.append(
            parsed.agg(F.count(F.lit(1)).alias("rows_read"),
                       F.count_if(F.col(_CORRUPT).isNotNull()).alias("rows_rejected"))
            .select(F.lit(name).alias("table_name"), "rows_read",
                    F.lit(written.count()).cast("bigint").alias("rows_written"),
                    "rows_rejected"))
    return reduce(DataFrame.unionByName, results)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV parts in the dialect ``read_typed_csv`` expects."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)
