"""Source-table profiling and validation.

Each check returns a DataFrame instead of printing, so a caller can gate a run
on it, store it, or show it. Row counts and group counts run as distributed
aggregates; only table metadata (names, column lists) lives on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.schemas import K, OUTCOME_ORDER, PRIMARY_KEYS


@dataclass(frozen=True)
class SourceTable:
    """A named table as found in storage: its frame, or why it could not be read."""
    name: str
    df: DataFrame | None
    error: str | None = None


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_inventory(tables: list[SourceTable]) -> DataFrame:
    """Row and column count of every readable table, in one job."""
    return _union([t.df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(t.name).alias("table_name"), "n_rows",
                           F.lit(len(t.df.columns)).cast("int").alias("n_columns"))
                   for t in tables if t.df is not None])


CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
])


def column_catalog(spark: SparkSession, tables: list[SourceTable]) -> DataFrame:
    """Name, 1-based position and Spark type name of every column."""
    rows = [(t.name, f.name, i + 1, f.dataType.simpleString())
            for t in tables if t.df is not None
            for i, f in enumerate(t.df.schema.fields)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def row_json(df: DataFrame) -> F.Column:
    """The row as a JSON object; null values are written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"ignoreNullFields": "false"})


SAMPLE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_json", T.StringType()),
    T.StructField("error", T.StringType()),
])


def table_sample(spark: SparkSession, tables: list[SourceTable], n: int = 2) -> DataFrame:
    """Up to ``n`` rows of each table as JSON; a failed read becomes an error row."""
    rows = []
    for t in tables:
        if t.df is None:
            rows.append((t.name, None, t.error))
            continue
        try:
            got = t.df.select(row_json(t.df).alias("j")).limit(n).collect()
            rows.extend((t.name, r["j"], None) for r in got)
        except Exception as exc:  # the table is reported, not fatal
            rows.append((t.name, None, f"{type(exc).__name__}: {str(exc)[:500]}"))
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


INSPECTION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_columns", T.IntegerType()),
    T.StructField("column_names", T.ArrayType(T.StringType())),
    T.StructField("sample", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def database_inspection(spark: SparkSession, tables: list[SourceTable], n: int = 2) -> DataFrame:
    """Row and column counts, column names and sample rows of every table.

    A table that cannot be read yields a row with ``error`` set and the other
    fields null; the job still succeeds. Each table costs one count and one
    bounded sample read.
    """
    rows = []
    for t in tables:
        if t.df is None:
            rows.append((t.name, None, None, None, None, t.error))
            continue
        try:
            n_rows = t.df.count()
            sample = [r["j"] for r in t.df.select(row_json(t.df).alias("j")).limit(n).collect()]
            rows.append((t.name, n_rows, len(t.df.columns), list(t.df.columns), sample, None))
        except Exception as exc:  # the table is reported, not fatal
            rows.append((t.name, None, None, None, None,
                         f"{type(exc).__name__}: {str(exc)[:500]}"))
    return spark.createDataFrame(rows, INSPECTION_SCHEMA)


CONTRACT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("passed", T.BooleanType()),
])


def schema_contract(spark: SparkSession, tables: list[SourceTable],
                    required: dict[str, list[str]]) -> DataFrame:
    """Each required table must exist, have rows and hold every required column.

    Extra columns and column types are ignored; names compare exactly.
    """
    by_name = {t.name: t for t in tables}
    frames = []
    absent = []
    for name, cols in required.items():
        t = by_name.get(name)
        if t is None or t.df is None:
            absent.append((name, False, None, sorted(cols), False))
            continue
        missing = sorted(set(cols) - set(t.df.columns))
        frames.append(
            t.df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "n_rows",
                F.array(*[F.lit(c) for c in missing]).cast("array<string>")
                 .alias("missing_columns"),
                ((F.col("n_rows") > 0) & F.lit(not missing)).alias("passed")))
    if absent:
        frames.append(spark.createDataFrame(absent, CONTRACT_SCHEMA))
    return _union(frames)


def class_distribution(student_info: DataFrame) -> DataFrame:
    """Raw outcome counts, largest first; null is its own group.

    The window runs over the aggregated distinct values only, never over rows.
    """
    counts = student_info.groupBy("final_result").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc_nulls_last("final_result"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def required_classes(spark: SparkSession, student_info: DataFrame,
                     required=OUTCOME_ORDER) -> DataFrame:
    """Required outcomes that never occur as an exact value."""
    expected = spark.createDataFrame([(c,) for c in required], "final_result string")
    observed = student_info.select("final_result").where(F.col("final_result").isin(*required))
    return expected.join(observed.distinct(), "final_result", "left_anti")


VALIDATION_SCHEMA = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("problem", T.BooleanType()),
])


def database_validation(spark: SparkSession, tables: list[SourceTable],
                        required: dict[str, list[str]],
                        outcomes=OUTCOME_ORDER) -> DataFrame:
    """Gate a run: tables present, non-empty and complete; all outcomes occur.

    One row per required table plus one for the outcome classes (only when the
    enrolment table exists); ``n_problems`` repeats the number of failing rows.
    """
    contract = schema_contract(spark, tables, required).select(
        F.col("table_name").alias("subject"), "n_rows",
        F.col("missing_columns").alias("missing"), (~F.col("passed")).alias("problem"))
    parts = [contract]
    info = next((t for t in tables if t.name == "student_info" and t.df is not None), None)
    if info is not None:
        known = info.df if "final_result" in info.df.columns else info.df.withColumn("final_result", F.lit(None).cast("string"))
        present = known.where(F.col("final_result").isNotNull()).agg(
            F.countDistinct("final_result").alias("n_rows"),
            F.collect_set(F.when(F.col("final_result").isin(*outcomes),
                                 F.col("final_result"))).alias("seen"))
        wanted = F.array(*[F.lit(c) for c in sorted(outcomes)])
        parts.append(present.select(
            F.lit("final_result").alias("subject"), "n_rows",
            F.array_sort(F.array_except(wanted, F.col("seen"))).alias("missing"),
            (F.size(F.array_except(wanted, F.col("seen"))) > 0).alias("problem")))
    out = _union(parts)
    total = Window.partitionBy()
    return out.withColumn("n_problems",
                          F.sum(F.col("problem").cast("int")).over(total).cast("int"))


class ValidationFailed(RuntimeError):
    pass


def validation_gate(report: DataFrame) -> int:
    """Raise when the validation report counts any problem; else return 0."""
    failing = report.where(F.col("problem")).select("subject").collect()
    if failing:
        raise ValidationFailed("source validation failed: " +
                               ", ".join(r["subject"] for r in failing))
    return 0


def key_violations(tables: list[SourceTable], keys: dict[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    """Key values held by more than one row, or with a null part."""
    frames = []
    for t in tables:
        if t.df is None or t.name not in keys:
            continue
        cols = keys[t.name]
        counts = t.df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        frames.append(counts.where((F.col("n") > 1) | any_null).select(
            F.lit(t.name).alias("table_name"),
            F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                               for c in cols]).alias("key_text"),
            "n"))
    return _union(frames)


# (check name, child table, parent table, key columns)
REFERENCE_CHECKS = [
    ("submission_assessment", "student_assessment", "assessments", ["id_assessment"]),
    ("click_site", "student_vle", "vle", ["id_site"]),
    ("click_enrolment", "student_vle", "student_info", K),
    ("registration_enrolment", "student_registration", "student_info", K),
    ("enrolment_course", "student_info", "courses", ["code_module", "code_presentation"]),
]


def referential_orphans(tables: dict[str, DataFrame], checks=REFERENCE_CHECKS) -> DataFrame:
    """Child rows whose reference finds no parent, per check.

    Parents are reduced to distinct keys first; the planner broadcasts those that
    turn out small.
    """
    frames = []
    for name, child, parent, cols in checks:
        keys = tables[parent].select(*cols).distinct().withColumn("_hit", F.lit(True))
        joined = tables[child].select(*cols).join(keys, cols, "left")
        frames.append(joined.agg(
            F.count(F.lit(1)).alias("n_checked"),
            F.count_if(F.col("_hit").isNull()).alias("n_orphans"))
            .select(F.lit(name).alias("check_name"), "n_checked", "n_orphans",
                    F.try_divide(F.col("n_orphans").cast("double"), F.col("n_checked"))
                     .alias("orphan_share")))
    return _union(frames)


def repeated_rows(tables: list[SourceTable]) -> DataFrame:
    """Exact repeated rows per table: all rows, distinct rows, largest copy count.

    Grouping on every column combines copies map-side, so a group of copies
    holding much of a table is reduced before the shuffle.
    """
    frames = []
    for t in tables:
        if t.df is None:
            continue
        groups = t.df.groupBy(*t.df.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(groups.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.coalesce(F.max("copies"), F.lit(0)).cast("bigint").alias("max_copies"))
            .select(F.lit(t.name).alias("table_name"), "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
                    "max_copies"))
    return _union(frames)
