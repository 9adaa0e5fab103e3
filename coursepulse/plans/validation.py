"""Validation and inspection jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import validation as v
from coursepulse.schemas import ALL_TABLES, DATABASE_TABLES
from coursepulse.sources.tables import table_path

INSPECTED = list(ALL_TABLES)
REQUIRED_COLUMNS = {name: [f.name for f in schema.fields]
                    for name, schema in DATABASE_TABLES.items()}


def open_tables(spark: SparkSession, base: str, names=INSPECTED) -> list[v.SourceTable]:
    """Open each table with the schema stored in its files; record failures."""
    out = []
    for name in names:
        try:
            out.append(v.SourceTable(name, spark.read.parquet(table_path(base, name))))
        except Exception as exc:  # an unreadable table is reported by the checks
            out.append(v.SourceTable(name, None, f"{type(exc).__name__}: {str(exc)[:500]}"))
    return out


def table_inventory(spark: SparkSession, base: str) -> DataFrame:
    return v.table_inventory(open_tables(spark, base))


def column_catalog(spark: SparkSession, base: str) -> DataFrame:
    return v.column_catalog(spark, open_tables(spark, base))


def table_sample(spark: SparkSession, base: str) -> DataFrame:
    return v.table_sample(spark, open_tables(spark, base))


def database_inspection(spark: SparkSession, base: str) -> DataFrame:
    return v.database_inspection(spark, open_tables(spark, base))


def schema_contract(spark: SparkSession, base: str) -> DataFrame:
    return v.schema_contract(spark, open_tables(spark, base, list(REQUIRED_COLUMNS)),
                             REQUIRED_COLUMNS)


def database_validation(spark: SparkSession, base: str) -> DataFrame:
    return v.database_validation(spark, open_tables(spark, base, list(REQUIRED_COLUMNS)),
                                 REQUIRED_COLUMNS)


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return v.class_distribution(spark.read.parquet(table_path(base, "student_info")))


def required_classes(spark: SparkSession, base: str) -> DataFrame:
    return v.required_classes(spark, spark.read.parquet(table_path(base, "student_info")))


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    return v.key_violations(open_tables(spark, base, list(v.PRIMARY_KEYS)))


def referential_orphans(spark: SparkSession, base: str) -> DataFrame:
    names = {c for check in v.REFERENCE_CHECKS for c in check[1:3]}
    return v.referential_orphans({n: spark.read.parquet(table_path(base, n)) for n in names})


def repeated_rows(spark: SparkSession, base: str) -> DataFrame:
    return v.repeated_rows(open_tables(spark, base))
