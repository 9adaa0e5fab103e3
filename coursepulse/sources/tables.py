"""Typed reads of the source tables.

Tables live as ``<base>/<name>.parquet``. Each read applies the declared schema,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.schemas import ALL_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Read one table with its declared schema (or ``schema`` when given)."""
    schema = schema if schema is not None else ALL_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}
