"""Partitioned reads of the source tables from a relational database over JDBC.

A table is split into ``num_partitions`` range queries on a numeric column
(typically ``id_student`` or ``id_assessment``), so the read runs as parallel
tasks instead of one connection streaming the whole table. Column pruning and
simple filters are pushed into the generated queries by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.schemas import ALL_TABLES


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` over JDBC and cast it to the declared schema when one exists.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries; bounds only shape the ranges, rows
    outside them are still read.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    schema = ALL_TABLES.get(table)
    if schema is None:
        return df
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields if f.name.lower() in lower])
