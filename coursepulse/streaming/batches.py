"""Tables that grow by numbered batches and are put together when they are read.

Writing a batch costs what the batch holds, whatever has come before. Now and then the
batches so far are merged into one folder, so reading stays cheap too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.session import delete_path, finished_folders


class BatchTable:
    """Rows of batches with ascending numbers, which ``merge`` turns into the table.

    ``merge`` takes rows with their ``batch`` and returns fewer with the same columns. It must not
    matter whether some of the rows were merged before. A batch written twice counts once.

    Below ``path``, ``batches/<number>`` holds one batch and ``merged/<number>`` all up to that
    one. Only finished folders are read. What a merge replaces is deleted at the next merge, so
    that readers can finish, and only if this object has written it.
    """

    def __init__(self, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], merge_every: int = 100):
        self.path = path.rstrip("/")
        self.schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        self.merge = merge
        self.merge_every = merge_every
        self._written: list[str] = []
        self._replaced: list[str] = []

    def _folders(self, spark: SparkSession, upto: int | None = None) -> tuple[int, list[str]]:
        """The last merged number (-1: none), and the folders to read."""
        merged = max(finished_folders(spark, f"{self.path}/merged"), default=-1)
        waiting = [b for b in finished_folders(spark, f"{self.path}/batches") if b > merged and (upto is None or b <= upto)]
        return merged, [f"{self.path}/merged/{merged}"] * (merged >= 0) + [f"{self.path}/batches/{b}" for b in sorted(waiting)]

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(folder)
        self._written.append(folder)

    def write(self, rows: DataFrame, batch: int) -> None:
        """Add a batch. One that has been merged already is left as it is."""
        spark = rows.sparkSession
        merged, folders = self._folders(spark, batch - 1)
        if batch <= merged:
            return
        if len(folders) > self.merge_every:
            self._write(self.rows(spark, batch - 1), f"{self.path}/merged/{batch - 1}")
            for folder in self._replaced:
                delete_path(spark, folder)
            self._replaced = [f for f in folders if f in self._written]
            self._written = [f for f in self._written if f not in folders]
        self._write(rows.withColumn("batch", F.lit(batch).cast("long")), f"{self.path}/batches/{batch}")

    def rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The merged table, of all batches or those ``upto`` a number."""
        folders = self._folders(spark, upto)[1]
        stored = spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)
        return self.merge(stored)


def latest_by(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rows to the last one of each key."""
    def merge(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "batch").alias("last"))
        return last.select(*keys, "last.*")
    return merge


def sums_by(keys: list[str], flags: tuple[str, ...] = ()) -> Callable[[DataFrame], DataFrame]:
    """Merge rows to one for each key, with the sums of all other columns, or all bits set in any of them for ``flags``."""
    def merge(rows: DataFrame) -> DataFrame:
        summed = [(F.bit_or if c in flags else F.sum)(c).alias(c) for c in rows.columns if c not in [*keys, "batch"]]
        return rows.groupBy(*keys).agg(*summed, F.max("batch").alias("batch"))
    return merge
