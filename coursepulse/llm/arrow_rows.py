"""Python work on whole texts and lists, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

SLICE_BYTES = 1 << 18


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with at most ``limit`` bytes in ``column``, or a single longer row."""
    values = batch.column(column)
    sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    width = 4 if pa.types.is_list(values.type) else 1
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) * width
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_rows(docs: DataFrame, inputs: list[str], start: Callable[[], Callable[..., list[pa.Array]]], schema: str) -> DataFrame:
    """``docs`` with the columns of ``schema``, worked out in Python, in place of the columns ``inputs``.

    ``start`` runs once in each task. What it returns takes the inputs of a slice, texts as
    UTF-8 bytes, and gives an array for each new column. Each input travels to Python
    once, and no more than a slice's results are held there. Other columns of
    ``docs`` that have a new column's name are replaced.
    """
    added = StructType.fromDDL(schema)
    replaced = {name.lower() for name in [*inputs, *added.names]}
    others = [c for c in docs.columns if c.lower() not in replaced]
    # A struct needs a field, and there may be no other column.
    row = F.struct(F.lit(True).alias(" "), *[F.col(f"`{c}`") for c in others])
    kinds = {f.name.lower(): f.dataType for f in docs.schema}
    given = [F.col(f"`{c}`").cast("binary") if isinstance(kinds[c.lower()], StringType) else F.col(f"`{c}`") for c in inputs]
    packed = docs.select(row.alias("row"), *[c.alias(f"in{i}") for i, c in enumerate(given)])

    def run(batches):
        work = start()
        for batch in batches:
            for part in slices(batch, "in0"):
                yield pa.RecordBatch.from_arrays([part.column(0), *work(*part.columns[1:])], ["row", *added.names])

    out = packed.mapInArrow(run, StructType([packed.schema["row"], *added]))
    return out.select(*[F.col("row").getField(c).alias(c) for c in others], *[F.col(f"`{c}`") for c in added.names])
