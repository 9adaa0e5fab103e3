"""Parallel ingest of spreadsheet workbooks (.xlsx) into tables.

A directory of workbooks is read as binary files; each task parses the files it
was given with the standard library (an .xlsx file is a zip of XML parts) and
emits the cells of the named sheets as rows. Work spreads over files, and no
workbook content passes through the driver. Rows stream out of a sheet's XML in
batches, so a task holds the packed file, its table of shared texts and one batch.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes spreadsheets use for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text(el) -> str:
    return _unescape("".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t")))


def _elements(part, tag: str) -> Iterator[ET.Element]:
    """Each element of a name as soon as it is complete; what has been read is let go of."""
    reader = ET.iterparse(part, ("start", "end"))
    parents = []
    for event, el in reader:
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == f"{{{_NS['m']}}}{tag}":
            yield el
            parents[-1].clear()


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return _text(cell.find("m:is", _NS))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    return shared[int(v.text)] if kind == "s" else v.text


def sheet_rows(data: bytes) -> Iterator[tuple[str, int, dict[int, str | None]]]:
    """Sheet name, row number and cell texts by column number of every row, both from 0."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as part:
            shared = [_text(si) for si in _elements(part, "si")]
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        with zf.open(target if target.startswith("xl/") else f"xl/{target}") as part:
            for row in _elements(part, "row"):
                cells = [(_CELL.match(c.get("r")).groups(), _cell_text(c, shared)) for c in row.findall("m:c", _NS)]
                if cells:
                    yield sheet.get("name"), int(cells[0][0][1]) - 1, {_col_index(letters): value for (letters, _), value in cells}


def sheet_records(data: bytes) -> Iterator[tuple[str, int, dict[str, str | None]]]:
    """Sheet name, number and cells by column title of every row below a sheet's first.

    Rows that a sheet leaves out between others are rows without values.
    """
    current, header, following = None, {}, 0
    for sheet, number, cells in sheet_rows(data):
        if sheet != current:
            current, following = sheet, 1
            header = {i: title for i, title in cells.items() if title is not None} if number == 0 else {}
            if number == 0:
                continue
        for i in range(following, number + 1):
            values = cells if i == number else {}
            yield sheet, i - 1, {title: values.get(column) for column, title in header.items()}
        following = number + 1


_CELLS_SCHEMA = "sheet string, file_name string, row_index long, cells map<string,string>"


_BATCH_ROWS = 5_000


def _explode_workbooks(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            file_name = path.rsplit("/", 1)[-1]
            records = ((sheet, file_name, i, cells) for sheet, i, cells in sheet_records(bytes(content)))
            while rows := list(islice(records, _BATCH_ROWS)):
                yield pd.DataFrame(rows, columns=["sheet", "file_name", "row_index", "cells"])


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data row of every sheet: sheet, file, row index and cell map."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "content").mapInPandas(_explode_workbooks, _CELLS_SCHEMA)


def typed_sheet(cells: DataFrame, sheet: str, schema: T.StructType) -> DataFrame:
    """The rows of one sheet with the declared column types; empty cells are null."""
    rows = cells.where(F.col("sheet") == sheet)
    cols = []
    for f in schema.fields:
        text = F.col("cells")[f.name]
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            cols.append(F.coalesce(text.try_cast(f.dataType),
                                   text.try_cast("double").cast(f.dataType)).alias(f.name))
        else:
            cols.append(text.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def ingest_workbooks(spark: SparkSession, folder: str, out_root: str,
                     sheets: dict[str, tuple[str, T.StructType]]) -> DataFrame:
    """Write one table per sheet and report rows read per sheet and file.

    ``sheets`` maps an output table name to (sheet name, declared schema).
    """
    staged = f"{out_root.rstrip('/')}/_cells"
    workbook_cells(spark, folder).write.mode("overwrite").parquet(staged)
    cells = spark.read.parquet(staged)
    for table, (sheet, schema) in sheets.items():
        typed_sheet(cells, sheet, schema).write.mode("overwrite") \
            .parquet(f"{out_root.rstrip('/')}/{table}.parquet")
    names = {sheet: table for table, (sheet, _) in sheets.items()}
    mapping = F.create_map(*[x for s, t in names.items() for x in (F.lit(s), F.lit(t))])
    return (cells.where(F.col("sheet").isin(*names))
            .groupBy(F.element_at(mapping, F.col("sheet")).alias("sheet"), "file_name")
            .agg(F.count(F.lit(1)).alias("n_rows")))
