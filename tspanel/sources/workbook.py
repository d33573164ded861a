"""Spreadsheet workbooks (.xlsx) read as Spark DataFrames.

Spark has no workbook source, so the files are read with the ``binaryFile``
source and parsed on executors with ``zipfile`` and ``xml.etree`` inside
``mapInPandas``: shared and inline strings, numbers, booleans and sparse
cells.  Parallelism is one task per file split of the listing, and every
cell comes out as text tagged with its file, sheet, row and column, to be
cast natively afterwards.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
CELL_SCHEMA = "path STRING, sheet STRING, row INT, col INT, value STRING"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(el: ET.Element | None) -> str:
    if el is None:
        return ""
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(path: str, content: bytes, only: str | None = None) -> Iterator[tuple[str, str, int, int, str | None]]:
    """Every non-empty cell of every sheet of one workbook, or of the sheet
    named ``only``; the members of other sheets are then not even unpacked."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    rels = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS):
            target = rel.get("Target", "")
            target = target.lstrip("/")
            rels[rel.get("Id")] = target if target.startswith("xl/") else f"xl/{target}"
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    for sheet in wb.findall("m:sheets/m:sheet", _NS):
        name = sheet.get("name")
        if only is not None and name != only:
            continue
        target = rels.get(sheet.get(f"{{{_NS['r']}}}id"))
        if not target or target not in names:
            continue
        root = ET.fromstring(zf.read(target))
        for r_i, row in enumerate(root.findall("m:sheetData/m:row", _NS), start=1):
            row_no = int(row.get("r", r_i))
            for c_i, cell in enumerate(row.findall("m:c", _NS), start=1):
                ref = cell.get("r")
                m = _REF.match(ref) if ref else None
                col_no = _col_index(m.group(1)) if m else c_i
                if m:
                    row_no = int(m.group(2))
                kind = cell.get("t", "n")
                v = cell.find("m:v", _NS)
                if kind == "s":
                    value = shared[int(v.text)] if v is not None and v.text is not None else None
                elif kind == "inlineStr":
                    value = _text(cell.find("m:is", _NS))
                elif kind == "b":
                    value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                else:
                    value = None if v is None else v.text
                if value is not None:
                    yield path, name, row_no, col_no, value


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx", sheet: str | None = None) -> DataFrame:
    """All cells of all workbooks under ``path``: path, sheet, row, col, value.

    With ``sheet``, only the sheet of exactly that name is read; workbooks
    without it give no rows."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["path"], pdf["content"]):
                rows = workbook_cells(name, bytes(content), sheet)
                yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "value"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInPandas(parse, CELL_SCHEMA)


def sheet_table(cells: DataFrame, columns: Sequence[str], header_row: int = 1) -> DataFrame:
    """Rows below the header as one table with the named ``columns`` (text),
    tagged by path and sheet; header names are matched exactly and a cell
    absent from a sparse row is null."""
    headers = cells.where(F.col("row") == header_row).select("path", "sheet", "col", F.col("value").alias("_name"))
    body = cells.where(F.col("row") > header_row).join(headers, ["path", "sheet", "col"])
    return body.groupBy("path", "sheet", "row").pivot("_name", list(columns)).agg(F.first("value"))
