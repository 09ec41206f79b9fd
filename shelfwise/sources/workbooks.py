"""Catalog workbooks (Office Open XML spreadsheets) decoded on executors.

Spark has no spreadsheet source, so each workbook is decoded by a small
Python step inside ``mapInPandas``: the file is a zip of XML parts, read
with ``zipfile`` and ``xml.etree``. A workbook cannot be split, so the work
spreads one workbook per row across tasks; everything after decoding (header
binding, typing, per-sheet tables) is ordinary Spark column work.

Cell values follow the file: shared and inline strings give their text
exactly, numbers the digits as written, and formulas their cached value.
Blank cells, cells without a value and empty strings give no row.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Python code of this module runs on executors; ship it by value so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_SCHEMA = "file_name string, sheet string, row_no int, col_no int, value string"

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text_of(node) -> str:
    """Concatenated ``t`` runs of a string item, skipping phonetic runs."""
    if node is None:
        return ""
    parts = []
    for child in node:
        if child.tag == f"{MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{MAIN}r":
            t = child.find(f"{MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _sheet_paths(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    out = []
    for sheet in workbook.iter(f"{MAIN}sheet"):
        target = targets.get(sheet.get(f"{REL}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def decode_workbook(file: BinaryIO, only: str | None = None) -> Iterator[tuple[str, int, int, str]]:
    """Yield (sheet, row_no, col_no, value) for every cell holding a value, of all sheets or of the one named ``only``."""
    book = zipfile.ZipFile(file)
    names = set(book.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        sst = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{MAIN}si")]
    for sheet, path in _sheet_paths(book):
        if path not in names or only not in (None, sheet):
            continue
        with book.open(path) as part:
            row_no, rows = 0, None
            for event, elem in ElementTree.iterparse(part, events=("start", "end")):
                if event == "start":
                    rows = elem if elem.tag == f"{MAIN}sheetData" else rows
                    continue
                if elem.tag != f"{MAIN}row":
                    continue
                row_no = int(elem.get("r") or row_no + 1)
                col_no = 0
                for cell in elem.iter(f"{MAIN}c"):
                    match = _REF.match(cell.get("r") or "")
                    col_no = _column_number(match.group(1)) if match else col_no + 1
                    kind = cell.get("t")
                    v = cell.find(f"{MAIN}v")
                    if kind == "inlineStr":
                        value = _text_of(cell.find(f"{MAIN}is"))
                    elif v is None or v.text is None:
                        continue
                    elif kind == "s":
                        value = shared[int(v.text)]
                    else:
                        value = v.text
                    if value != "":
                        yield sheet, row_no, col_no, value
                rows.clear()  # rows read are freed, however long the sheet


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for file_name, content in zip(batch["file_name"], batch["content"]):
            for sheet, r, c, value in decode_workbook(io.BytesIO(content)):
                rows.append((file_name, sheet, r, c, value))
        yield pd.DataFrame(rows, columns=["file_name", "sheet", "row_no", "col_no", "value"])


def workbook_cells(workbooks: DataFrame) -> DataFrame:
    """One row per non-empty cell of every sheet of every workbook.

    ``workbooks`` has ``file_name`` and ``content`` (the whole file). Rows are
    spread over tasks first so that several workbooks decode in parallel.
    """
    spread = workbooks.select("file_name", "content").repartition("file_name")
    return spread.mapInPandas(_decode_batches, CELL_SCHEMA)


def number(value: Column, kind: str) -> Column:
    as_double = value.try_cast("double")
    if kind == "double":
        return as_double
    # Digits are read as they stand: a double would change ids above 2^53.
    digits = value.rlike(r"^\s*[+-]?[0-9]+\s*$")
    whole = as_double.isNotNull() & (as_double == F.floor(as_double))
    return F.when(digits, value.try_cast(kind)).when(whole, as_double.cast(kind))


def sheet_table(cells: DataFrame, sheet: str, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """A typed table from one sheet: row 1 holds headers, later rows hold data.

    ``columns`` maps an exact header text to (output name, type), where the
    type is ``string``, ``double``, ``int`` or ``bigint``. A blank or absent
    cell is null; rows without any value do not appear. Each cell learns its
    column's header from a window over the sheet's cells of that column, so
    workbooks are decoded once.
    """
    own = cells.where(F.col("sheet") == sheet)
    column = Window.partitionBy("file_name", "col_no")
    with_header = own.select(
        "file_name", "row_no", "value",
        F.max(F.when(F.col("row_no") == 1, F.col("value"))).over(column).alias("_header"),
    ).where(F.col("row_no") > 1)
    picked = [
        F.max(F.when(F.col("_header") == header, F.col("value"))).alias(name)
        for header, (name, _) in columns.items()
    ]
    rows = with_header.groupBy("file_name", "row_no").agg(*picked)
    typed = [
        F.col(name) if kind == "string" else number(F.col(name), kind).alias(name)
        for name, kind in columns.values()
    ]
    return rows.select("file_name", F.col("row_no").cast("int"), *typed)


PRODUCT_SHEET = ("CatSku", {
    "Sku": ("sku_id", "bigint"),
    "Precio": ("price", "double"),
    "Costo": ("unit_cost", "double"),
    "TiempoVida": ("shelf_life_days", "int"),
    "TamañoSurtido": ("pack_size", "int"),
})
STORE_SHEET = ("CatLoc", {
    "LOC": ("store_id", "bigint"),
    "REGION": ("region", "string"),
    "PLAZA": ("market", "string"),
})
STOCK_SHEET = ("Inventario", {
    "Loc": ("store_id", "bigint"),
    "Sku": ("sku_id", "bigint"),
    "Inventario": ("opening_stock", "double"),
})


def workbook_products(cells: DataFrame) -> DataFrame:
    return sheet_table(cells, *PRODUCT_SHEET)


def workbook_stores(cells: DataFrame) -> DataFrame:
    return sheet_table(cells, *STORE_SHEET)


def workbook_inventory(cells: DataFrame) -> DataFrame:
    return sheet_table(cells, *STOCK_SHEET)


def last_listed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per complete key: the last by workbook name and row, so that joins never multiply rows."""
    values = [c for c in rows.columns if c not in (*keys, "file_name", "row_no")]
    complete = rows.dropna(subset=keys)
    picked = F.max_by(F.struct(*values), F.struct("file_name", "row_no")).alias("_last")
    return complete.groupBy(*keys).agg(picked).select(*keys, "_last.*")
