"""Folders of spreadsheet files (Office Open XML) as a Spark data source.

Reading gives each file a partition and decodes only the sheet asked for, from
the file itself: the other sheets' bytes are not read. Writing turns the rows
of each file into sheets as they stream by, so no file has to fit in memory.
Files are reached through ``pyarrow.fs`` (local and mounted folders, HDFS, S3
and others), on the driver and on executors.
"""

from __future__ import annotations

import hashlib
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import IntegerType, StringType, StructType

from shelfwise.sources.workbooks import CELL_SCHEMA, MAIN, PKG_REL, REL, decode_workbook, number

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that a sheet can hold, its header included.
SHEET_ROWS = 1_048_576
#: A sheet also ends at this many bytes of XML, as plain zip files hold parts of up to 2 GB.
SHEET_BYTES = 1 << 30
#: Where a row or cell was found; other columns of a table are bound to headers.
PLACE = StructType().add("file_name", StringType()).add("sheet", StringType()).add("row_no", IntegerType())

_BATCH = 10_000
_XMLNS, _RELNS, _PKGNS = MAIN.strip("{}"), REL.strip("{}"), PKG_REL.strip("{}")
_TYPES = "http://schemas.openxmlformats.org/package/2006/content-types"
_KIND = "application/vnd.openxmlformats-officedocument.spreadsheetml."


def file_name_of(value: str | None) -> str:
    """A file name of its own for each value, readable where the value allows it."""
    if value is None:
        return "(none).xlsx"
    name = re.sub(r"[^\w .-]", lambda m: quote(m[0], safe=""), value)
    if len(name.encode()) > 200:
        name = f"{name[:40]}({hashlib.sha1(value.encode()).hexdigest()})"
    return f"{name}.xlsx"


def _cells(column: pa.Array) -> pa.Array:
    """A column's cells as XML; nulls and numbers that are not finite stay blank."""
    if pa.types.is_floating(column.type):
        column = pc.if_else(pc.is_finite(column), column, None)
    value = column.cast(pa.string())
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        cells = pc.binary_join_element_wise("<c><v>", value, "</v></c>", "")
    else:
        for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
            value = pc.replace_substring(value, plain, escaped)
        value = pc.replace_substring_regex(value, r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]", "�")
        cells = pc.binary_join_element_wise('<c t="inlineStr"><is><t xml:space="preserve">', value, "</t></is></c>", "")
    return pc.fill_null(cells, "<c/>")


def _rows(columns: list[pa.Array]) -> list[str]:
    return pc.binary_join_element_wise("<row>", *map(_cells, columns), "</row>", "").to_pylist()


class _Workbook:
    """One spreadsheet file in the making: a header, then rows, on as many sheets as they need."""

    def __init__(self, stream, headers: list[str], sheet_rows: int):
        self.stream, self.sheet_rows = stream, sheet_rows
        self.book = zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED)
        self.header = _rows([pa.array([h]) for h in headers])[0]
        self.sheets, self.part = 0, None

    def add(self, rows: list[str]) -> None:
        while rows:
            if self.part is None:
                self.sheets += 1
                self.part = self.book.open(f"xl/worksheets/sheet{self.sheets}.xml", "w")
                self.part.write(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_XMLNS}"><sheetData>{self.header}'.encode())
                self.n, self.size = 1, 0
            now, rows = rows[: self.sheet_rows - self.n], rows[self.sheet_rows - self.n :]
            data = "".join(now).encode()
            self.part.write(data)
            self.n, self.size = self.n + len(now), self.size + len(data)
            if self.n == self.sheet_rows or self.size >= SHEET_BYTES:
                self._end_sheet()

    def _end_sheet(self) -> None:
        self.part.write(b"</sheetData></worksheet>")
        self.part.close()
        self.part = None

    def close(self) -> None:
        if self.part is not None:
            self._end_sheet()
        numbers = range(1, self.sheets + 1)
        parts = {
            "xl/workbook.xml": f'<workbook xmlns="{_XMLNS}" xmlns:r="{_RELNS}"><sheets>'
            + "".join(f'<sheet name="Sheet{i}" sheetId="{i}" r:id="rId{i}"/>' for i in numbers) + "</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": _links({f"worksheets/sheet{i}.xml": "worksheet" for i in numbers}),
            "_rels/.rels": _links({"xl/workbook.xml": "officeDocument"}),
            "[Content_Types].xml": f'<Types xmlns="{_TYPES}">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="{_KIND}worksheet+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_KIND}sheet.main+xml"/></Types>',
        }
        for name, text in parts.items():
            self.book.writestr(name, f'<?xml version="1.0" encoding="UTF-8"?>{text}')
        self.book.close()
        self.stream.close()


def _links(targets: dict[str, str]) -> str:
    each = [f'<Relationship Id="rId{i}" Type="{_RELNS}/{kind}" Target={quoteattr(to)}/>' for i, (to, kind) in enumerate(targets.items(), 1)]
    return f'<Relationships xmlns="{_PKGNS}">{"".join(each)}</Relationships>'


@dataclass
class _Written(WriterCommitMessage):
    folder: str
    files: list[str]


class _Writer(DataSourceArrowWriter):
    """Each task writes into a folder of its own; files move to their place once all tasks are done."""

    def __init__(self, options: dict[str, str]):
        self.path, self.by = options["path"], options["fileColumn"]
        self.sheet_rows = int(options.get("sheetRows", SHEET_ROWS))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = fs.FileSystem.from_uri(self.path)
        folder = f"{root}/_unfinished-{uuid.uuid4().hex}"
        done, book = [], None
        for batch in iterator:
            start = 0
            for value, run in groupby(batch.column(self.by).to_pylist()):
                n = sum(1 for _ in run)
                if not done or file_name_of(value) != done[-1]:
                    if file_name_of(value) in done:
                        raise ValueError("rows of one workbook must follow each other")
                    if book:
                        book.close()
                    files.create_dir(folder)
                    done.append(file_name_of(value))
                    book = _Workbook(files.open_output_stream(f"{folder}/{done[-1]}"), batch.schema.names, self.sheet_rows)
                book.add(_rows(batch.slice(start, n).columns))
                start += n
        if book:
            book.close()
        return _Written(folder, done)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        names = [name for m in messages if m for name in m.files]
        if len(set(names)) < len(names):
            raise ValueError("rows of one workbook must lie in one partition")
        files.create_dir(root)
        for m in filter(None, messages):
            for name in m.files:
                files.move(f"{m.folder}/{name}", f"{root}/{name}")
        files.open_output_stream(f"{root}/_SUCCESS").close()


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.sheet, self.columns = options["path"], options.get("sheet"), schema.names
        self.as_cells = schema.names == [c.split()[0] for c in CELL_SCHEMA.split(", ")]

    def partitions(self) -> list[InputPartition]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        names = [f.path[len(root) :].lstrip("/") for f in found if f.is_file and f.path.endswith(".xlsx")]
        hidden = re.compile(r"(^|/)[_.][^/]*/")  # folders of unfinished writes, as in Spark's own file sources
        return [InputPartition(name) for name in names if not hidden.search(name)] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        files, root = fs.FileSystem.from_uri(self.path)
        name = partition.value
        with files.open_input_file(f"{root}/{name}") as file:
            cells = decode_workbook(file, self.sheet)
            if self.as_cells:
                yield from ((name, *cell) for cell in cells)
                return
            for sheet, rows in groupby(cells, lambda c: c[0]):
                headers: dict[int, str] = {}
                for row_no, row in groupby(rows, lambda c: c[1]):
                    if row_no == 1:
                        headers = {c[2]: c[3] for c in row}
                        continue
                    values = {headers.get(c[2]): c[3] for c in row}
                    values |= {"file_name": name, "sheet": sheet, "row_no": row_no}
                    yield tuple(values.get(c) for c in self.columns)


class WorkbookFiles(DataSource):
    """``spark.read.format("workbooks").load(folder)``: the ``.xlsx`` files of a folder.

    Files in subfolders count too; ``file_name`` is the path within the folder.
    Without a schema, each cell that holds a value is a row, as in
    ``workbooks.workbook_cells``. With one, each sheet is a table: text columns
    are bound to the headers in row 1, and ``file_name``, ``sheet`` and
    ``row_no`` tell where a row stands. The option ``sheet`` names the only
    sheet to decode.

    Writing needs the option ``fileColumn``: rows with the same text in it go
    to one file. They must lie together in one partition (see
    ``write_workbooks``).
    """

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> str:
        return CELL_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("workbooks are only added: write with mode 'append' into a new folder")
        return _Writer(self.options)


def read_cells(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """Cells of the workbooks in ``folder``, as ``workbooks.workbook_cells`` gives them."""
    spark.dataSource.register(WorkbookFiles)
    reader = spark.read.format("workbooks")
    return (reader.option("sheet", sheet) if sheet else reader).load(folder)


def read_table(spark: SparkSession, folder: str, columns: dict[str, tuple[str, str]], sheet: str | None = None) -> DataFrame:
    """Rows of the workbooks in ``folder`` with their place and typed columns.

    ``columns`` maps header texts to (output name, type) as in
    ``workbooks.sheet_table``. All sheets are read unless one is named.
    """
    spark.dataSource.register(WorkbookFiles)
    schema = StructType(list(PLACE))
    for header in columns:
        schema = schema.add(header, StringType())
    reader = spark.read.format("workbooks").schema(schema)
    rows = (reader.option("sheet", sheet) if sheet else reader).load(folder)
    found = {header: F.col(f"`{header}`") for header in columns}
    typed = [(found[h] if kind == "string" else number(found[h], kind)).alias(name) for h, (name, kind) in columns.items()]
    return rows.select(*PLACE.names, *typed)


def write_workbooks(rows: DataFrame, folder: str, file_column: str, order: list[str], sheet_rows: int = SHEET_ROWS) -> None:
    """Write one workbook to ``folder`` for each value of the text column ``file_column``; nulls share one.

    Sheets have the column names as header, then the rows by ``order``; after
    ``sheet_rows`` rows a further sheet follows. Numbers are written in full,
    other values as text; characters that XML cannot hold become U+FFFD. Each
    file is written by one task, which holds only a batch of rows at a time.
    """
    rows.sparkSession.dataSource.register(WorkbookFiles)
    together = rows.repartition(file_column).sortWithinPartitions(file_column, *order)
    options = {"fileColumn": file_column, "sheetRows": str(sheet_rows)}
    together.write.format("workbooks").options(**options).mode("append").save(folder)
