"""Spreadsheet workbooks (.xlsx): one workbook per group on export, sheet ranges read back as strings.

An .xlsx file is a zip of XML parts.  Only plain string cells are written and read.  Both go through a
workbook row by row, so its size is not bound by memory.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from urllib.parse import quote
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tessera.sources.storage import locate, open_input, open_output

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
XML = '<?xml version="1.0" encoding="UTF-8"?>'
#: Rows of a sheet, besides its header; spreadsheet programs open at most 1,048,576.
SHEET_ROWS = 1_000_000
_NOT_XML = re.compile("[^\t\n\r\x20-퟿-�\U00010000-\U0010ffff]")


def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _row_xml(number: int, values: Iterable[str | None]) -> bytes:
    cells = (f'<c r="{_col_letter(i)}{number}" t="inlineStr"><is><t xml:space="preserve">{escape(_NOT_XML.sub("", v), {chr(13): "&#13;"})}</t></is></c>'
             for i, v in enumerate(values) if v is not None)
    return f'<row r="{number}">{"".join(cells)}</row>'.encode()


def write_workbook(path: str, header: list[str], rows: Iterable[Iterable[str | None]], sheet: str, sheet_rows: int = SHEET_ROWS) -> None:
    """Write rows of strings to one workbook.

    What does not fit in ``sheet`` continues in ``sheet (2)`` and so on, each with the header.
    Characters that XML does not allow are left out.
    """
    rows, names = iter(rows), []
    with open_output(path) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as book:
        first = next(rows, None)
        while first is not None or not names:
            names.append(f"{sheet} ({len(names) + 1})" if names else sheet)
            with book.open(f"xl/worksheets/sheet{len(names)}.xml", "w", force_zip64=True) as part:
                part.write(f'{XML}<worksheet xmlns="{NS}"><sheetData>'.encode() + _row_xml(1, header))
                if first is not None:
                    for number, values in enumerate(chain([first], islice(rows, sheet_rows - 1)), start=2):
                        part.write(_row_xml(number, values))
                part.write(b"</sheetData></worksheet>")
            first = next(rows, None)
        ids = range(1, len(names) + 1)
        parts = {
            "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{SHEET_TYPE}.sheet.main+xml"/>'
            + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{SHEET_TYPE}.worksheet+xml"/>' for i in ids) + "</Types>",
            "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
            f'<Relationship Id="rId1" Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
            "xl/workbook.xml": f'<workbook xmlns="{NS}" xmlns:r="{REL_NS}"><sheets>'
            + "".join(f'<sheet name={quoteattr(n)} sheetId="{i}" r:id="rId{i}"/>' for i, n in zip(ids, names)) + "</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Type="{REL_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in ids) + "</Relationships>",
        }
        for name, text in parts.items():
            book.writestr(name, XML + text)


@dataclass
class _Written(WriterCommitMessage):
    folder: str


class WorkbookWriter(DataSourceWriter):
    """Writes a workbook for each run of rows with the same key.

    A task writes to a hidden folder of its own.  Only when all tasks have succeeded do these folders get
    their final names, so failed and repeated attempts leave no workbook behind.
    """

    def __init__(self, options: dict, columns: list[str]):
        self.folder, self.by, self.sheet = options["path"].rstrip("/"), options["by"], options["sheet"]
        self.sheet_rows, self.columns, self.run = int(options["sheetrows"]), columns, uuid.uuid4().hex[:12]

    def _file_name(self, key: str | None) -> str:
        name = f"no-{self.by}" if key is None else f"{self.by}={quote(key, safe='')}"
        return f"{name if len(name) < 200 else name[:100] + hashlib.sha256(name.encode()).hexdigest()}.xlsx"

    def write(self, iterator: Iterator[Row]) -> _Written:
        folder = f"_{self.run}-{uuid.uuid4().hex[:12]}"
        for key, rows in groupby(iterator, key=lambda row: row[self.by]):
            write_workbook(f"{self.folder}/{folder}/{self._file_name(key)}", self.columns, rows, self.sheet, self.sheet_rows)
        return _Written(folder)

    def commit(self, messages: list[_Written | None]) -> None:
        system, inner = locate(self.folder)
        for i, done in enumerate(messages):
            if done and system.get_file_info(f"{inner}/{done.folder}").type.name == "Directory":
                system.move(f"{inner}/{done.folder}", f"{inner}/{self.run}-{i:05d}")

    def abort(self, messages: list[_Written | None]) -> None:
        system, inner = locate(self.folder)
        for done in messages:
            if done and system.get_file_info(f"{inner}/{done.folder}").type.name == "Directory":
                system.delete_dir(f"{inner}/{done.folder}")


class WorkbookSource(DataSource):
    """Sink ``workbooks``: options path, by, sheet and sheetrows; rows must arrive grouped by the column ``by``."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def writer(self, schema, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options, schema.names)


def export_workbooks(df: DataFrame, by: str, folder: str, sheet: str = "Sheet1", sheet_rows: int = SHEET_ROWS) -> DataFrame:
    """Write one workbook per value of ``by`` below ``folder``; returns their paths and sizes.

    The folder must be on storage that all executors share.  Workbooks that it already holds stay.
    """
    spark = df.sparkSession
    spark.dataSource.register(WorkbookSource)
    strings = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    (strings.repartition(by).sortWithinPartitions(by).write.format("workbooks").mode("append")
     .options(path=folder, by=by, sheet=sheet, sheetrows=sheet_rows).save())
    return _files(spark, folder).select("path", "length")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True).load(folder))


def _sheet_rows(path: str, sheet: str) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, values by column) of a sheet and of those that continue it."""
    with open_input(path) as file, zipfile.ZipFile(file) as book:
        targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        wanted = re.compile(re.escape(sheet) + r"( \(\d+\))?")
        sheets = [s.get(f"{{{REL_NS}}}id") for s in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{{{NS}}}sheet")
                  if wanted.fullmatch(s.get("name"))]
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            for _, item in ET.iterparse(book.open("xl/sharedStrings.xml")):
                if item.tag == f"{{{NS}}}si":
                    shared.append("".join(t.text or "" for t in item.iter(f"{{{NS}}}t")))
                    item.clear()
        for sheet_id in sheets:
            part = "xl/" + targets[sheet_id].lstrip("/").removeprefix("xl/")
            data = None
            for event, item in ET.iterparse(book.open(part), events=("start", "end")):
                if event == "start":
                    data = item if item.tag == f"{{{NS}}}sheetData" else data
                elif item.tag == f"{{{NS}}}row":
                    yield int(item.get("r")), {_col_index(re.match("[A-Z]+", c.get("r")).group()): _value(c, shared)
                                               for c in item.iter(f"{{{NS}}}c")}
                    data.clear()


def _value(cell: ET.Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(x.text or "" for x in cell.iter(f"{{{NS}}}t"))
    value = cell.findtext(f"{{{NS}}}v")
    return shared[int(value)] if cell.get("t") == "s" and value is not None else value


def read_workbooks(spark: SparkSession, folder: str, sheet: str, first_col: str, last_col: str,
                   header: bool = True) -> DataFrame:
    """Cells ``first_col``..``last_col`` of a named sheet of every workbook in ``folder``, as strings.

    With ``header`` the first row of each sheet names the columns and is not returned; the names are
    taken from one of the workbooks.
    """
    columns = range(_col_index(first_col), _col_index(last_col) + 1)
    files = _files(spark, folder).select("path")
    names = [f"c{i}" for i in columns]
    if header and (one := files.first()):
        _, found = next(_sheet_rows(one["path"], sheet), (1, {}))
        names = [found.get(i) or name for i, name in zip(columns, names)]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = ([path, n, *map(cells.get, columns)] for n, cells in _sheet_rows(path, sheet) if n > 1 or not header)
                while part := list(islice(rows, 20_000)):
                    yield pd.DataFrame(part, columns=["workbook", "row", *names])

    return files.mapInPandas(parse, "workbook string, row long, " + ", ".join(f"`{n}` string" for n in names))
