"""Landing spreadsheet reports (XLSX) as the grid table.

Workbooks are rows of name and content, parsed on the executors with ``mapInArrow``: each task opens its workbooks with
the standard library's zip and XML readers and streams out one grid row per sheet row. Nothing passes through
the driver, and a task holds at most one workbook (bounded by the spreadsheet size limit) at a time.

A download can be cut off, or be an error page under a workbook's name. Such a file gives one row that says why it
cannot be read, and the job goes on.

Numbers keep the text that the workbook stores, but for those formatted as dates: they become ``dd/MM/yyyy``, with
the time behind if they have one, as in the ERP's text extracts. A missing cell inside a row is null.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = f"{{{NS['m']}}}"
_REF = re.compile(r"([A-Z]+)(\d+)")
BATCH_ROWS = 8192

#: Built-in number formats that show the day.
DAY_FORMATS = {14, 15, 16, 22}
#: Parts of a format code that are printed as they stand, or that set colours, conditions and languages.
_LITERALS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')

#: ``sheets_of``: one row per sheet row, and one with a null ``row_no`` per sheet and per broken file.
SHEET_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("posicao", pa.int32()),
        ("sheet", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("dates", pa.list_(pa.date32())),
        ("motivo", pa.string()),
    ]
)
_SPARK_SCHEMA = "source_file string, posicao int, sheet string, row_no bigint, cells array<string>, dates array<date>, motivo string"


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C5'."""
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_M}t"))


def shows_day(code: str) -> bool:
    """Whether a custom number format prints the day of a date."""
    return "d" in _LITERALS.sub("", code).lower()


class _Workbook:
    """The parts of one workbook that its cells refer to."""

    def __init__(self, content: bytes):
        self.package = zipfile.ZipFile(io.BytesIO(content))
        book = self._part("xl/workbook.xml")
        settings = book.find("m:workbookPr", NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        #: Spreadsheets count 1900 as a leap year, so the epoch is one day early for all dates since March 1900.
        self.epoch = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
        rels = {r.get("Id"): r.get("Target") for r in self._part("xl/_rels/workbook.xml.rels").findall("rel:Relationship", NS)}
        self.sheets = [(s.get("name"), self._path(rels[s.get(f"{{{NS['r']}}}id")])) for s in book.iterfind("m:sheets/m:sheet", NS)]
        self.strings = [_text(si) for si in self._optional("xl/sharedStrings.xml", "m:si")]
        custom = {f.get("numFmtId"): f.get("formatCode") for f in self._optional("xl/styles.xml", "m:numFmts/m:numFmt")}
        styles = [x.get("numFmtId") for x in self._optional("xl/styles.xml", "m:cellXfs/m:xf")]
        self.dated = [shows_day(custom[f]) if f in custom else int(f or 0) in DAY_FORMATS for f in styles]

    def _part(self, path: str) -> ET.Element:
        return ET.fromstring(self.package.read(path))

    def _optional(self, path: str, found: str) -> list[ET.Element]:
        return self._part(path).findall(found, NS) if path in self.package.namelist() else []

    @staticmethod
    def _path(target: str) -> str:
        return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))

    def _date(self, cell: ET.Element, number: str) -> dt.datetime | None:
        """The date that a number stands for, if its format shows a day. Numbers outside the calendar have none."""
        style = int(cell.get("s") or 0)
        if cell.get("t", "n") != "n" or style >= len(self.dated) or not self.dated[style]:
            return None
        days = float(number)
        if self.epoch.year == 1899 and days < 60:
            days += 1
        try:
            return self.epoch + dt.timedelta(seconds=round(days * 86_400))
        except OverflowError:
            return None

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None], list[dt.date]]]:
        """Row number from 0, cells and dates of each row of a sheet."""
        last = -1
        with self.package.open(part) as sheet:
            for _, row in ET.iterparse(sheet):
                if row.tag != f"{_M}row":
                    continue
                last = int(row.get("r") or last + 2) - 1
                values: dict[int, str] = {}
                dates, at = [], -1
                for cell in row.iterfind("m:c", NS):
                    at = column_index(cell.get("r")) if cell.get("r") else at + 1
                    if cell.get("t") == "inlineStr":
                        inline = cell.find("m:is", NS)
                        values[at] = _text(inline) if inline is not None else ""
                        continue
                    value = cell.findtext("m:v", None, NS)
                    if value is None:
                        continue
                    values[at] = self.strings[int(value)] if cell.get("t") == "s" else value
                    day = self._date(cell, value) if value else None
                    if day:
                        values[at] = day.strftime("%d/%m/%Y %H:%M:%S" if day.time() != dt.time() else "%d/%m/%Y")
                        dates.append(day.date())
                yield last, [values.get(i) for i in range(max(values, default=-1) + 1)], dates
                row.clear()


def sheets_of_workbook(name: str, content: bytes | None) -> list[tuple]:
    """The rows of one workbook as in ``SHEET_SCHEMA``. A broken one gives a single row with its reason.

    Rows are numbered through the sheets, so a row number tells the rows of a file apart.
    """
    try:
        book = _Workbook(content or b"")
        damaged = book.package.testzip()
        if damaged:
            raise zipfile.BadZipFile(f"damaged part {damaged}")
        out, before = [], 0
        for position, (sheet, part) in enumerate(book.sheets, 1):
            out.append((name, position, sheet, None, None, None, None))
            number = -1
            for number, cells, dates in book.rows(part):
                out.append((name, position, sheet, before + number, cells, dates, None))
            before += number + 1
        return out
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, EOFError, RuntimeError, NotImplementedError) as error:
        return [(name, 0, None, None, None, None, f"{type(error).__name__}: {error}")]


def read_workbooks(files: DataFrame, name: str = "source_file", content: str = "content") -> DataFrame:
    """All sheet rows of workbooks given as rows of name and binary content.

    Columns: ``source_file``, ``posicao`` (of the sheet, from 1), ``sheet``, ``row_no`` (from 0), ``cells``, ``dates`` (those among the cells) and
    ``motivo``. Each sheet also has one row without ``row_no``, so empty sheets are seen. A file that is no whole workbook, or lacks a sheet
    that it lists, has one row with ``posicao`` 0 and its ``motivo``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1)):
                rows = sheets_of_workbook(file.as_py(), data.as_py())
                for lo in range(0, len(rows), BATCH_ROWS):
                    columns = zip(*rows[lo : lo + BATCH_ROWS])
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SHEET_SCHEMA)], schema=SHEET_SCHEMA)

    return files.select(F.col(name).cast("string"), content).mapInArrow(run, _SPARK_SCHEMA)


def grid_rows(sheets: DataFrame) -> DataFrame:
    """The grid table (``source_file, sheet, row_no, cells``) of what ``read_workbooks`` returns."""
    return sheets.where("row_no is not null").select("source_file", "sheet", "row_no", "cells")


def broken_workbooks(sheets: DataFrame) -> DataFrame:
    """The files that ``read_workbooks`` could not read, and why."""
    return sheets.where("posicao = 0").select("source_file", "motivo")


def read_workbook_folder(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """``read_workbooks`` of all XLSX files under ``paths``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", recursive)
        .load(paths)
        .select(F.element_at(F.split("path", "/"), -1).alias("source_file"), "content")
    )
    return read_workbooks(files)


def land_report_workbooks(spark: SparkSession, paths: str | list[str], sheet: str | None = None, recursive: bool = True) -> DataFrame:
    """Every sheet row of every readable workbook under ``paths`` as the grid table, or only those of one sheet."""
    grid = grid_rows(read_workbook_folder(spark, paths, recursive))
    return grid if sheet is None else grid.where(F.col("sheet") == sheet)


def workbook_audit(sheets: DataFrame) -> DataFrame:
    """One row per readable sheet with its cells and dates counted, and one per broken file."""
    filled = F.size(F.filter("cells", lambda c: c.isNotNull() & (c != "")))
    return (
        sheets.groupBy("source_file", "posicao")
        .agg(
            F.first("sheet").alias("planilha"),
            F.sum(F.when(F.col("row_no").isNotNull(), filled)).alias("n_celulas"),
            F.sum(F.when(F.col("row_no").isNotNull(), F.size("dates"))).alias("n_datas"),
            F.min(F.array_min("dates")).alias("primeira_data"),
            F.max(F.array_max("dates")).alias("ultima_data"),
        )
        .withColumn("legivel", F.col("posicao") > 0)
        .select(
            "source_file",
            "posicao",
            "planilha",
            "legivel",
            *[F.when(F.col("legivel"), F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("n_celulas", "n_datas")],
            "primeira_data",
            "ultima_data",
        )
    )


def write_grid_workbook(rows, sheet_name: str = "Relatório") -> bytes:
    """A minimal workbook holding ``(row_no, cells)`` rows as inline strings; null cells are
    left out. Used to export grids and to test the landing job."""
    from xml.sax.saxutils import escape

    def col_name(i: int) -> str:
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s

    body = []
    for row_no, cells in rows:
        r = row_no + 1
        cs = "".join(
            f'<c r="{col_name(i)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
            for i, v in enumerate(cells or [])
            if v is not None
        )
        body.append(f'<row r="{r}">{cs}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<worksheet xmlns="{NS["m"]}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    )
    workbook = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}"><sheets>'
        f'<sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<Relationships xmlns="{NS["rel"]}"><Relationship Id="rId1" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        'Target="worksheets/sheet1.xml"/></Relationships>'
    )
    types = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", types)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return out.getvalue()


def export_grid_workbooks(grid: DataFrame, out_dir: str) -> DataFrame:
    """Write each report file of a grid table as a workbook under ``out_dir``.

    One group per report file (bounded by the spreadsheet row limit); each executor writes
    its own files. Returns (source_file, n_linhas) per written workbook.
    """
    import os

    import pandas as pd

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row_no")
        name = pdf["source_file"].iloc[0]
        sheet_name = pdf["sheet"].iloc[0] or "Relatório"
        data = write_grid_workbook(zip(pdf["row_no"].tolist(), [list(c) if c is not None else [] for c in pdf["cells"]]), sheet_name)
        os.makedirs(out_dir, exist_ok=True)
        target = os.path.join(out_dir, name if name.endswith(".xlsx") else f"{name}.xlsx")
        with open(target, "wb") as fh:
            fh.write(data)
        return pd.DataFrame({"source_file": [name], "n_linhas": [len(pdf)]})

    return grid.groupBy("source_file").applyInPandas(write, "source_file string, n_linhas long")
