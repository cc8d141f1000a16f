"""Tables of saved web pages.

``html_table_rows`` reads any table whose rows carry a mark, by cell position. It follows the tags, so nested
elements, comments and attributes that hold ``>`` are no trouble.

``html_user_roster`` reads the ERP's user roster into one row per user. Pages are a table of ``(page_id, html)`` rows. Each ``<tr linha="true">`` with at least
ten cells is a user: the code comes from the hidden input of cell 1 (else the text of
cell 2), name, mail and identity provider are cell texts, the administrator flag is a
checked checkbox in cell 5, and the three dates sit in ``<span tipo="DATE">`` elements of
cells 7 to 9. Parsing is native regular-expression work on the executors, one page per
row, so pages spread over tasks like any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_PATTERN = r'(?is)<tr\b[^>]*\blinha\s*=\s*"true"[^>]*>(.*?)</tr>'
CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)</td>"


def html_text(c: Column) -> Column:
    """Visible text of an HTML fragment: tags dropped, common entities decoded, trimmed."""
    t = F.regexp_replace(c, r"(?s)<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        t = F.replace(t, F.lit(entity), F.lit(char))
    return F.regexp_replace(t, r"(?U)^\s+|\s+$", "")


def _date_span(c: Column) -> Column:
    text = html_text(F.regexp_extract(c, r'(?is)<span\b[^>]*\btipo\s*=\s*"DATE"[^>]*>(.*?)</span>', 1))
    return F.nullif(text, F.lit(""))


def html_user_roster(pages: DataFrame, page_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per user row of the saved roster pages, in page order (``posicao``)."""
    rows = pages.select(
        F.col(page_col).alias("page_id"),
        F.posexplode(F.regexp_extract_all(F.col(html_col), F.lit(ROW_PATTERN), 1)).alias("posicao", "tr"),
    )
    rows = rows.withColumn("td", F.regexp_extract_all("tr", F.lit(CELL_PATTERN), 1)).where(F.size("td") >= 10)

    def td(i: int) -> Column:
        return F.get(F.col("td"), i)

    hidden = F.regexp_extract(td(1), r'(?is)<input\b(?=[^>]*\btype\s*=\s*"hidden")[^>]*\bvalue\s*=\s*"([^"]*)"', 1)
    admin = F.coalesce(td(5).rlike(r'(?is)<input\b(?=[^>]*\btype\s*=\s*"checkbox")[^>]*\bchecked\b'), F.lit(False))
    return rows.select(
        "page_id",
        F.col("posicao").cast("int"),
        F.coalesce(F.nullif(F.regexp_replace(hidden, r"(?U)^\s+|\s+$", ""), F.lit("")), html_text(td(2))).alias("codigo"),
        html_text(td(3)).alias("nome"),
        html_text(td(4)).alias("email"),
        admin.alias("administrador"),
        html_text(td(6)).alias("provedor_identidade"),
        _date_span(td(7)).alias("data_ativacao"),
        _date_span(td(8)).alias("data_desativacao"),
        _date_span(td(9)).alias("data_ultimo_acesso"),
    )


class _MarkedRows(HTMLParser):
    """Collects the cell texts of ``tr`` elements whose attribute ``attribute`` contains ``mark``."""

    def __init__(self, attribute: str, mark: str):
        super().__init__()
        self.attribute, self.mark = attribute, mark
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None  # the open row, if marked
        self.inner = 0  # tables open within it: their cells are text of the cell around them
        self.in_cell = False
        self.piece = ""

    def _end_piece(self) -> None:
        if self.row is not None and self.in_cell:
            self.row[-1] += self.piece.strip()
        self.piece = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_piece()
        if tag == "table" and self.row is not None:
            self.inner += 1
        elif tag == "tr" and not self.inner:
            self.row, self.in_cell = None, False
            if any(name == self.attribute and self.mark in (value or "") for name, value in attrs):
                self.row = []
                self.rows.append(self.row)
        elif tag == "td" and self.row is not None and not self.inner:
            self.row.append("")
            self.in_cell = True

    def handle_endtag(self, tag: str) -> None:
        self._end_piece()
        if tag == "table" and self.inner:
            self.inner -= 1
        elif not self.inner and tag in ("tr", "table"):
            self.row = None
        elif not self.inner and tag == "td":
            self.in_cell = False

    def handle_data(self, data: str) -> None:
        self.piece += data

    def handle_comment(self, data: str) -> None:
        self._end_piece()


def marked_rows(html: str | None, attribute: str, mark: str) -> list[list[str]]:
    """The cell texts of each marked row of one page, in page order.

    A cell's text is that of all elements in it: each piece between two tags or comments is trimmed, then
    they are joined. Character references are decoded. Names of elements and attributes are case-blind.
    """
    parser = _MarkedRows(attribute.lower(), mark)
    parser.feed(html or "")
    parser.close()
    return parser.rows


def html_table_rows(pages: DataFrame, attribute: str, mark: str, page_col: str = "source_file", html_col: str = "html") -> DataFrame:
    """One row per page and marked table row: the page, ``linha`` from 1, and ``celulas``, the cell texts.

    A null page, and one without such rows, gives none. A task holds the rows of a few pages at a time.
    """
    kind = pages.schema[page_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, html in zip(batch.column(0), batch.column(1)):
                rows = marked_rows(html.as_py(), attribute, mark)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([page.as_py()] * len(rows), batch.schema.field(0).type),
                        pa.array(range(1, len(rows) + 1), pa.int32()),
                        pa.array(rows, pa.list_(pa.string())),
                    ],
                    ["page", "linha", "celulas"],
                )

    return pages.select(page_col, html_col).mapInArrow(run, f"page {kind}, linha int, celulas array<string>").withColumnRenamed("page", page_col)
