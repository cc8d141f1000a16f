"""Flattening print-style report grids.

A grid row is ``(source_file, sheet, row_no, cells)`` with ``row_no`` counted per file.
Marker rows (a label in cell 0) give context to the rows after them. ``with_context`` carries it
forward as a prefix scan: each file is cut into chunks of rows, a chunk is scanned by its own
task, and what is still open at its end is handed on to the chunks after it. So a long report spreads
over tasks like many short ones. Context never leaks between files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteiro.functions.names import normalize_header_col

FILE = ("source_file",)
#: Rows of a file that one task scans.
CHUNK_ROWS = 100_000


def sheet_window(inclusive: bool = True):
    """Running frame over the rows of one file, up to this row (or the row before)."""
    end = Window.currentRow if inclusive else -1
    return Window.partitionBy(*FILE).orderBy("row_no").rowsBetween(Window.unboundedPreceding, end)


def cell(i: int) -> Column:
    """Cell ``i`` (0-based) of the row; null when the row is shorter."""
    return F.get(F.col("cells"), i)


def cell_text(i: int) -> Column:
    """Cell ``i`` trimmed, with '' as null."""
    return F.nullif(F.regexp_replace(cell(i), r"(?U)^\s+|\s+$", ""), F.lit(""))


def carry(marker: Column, value: Column) -> Column:
    """The value of the latest marker row at or before this row, in the same file.

    The value is wrapped in a struct so that a marker whose value is null resets the
    context instead of being skipped.
    """
    wrapped = F.when(marker, F.struct(value.alias("v")))
    return F.last(wrapped, ignorenulls=True).over(sheet_window()).getField("v")


def with_context(grid: DataFrame, context: Mapping[str, tuple[Column, Column]], chunk_rows: int | None = None) -> DataFrame:
    """The grid with a column for each entry of ``context``, a pair of marker and value.

    It holds the value of the latest marker row at or before a row in the same file, or null if there is none; a
    marker whose value is null resets it. The same as ``carry``, for files of any length.
    """
    names = list(context)
    marked = grid.withColumns(
        {
            "_chunk": F.floor(F.col("row_no") / (chunk_rows or CHUNK_ROWS)),
            **{f"_at_{n}": F.when(marker, F.struct(value.alias("v"))) for n, (marker, value) in context.items()},
        }
    )
    # One row per chunk: what its last markers say.
    ends = marked.groupBy(*FILE, "_chunk").agg(
        *[F.max_by(f"_at_{n}", F.when(F.col(f"_at_{n}").isNotNull(), F.col("row_no"))).alias(f"_end_{n}") for n in names]
    )
    earlier = Window.partitionBy(*FILE).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*FILE, "_chunk", *[F.last(f"_end_{n}", ignorenulls=True).over(earlier).alias(f"_from_{n}") for n in names])
    within = Window.partitionBy(*FILE, "_chunk").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = marked.withColumns({f"_at_{n}": F.last(f"_at_{n}", ignorenulls=True).over(within) for n in names})
    return scanned.join(before, [*FILE, "_chunk"]).select(
        *[c for c in grid.columns if c not in names], *[F.coalesce(f"_at_{n}", f"_from_{n}")["v"].alias(n) for n in names]
    )


def running_count(marker: Column) -> Column:
    """Number of marker rows at or before this row in the file: a block id."""
    return F.sum(F.when(marker, 1).otherwise(0)).over(sheet_window())


DATE_CELL = r"^\d{2}/\d{2}/\d{4}$"
STAMP_CELL = r"^\d{2}/\d{2}/\d{4} - \d{2}:\d{2}:\d{2}$"
WHOLE_NUMBER_CELL = r"^\d+$"


def is_date_cell(c: Column) -> Column:
    """Cell holds a valid dd/MM/yyyy date."""
    return F.coalesce(
        c.rlike(DATE_CELL) & F.try_to_date(c, "dd/MM/yyyy").isNotNull(), F.lit(False)
    )


def first_nonempty(lo: int, hi: int) -> Column:
    """First non-blank cell among positions lo..hi (0-based, inclusive), trimmed; else null."""
    picks = [cell_text(i) for i in range(lo, hi + 1)]
    return F.coalesce(*picks)


def value_after_label(label: str, left_span: int = 4, right_end: int = 12) -> Column:
    """Value paired with ``label`` in a side-by-side label/value header row.

    A label in cell 0 takes the first non-blank cell among the next ``left_span`` cells;
    a label further right takes the first non-blank cell after it, up to ``right_end``.
    Null when the row does not carry the label.
    """
    cells = F.col("cells")
    pos = F.array_position(F.transform(cells, lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", "")), label)
    def after(start: Column, length: Column) -> Column:
        window = F.slice(cells, start, length)
        nonblank = F.filter(window, lambda x: F.coalesce(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""), F.lit("")) != "")
        return F.regexp_replace(F.try_element_at(nonblank, F.lit(1)), r"(?U)^\s+|\s+$", "")
    left = after(F.lit(2), F.lit(left_span))
    right = after(pos + 1, F.greatest(F.lit(right_end + 1) - pos, F.lit(0)))
    return F.when(pos == 1, left).when(pos > 1, right)


def header_table(grid: DataFrame, header_row: int, columns: Sequence[str]) -> DataFrame:
    """Rows below each file's header row, with ``columns`` picked by header name.

    The header is row ``header_row`` (0-based) of each file; its cells are normalised with
    ``normalize_header_col`` so that ``CNPJ/CPF`` is found as ``cnpj/cpf``. Each wanted
    column takes the cell under its name in that file's own header, so files whose columns
    come in another order still line up; a column a file lacks is null. Keeps
    ``source_file`` and ``row_no``. The header side has one row per file and is joined on
    the file name.
    """
    headers = grid.where(F.col("row_no") == header_row).select(
        F.col("source_file").alias("_file"), F.transform("cells", normalize_header_col).alias("_header")
    )
    body = grid.where(F.col("row_no") > header_row)
    joined = body.join(headers, body.source_file == headers._file, "inner")

    def pick(name: str) -> Column:
        pos = F.array_position("_header", name)
        return F.when(pos > 0, F.nullif(F.regexp_replace(F.get(F.col("cells"), (pos - 1).cast("int")), r"(?U)^\s+|\s+$", ""), F.lit(""))).alias(name)

    return joined.select("source_file", "row_no", *[pick(c) for c in columns])


def file_period(grid: DataFrame, rule: str, row: int = 6, col: int = 2, default: str = "000000") -> DataFrame:
    """The report period of each file as 'yyyyMM' text (or 'yyyy'), one row per file.

    Rules: ``file_year`` takes the first four digits of the file name; ``file_month`` the
    ``_MM_YYYY`` part of the file name; ``cell`` the first dd/MM/yyyy date in cell ``col``
    of row ``row``. A file where the rule finds nothing gets ``default``.
    """
    files = grid.select("source_file").distinct()
    name = F.col("source_file")
    if rule == "file_year":
        found = F.regexp_extract(name, r"^(\d{4})", 1)
        return files.select("source_file", F.coalesce(F.nullif(found, F.lit("")), F.lit(default)).alias("periodo"))
    if rule == "file_month":
        found = F.concat(F.regexp_extract(name, r"_(\d{2})_(\d{4})", 2), F.regexp_extract(name, r"_(\d{2})_(\d{4})", 1))
        return files.select("source_file", F.coalesce(F.nullif(found, F.lit("")), F.lit(default)).alias("periodo"))
    if rule == "cell":
        pattern = r"(\d{2})/(\d{2})/(\d{4})"
        stamp = grid.where(F.col("row_no") == row).select(
            F.col("source_file").alias("_f"),
            F.concat(F.regexp_extract(cell(col), pattern, 3), F.regexp_extract(cell(col), pattern, 2)).alias("_p"),
        )
        joined = files.join(stamp, files.source_file == stamp._f, "left")
        return joined.select("source_file", F.coalesce(F.nullif(F.col("_p"), F.lit("")), F.lit(default)).alias("periodo"))
    raise ValueError(f"unknown period rule {rule!r}")
