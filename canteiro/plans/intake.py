"""Intake of downloaded files: saved portal pages and spreadsheets to tables, broken files set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.sources.html_pages import html_table_rows
from canteiro.sources.sinks import write_tables
from canteiro.sources.tables import read_table
from canteiro.sources.workbooks import broken_workbooks, grid_rows, read_workbooks, workbook_audit

#: Cells of an invoice row on the municipal portal, by position.
INVOICE_CELLS = {
    "competencia": 0,
    "nfs": 1,
    "emissao": 5,
    "cnpj_cpf": 7,
    "prestador": 8,
    "atividade": 9,
    "valor": 11,
    "situacao": 12,
    "declaracao": 13,
}


def invoices_of_pages(pages: DataFrame) -> DataFrame:
    """One row per page and invoice, numbered in page order, with the company of the page. A missing cell is empty."""
    cells = html_table_rows(pages.select(F.struct("source_file", "cnpj_empresa").alias("page"), "html"), "ng-repeat", "nota", "page")
    return cells.select(
        "page.source_file",
        "linha",
        "page.cnpj_empresa",
        *[F.coalesce(F.get("celulas", F.lit(at)), F.lit("")).alias(name) for name, at in INVOICE_CELLS.items()],
    )


def portal_page_invoices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The service invoices on the saved portal pages.

    With ``out_dir``, writes them as ``notas_portal`` and lists the pages that hold none in ``paginas_sem_nota``.
    """
    pages = read_table(spark, base_dir, "portal_pages")
    invoices = invoices_of_pages(pages)
    if not out_dir:
        return invoices
    stored = write_tables({"notas_portal": invoices}, out_dir)["notas_portal"]
    empty = pages.select("source_file", "cnpj_empresa").join(stored.select("source_file").distinct(), "source_file", "left_anti")
    write_tables({"paginas_sem_nota": empty}, out_dir)
    return stored


def workbook_intake_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each downloaded spreadsheet holds, sheet by sheet, and which files are broken.

    With ``out_dir``, writes the readable files' rows as ``report_lines`` and the broken files with their reason as
    ``arquivos_invalidos``.
    """
    content = F.try_to_binary(F.regexp_replace("conteudo", r"\s", ""), F.lit("base64"))
    sheets = read_workbooks(read_table(spark, base_dir, "workbook_files").select("source_file", content.alias("content")))
    if out_dir:
        # One reading of the files feeds all three tables.
        sheets = write_tables({"planilhas": sheets}, out_dir)["planilhas"]
        write_tables({"report_lines": grid_rows(sheets), "arquivos_invalidos": broken_workbooks(sheets)}, out_dir)
    return workbook_audit(sheets)
