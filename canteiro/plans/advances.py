"""Advances: flatten advance-payment report grids into one typed row per movement.

Each report lists companies, creditors under them and linked documents under those, then
movement rows. A movement takes the latest company, creditor and document seen before it
in the same file; a new creditor clears the document, a new company clears nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.numbers import br_decimal
from canteiro.functions.text import clean_text, code_of, name_of
from canteiro.operators.grids import cell, cell_text, is_date_cell, with_context
from canteiro.operators.quality import orphan_keys
from canteiro.plans.payables import read_payables
from canteiro.functions.numbers import to_long
from canteiro.sources.tables import read_grid

PREFIX = "adiantamentos_"


def flatten_advances(grid: DataFrame) -> DataFrame:
    """Movement rows with their carried company, creditor and linked document."""
    marker = cell_text(0)
    context = {
        "_empresa": (marker == "Empresa", cell_text(3)),
        "_credor": (marker == "Credor", cell_text(3)),
        "documento_vinculado": (marker.isin("Credor", "Documento vinculado"), F.when(marker == "Documento vinculado", cell_text(3))),
    }
    flat = with_context(grid.select("source_file", "row_no", "cells"), context).where(is_date_cell(cell(0)))
    return flat.select(
        "source_file",
        "row_no",
        code_of("_empresa").alias("cod_empresa"),
        clean_text(name_of("_empresa")).alias("empresa"),
        code_of("_credor").alias("cod_credor"),
        clean_text(name_of("_credor")).alias("credor"),
        "documento_vinculado",
        F.when(F.coalesce(F.col("documento_vinculado").startswith("CTS"), F.lit(False)), F.lit("Contrato"))
        .otherwise(F.lit("Pedido de Compra"))
        .alias("tipo_documento"),
        F.try_to_date(cell(0), "dd/MM/yyyy").alias("data"),
        F.try_to_date(cell_text(2), "d/M/yyyy").alias("vencto"),
        cell_text(3).alias("documento"),
        cell_text(5).alias("tipo_do_mov"),
        br_decimal(cell(6)).alias("vl_movimento"),
        br_decimal(cell(7)).alias("saldo"),
        cell_text(9).alias("observacao"),
    )


ADVANCE_COLUMNS = [
    "source_file",
    "row_no",
    "cod_empresa",
    "cod_credor",
    "credor",
    "documento_vinculado",
    "tipo_documento",
    "data",
    "vencto",
    "tipo_do_mov",
    "vl_movimento",
    "saldo",
]


def advances_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per advance movement. With ``out_dir``, writes ``fato_adiantamento``."""
    fact = flatten_advances(read_grid(spark, base_dir, PREFIX))
    if out_dir:
        from canteiro.sources.sinks import write_tables

        write_tables({"fato_adiantamento": fact}, out_dir)
    return fact.select(*ADVANCE_COLUMNS)


def creditor_registry_codes(grid: DataFrame) -> DataFrame:
    """Distinct creditor codes named on Credor rows of the advance reports."""
    return (
        grid.where(cell_text(0) == "Credor")
        .select(code_of(cell_text(3)).alias("cod_credor"))
        .where(F.col("cod_credor").isNotNull())
        .distinct()
    )


def orphan_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payables creditor codes missing from the creditors of the advance reports."""
    registry = creditor_registry_codes(read_grid(spark, base_dir, PREFIX))
    fact = read_payables(spark, base_dir).select(to_long("cod_credor").alias("cod_credor"))
    return orphan_keys(fact, "cod_credor", registry, "cod_credor")
