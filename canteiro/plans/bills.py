"""Bills by cost centre: flatten bill report grids into a bill-site bridge and bill rows.

Reports list a company, then cost centres, then the bills booked to each centre. A bill
booked to several centres appears once per centre; the bridge keeps each (bill, site) pair
and the one-row-per-bill table types bills spread over sites of different kinds as MISTO.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.dates import br_date
from canteiro.functions.numbers import br_decimal
from canteiro.functions.text import clean_text, code_of, name_of
from canteiro.operators.grids import cell, cell_text, with_context
from canteiro.sources.tables import read_grid

PREFIX = "titulos_"


def flatten_bills(grid: DataFrame) -> DataFrame:
    """Detail rows (numeric cell 0) with their carried company and cost centre."""
    marker = cell_text(0)
    context = {"_empresa": (marker == "Empresa", cell_text(3)), "_centro": (marker == "Centro de custo", cell_text(3))}
    flat = with_context(grid.select("source_file", "row_no", "cells"), context).where(F.coalesce(marker.rlike(r"^\d+$"), F.lit(False)))
    return flat.select(
        "source_file",
        "row_no",
        code_of("_empresa").alias("cod_empresa"),
        clean_text(name_of("_empresa")).alias("empresa"),
        code_of("_centro").alias("cod_obra"),
        clean_text(name_of("_centro")).alias("obra"),
        cell_text(0).try_cast("bigint").alias("item"),
        cell_text(1).alias("credor"),
        cell_text(4).alias("documento"),
        cell_text(5).try_cast("bigint").alias("titulo"),
        cell_text(7).alias("origem"),
        cell_text(9).alias("ct_oc"),
        br_date(cell_text(10)).alias("dt_ct_oc"),
        br_date(cell_text(12)).alias("emissao_nf"),
        br_date(cell_text(15)).alias("cadastro"),
        br_date(cell_text(19)).alias("vencto"),
        cell_text(21).alias("qtd"),
        br_decimal(cell(22)).alias("valor_bruto"),
        br_decimal(cell(24)).alias("imposto"),
        br_decimal(cell(26)).alias("descontos"),
        br_decimal(cell(27)).alias("valor_liquido"),
    )


def bill_site_bridge_from(bills: DataFrame) -> DataFrame:
    """Distinct (titulo, cod_obra) with company, centre name and site type of the first row."""
    first = F.min_by(
        F.struct("source_file", "row_no", "cod_empresa", "obra"), F.struct("source_file", "row_no")
    )
    return (
        bills.where(F.col("titulo").isNotNull())
        .groupBy("titulo", "cod_obra")
        .agg(first.alias("f"))
        .select(
            "titulo",
            "cod_obra",
            "f.cod_empresa",
            "f.obra",
            F.nullif(F.element_at(F.split(clean_text(F.col("f.obra")), r"(?U)\s+"), -1), F.lit("")).alias("tipo_obra"),
            "f.source_file",
            "f.row_no",
        )
    )


def collapse_bridge(bridge: DataFrame) -> DataFrame:
    """One row per bill: its first bridge row, MISTO when it spans several site types."""
    return (
        bridge.groupBy("titulo")
        .agg(
            F.min_by(F.struct("cod_obra", "cod_empresa", "tipo_obra"), F.struct("source_file", "row_no")).alias("f"),
            F.countDistinct("cod_obra").alias("n_obras"),
            F.countDistinct("tipo_obra").alias("_n_tipos"),
            F.max("tipo_obra").alias("_tipo"),
        )
        .select(
            "titulo",
            "f.cod_obra",
            "f.cod_empresa",
            F.when(F.col("_n_tipos") > 1, F.lit("MISTO")).otherwise(F.col("_tipo")).alias("tipo_obra"),
            "n_obras",
            (F.col("n_obras") > 1).alias("multi_obra"),
        )
    )


def bills_tables(grid: DataFrame) -> dict[str, DataFrame]:
    bills = flatten_bills(grid)
    bridge = bill_site_bridge_from(bills)
    return {
        "dim_titulo": bills,
        "dim_titulo_obra": bridge.drop("source_file", "row_no"),
        "dim_titulo_obra_dedup": collapse_bridge(bridge),
    }


def bills_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per bill with its first site and site count. With ``out_dir``, writes the bill,
    bridge and one-row-per-bill tables."""
    tables = bills_tables(read_grid(spark, base_dir, PREFIX))
    if out_dir:
        from canteiro.sources.sinks import write_tables

        write_tables(tables, out_dir)
    return tables["dim_titulo_obra_dedup"].select("titulo", "cod_empresa", "cod_obra", "n_obras", "multi_obra")


def bill_site_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    bridge = bill_site_bridge_from(flatten_bills(read_grid(spark, base_dir, PREFIX)))
    return bridge.select("titulo", "cod_obra", "cod_empresa", "obra")


def collapse_bill_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    bridge = bill_site_bridge_from(flatten_bills(read_grid(spark, base_dir, PREFIX)))
    return collapse_bridge(bridge).select("titulo", "cod_obra", "tipo_obra", "n_obras")
