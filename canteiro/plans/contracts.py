"""Supplier contracts: repeated contract rows to one typed row per contract.

The extract lists a contract once per listed site and sometimes repeats it outright; the
first row of each contract in source order wins. The company dimension is rebuilt from
the contracts; suppliers that purchases lack are added to the supplier dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.functions.dates import br_date, days_between
from canteiro.functions.numbers import br_decimal, to_long
from canteiro.functions.text import clean_text
from canteiro.operators.dimensions import build_dimension
from canteiro.operators.ordering import first_per_key
from canteiro.plans.supply import read_purchases, supplier_dimension_from, write_dimensions
from canteiro.sources.sinks import write_tables
from canteiro.sources.tables import read_table

MONEY = ["total", "total_medido", "saldo", "total_mao_de_obra", "total_material"]
DATES = ["data_do_contrato", "data_de_inicio", "data_de_termino"]


def read_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "contract_lines")


def typed_contracts(raw: DataFrame) -> DataFrame:
    """First row per contract (text as is) with typed codes, amounts, dates and term."""
    first = first_per_key(raw, ["contrato"])
    return first.withColumns(
        {
            "cod_fornecedor": to_long("cod_fornecedor"),
            "cod_empresa": to_long("cod_empresa"),
            **{c: br_decimal(c) for c in MONEY if c in raw.columns},
            **{c: br_date(c) for c in DATES},
        }
    ).withColumn("dias_vigencia", days_between("data_de_termino", "data_de_inicio"))


CONTRACT_COLUMNS = [
    "contrato",
    "cod_fornecedor",
    "cod_empresa",
    "total",
    "total_medido",
    "saldo",
    "data_do_contrato",
    "data_de_inicio",
    "data_de_termino",
    "dias_vigencia",
]


def contracts_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """Contract fact and dimension, and the company dimension."""
    contracts = typed_contracts(raw)
    dim_contrato = build_dimension(
        contracts.select(
            "source_file", "row_no", "contrato", "objeto_do_contrato", "tipo_do_contrato",
            "situacao_do_contrato", "situacao_de_autorizacao",
        ),
        ["contrato"],
        "id_contrato",
        attrs=["objeto_do_contrato", "tipo_do_contrato", "situacao_do_contrato", "situacao_de_autorizacao"],
    )
    companies = build_dimension(
        raw.select("source_file", "row_no", to_long("cod_empresa").alias("cod_empresa"), clean_text("empresa").alias("empresa"))
        .where(F.col("cod_empresa").isNotNull()),
        ["cod_empresa"],
        "id_empresa",
        attrs=["empresa"],
    )
    fact = contracts.join(dim_contrato.select("contrato", "id_contrato"), "contrato", "left")
    return {
        "fato_contrato": fact.select("id_contrato", *CONTRACT_COLUMNS),
        "dim_contrato": dim_contrato,
        "dim_empresa": companies,
    }


def contracts_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per contract. With ``out_dir``, writes the contract fact and dimension,
    the company dimension, and adds new suppliers to the supplier dimension stored there."""
    raw = read_contracts(spark, base_dir)
    if out_dir:
        write_dimensions({"dim_fornecedor": supplier_dimension_from(read_purchases(spark, base_dir), raw)}, out_dir)
        write_tables(contracts_tables(raw), out_dir)
    # Long descriptions stay out of the shuffle that picks each contract's first row.
    needed = [c for c in CONTRACT_COLUMNS if c in raw.columns]
    return typed_contracts(raw.select("source_file", "row_no", *needed)).select(*CONTRACT_COLUMNS)


def number_gaps(rows: DataFrame, series: str, number: str, span: int = 100_000) -> DataFrame:
    """Runs of whole numbers missing between the lowest and the highest of each series.

    A series is cut into spans of numbers. Each span is searched by its own task and meets the next one through that
    one's first number, so a series of any length spreads over the cluster.
    """
    present = rows.select(F.col(series).alias("serie"), F.col(number).alias("n")).distinct()
    present = present.withColumn("trecho", F.floor(F.col("n") / span))
    firsts = present.groupBy("serie", "trecho").agg(F.min("n").alias("primeiro"))
    following = firsts.select(
        "serie", "trecho", F.lead("primeiro").over(Window.partitionBy("serie").orderBy("trecho")).alias("proximo_trecho")
    )
    after = F.coalesce(F.lead("n").over(Window.partitionBy("serie", "trecho").orderBy("n")), F.col("proximo_trecho"))
    return (
        present.join(following, ["serie", "trecho"])
        .withColumn("proximo", after)
        .where(F.col("proximo") - F.col("n") > 1)
        .select(
            "serie",
            (F.col("n") + 1).alias("inicio"),
            (F.col("proximo") - 1).alias("fim"),
            (F.col("proximo") - F.col("n") - 1).alias("n_faltantes"),
        )
    )


def contract_number_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of contract numbers that the extract lacks. A contract is 'series-number'; other texts are left out."""
    parts = r"(?s)^(.*)-([0-9]{1,18})$"
    contract = clean_text("contrato")
    numbered = read_contracts(spark, base_dir).where(contract.rlike(parts)).select(
        F.regexp_extract(contract, parts, 1).alias("serie"), F.regexp_extract(contract, parts, 2).cast("bigint").alias("numero")
    )
    return number_gaps(numbered, "serie", "numero")


def contract_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts listed more than once, and whether all their rows agree in every field."""
    raw = read_contracts(spark, base_dir)
    fields = F.struct(*[F.col(c) for c in raw.columns if c not in ("source_file", "row_no")])
    return (
        raw.groupBy("contrato")
        .agg(
            F.count(F.lit(1)).alias("n_linhas"),
            F.min(fields).alias("_lo"),
            F.max(fields).alias("_hi"),
        )
        .where(F.col("n_linhas") > 1)
        .select("contrato", "n_linhas", (F.col("_lo") == F.col("_hi")).alias("identicas"))
    )


def split_code_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per contract row and listed site (0-based position): 'code - name' split at
    the first ' - '; without a separator the code is null and the name is the whole text."""
    raw = read_contracts(spark, base_dir)
    sites = raw.select("source_file", "row_no", F.posexplode(F.split("obras", ", ")).alias("pos", "txt"))
    has_sep = F.instr("txt", " - ") > 0
    return sites.select(
        "source_file",
        "row_no",
        F.col("pos").cast("int").alias("posicao"),
        F.when(has_sep, F.substring_index("txt", " - ", 1).try_cast("bigint")).alias("codigo"),
        F.when(has_sep, F.substr(F.col("txt"), F.instr("txt", " - ") + 3)).otherwise(F.col("txt")).alias("nome"),
    )
