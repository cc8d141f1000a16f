"""Customer registry jobs: new-customer flags on receipts and the registration worklist.

The unit registry lists, per sold unit, the development, the borrower's name and tax id
and the date the sale was registered at the land registry (``dt_cri``). A receipt's
customer is new when they were registered in the closed month in the centre's
development. The development is recognised by name: it contains the first 15 characters
of the cost centre's name.

That containment test is done as an equi-join: every substring of up to 15 characters of
each distinct development name is listed once and joined to the centres' name keys. This
is exact, needs no nested-loop join, and its cost grows with the number of distinct
developments, not with the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteiro.functions.text import clean_text, name_key, upper_clean
from canteiro.plans.receivables import DEFAULT_AS_OF, closed_month, mark_new_customers

KEY_CHARS = 15
DONE = "concluido"


customer_key = name_key


def development_centres(registry: DataFrame, centres: DataFrame, key_chars: int = KEY_CHARS) -> DataFrame:
    """(empreendimento, cod_centro_custo) for every development whose upper-cased name
    contains the first ``key_chars`` characters of the centre's upper-cased name."""
    keys = centres.select(
        F.col("cod_centro_custo").cast("bigint").alias("cod_centro_custo"),
        F.substring(upper_clean("centro_custo"), 1, key_chars).alias("_key"),
    ).where(F.length("_key") > 0)
    devs = registry.select(upper_clean("empreendimento").alias("empreendimento")).where(
        F.col("empreendimento").isNotNull()
    ).distinct()
    starts = devs.select("empreendimento", F.explode(F.sequence(F.lit(1), F.greatest(F.length("empreendimento"), F.lit(1)))).alias("_s"))
    pieces = starts.select(
        "empreendimento",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.least(F.lit(key_chars), F.length("empreendimento") - F.col("_s") + 1)),
                lambda n: F.substring(F.col("empreendimento"), F.col("_s"), n),
            )
        ).alias("_key"),
    ).distinct()
    return pieces.join(keys, "_key").select("empreendimento", "cod_centro_custo").distinct()


def new_customers(registry: DataFrame, centres: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(cod_centro_custo, cliente) registered in the closed month in the centre's development."""
    first, last = closed_month(as_of)
    reg = registry.select(
        upper_clean("empreendimento").alias("empreendimento"),
        customer_key("nome_mutuario").alias("cliente"),
        F.col("dt_cri").cast("date").alias("dt_cri"),
    ).where(F.col("dt_cri").between(F.lit(first), F.lit(last)) & F.col("cliente").isNotNull())
    return reg.join(development_centres(registry, centres), "empreendimento").select("cod_centro_custo", "cliente").distinct()


def flag_new_customers_from(receipt_rows: DataFrame, registry: DataFrame, centres: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Receipt rows with ``novo_cliente`` 'S' for customers registered in the closed month
    in the centre's development, else 'N'."""
    return mark_new_customers(receipt_rows, new_customers(registry, centres, as_of))


def borrower_tax_id(c: Column | str) -> Column:
    """Tax id as digits with its leading zeros: a trailing '.0' from a numeric cell is
    dropped, then up to 11 digits pad to 11 (CPF) and longer ids to 14 (CNPJ)."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.regexp_replace(F.regexp_replace(clean_text(c), r"\.0+$", ""), r"\D", "")
    return F.when(F.length(d) == 0, F.lit(None)).when(F.length(d) <= 11, F.lpad(d, 11, "0")).otherwise(F.lpad(d, 14, "0"))


def registration_worklist(borrowers: DataFrame, progress: DataFrame, spouses: DataFrame) -> DataFrame:
    """Borrowers and spouses still to be registered in the ERP.

    ``borrowers`` has ``nome_mutuario, cpf_cnpj, dt_cri``; ``progress`` has ``cpf_cnpj,
    situacao`` from earlier runs; ``spouses`` has ``cpf_cnpj_titular, nome_conjuge,
    cpf_conjuge``. Borrowers need a registry date and a status other than 'concluido'
    (no status counts as pending; one 'concluido' among several statuses counts as done). Spouses are added when their tax id is not already
    listed among the borrowers and is not done. Tax ids compare as padded digits.
    """
    status = progress.select(borrower_tax_id("cpf_cnpj").alias("cpf_cnpj"), F.lower(clean_text("situacao")).alias("situacao")).groupBy(
        "cpf_cnpj"
    ).agg(F.when(F.bool_or(F.col("situacao") == DONE), F.lit(DONE)).otherwise(F.max("situacao")).alias("situacao"))
    listed = borrowers.where(F.col("dt_cri").isNotNull()).select(
        F.lit("titular").alias("tipo"),
        clean_text("nome_mutuario").alias("nome"),
        borrower_tax_id("cpf_cnpj").alias("cpf_cnpj"),
        F.col("dt_cri").cast("date").alias("dt_cri"),
    )
    known = listed.select("cpf_cnpj").where(F.col("cpf_cnpj").isNotNull()).distinct()
    mates = spouses.select(
        F.lit("conjuge").alias("tipo"),
        clean_text("nome_conjuge").alias("nome"),
        borrower_tax_id("cpf_conjuge").alias("cpf_cnpj"),
        F.lit(None).cast("date").alias("dt_cri"),
    ).where(F.col("cpf_cnpj").isNotNull())
    mates = (
        mates.join(known, "cpf_cnpj", "left_anti")
        .groupBy("cpf_cnpj")
        .agg(F.first("tipo").alias("tipo"), F.min("nome").alias("nome"), F.first("dt_cri").alias("dt_cri"))
    )
    rows = listed.unionByName(mates.select(*listed.columns)).join(status, "cpf_cnpj", "left")
    pending = ~F.coalesce(F.col("situacao") == DONE, F.lit(False))
    return rows.where(pending).select("tipo", "nome", "cpf_cnpj", "dt_cri", "situacao")
