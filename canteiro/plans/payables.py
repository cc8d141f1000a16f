"""Payables: the daily instalment extract to a typed fact, its dimensions and reports.

The extract arrives in pages; page overlaps and a later extract repeat instalments. The
first row of each instalment key in source order wins, then documents of the excluded
types are dropped. Money, dates and codes are parsed from Brazilian text, flags and
bands are derived as of a date, creditors get surrogate ids with a sentinel for rows
without a creditor, and each instalment carries its supplier's total open balance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.bands import assign_band
from canteiro.functions.dates import br_date, days_between, is_weekend, next_monday_if_weekend
from canteiro.functions.numbers import br_decimal, to_long
from canteiro.functions.text import clean_text, truthy, upper_clean
from canteiro.operators.ordering import SOURCE_ORDER, dense_ids, first_per_key
from canteiro.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 6, 16)

# Natural key of an instalment in the extract.
INSTALMENT_KEY = ["grupo", "cod_empresa", "documento", "cod_credor", "titulo"]
# Document types left out of the payables fact.
EXCLUDED_DOCUMENTS = ["PCT", "PER", "PPC"]
MONEY_COLUMNS = [
    "valor_no_vencimento",
    "valor_bruto",
    "desconto",
    "acrescimo",
    "valor_imposto_retido",
    "valor_liquido",
    "valor_da_baixa",
    "saldo_em_aberto",
]
DATE_COLUMNS = [
    "data_emissao",
    "data_de_cadastro",
    "data_vencimento",
    "vencimento_original",
    "data_do_pagamento",
    "data_de_alteracao",
]
# Fixed status lookup: id and code.
STATUS_TABLE = [
    (1, "PAGA"),
    (2, "VENCIDA"),
    (3, "A_VENCER"),
    (0, "SEM_STATUS"),
]
# Labels of the bank and PIX text fields, in the order the extract prints them.
BANK_FIELDS = {
    "banco": "Banco",
    "agencia": "Agência",
    "conta": "N° conta",
    "tipo_conta": "Tipo conta",
    "cnpj_cpf_favorecido": "CNPJ/CPF",
    "favorecido": "Favorecido",
}
PIX_FIELDS = {"tipo_chave_pix": "Tipo de chave", "chave_pix": "Chave pix"}


def read_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payable_lines")


def dedupe_instalments(raw: DataFrame, key=INSTALMENT_KEY) -> DataFrame:
    """First row per instalment key in source order; null key parts compare equal."""
    return first_per_key(raw, key)


def drop_excluded_documents(df: DataFrame, excluded=EXCLUDED_DOCUMENTS) -> DataFrame:
    """Drop excluded document types; rows with no document are kept."""
    return df.where(~F.coalesce(clean_text("documento").isin(excluded), F.lit(False)))


def typed(df: DataFrame) -> DataFrame:
    """Parse money, dates and codes; trim and upper-case the status."""
    cols = {c: br_decimal(c) for c in MONEY_COLUMNS if c in df.columns}
    cols.update({c: br_date(c) for c in DATE_COLUMNS if c in df.columns})
    cols.update(
        {
            "titulo": to_long("titulo"),
            "cod_empresa": to_long("cod_empresa"),
            "cod_credor": to_long("cod_credor"),
            "dias_de_atraso": to_long("dias_de_atraso"),
            "status_da_parcela": upper_clean("status_da_parcela"),
        }
    )
    return df.withColumns(cols)


def with_flags(df: DataFrame, as_of=DEFAULT_AS_OF, raw_creditor: str = "cod_credor") -> DataFrame:
    """Status, timing and quality flags on a typed frame; a predicate on null is false.

    Also adds ``vencimento_util``, the due date moved off a weekend to Monday, which the
    weekend flags compare with ``as_of``.
    """
    as_of = F.lit(as_of).cast("date")
    status = F.col("status_da_parcela")
    due = F.col("data_vencimento")
    paid = F.col("data_do_pagamento")
    site = F.col("cod_obra") if "cod_obra" in df.columns else F.lit(None).cast("string")

    def flag(p):
        return F.coalesce(p, F.lit(False))

    # A weekend due date is worked on the following Monday.
    rolls_to_today = is_weekend(due) & flag(next_monday_if_weekend(due) == as_of)
    return df.withColumns(
        {
            "vencimento_util": next_monday_if_weekend(due),
            "flag_vencida": flag(status == "VENCIDA"),
            "flag_a_vencer": flag(status == "A_VENCER"),
            "flag_paga": flag(status == "PAGA"),
            "flag_substituida": flag(upper_clean("tipo_de_baixa") == "SUBSTITUICAO"),
            "flag_autorizada": truthy("parcela_autorizada", ["sim"]),
            "flag_critico": flag(F.col("dias_de_atraso") >= 15),
            "flag_pago_antecipado": flag(paid < due),
            "flag_pago_atraso": flag(paid > due),
            "flag_vence_hoje": flag(due == as_of),
            "flag_venceu_ontem": flag(due == F.date_sub(as_of, 1)),
            "flag_venc_fds": is_weekend(due),
            "flag_sem_credor": F.col(raw_creditor).isNull(),
            "flag_sem_obra": site.isNull(),
            "flag_lancamento_retroativo": flag(paid < F.col("data_de_cadastro")),
            "flag_venc_fds_paga_hoje": rolls_to_today & flag(status == "VENCIDA"),
            "flag_operacao_hoje": flag(due == as_of) | (rolls_to_today & ~flag(status == "PAGA")),
        }
    )


def with_bands(df: DataFrame) -> DataFrame:
    """Ageing, balance, entry and payment-delay bands on a typed frame."""
    return df.withColumns(
        {
            "faixa_atraso": assign_band("dias_de_atraso", "faixa_atraso"),
            "faixa_saldo": assign_band("saldo_em_aberto", "faixa_saldo"),
            "faixa_titulo_c_obra": assign_band(
                days_between("data_de_cadastro", "data_emissao"), "faixa_titulo_c_obra"
            ),
            "faixa_lancamento_ate_pgto": assign_band(
                days_between("data_do_pagamento", "data_de_cadastro"), "faixa_lancamento_ate_pgto"
            ),
            "faixa_atraso_pgto": assign_band(
                days_between("data_do_pagamento", "data_vencimento"), "faixa_atraso_pgto"
            ),
        }
    )


def _labelled_field(text, label: str, blank_placeholder: bool):
    # Value after 'Label:' up to the next ' / ' or the end; a slash inside a tax id stays.
    pattern = r"(?:^|\s/\s)" + label.replace("/", r"\/") + r":\s*(.*?)\s*(?=\s/\s|$)"
    found = F.regexp_extract_all(text, F.lit(pattern), 1)
    value = F.when(F.size(found) > 0, clean_text(F.get(found, 0)))
    if blank_placeholder:
        value = F.regexp_replace(value, "__", "")
    return value


def payment_details(df: DataFrame) -> DataFrame:
    """Bank and PIX fields parsed from the creditor's 'Label: value / ...' texts."""
    bank = F.col("informacoes_bancarias_do_credor") if "informacoes_bancarias_do_credor" in df.columns else F.lit(None).cast("string")
    pix = F.col("pix_do_credor") if "pix_do_credor" in df.columns else F.lit(None).cast("string")
    no_bank = F.coalesce(clean_text(bank).startswith("Banco: __"), F.lit(False))
    cols = {}
    for name, label in BANK_FIELDS.items():
        v = _labelled_field(bank, label, blank_placeholder=(name != "favorecido"))
        cols[name] = F.when(no_bank, F.lit("")).otherwise(v)
    for name, label in PIX_FIELDS.items():
        cols[name] = _labelled_field(pix, label, blank_placeholder=True)
    return df.withColumns(cols)


def creditor_dimension_from(raw: DataFrame) -> DataFrame:
    """Sentinel INTERNO (id 1, code 0), then each creditor code by ascending code from id 2.

    Name and tax id come from the creditor's last row in source order. Creditor lists are
    small next to the extract; numbering buckets by code range keep tasks bounded anyway.
    """
    coded = raw.withColumn("cod_credor", to_long("cod_credor")).where(F.col("cod_credor").isNotNull())
    last = (
        coded.groupBy("cod_credor")
        .agg(
            F.max_by(
                F.struct(clean_text("credor").alias("credor"), F.col("cnpj_cpf")),
                F.struct("source_file", "row_no"),
            ).alias("r")
        )
        .select("cod_credor", "r.credor", "r.cnpj_cpf")
    )
    numbered = dense_ids(last, ["cod_credor"], "id_credor", bucket=[F.floor(F.col("cod_credor") / 100_000)], start=2)
    spark = raw.sparkSession
    sentinel = spark.createDataFrame(
        [(1, 0, "INTERNO", None)], "id_credor bigint, cod_credor bigint, credor string, cnpj_cpf string"
    )
    return sentinel.unionByName(numbered.select("id_credor", "cod_credor", "credor", "cnpj_cpf"))


def domain_dimensions_from(raw: DataFrame) -> DataFrame:
    """Status (fixed) plus settlement type, origin and payment method lookups in long form."""
    spark = raw.sparkSession
    status = spark.createDataFrame(
        [("status", i, c, c) for i, c in STATUS_TABLE], "dominio string, id bigint, codigo string, descricao string"
    )
    parts = [status]
    for dominio, col in (("tipo_baixa", "tipo_de_baixa"), ("origem", "origem"), ("forma_pagamento", "forma_de_pagamento")):
        values = raw.select(clean_text(col).alias("codigo")).where(F.col("codigo").isNotNull()).distinct()
        # Distinct code lists are tiny, so one ordered window is fine here.
        numbered = dense_ids(values, ["codigo"], "id")
        parts.append(
            numbered.select(
                F.lit(dominio).alias("dominio"), "id", "codigo", F.col("codigo").alias("descricao")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def supplier_totals(fact: DataFrame) -> DataFrame:
    """Total open balance per creditor (null creditors are one group) and its band."""
    return (
        fact.groupBy("cod_credor")
        .agg(F.sum(F.coalesce(F.col("saldo_em_aberto"), F.lit(0))).cast("decimal(18,2)").alias("saldo_fornecedor"))
        .withColumn("faixa_saldo_fornecedor", assign_band("saldo_fornecedor", "faixa_saldo"))
    )


def with_supplier_exposure(fact: DataFrame) -> DataFrame:
    """Put each creditor's total open balance on its instalments.

    Aggregate-then-join rather than a window: the aggregate combines map-side, so a hot
    creditor does not land in one task, and the per-creditor table is small enough for
    AQE to broadcast at run time (or to split skewed partitions when it is not).
    """
    totals = supplier_totals(fact)
    return fact.join(totals.withColumnRenamed("cod_credor", "_cc"), fact.cod_credor.eqNullSafe(F.col("_cc")), "left").drop("_cc")


# Raw columns the typed instalment frame is derived from (the long free-text
# observation is left out, so it never travels through the dedupe shuffle).
INSTALMENT_SOURCE_COLUMNS = [
    "source_file", "row_no", *INSTALMENT_KEY, "parcela", "empresa", "credor", "cnpj_cpf", "tipo_credor",
    "nn_documento", "status_da_parcela", *DATE_COLUMNS, *MONEY_COLUMNS, "dias_de_atraso", "tipo_de_baixa",
    "origem", "forma_de_pagamento", "parcela_autorizada", "cod_obra",
    "informacoes_bancarias_do_credor", "pix_do_credor",
]


def clean_instalments(raw: DataFrame, as_of=DEFAULT_AS_OF, columns=None) -> DataFrame:
    """Deduplicated, filtered, typed, flagged and banded instalments, with only ``columns`` if given.

    Given columns are parsed before repeats are dropped, so the dedupe shuffle carries their
    typed values instead of every text of the extract.
    """
    raw = raw.select(*[c for c in INSTALMENT_SOURCE_COLUMNS if c in raw.columns])
    if columns is None:
        df = drop_excluded_documents(dedupe_instalments(raw))
        return with_bands(with_flags(typed(df), as_of))
    # Repeats are told by the key as printed: titles '012' and '12' are two instalments.
    printed = {f"_{k}": F.col(k) for k in ("cod_empresa", "cod_credor", "titulo")}
    key = [f"_{k}" if f"_{k}" in printed else k for k in INSTALMENT_KEY]
    df = with_bands(with_flags(typed(drop_excluded_documents(raw).withColumns(printed)), as_of))
    return dedupe_instalments(df.select(*dict.fromkeys([*key, *SOURCE_ORDER, *columns])), key).select(*columns)


def payables_tables(
    raw: DataFrame, as_of=DEFAULT_AS_OF, creditors: DataFrame | None = None, columns=None
) -> dict[str, DataFrame]:
    """Every table of the payables job: the fact and its dimensions.

    ``creditors`` is the creditor dimension to resolve ids against (built from ``raw``
    when not given). ``columns`` are the instalment columns that the fact needs, all by default.
    """
    fact = payment_details(clean_instalments(raw, as_of, columns))
    if creditors is None:
        creditors = creditor_dimension_from(raw)
    # Creditor ids and supplier totals are both one row per creditor: they are joined to
    # each other first, so the fact is joined once (and AQE can broadcast the small side).
    totals = supplier_totals(fact)
    per_creditor = totals.join(
        creditors.select(F.col("cod_credor").alias("_id_cc"), "id_credor"), F.col("cod_credor") == F.col("_id_cc"), "left"
    ).select(F.col("cod_credor").alias("_cc"), "id_credor", "saldo_fornecedor", "faixa_saldo_fornecedor")
    fact = fact.join(per_creditor, fact.cod_credor.eqNullSafe(F.col("_cc")), "left").drop("_cc")
    fact = fact.withColumn("id_credor", F.when(F.col("cod_credor").isNull(), F.lit(1)).otherwise(F.col("id_credor")).cast("bigint"))
    domains = domain_dimensions_from(raw)
    tables = {"fato_consulta_parcela": fact, "dim_fornecedor_consulta_parcela": creditors}
    for dominio, name in (
        ("status", "dim_status"),
        ("tipo_baixa", "dim_tipo_baixa"),
        ("origem", "dim_origem"),
        ("forma_pagamento", "dim_forma_pagamento"),
    ):
        tables[name] = domains.where(F.col("dominio") == dominio).drop("dominio")
    return tables


PAYABLES_FACT_COLUMNS = [
    "grupo",
    "cod_empresa",
    "documento",
    "titulo",
    "parcela",
    "cod_credor",
    "id_credor",
    "status_da_parcela",
    "data_vencimento",
    "valor_liquido",
    "saldo_em_aberto",
    "dias_de_atraso",
    "faixa_atraso",
    "flag_vencida",
    "saldo_fornecedor",
]


# ---------------------------------------------------------------- reports over tables


def payables_mart(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The instalment fact. With ``out_dir``, writes the fact and all dimensions there and
    prints the orphan-key audit of the fact's creditor ids (never fails the run)."""
    raw = read_payables(spark, base_dir)
    if not out_dir:
        own = [c for c in PAYABLES_FACT_COLUMNS if c not in ("id_credor", "saldo_fornecedor")]
        return payables_tables(raw, as_of, columns=own)["fato_consulta_parcela"].select(*PAYABLES_FACT_COLUMNS)
    from canteiro.operators.quality import orphan_keys
    from canteiro.sources.sinks import write_tables

    # The creditor dimension is written first and the fact resolves its ids against the
    # stored copy, so the two tables agree and the dimension is computed once.
    dims = write_tables({"dim_fornecedor_consulta_parcela": creditor_dimension_from(raw)}, out_dir)
    tables = payables_tables(raw, as_of, dims["dim_fornecedor_consulta_parcela"])
    del tables["dim_fornecedor_consulta_parcela"]
    written = {**dims, **write_tables(tables, out_dir)}
    audit = orphan_keys(written["fato_consulta_parcela"], "id_credor", written["dim_fornecedor_consulta_parcela"], "id_credor")
    print("orphan id_credor:", audit.first())
    return written["fato_consulta_parcela"].select(*PAYABLES_FACT_COLUMNS)


def dedupe_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per instalment key, the first in source order, with its position and status."""
    raw = read_payables(spark, base_dir).select(*INSTALMENT_KEY, "source_file", "row_no", "status_da_parcela")
    return dedupe_instalments(raw).select(*INSTALMENT_KEY, "source_file", "row_no", "status_da_parcela")


def clean_payable_money(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["valor_bruto", "valor_liquido", "valor_da_baixa", "saldo_em_aberto", "desconto", "acrescimo"]
    return read_payables(spark, base_dir).select("source_file", "row_no", *[br_decimal(c).alias(c) for c in cols])


def coerce_payable_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_payables(spark, base_dir).select(
        "source_file",
        "row_no",
        to_long("titulo").alias("titulo"),
        *[br_date(c).alias(c) for c in ("data_vencimento", "data_do_pagamento", "data_emissao", "data_de_cadastro")],
        to_long("dias_de_atraso").alias("dias_de_atraso"),
    )


def extract_payment_details(spark: SparkSession, base_dir: str) -> DataFrame:
    df = payment_details(read_payables(spark, base_dir))
    return df.select("source_file", "row_no", *BANK_FIELDS.keys(), *PIX_FIELDS.keys())


def roll_weekend_due_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    due = br_date("data_vencimento")
    return read_payables(spark, base_dir).select(
        "source_file",
        "row_no",
        due.alias("data_vencimento"),
        is_weekend(due).alias("venc_fds"),
        next_monday_if_weekend(due).alias("vencimento_util"),
    )


def payable_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    df = with_bands(typed(read_payables(spark, base_dir)))
    return df.select("source_file", "row_no", "faixa_atraso", "faixa_saldo", "faixa_atraso_pgto")


def payable_flags(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    df = with_flags(typed(read_payables(spark, base_dir)), as_of)
    return df.select(
        "source_file",
        "row_no",
        "flag_vencida",
        "flag_a_vencer",
        "flag_paga",
        "flag_substituida",
        "flag_autorizada",
        "flag_critico",
        "flag_pago_antecipado",
        "flag_pago_atraso",
        "flag_vence_hoje",
        "flag_venceu_ontem",
        "flag_sem_credor",
    )


def payable_day_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    df = typed(read_payables(spark, base_dir))
    return df.select(
        "source_file",
        "row_no",
        days_between("data_de_cadastro", "data_emissao").alias("emissao_ate_cadastro"),
        days_between("data_vencimento", "data_de_cadastro").alias("cadastro_ate_vencimento"),
        days_between("data_do_pagamento", "data_vencimento").alias("vencimento_ate_pagamento"),
        days_between("data_do_pagamento", "data_de_cadastro").alias("cadastro_ate_pagamento"),
    )


def creditor_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return creditor_dimension_from(read_payables(spark, base_dir))


def payable_domain_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return domain_dimensions_from(read_payables(spark, base_dir))


def overdue_by_supplier_band(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overdue open balance and instalment count per creditor and ageing band."""
    fact = clean_instalments(read_payables(spark, base_dir), as_of)
    return (
        fact.where(F.col("status_da_parcela") == "VENCIDA")
        .groupBy("cod_credor", "faixa_atraso")
        .agg(
            F.sum(F.coalesce(F.col("saldo_em_aberto"), F.lit(0))).cast("decimal(18,2)").alias("saldo"),
            F.count(F.lit(1)).alias("n_parcelas"),
        )
    )


def supplier_exposure(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return supplier_totals(clean_instalments(read_payables(spark, base_dir), as_of))


def payables_operations_today(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's payment worklist: instalments due on ``as_of`` (paid or not), and those
    due on the weekend just before it, rolled to that Monday, that are still unpaid.

    One row per kept instalment (after dedupe and document exclusion), with its open
    balance; ``flag_venc_fds_paga_hoje`` marks overdue weekend rolls.
    """
    fact = clean_instalments(read_payables(spark, base_dir), as_of)
    return fact.where(F.col("flag_operacao_hoje")).select(
        "source_file",
        "row_no",
        "cod_empresa",
        "documento",
        "titulo",
        "parcela",
        "cod_credor",
        "credor",
        "status_da_parcela",
        "data_vencimento",
        "vencimento_util",
        "saldo_em_aberto",
        "flag_venc_fds_paga_hoje",
    )


def profile_payables(spark: SparkSession, base_dir: str, low_max: float = 100000) -> DataFrame:
    """One-row data-quality profile of the raw extract."""
    df = read_payables(spark, base_dir)
    overdue = upper_clean("status_da_parcela") == "VENCIDA"
    return df.agg(
        F.count(F.lit(1)).alias("n_linhas"),
        F.countDistinct("titulo").alias("n_titulos"),
        F.count_if(F.col("cod_credor").isNull()).alias("n_sem_credor"),
        F.count_if(F.coalesce(overdue, F.lit(False))).alias("n_vencidas"),
        F.sum(F.when(overdue, br_decimal("saldo_em_aberto"))).cast("decimal(18,2)").alias("saldo_vencido"),
        F.max(br_decimal("valor_liquido")).alias("max_valor"),
    ).withColumn("valor_baixo", F.col("max_valor") < F.lit(low_max))


def scope_ledger(spark: SparkSession, base_dir: str, companies=None, start=None, end=None) -> DataFrame:
    """Rows of the given companies whose due date falls in [start, end]."""
    companies = companies if companies is not None else [1, 2, 3, 4, 5, 6]
    start = start or dt.date(2024, 1, 1)
    end = end or dt.date(2024, 12, 31)
    df = read_payables(spark, base_dir)
    due = br_date("data_vencimento")
    return df.where(
        to_long("cod_empresa").isin(list(companies)) & due.between(F.lit(start), F.lit(end))
    ).select("source_file", "row_no")


def export_br_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Supplier exposure rendered for a ';' CSV with decimal commas; written when given a folder."""
    from canteiro.sources.sinks import export_br_csv as write_csv, to_br_text

    totals = supplier_totals(clean_instalments(read_payables(spark, base_dir)))
    if out_dir:
        write_csv(totals, out_dir)
    return to_br_text(totals)
