"""The history of every instalment over the daily extracts, and what builds on its present state.

An extract shows how an instalment stands on its day. The history keeps one row per period in which nothing
changed, so it answers how things stood on any day and grows with the changes, not with the days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.functions.dates import br_date
from canteiro.functions.numbers import br_decimal, to_long
from canteiro.functions.text import clean_text, fold, upper_clean
from canteiro.operators.ordering import first_per_key
from canteiro.plans import receivables
from canteiro.plans.advances import PREFIX as ADVANCES
from canteiro.plans.advances import flatten_advances
from canteiro.plans.payables import INSTALMENT_KEY, drop_excluded_documents, read_payables
from canteiro.sources.sinks import publish, published, write_tables
from canteiro.sources.tables import read_grid, read_table

DEFAULT_AS_OF = dt.date(2025, 6, 16)
STATE = ["status_da_parcela", "data_vencimento", "data_do_pagamento", "saldo_em_aberto"]
HISTORY_COLUMNS = [*INSTALMENT_KEY, "valido_de", "valido_ate", "atual", *STATE]
TABLE = "historico_parcelas"


def extract_day(source_file: str = "source_file") -> F.Column:
    """The day in an extract's file name; null without a valid one."""
    return F.try_to_date(F.regexp_extract(source_file, r"([0-9]{8})", 1), "yyyyMMdd")


def states(raw: DataFrame) -> DataFrame:
    """How each instalment stands on each extract day. Of repeated rows the first in source order counts."""
    typed = raw.select(
        "source_file",
        "row_no",
        *INSTALMENT_KEY,
        extract_day().alias("dia"),
        upper_clean("status_da_parcela").alias("status_da_parcela"),
        br_date("data_vencimento").alias("data_vencimento"),
        br_date("data_do_pagamento").alias("data_do_pagamento"),
        br_decimal("saldo_em_aberto").alias("saldo_em_aberto"),
    )
    return first_per_key(typed, [*INSTALMENT_KEY, "dia"]).select(*INSTALMENT_KEY, "dia", *STATE)


def periods(seen: DataFrame) -> DataFrame:
    """The history that daily states make up: a row opens on the day of a change and closes on that of the next.

    Windows hold the days of one instalment. A null day comes before all others.
    """
    days = Window.partitionBy(*INSTALMENT_KEY).orderBy(F.asc_nulls_first("dia"))
    state = F.struct(*STATE)
    changed = seen.withColumn("_antes", F.lag(state).over(days)).where(F.col("_antes").isNull() | ~F.col("_antes").eqNullSafe(state))
    return changed.withColumns(
        {"valido_de": F.col("dia"), "valido_ate": F.lead("dia").over(days), "atual": F.lead(F.lit(True)).over(days).isNull()}
    ).select(*HISTORY_COLUMNS)


def extend_history(history: DataFrame, raw: DataFrame) -> DataFrame:
    """The history with further extracts. Days that it covers already change nothing.

    Days must come in ascending order, since the history does not say on which days an instalment was seen unchanged. Rows
    that are closed for good pass through; only open ones meet the new states.
    """
    last = F.col("atual")
    present = history.where(last).select(*INSTALMENT_KEY, F.col("valido_de").alias("dia"), *STATE)
    first_open = present.select(*INSTALMENT_KEY, F.col("dia").alias("_aberto"), F.lit(True).alias("_conhecida"))
    fresh = states(raw).alias("n")
    same = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in INSTALMENT_KEY]
    later = F.col("_conhecida").isNull() | (F.col("dia") > F.col("_aberto")) | (F.col("_aberto").isNull() & F.col("dia").isNotNull())
    news = fresh.join(first_open.alias("o"), same, "left").where(later).select("n.*")
    return history.where(~last).select(*HISTORY_COLUMNS).unionByName(periods(present.unionByName(news)))


def payable_history_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of all instalments over the landed extracts.

    With ``out_dir``, the landed extracts are merged into the history published there.
    """
    raw = read_payables(spark, base_dir)
    stored = published(spark, out_dir, TABLE) if out_dir else None
    history = periods(states(raw)) if stored is None else extend_history(stored, raw)
    return publish({TABLE: history}, out_dir)[TABLE] if out_dir else history


def open_payables(history: DataFrame) -> DataFrame:
    """Present states without excluded documents and cancelled instalments."""
    return drop_excluded_documents(history.where("atual")).where(F.coalesce(F.col("status_da_parcela") != "CANCELADA", F.lit(True)))


def _total(amount: F.Column) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,2)")


def offsets(movements: DataFrame, history: DataFrame) -> DataFrame:
    """Per company and supplier: advances not yet settled, open bills, and how much of one covers the other."""
    kind = fold("tipo_do_mov")
    signed = F.when(kind == "adiantamento", F.col("vl_movimento")).when(kind.isin("baixa", "estorno"), -F.col("vl_movimento"))
    keys = ["cod_empresa", "cod_credor"]
    advanced = movements.groupBy(*keys).agg(_total(signed).alias("adiantado")).where("adiantado > 0")
    bills = open_payables(history).where(F.coalesce(clean_text("documento") != "ADTO", F.lit(True)))
    owed = bills.groupBy(*[to_long(k).alias(k) for k in keys]).agg(_total(F.col("saldo_em_aberto")).alias("em_aberto")).where("em_aberto > 0")
    return advanced.join(owed, keys).select(*keys, "adiantado", "em_aberto", F.least("adiantado", "em_aberto").alias("compensavel"))


def advance_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open advances that can be deducted from the supplier's open bills at the same company."""
    return offsets(flatten_advances(read_grid(spark, base_dir, ADVANCES)), payable_history_mart(spark, base_dir))


def forecast(history: DataFrame, items: DataFrame, centres: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Money in, the partners' part of it, and money out per company and month, with the running balance.

    What was due before the month of ``as_of`` is expected in that month. A company has one row per month, so its running sum is short.
    """
    this_month = F.trunc(F.lit(as_of).cast("date"), "month")

    def month(day: str) -> F.Column:
        return F.greatest(F.trunc(day, "month"), this_month).alias("mes")

    zero = F.lit(0).cast("decimal(18,2)")
    out = open_payables(history).where("data_vencimento is not null").select(
        to_long("cod_empresa").alias("cod_empresa"), month("data_vencimento"), zero.alias("entradas"), zero.alias("repasse"), F.coalesce("saldo_em_aberto", zero).alias("saidas")
    )
    rules = centres.select(
        F.col("cod_centro_custo").cast("bigint").alias("cod_centro_custo"),
        F.col("cod_empresa").cast("bigint").alias("cod_empresa"),
        F.when(F.col("ativo") == "S", F.col("pct_repasse").cast("decimal(12,8)")).otherwise(F.lit(0)).cast("decimal(12,8)").alias("pct"),
    )
    amount = F.coalesce("saldo_atual", zero)
    due = items.where("data_vecto is not null").join(rules, "cod_centro_custo").select(
        "cod_empresa", month("data_vecto"), amount.alias("entradas"), F.coalesce(F.bround(amount * F.col("pct"), 2), zero).cast("decimal(18,2)").alias("repasse"), zero.alias("saidas")
    )
    columns = ["entradas", "repasse", "saidas"]
    sums = out.unionByName(due).where("entradas != 0 or saidas != 0").groupBy("cod_empresa", "mes").agg(*[_total(F.col(c)).alias(c) for c in columns])
    upto = Window.partitionBy("cod_empresa").orderBy("mes")
    return sums.withColumn("acumulado", F.sum(F.col("entradas") - F.col("repasse") - F.col("saidas")).over(upto).cast("decimal(18,2)"))


def cash_forecast_mart(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The cash forecast of all companies.

    With ``out_dir``, writes it as ``previsao_caixa`` and lists receivables files of unknown centres in ``arquivos_sem_centro``.
    """
    items = receivables.open_items(read_grid(spark, base_dir, receivables.OPEN_ITEMS))
    centres = read_table(spark, base_dir, "centre_rules")
    result = forecast(payable_history_mart(spark, base_dir), items, centres, as_of)
    if not out_dir:
        return result
    unknown = items.join(centres.select(F.col("cod_centro_custo").cast("bigint")), "cod_centro_custo", "left_anti").select("source_file").distinct()
    return write_tables({"previsao_caixa": result, "arquivos_sem_centro": unknown}, out_dir)["previsao_caixa"]
