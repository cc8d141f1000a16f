"""Job costing: payables booked to the cost accounts of building sites.

An instalment belongs to the site of its bill. Each site has a general account; some also have accounts of
their own for invoices (FL) or contract terminations (TRCT).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.numbers import to_long
from canteiro.functions.text import upper_clean
from canteiro.operators.ordering import first_per_key
from canteiro.plans.bills import PREFIX, bill_site_bridge_from, collapse_bridge, flatten_bills
from canteiro.plans.payables import clean_instalments, read_payables
from canteiro.sources.sinks import write_tables
from canteiro.sources.tables import read_grid, read_table

SPECIFIC_DOCUMENTS = ["FL", "TRCT"]


def account_rows(accounts: DataFrame) -> DataFrame:
    """The account of each key, ``chave`` being 'site' or 'site_DOC'. The first row in source order counts."""
    site, document = to_long("cod_obra"), upper_clean("tipo_documento")
    keyed = accounts.select("source_file", "row_no", F.concat_ws("_", site.cast("string"), document).alias("chave"), "conta").where(site.isNotNull())
    return first_per_key(keyed, ["chave"]).select("chave", "conta")


def with_account_key(instalments: DataFrame, bill_sites: DataFrame, accounts: DataFrame) -> DataFrame:
    """Instalments with the ``cod_obra`` of their bill and the key of their cost account, ``chave_cc``.

    At sites with any account for a document type, invoices and terminations have a key of their own ('102_FL'), even if only the
    other of the two has an account. All else has the site's code. Without a site the key is null.
    """
    split = accounts.where(F.col("tipo_documento").isNotNull()).select(to_long("cod_obra").alias("_obra")).distinct().withColumn("_por_documento", F.lit(True))
    sites = bill_sites.select("titulo", "cod_obra").join(split, F.col("cod_obra") == F.col("_obra"), "left").drop("_obra")
    document, site = upper_clean("documento"), F.col("cod_obra").cast("string")
    own = F.col("_por_documento") & document.isin(SPECIFIC_DOCUMENTS)
    located = instalments.drop("cod_obra").join(sites, "titulo", "left")
    return located.withColumn("chave_cc", F.when(own, F.concat_ws("_", site, document)).otherwise(site)).drop("_por_documento")


def _keyed_instalments(spark: SparkSession, base_dir: str, accounts: DataFrame) -> DataFrame:
    bills = collapse_bridge(bill_site_bridge_from(flatten_bills(read_grid(spark, base_dir, PREFIX))))
    return with_account_key(clean_instalments(read_payables(spark, base_dir)), bills, accounts)


def cost_account_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site and the cost-account key of every instalment, and whether it has no site."""
    keyed = _keyed_instalments(spark, base_dir, read_table(spark, base_dir, "cost_accounts"))
    return keyed.select(
        "grupo", "cod_empresa", "documento", "cod_credor", "titulo", "parcela",
        "cod_obra", F.col("chave_cc").alias("chave_conta_cc"), F.col("cod_obra").isNull().alias("flag_sem_obra_cc"),
    )


def ledger(instalments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid and open amounts per cost-account key and due month, with the account.

    Instalments without a key, an account or a due date form rows of their own, so nothing is left out of the sums. Amounts are
    summed before the accounts are looked up, so a site with very many payables costs a row per task.
    """

    def total(amount: str) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,2)")

    sums = instalments.groupBy("chave_cc", F.trunc("data_vencimento", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("n_parcelas"), total("valor_da_baixa").alias("pago"), total("saldo_em_aberto").alias("aberto")
    )
    return sums.join(account_rows(accounts), F.col("chave_cc") == F.col("chave"), "left").select("chave_cc", "mes", "conta", "n_parcelas", "pago", "aberto")


def cost_account_ledger(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payables per cost account and month.

    With ``out_dir``, writes it as ``razao_conta_cc`` and lists the keys without an account in ``chaves_sem_conta``.
    """
    accounts = read_table(spark, base_dir, "cost_accounts")
    result = ledger(_keyed_instalments(spark, base_dir, accounts), accounts)
    if not out_dir:
        return result
    stored = write_tables({"razao_conta_cc": result}, out_dir)["razao_conta_cc"]
    missing = stored.where("conta is null").groupBy("chave_cc").agg(F.sum("n_parcelas").alias("n_parcelas"), F.sum("aberto").alias("aberto"))
    write_tables({"chaves_sem_conta": missing}, out_dir)
    return stored
