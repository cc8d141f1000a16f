"""Registry reports: the portal's company list, the creditor registry and the monthly
supplier ratings.

- The portal company grid prints label rows: cell 0 is ``Empresa`` or ``CNPJ`` and the
  value sits in cell 2. The n-th company name belongs with the n-th tax id of the same
  file; the first company wins for a repeated tax id.
- The creditor registry report has its column header on row 4; each creditor row holds a
  ``code - name`` creditor cell and its tax id. Rows without a tax id (totals, spacers)
  are dropped.
- Supplier rating reports, one file per month (``..._MM_YYYY``), have their header on
  row 7; each supplier row holds the number of ratings and the rating of the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.functions.numbers import br_decimal, mixed_decimal
from canteiro.operators.grids import cell_text, header_table
from canteiro.operators.ordering import first_per_key
from canteiro.sources.tables import read_grid

COMPANY_LABELS = ("Empresa", "CNPJ")
COMPANY_PREFIX = "empresas_portal_"
CREDITOR_PREFIX = "credores_"
RATING_PREFIX = "avaliacao_fornecedores_"

# Normalised header names of the creditor registry report, in print order.
CREDITOR_COLUMNS = [
    "credor",
    "cnpj/cpf",
    "ie/identidade",
    "endereco",
    "municipio",
    "cep",
    "telefone",
    "ramal",
    "tipo_de_credor",
    "classificacao_tributaria",
    "avaliacao",
]
CREDITOR_HEADER_ROW = 4

# Normalised header names of the supplier rating report.
RATING_COLUMNS = ["fornecedor", "numero_de_avaliacoes", "avaliacao_no_periodo"]
RATING_HEADER_ROW = 7


def split_code(c: Column, sep: str = " - ") -> tuple[Column, Column]:
    """(code, name) of a trimmed ``code - name`` cell split at the first separator; with
    no separator the code is null and the name is the whole text."""
    t = F.trim(c)
    pos = F.instr(t, sep)
    code = F.when(pos > 0, F.trim(F.substring_index(t, sep, 1)))
    name = F.when(pos > 0, F.trim(F.substr(t, pos + len(sep)))).otherwise(t)
    return code, name


def pair_label_rows(grid: DataFrame, labels: Sequence[str] = COMPANY_LABELS, value_cell: int = 2) -> DataFrame:
    """Pairs the n-th value of each label within a file into one row.

    Output columns are the lower-cased labels plus ``source_file`` and ``n`` (1-based).
    Pairs where every value is null are dropped. Of pairs that share a value of the last label only the first
    (in file and ``n`` order) is kept; pairs without one all stay. Numbering is a window per file
    and label, so a task never holds more than one file's label rows.
    """
    names = [lab.lower() for lab in labels]
    c0 = cell_text(0)
    rows = grid.where(c0.isin(*labels)).select(
        "source_file", "row_no", c0.alias("_label"), cell_text(value_cell).alias("_value")
    )
    n = F.row_number().over(Window.partitionBy("source_file", "_label").orderBy("row_no"))
    rows = rows.withColumn("n", n)
    paired = rows.groupBy("source_file", "n").agg(
        *[F.max(F.when(F.col("_label") == lab, F.col("_value"))).alias(name) for lab, name in zip(labels, names)]
    )
    paired = paired.where(F.greatest(*[F.col(c).isNotNull() for c in names]))
    first = first_per_key(paired.where(F.col(names[-1]).isNotNull()), [names[-1]], order=["source_file", "n"])
    return first.unionByName(paired.where(F.col(names[-1]).isNull())).select("source_file", "n", *names)


def portal_companies(grid: DataFrame) -> DataFrame:
    """Company name and tax id pairs of the portal company grid, with the bare-digit id."""
    pairs = pair_label_rows(grid.where(F.col("source_file").startswith(COMPANY_PREFIX)))
    return pairs.withColumn("cnpj_digitos", F.regexp_replace("cnpj", r"\D", ""))


def creditor_registry(grid: DataFrame) -> DataFrame:
    """Creditor rows with a tax id: the registry columns plus ``credor_cod`` and
    ``credor_nome`` split from the creditor cell, and the file name."""
    rows = header_table(grid, CREDITOR_HEADER_ROW, CREDITOR_COLUMNS).where(F.col("`cnpj/cpf`").isNotNull())
    code, name = split_code(F.col("credor"))
    return rows.select(
        F.trim("credor").alias("credor"),
        code.try_cast("bigint").alias("credor_cod"),
        name.alias("credor_nome"),
        F.col("`cnpj/cpf`").alias("cnpj_cpf"),
        F.col("`ie/identidade`").alias("ie_identidade"),
        *[F.col(c) for c in CREDITOR_COLUMNS[3:]],
        F.col("source_file").alias("nome_arquivo"),
    )


def supplier_ratings(grid: DataFrame) -> DataFrame:
    """Supplier x month rating rows: ``fornecedor, fornecedor_nome, fornecedor_cod,
    numero_de_avaliacoes, avaliacao_no_periodo, periodo_avaliacao``.

    The period is the first day of the ``_MM_YYYY`` month in the file name. Rows without a
    rating count (totals, spacers) are dropped. Counts are whole numbers whose dots group
    thousands; ratings read either number style.
    """
    rows = header_table(grid, RATING_HEADER_ROW, RATING_COLUMNS).where(F.col("numero_de_avaliacoes").isNotNull())
    mm = F.regexp_extract("source_file", r"_(\d{2})_(\d{4})", 1)
    yyyy = F.regexp_extract("source_file", r"_(\d{2})_(\d{4})", 2)
    period = F.try_to_date(F.concat_ws("/", F.lit("01"), mm, yyyy), "dd/MM/yyyy")
    code, name = split_code(F.col("fornecedor"))
    return rows.select(
        F.trim("fornecedor").alias("fornecedor"),
        name.alias("fornecedor_nome"),
        code.try_cast("bigint").alias("fornecedor_cod"),
        br_decimal("numero_de_avaliacoes", 18, 0).cast("bigint").alias("numero_de_avaliacoes"),
        mixed_decimal("avaliacao_no_periodo", 10, 2, default=None).alias("avaliacao_no_periodo"),
        period.alias("periodo_avaliacao"),
    )


def pair_portal_companies(spark: SparkSession, grid_dir: str) -> DataFrame:
    return portal_companies(read_grid(spark, grid_dir, COMPANY_PREFIX))


def creditor_registry_mart(spark: SparkSession, grid_dir: str, out_dir: str | None = None) -> DataFrame:
    """The revenue-creditor dimension from the creditor registry reports; with ``out_dir``
    also written as ``dim_credor_receita``."""
    dim = creditor_registry(read_grid(spark, grid_dir, CREDITOR_PREFIX))
    if out_dir:
        from canteiro.sources.sinks import write_tables

        write_tables({"dim_credor_receita": dim}, out_dir)
    return dim


def supplier_ratings_mart(spark: SparkSession, grid_dir: str, out_dir: str | None = None) -> DataFrame:
    """The supplier-by-month rating fact from the rating reports; with ``out_dir`` also
    written as ``fato_avaliacao_fornecedor``."""
    fact = supplier_ratings(read_grid(spark, grid_dir, RATING_PREFIX))
    if out_dir:
        from canteiro.sources.sinks import write_tables

        write_tables({"fato_avaliacao_fornecedor": fact}, out_dir)
    return fact
