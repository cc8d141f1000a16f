"""Purchasing and inventory: request items, material and site dimensions, stock snapshots.

Purchase requests arrive one row per request item with exact repeats; the item fact keeps
the first of each repeat and resolves site, material, group and supplier keys. Stock
extracts arrive one file per load day and feed a history table kept by load date, where
reloading a day replaces that day only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.dates import br_date, days_between
from canteiro.functions.numbers import br_decimal, to_long
from canteiro.functions.text import clean_text
from canteiro.operators.dimensions import build_dimension, build_dimension_from, extend_dimension
from canteiro.operators.ordering import dense_ids, first_per_row_content
from canteiro.operators.quality import key_coverage, orphan_keys
from canteiro.sources.sinks import replace_day, write_day_partition, write_dimension, write_tables
from canteiro.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 6, 16)

PURCHASE_DATES = [
    "data_da_solicitacao",
    "data_autorizacao_da_solicitacao",
    "data_para_chegada_a_obra",
    "data_do_pedido",
    "previsao_de_entrega",
    "data_autorizacao_do_pedido",
    "data_da_nota_fiscal",
    "data_entrega_na_obra",
]

#: Dimension tables: id column and key columns.
DIMENSIONS = {
    "dim_obra": ("id_obra", ["cod_obra"]),
    "dim_insumo": ("id_insumo", ["cod_insumo", "detalhe"]),
    "dim_grupo_insumo": ("id_grupo", ["cod_grupo_de_insumo"]),
    "dim_fornecedor": ("id_fornecedor", ["cod_fornecedor"]),
    "dim_comprador": ("id_comprador", ["comprador"]),
    "dim_solicitante": ("id_solicitante", ["solicitante"]),
}


def read_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchase_lines")


def read_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_lines")


def group_code(c) -> F.Column:
    """'a.b' to a*1000+b ('02.029' is 2029); without a dot b is 0; non-numeric is null."""
    t = clean_text(c)
    a = F.substring_index(t, ".", 1).try_cast("bigint")
    b = F.when(F.instr(t, ".") > 0, F.substring_index(t, ".", -1).try_cast("bigint")).otherwise(F.lit(0))
    valid = t.rlike(r"^\d+(\.\d+)?$")
    return F.when(valid, a * 1000 + b)


def family_digit(code) -> F.Column:
    """First digit of an encoded group code."""
    return F.substring(code.cast("string"), 1, 1).try_cast("int")


def variant(c="detalhe") -> F.Column:
    """Material variant with a missing value written '0'."""
    return F.coalesce(F.col(c), F.lit("0"))


def material_dimension_from(purchases: DataFrame) -> DataFrame:
    """(cod_insumo, detalhe) members numbered in first-seen order, with the first row's
    trimmed description and unit."""
    df = purchases.select(
        "source_file",
        "row_no",
        to_long("cod_insumo").alias("cod_insumo"),
        variant().alias("detalhe"),
        clean_text("descricao_do_insumo").alias("descricao"),
        F.col("unidade"),
    )
    return build_dimension(df, ["cod_insumo", "detalhe"], "id_insumo", attrs=["descricao", "unidade"])


def site_dimension_from(purchases: DataFrame, stock: DataFrame | None = None) -> DataFrame:
    """Sites of the purchase items in first-seen order, extended insert-only from stock lines."""
    sites = purchases.select("source_file", "row_no", to_long("cod_obra").alias("cod_obra"), F.col("obra"))
    if stock is None:
        return build_dimension(sites, ["cod_obra"], "id_obra", attrs=["obra"])
    more = stock.select("source_file", "row_no", to_long("codigo_obra").alias("cod_obra"), F.col("obra"))
    return build_dimension_from([sites, more], ["cod_obra"], "id_obra", attrs=["obra"])


def group_dimension_from(purchases: DataFrame) -> DataFrame:
    df = purchases.select(
        "source_file", "row_no", group_code("cod_grupo_de_insumo").alias("cod_grupo_de_insumo"), F.col("grupo_de_insumo")
    ).where(F.col("cod_grupo_de_insumo").isNotNull())
    return build_dimension(df, ["cod_grupo_de_insumo"], "id_grupo", attrs=["grupo_de_insumo"]).withColumn(
        "familia", family_digit(F.col("cod_grupo_de_insumo"))
    )


def unpivot_analysts(groups: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group x analyst-type rows: ``id_lead_time, id_grupo, cod_grupo_de_insumo,
    tipo_analista, analista``.

    Null analysts are kept, so every group has one row per analyst column. Ids number the
    rows column by column: all groups of the first column in ``id_grupo`` order, then the
    second column, and so on. Each column is numbered by its own task and shifted by the
    row counts of the earlier columns.
    """
    long = groups.unpivot(
        ["id_grupo", "cod_grupo_de_insumo"], [F.col(f"`{c}`").alias(c) for c in columns], "tipo_analista", "analista"
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("tipo_analista"))
    long = long.withColumn("_t", order)
    numbered = dense_ids(long, ["_t", "id_grupo"], "id_lead_time", bucket=[F.col("_t")])
    return numbered.select("id_lead_time", "id_grupo", "cod_grupo_de_insumo", "tipo_analista", "analista")


def name_dimension_from(purchases: DataFrame, col: str, id_col: str) -> DataFrame:
    """The distinct texts of a column as they stand, null among them, in first-seen order."""
    return build_dimension(purchases.select("source_file", "row_no", col), [col], id_col)


def purchase_items(purchases: DataFrame) -> DataFrame:
    """Exact repeats dropped (first in source order wins), codes and dates typed."""
    items = first_per_row_content(purchases)
    return items.withColumns(
        {
            "chave_item": F.concat_ws("-", F.col("no_da_solicitacao"), F.col("cod_insumo"), variant()),
            "no_da_solicitacao": to_long("no_da_solicitacao"),
            "cod_obra": to_long("cod_obra"),
            "cod_insumo": to_long("cod_insumo"),
            "detalhe": variant(),
            "cod_grupo_de_insumo": group_code("cod_grupo_de_insumo"),
            "cod_fornecedor": to_long("cod_fornecedor"),
            "valor_da_nota": br_decimal("valor_da_nota"),
            **{c: br_date(c) for c in PURCHASE_DATES},
        }
    ).withColumns(
        {
            "dias_aprovacao_pedido": days_between("data_do_pedido", "data_autorizacao_da_solicitacao"),
            "dias_atraso_entrega": days_between("data_entrega_na_obra", "previsao_de_entrega"),
        }
    )


def with_dimension_ids(items: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """The items with the id of each given dimension, null where it has no such member."""
    for name, dimension in dimensions.items():
        id_col, keys = DIMENSIONS[name]
        members = dimension.select(id_col, *[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        items = items.join(members, same, "left").drop(*[f"_{k}" for k in keys])
    return items


def supplier_dimension_from(purchases: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """Suppliers of the purchase items in first-seen order, then those that only contracts name.

    Items without a supplier share one member with a null code, so each of them has an id. Names stay
    as the first row of a supplier has them.
    """
    columns = ["source_file", "row_no", to_long("cod_fornecedor").alias("cod_fornecedor"), "fornecedor"]
    sources = [df.select(*columns) for df in (purchases, contracts) if df is not None]
    return build_dimension_from(sources, ["cod_fornecedor"], "id_fornecedor", attrs=["fornecedor"])


def purchasing_dimensions(purchases: DataFrame) -> dict[str, DataFrame]:
    """Site, material, group, supplier, buyer and requester dimensions."""
    return {
        "dim_obra": site_dimension_from(purchases),
        "dim_insumo": material_dimension_from(purchases),
        "dim_grupo_insumo": group_dimension_from(purchases),
        "dim_fornecedor": supplier_dimension_from(purchases),
        "dim_comprador": name_dimension_from(purchases, "comprador", "id_comprador"),
        "dim_solicitante": name_dimension_from(purchases, "solicitante", "id_solicitante"),
    }


PURCHASE_FACT_COLUMNS = [
    "chave_item",
    "no_da_solicitacao",
    "cod_obra",
    "id_insumo",
    "cod_insumo",
    "cod_grupo_de_insumo",
    "cod_fornecedor",
    "valor_da_nota",
    "dias_aprovacao_pedido",
    "dias_atraso_entrega",
]


def purchasing_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The request-item fact.

    With ``out_dir``, adds new members to the dimensions stored there, writes the fact with
    all their ids, and prints orphan keys.
    """
    purchases = read_purchases(spark, base_dir)
    items = purchase_items(purchases)
    if not out_dir:
        fact = with_dimension_ids(items, {"dim_insumo": material_dimension_from(purchases)})
        return fact.select(*PURCHASE_FACT_COLUMNS)
    stored = write_dimensions(purchasing_dimensions(purchases), out_dir)
    fact = write_tables({"fato_solicitacao_item": with_dimension_ids(items, stored)}, out_dir)["fato_solicitacao_item"]
    for name in ("dim_obra", "dim_insumo", "dim_fornecedor"):
        id_col, keys = DIMENSIONS[name]
        key = id_col if len(keys) > 1 else keys[0]
        print(f"orphan {key}:", orphan_keys(fact, key, stored[name], key).first())
    return fact.select(*PURCHASE_FACT_COLUMNS)


def write_dimensions(dimensions: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Add new members to the dimensions stored in ``out_dir``; ids given before stay."""
    return {
        name: write_dimension(members, f"{out_dir.rstrip('/')}/{name}", DIMENSIONS[name][1], DIMENSIONS[name][0])
        for name, members in dimensions.items()
    }


def material_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return material_dimension_from(read_purchases(spark, base_dir))


def site_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_dimension_from(read_purchases(spark, base_dir), read_stock(spark, base_dir))


def encode_group_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    code = group_code("cod_grupo_de_insumo")
    return read_purchases(spark, base_dir).select(
        "source_file", "row_no", code.alias("cod_grupo"), family_digit(code).alias("familia")
    )


def key_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = ["cod_obra", "cod_insumo", "cod_fornecedor"]
    df = read_purchases(spark, base_dir).select(*[to_long(k).alias(k) for k in keys])
    return key_coverage(df, keys)


def supplier_dimension(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One supplier dimension for purchases and contracts.

    With ``out_dir``, the suppliers that the dimension stored there lacks are added to it, and all of it is
    returned. Stored suppliers keep their ids and names whatever later extracts hold.
    """
    members = supplier_dimension_from(read_purchases(spark, base_dir), read_table(spark, base_dir, "contract_lines"))
    return write_dimensions({"dim_fornecedor": members}, out_dir)["dim_fornecedor"] if out_dir else members


def purchase_party_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of site, supplier, buyer and requester for every purchase row, repeats included."""
    purchases = read_purchases(spark, base_dir)
    dimensions = {
        "dim_obra": site_dimension_from(purchases, read_stock(spark, base_dir)),
        "dim_fornecedor": supplier_dimension_from(purchases, read_table(spark, base_dir, "contract_lines")),
        "dim_comprador": name_dimension_from(purchases, "comprador", "id_comprador"),
        "dim_solicitante": name_dimension_from(purchases, "solicitante", "id_solicitante"),
    }
    parties = purchases.select(
        "source_file", "row_no", to_long("cod_obra").alias("cod_obra"), to_long("cod_fornecedor").alias("cod_fornecedor"), "comprador", "solicitante"
    )
    return with_dimension_ids(parties, dimensions).select("source_file", "row_no", *[DIMENSIONS[d][0] for d in dimensions])


def stock_lines_with_codes(stock: DataFrame) -> DataFrame:
    """Stock lines without total and spacer rows (those have null site or material codes)."""
    return stock.where(F.col("codigo_obra").isNotNull() & F.col("codigo_do_insumo").isNotNull())


def enrich_stock_with_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material id per stock line by material code alone (lowest id of the code)."""
    materials = material_dimension_from(read_purchases(spark, base_dir))
    per_code = materials.groupBy("cod_insumo").agg(F.min("id_insumo").alias("id_insumo"))
    stock = stock_lines_with_codes(read_stock(spark, base_dir)).select(
        "source_file", "row_no", to_long("codigo_do_insumo").alias("codigo_do_insumo")
    )
    return stock.join(per_code, stock.codigo_do_insumo == per_code.cod_insumo, "left").select(
        "source_file", "row_no", "codigo_do_insumo", "id_insumo"
    )


def load_day_of(source_file) -> F.Column:
    """Load date from an 'estoque_YYYYMMDD_...' file name."""
    return F.try_to_date(F.regexp_extract(source_file, r"(\d{8})", 1), "yyyyMMdd")


def stock_batch(stock: DataFrame, excluded_sites=()) -> DataFrame:
    """Typed stock lines of one extract; excluded sites and total rows dropped."""
    df = stock_lines_with_codes(stock)
    df = df.select(
        to_long("codigo_obra").alias("codigo_obra"),
        to_long("codigo_do_insumo").alias("codigo_do_insumo"),
        F.coalesce(to_long("codigo_do_detalhe"), F.lit(0)).cast("bigint").alias("codigo_do_detalhe"),
        br_decimal("quantidade_insumo", 18, 4).alias("quantidade_insumo"),
        br_decimal("custo_medio", 18, 4).alias("custo_medio"),
        br_decimal("custo_total", 18, 2).alias("custo_total"),
        F.col("source_file"),
    )
    if excluded_sites:
        df = df.where(~F.coalesce(F.col("codigo_obra").isin(list(excluded_sites)), F.lit(False)))
    return df


SNAPSHOT_COLUMNS = [
    "data_carga",
    "codigo_obra",
    "codigo_do_insumo",
    "codigo_do_detalhe",
    "quantidade_insumo",
    "custo_medio",
    "custo_total",
]


def inventory_history(
    history: DataFrame | None, stock: DataFrame, as_of, excluded_sites=()
) -> DataFrame:
    """History after loading the ``estoque_<as_of>`` extract: that day replaced, others kept."""
    day = as_of.strftime("%Y%m%d") if hasattr(as_of, "strftime") else str(as_of).replace("-", "")
    batch = stock_batch(stock.where(F.col("source_file").startswith(f"estoque_{day}_")), excluded_sites)
    return replace_day(history, batch.drop("source_file"), as_of).select(*SNAPSHOT_COLUMNS)


def inventory_snapshot_mart(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, excluded_sites=(), out_dir: str | None = None
) -> DataFrame:
    """Stock history after loading ``as_of``'s extract.

    The history before the load holds every other extract of the table as its own load
    day. With ``out_dir``, the day's partition of ``fato_estoque`` is overwritten there and the
    site, material and group dimensions stored there gain the members that they lack.
    """
    stock = read_stock(spark, base_dir)
    before = stock_batch(stock, excluded_sites).withColumn("data_carga", load_day_of(F.col("source_file")))
    # Files without a day in their name stay in the history, under no day.
    before = before.where(~F.col("data_carga").eqNullSafe(F.lit(as_of).cast("date"))).select(*SNAPSHOT_COLUMNS)
    history = inventory_history(before, stock, as_of, excluded_sites)
    if out_dir:
        write_day_partition(history.where(F.col("data_carga") == F.lit(as_of).cast("date")), f"{out_dir}/fato_estoque", as_of)
        write_dimensions(inventory_dimension_tables(spark, base_dir), out_dir)
    return history


def inventory_dimension_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Site, material and group dimensions extended insert-only from the stock lines."""
    purchases = read_purchases(spark, base_dir)
    stock = stock_lines_with_codes(read_stock(spark, base_dir))
    materials = extend_dimension(
        material_dimension_from(purchases),
        stock.select(
            "source_file",
            "row_no",
            to_long("codigo_do_insumo").alias("cod_insumo"),
            F.coalesce(F.col("detalhe"), F.lit("0")).alias("detalhe"),
            clean_text("insumo").alias("descricao"),
            F.col("unidade_de_medida").alias("unidade"),
        ),
        ["cod_insumo", "detalhe"],
        "id_insumo",
        attrs=["descricao", "unidade"],
    )
    groups = group_dimension_from(purchases)
    stock_groups = stock.select(
        "source_file",
        "row_no",
        group_code(F.substring_index(F.col("grupo_de_insumo"), " - ", 1)).alias("cod_grupo_de_insumo"),
        F.substring_index(F.col("grupo_de_insumo"), " - ", -1).alias("grupo_de_insumo"),
    )
    groups = extend_dimension(
        groups.drop("familia"), stock_groups, ["cod_grupo_de_insumo"], "id_grupo", attrs=["grupo_de_insumo"]
    ).withColumn("familia", family_digit(F.col("cod_grupo_de_insumo")))
    return {
        "dim_obra": site_dimension_from(purchases, stock),
        "dim_insumo": materials,
        "dim_grupo_insumo": groups,
    }


def latest_extract_per_family(spark: SparkSession, base_dir: str, table: str = "stock_lines") -> DataFrame:
    """Newest file of each extract family (name without its date), with its row count."""
    files = read_table(spark, base_dir, table).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_linhas"))
    files = files.withColumns(
        {
            "familia": F.regexp_replace("source_file", r"\d{8}", ""),
            "_day": F.regexp_extract("source_file", r"(\d{8})", 1),
        }
    )
    newest = F.max_by(F.struct("source_file", "n_linhas"), F.struct("_day", "source_file"))
    return files.groupBy("familia").agg(newest.alias("f")).select("familia", "f.source_file", "f.n_linhas")
