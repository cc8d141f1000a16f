"""How purchasing performs: lead times, analysts, spend by material and stock to reorder.

Each material group has analysts and a lead time, the days within which an approved request should be
ordered. A material belongs to the group that its first purchase row names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.functions.dates import br_date, days_between
from canteiro.functions.numbers import br_decimal, to_long
from canteiro.functions.text import clean_text, fold
from canteiro.operators.dimensions import build_dimension
from canteiro.operators.ordering import first_per_key, first_per_row_content
from canteiro.plans.supply import group_code, load_day_of, read_purchases, read_stock, stock_lines_with_codes, unpivot_analysts, variant
from canteiro.sources.tables import read_table

ANALYSTS = ["analista_obras_privadas", "analista_obras_publicas", "analista_filial_sul"]


def material_terms(purchases: DataFrame, groups: DataFrame) -> DataFrame:
    """Lead time and analysts of each material (``cod_insumo``, ``detalhe``), by its group.

    Of several rows for a group the first in source order counts, even where its lead time is missing.
    """
    terms = groups.select(
        "source_file", "row_no", group_code("cod_grupo_de_insumo").alias("grupo"), clean_text("lead_time").try_cast("int").alias("lead_time_dias"), *ANALYSTS
    ).where(F.col("grupo").isNotNull())
    materials = purchases.select(
        "source_file", "row_no", to_long("cod_insumo").alias("cod_insumo"), variant().alias("detalhe"), group_code("cod_grupo_de_insumo").alias("grupo")
    )
    first = first_per_key(materials, ["cod_insumo", "detalhe"]).select("cod_insumo", "detalhe", "grupo")
    return first.join(first_per_key(terms, ["grupo"]).drop("source_file", "row_no"), "grupo", "left").drop("grupo")


def group_analysts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per material group and kind of analyst. Of several rows for a group the first counts."""
    groups = read_table(spark, base_dir, "material_groups").withColumn("cod_grupo_de_insumo", group_code("cod_grupo_de_insumo"))
    members = build_dimension(groups.where("cod_grupo_de_insumo is not null"), ["cod_grupo_de_insumo"], "id_grupo", attrs=ANALYSTS)
    return unpivot_analysts(members, ANALYSTS)


def with_sla(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Purchase rows with their spans, their group's lead time and analysts, and ``sla_ok``.

    ``sla_ok`` tells whether the item was ordered within the lead time; it is null without an order or either span.
    """
    materials = terms.withColumnsRenamed({"cod_insumo": "_insumo", "detalhe": "_detalhe"})
    same = (to_long("cod_insumo") == F.col("_insumo")) & (variant() == F.col("_detalhe"))
    ordered = F.coalesce(clean_text("nn_do_pedido") != "", F.lit(False))
    return (
        rows.join(materials, same, "left")
        .withColumns(
            {
                "dias_ate_pedido": days_between(br_date("data_do_pedido"), br_date("data_autorizacao_da_solicitacao")),
                "dias_atraso_entrega": days_between(br_date("data_entrega_na_obra"), br_date("previsao_de_entrega")),
            }
        )
        .withColumn("sla_ok", F.when(ordered, F.col("dias_ate_pedido") <= F.col("lead_time_dias")))
        .drop("_insumo", "_detalhe")
    )


def purchase_sla(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval-to-order and delivery-delay spans of every purchase row, and whether the order met the lead time."""
    purchases = read_purchases(spark, base_dir)
    terms = material_terms(purchases, read_table(spark, base_dir, "material_groups")).drop(*ANALYSTS)
    return with_sla(purchases, terms).select(
        "source_file", "row_no", "dias_ate_pedido", "dias_atraso_entrega", "lead_time_dias", "sla_ok"
    )


def scorecard(purchases: DataFrame, groups: DataFrame, sites: DataFrame) -> DataFrame:
    """Per analyst and month of order: items, those with a known verdict, those in time, late deliveries and value.

    The southern branch has its own analyst for each group; elsewhere public and private works have one each. A site
    without a class counts as private.
    """
    classes = first_per_key(
        sites.select("source_file", "row_no", to_long("cod_obra").alias("_obra"), fold("filial").alias("_filial"), fold("tipo_obra").alias("_tipo")), ["_obra"]
    ).drop("source_file", "row_no")
    items = with_sla(first_per_row_content(purchases), material_terms(purchases, groups))
    items = items.join(classes, to_long("cod_obra") == F.col("_obra"), "left")
    private, public, south = (F.col(c) for c in ANALYSTS)
    analyst = F.when(F.col("_filial") == "filial sul", south).when(F.col("_tipo") == "pública", public).otherwise(private)
    return (
        items.select(
            F.nullif(clean_text(analyst), F.lit("")).alias("analista"),
            F.trunc(br_date("data_do_pedido"), "month").alias("mes"),
            "sla_ok",
            "dias_atraso_entrega",
            br_decimal("valor_da_nota").alias("valor"),
        )
        .where(F.col("mes").isNotNull())
        .groupBy("analista", "mes")
        .agg(
            F.count(F.lit(1)).alias("n_itens"),
            F.count("sla_ok").alias("n_avaliados"),
            F.count_if("sla_ok").alias("n_no_prazo"),
            F.count_if(F.col("dias_atraso_entrega") > 0).alias("n_entrega_atrasada"),
            F.coalesce(F.sum("valor"), F.lit(0)).cast("decimal(18,2)").alias("valor"),
        )
    )


def purchasing_scorecard_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchasing performance per analyst and month; with ``out_dir`` also written as ``fato_desempenho_compras``."""
    groups, sites = (read_table(spark, base_dir, t) for t in ("material_groups", "site_classes"))
    result = scorecard(read_purchases(spark, base_dir), groups, sites)
    if out_dir:
        from canteiro.sources.sinks import write_tables

        return write_tables({"fato_desempenho_compras": result}, out_dir)["fato_desempenho_compras"]
    return result


def material_spend_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Materials ranked by what was invoiced for them in each year, with their share and the running share.

    A year is ranked in one window, over one row per material that was bought in it.
    """
    items = first_per_row_content(read_purchases(spark, base_dir)).select(
        F.year(br_date("data_da_nota_fiscal")).alias("ano"), to_long("cod_insumo").alias("cod_insumo"), br_decimal("valor_da_nota").alias("valor")
    )
    spend = items.where("ano is not null and valor is not null").groupBy("ano", "cod_insumo").agg(F.sum("valor").alias("valor"))
    ranked = Window.partitionBy("ano").orderBy(F.desc("valor"), "cod_insumo")
    total = F.nullif(F.sum("valor").over(Window.partitionBy("ano")), F.lit(0)).cast("double")
    running = F.sum("valor").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("double")
    return spend.select(
        "ano",
        "cod_insumo",
        F.row_number().over(ranked).cast("bigint").alias("posicao"),
        F.col("valor").cast("decimal(18,2)").alias("valor"),
        (F.col("valor").cast("double") / total * 100).alias("participacao"),
        (running / total * 100).alias("acumulado"),
    )


def replenishment(stock: DataFrame, purchases: DataFrame) -> DataFrame:
    """Materials below their minimum at a site on the newest stock day, open orders counted, and how much is lacking.

    Variants of a material are taken together.
    """

    def total(quantity) -> F.Column:
        return F.coalesce(F.sum(quantity), F.lit(0)).cast("decimal(18,4)")

    day = F.coalesce(F.regexp_extract("source_file", r"[0-9]{8}", 0), F.lit(""))
    dated = stock.withColumn("_dia", F.when(load_day_of(F.col("source_file")).isNotNull(), day))
    newest = dated.select(F.max("_dia")).scalar()
    held = (
        stock_lines_with_codes(dated)
        .where(F.col("_dia") == newest)
        .groupBy(to_long("codigo_obra").alias("cod_obra"), to_long("codigo_do_insumo").alias("cod_insumo"))
        .agg(
            (total(br_decimal("quantidade_insumo", 18, 4)) - total(br_decimal("quantidade_reservada", 18, 4))).cast("decimal(18,4)").alias("disponivel"),
            total(br_decimal("estoque_minimo", 18, 4)).alias("minimo"),
        )
    )
    coming = (
        first_per_row_content(purchases)
        .where(clean_text("nn_do_pedido") != "")
        .groupBy(to_long("cod_obra").alias("cod_obra"), to_long("cod_insumo").alias("cod_insumo"))
        .agg(total(br_decimal("saldo", 18, 4)).alias("a_caminho"))
    )
    return (
        held.join(coming, ["cod_obra", "cod_insumo"], "left")
        .withColumn("a_caminho", F.coalesce("a_caminho", F.lit(0)).cast("decimal(18,4)"))
        .withColumn("falta", (F.col("minimo") - F.col("disponivel") - F.col("a_caminho")).cast("decimal(18,4)"))
        .where("falta > 0")
        .select("cod_obra", "cod_insumo", "disponivel", "a_caminho", "minimo", "falta")
    )


def stock_replenishment(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to order for each site so that no material is below its minimum."""
    return replenishment(read_stock(spark, base_dir), read_purchases(spark, base_dir))
