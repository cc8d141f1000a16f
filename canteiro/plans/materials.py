"""Material ABC report: parse yearly ABC report lines and match them to the material dimension.

Report lines name a material as 'code - description / variant'. Each line is matched to
the purchase material dimension by seven ordered rules; every rule needs the same material
code, and the first rule that hits names the match. All rules run as one equi-join: each
side is exploded into (rule, key) rows, so a line meets only dimension rows that share a
rule key, and the best (rule, id) per line is kept with one grouped ``min``. No line is
paired with every member of its code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.numbers import to_long
from canteiro.functions.text import clean_text, norm_text
from canteiro.operators.dimensions import build_dimension
from canteiro.operators.grids import cell, cell_text, with_context
from canteiro.plans.supply import read_purchases
from canteiro.sources.tables import read_grid

ABC_FILE = r"^(\d{4})_curva_abc_"

# Match rules in priority order; rule 0 is the exact raw join, reported as the first rule.
RULES = [
    (0, "S1_norm"),
    (1, "S1_norm"),
    (2, "S2_strip_marca"),
    (3, "S3_det_em_desc"),
    (4, "S4_strip_prefixo"),
    (5, "S5_cod_det"),
    (6, "S5b_combo"),
    (7, "S6_cod_unico"),
]
NO_MATCH = "sem_match"


def _rest_or_zero(parts) -> F.Column:
    """The parts joined again and normalised; nothing left counts as variant '0'."""
    out = norm_text(F.array_join(parts, "/"))
    return F.when(out == "", F.lit("0")).otherwise(out)


def strip_brand(c) -> F.Column:
    """The variant without the brand, which is its last part if it has several."""
    parts = F.split(c, "/")
    has_brand = (F.size(parts) > 1) & (F.element_at(parts, -1) != "")
    return _rest_or_zero(F.when(has_brand, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts))


def strip_numeric_prefix(c) -> F.Column:
    """The variant without its first part, if that is a number and others follow."""
    parts = F.split(c, "/")
    first = F.regexp_replace(F.get(parts, F.lit(0)), r"\s", "")
    numbered = (F.size(parts) > 1) & (first != "") & (F.translate(first, "0123456789", "") == "")
    return _rest_or_zero(F.when(numbered, F.slice(parts, 2, F.size(parts))).otherwise(parts))


def abc_lines(grid: DataFrame) -> DataFrame:
    """Report lines after each file's 'tabela' header row with a non-empty material cell."""
    rows = grid.where(F.col("source_file").rlike(ABC_FILE))
    header = {"_after": (cell_text(0) == "tabela", F.lit(True))}
    rows = with_context(rows.select("source_file", "row_no", "cells"), header).where(
        F.coalesce(F.col("_after"), F.lit(False)) & F.coalesce(cell_text(0) != "tabela", F.lit(True)) & cell_text(1).isNotNull()
    )
    text = cell(1)
    rest = clean_text(F.regexp_replace(text, r"(?U)^\d+\s*-\s*", ""))
    slash = F.instr(rest, "/")
    variant = F.when(slash > 0, clean_text(F.substr(rest, slash + 1))).otherwise(F.lit(""))
    return rows.select(
        "source_file",
        "row_no",
        F.regexp_extract("source_file", ABC_FILE, 1).try_cast("int").alias("ano"),
        F.nullif(F.regexp_extract(text, r"^(\d+)", 1), F.lit("")).try_cast("bigint").alias("cod_insumo"),
        clean_text(F.when(slash > 0, F.substring_index(rest, "/", 1)).otherwise(rest)).alias("descricao_do_insumo"),
        F.when(variant == "", F.lit("0")).otherwise(variant).alias("detalhe"),
        cell_text(2).alias("un"),
        cell_text(3).try_cast("decimal(18,4)").alias("quantidade"),
        cell_text(4).try_cast("decimal(18,4)").alias("preco_unit_medio"),
        cell_text(5).try_cast("decimal(18,2)").alias("preco_total"),
        cell_text(6).alias("pct_part"),
        cell_text(7).alias("pct_acum"),
    )


def abc_dimension(purchases: DataFrame) -> DataFrame:
    """Distinct (code, description, variant) members of the purchase items in first-seen order."""
    members = purchases.select(
        "source_file",
        "row_no",
        to_long("cod_insumo").alias("cod_insumo"),
        F.col("descricao_do_insumo"),
        F.coalesce(F.col("detalhe"), F.lit("0")).alias("detalhe"),
    )
    return build_dimension(members, ["cod_insumo", "descricao_do_insumo", "detalhe"], "id_insumo")


def _dimension_keys(dim: DataFrame) -> DataFrame:
    """(rule, code, k1, k2, id) rows: the keys under which each member can be hit."""
    d = dim.where(F.col("cod_insumo").isNotNull()).select(
        "id_insumo",
        "cod_insumo",
        F.col("descricao_do_insumo").alias("raw_desc"),
        F.col("detalhe").alias("raw_det"),
        norm_text("descricao_do_insumo").alias("desc_n"),
        norm_text("detalhe").alias("det_n"),
    )
    # "Exactly one" is tested as min = max (nulls ignored, at least one value), which
    # combines map-side instead of planning a distinct aggregate.
    one_desc = (
        d.groupBy("cod_insumo", "det_n")
        .agg(F.min("desc_n").alias("_lo"), F.max("desc_n").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("cod_insumo", "det_n", F.lit(True).alias("s5"))
    )
    one_member = (
        d.groupBy("cod_insumo")
        .agg(F.min("id_insumo").alias("_lo"), F.max("id_insumo").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("cod_insumo", F.lit(True).alias("s6"))
    )
    d = d.join(one_desc, ["cod_insumo", "det_n"], "left").join(one_member, "cod_insumo", "left")

    key = _rule_key
    keys = F.array(
        key(1, F.col("desc_n"), F.col("det_n")),
        key(2, F.col("desc_n"), F.col("det_n")),
        key(3, F.col("desc_n"), F.lit(""), F.col("det_n") == "0"),
        key(4, F.col("desc_n"), F.col("det_n")),
        key(5, F.lit(""), F.col("det_n"), F.coalesce(F.col("s5"), F.lit(False))),
        key(6, F.lit(""), F.col("det_n"), F.coalesce(F.col("s5"), F.lit(False))),
        key(7, F.lit(""), F.lit(""), F.coalesce(F.col("s6"), F.lit(False))),
    )
    return d.select("id_insumo", "cod_insumo", F.explode(F.filter(keys, lambda x: x.isNotNull())).alias("k")).select(
        "id_insumo", "cod_insumo", "k.rule", "k.k1", "k.k2"
    )


def _rule_key(rule: int, k1, k2, when=None) -> F.Column:
    s = F.struct(F.lit(rule).alias("rule"), k1.cast("string").alias("k1"), k2.cast("string").alias("k2"))
    return s if when is None else F.when(when, s)


def _line_keys(lines: DataFrame) -> DataFrame:
    """(rule, code, k1, k2) rows: the keys each report line looks up, one per rule."""
    norm = lines.where(F.col("cod_insumo").isNotNull()).select(
        "source_file",
        "row_no",
        "cod_insumo",
        F.col("descricao_do_insumo").alias("raw_desc"),
        F.col("detalhe").alias("raw_det"),
        norm_text("descricao_do_insumo").alias("desc_n"),
        norm_text("detalhe").alias("det_n"),
        strip_brand(F.col("detalhe")).alias("no_brand"),
        strip_numeric_prefix(F.col("detalhe")).alias("no_prefix"),
    )
    c = F.col
    keys = F.array(
        _rule_key(1, c("desc_n"), c("det_n")),
        _rule_key(2, c("desc_n"), c("no_brand")),
        _rule_key(3, F.concat(c("desc_n"), F.lit(" / "), c("det_n")), F.lit("")),
        _rule_key(4, c("desc_n"), c("no_prefix")),
        _rule_key(5, F.lit(""), c("det_n")),
        _rule_key(6, F.lit(""), strip_numeric_prefix(c("no_brand"))),
        _rule_key(7, F.lit(""), F.lit(""), c("det_n") == "0"),
    )
    return norm.select(
        "source_file", "row_no", "cod_insumo", F.explode(F.filter(keys, lambda x: x.isNotNull())).alias("k")
    ).select("source_file", "row_no", "cod_insumo", "k.rule", "k.k1", "k.k2")


def match_lines(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Each line with the id and rule of its best hit, or ``sem_match`` with a null id.

    Ties within a rule take the lowest dimension id.
    """
    hits = _line_keys(lines).join(_dimension_keys(dim), ["cod_insumo", "rule", "k1", "k2"], "inner")
    best = hits.groupBy("source_file", "row_no").agg(F.min(F.struct("rule", "id_insumo")).alias("_best"))
    labels = F.create_map(*[x for r, lab in RULES for x in (F.lit(r), F.lit(lab))])
    out = lines.join(best, ["source_file", "row_no"], "left")
    return out.withColumns(
        {
            "id_insumo": F.col("_best.id_insumo"),
            "estrategia_match": F.coalesce(labels[F.col("_best.rule")], F.lit(NO_MATCH)),
        }
    ).drop("_best")


def material_abc_tables(grid: DataFrame, purchases: DataFrame) -> dict[str, DataFrame]:
    return {"fato_curva_abc_insumo": match_lines(abc_lines(grid), abc_dimension(purchases))}


def material_abc_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """ABC report lines with year, material code, matched id and the rule that matched."""
    fact = material_abc_tables(read_grid(spark, base_dir), read_purchases(spark, base_dir))["fato_curva_abc_insumo"]
    if out_dir:
        from canteiro.sources.sinks import write_tables

        write_tables({"fato_curva_abc_insumo": fact}, out_dir)
    return fact.select(
        "source_file", "row_no", "ano", "cod_insumo", "id_insumo", "estrategia_match", "quantidade", "preco_total"
    )


def match_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = match_lines(abc_lines(read_grid(spark, base_dir)), abc_dimension(read_purchases(spark, base_dir)))
    return fact.select("source_file", "row_no", "id_insumo", "estrategia_match")


def split_material_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return abc_lines(read_grid(spark, base_dir)).select(
        "source_file",
        "row_no",
        F.col("cod_insumo").alias("codigo"),
        F.col("descricao_do_insumo").alias("descricao"),
        "detalhe",
    )
