"""Marts given an output folder: every table lands, and later tables agree with the
stored ones they were built from."""

import datetime as dt
import os

from pyspark.sql import functions as F

from canteiro.plans import contracts, payables, supply


def test_payables_mart_writes_fact_resolved_against_stored_creditors(spark, sf_small, tmp_path):
    out = str(tmp_path / "payables")
    returned = payables.payables_mart(spark, sf_small, out_dir=out)
    assert sorted(os.listdir(out)) == [
        "dim_forma_pagamento",
        "dim_fornecedor_consulta_parcela",
        "dim_origem",
        "dim_status",
        "dim_tipo_baixa",
        "fato_consulta_parcela",
    ]
    fact = spark.read.parquet(f"{out}/fato_consulta_parcela")
    dim = spark.read.parquet(f"{out}/dim_fornecedor_consulta_parcela")
    assert fact.count() == returned.count() == payables.payables_mart(spark, sf_small).count()
    # Every creditor id on the fact is a member of the stored dimension, and its code agrees.
    pairs = fact.select("id_credor", F.coalesce("cod_credor", F.lit(0)).alias("cod")).distinct()
    assert pairs.join(dim, (pairs.id_credor == dim.id_credor) & (pairs.cod == dim.cod_credor), "left_anti").count() == 0
    assert {"flag_operacao_hoje", "flag_sem_obra", "vencimento_util"} <= set(fact.columns)


def test_purchasing_mart_writes_every_table(spark, sf_small, tmp_path):
    out = str(tmp_path / "compras")
    returned = supply.purchasing_mart(spark, sf_small, out_dir=out)
    assert "fato_solicitacao_item" in os.listdir(out) and "dim_obra" in os.listdir(out)
    assert spark.read.parquet(f"{out}/fato_solicitacao_item").count() == returned.count()


def test_stored_dimension_ids_outlive_new_purchases_and_stock(spark, sf_small, tmp_path):
    out = str(tmp_path / "marts")
    names = ("purchase_lines", "stock_lines", "contract_lines")
    tables = {t: spark.read.parquet(f"{sf_small}/{t}.parquet") for t in names}

    def land(name, purchases):
        for t in names:
            (purchases if t == "purchase_lines" else tables[t]).write.parquet(f"{tmp_path}/{name}/{t}.parquet")
        return str(tmp_path / name)

    def members():
        return {
            d: {tuple(r[k] for k in keys): r[id_col] for r in spark.read.parquet(f"{out}/{d}").collect()}
            for d, (id_col, keys) in supply.DIMENSIONS.items()
        }

    # The second extract begins with rows that the first lacks, so a rebuild would renumber all.
    later = land("later", tables["purchase_lines"])
    earlier = land("earlier", tables["purchase_lines"].where("row_no % 3 = 2"))
    supply.purchasing_mart(spark, earlier, out_dir=out)
    first = members()
    supply.inventory_snapshot_mart(spark, earlier, out_dir=out)
    contracts.contracts_mart(spark, earlier, out_dir=out)
    second = members()
    supply.purchasing_mart(spark, later, out_dir=out)
    third = members()
    for before, after in ((first, second), (second, third)):
        assert all(before[d].items() <= after[d].items() for d in before)
    assert len(third["dim_insumo"]) > len(first["dim_insumo"])
    for d, ids in third.items():
        assert sorted(ids.values()) == list(range(1, len(ids) + 1)), d
    for r in spark.read.parquet(f"{out}/fato_solicitacao_item").collect():
        assert r.id_insumo == third["dim_insumo"][r.cod_insumo, r.detalhe]
        assert r.id_fornecedor == third["dim_fornecedor"].get((r.cod_fornecedor,))
        assert r.id_comprador == third["dim_comprador"].get((r.comprador,))
