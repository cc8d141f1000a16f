"""Record linkage: material rules and invoice pair picking on hand-built rows."""

import datetime as dt
from decimal import Decimal

from canteiro.plans.materials import match_lines


def test_material_rules_each_hit(spark):
    dim = spark.createDataFrame(
        [
            (1, 10, "TUBO", "PVC"),
            (2, 20, "CABO / AZUL", "0"),
            (3, 30, "FIO", "COBRE"),
            (4, 40, "PISO", "X"),
            (5, 50, "SOLO", "Y"),
            (6, 60, "ABC", "A"),
            (7, 60, "ABD", "B"),
        ],
        "id_insumo long, cod_insumo long, descricao_do_insumo string, detalhe string",
    )
    lines = spark.createDataFrame(
        [
            ("f", 1, 10, " tubo ", "pvc"),  # normalised equality
            ("f", 2, 30, "FIO", "COBRE / MARCA"),  # brand cut
            ("f", 3, 20, "CABO", "AZUL"),  # variant folded into the description
            ("f", 4, 30, "FIO", "123 / COBRE"),  # numeric prefix cut
            ("f", 5, 40, "OUTRO", "X"),  # code and variant with one description
            ("f", 6, 50, "QUALQUER", "0"),  # code with one member
            ("f", 7, 60, "NADA", "0"),  # code with two members
            ("f", 8, None, "TUBO", "PVC"),  # no code
        ],
        "source_file string, row_no long, cod_insumo long, descricao_do_insumo string, detalhe string",
    )
    got = {r.row_no: (r.id_insumo, r.estrategia_match) for r in match_lines(lines, dim).collect()}
    assert got == {
        1: (1, "S1_norm"),
        2: (3, "S2_strip_marca"),
        3: (2, "S3_det_em_desc"),
        4: (3, "S4_strip_prefixo"),
        5: (4, "S5_cod_det"),
        6: (5, "S6_cod_unico"),
        7: (None, "sem_match"),
        8: (None, "sem_match"),
    }
