"""Suppliers, parties, lead times, analysts, spend and reorder lists from hand-written rows."""

import datetime as dt
from decimal import Decimal as D

from canteiro.plans import contracts, purchasing, supply
from tests.tables import land


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_supplier_ids_never_change(spark, tmp_path):
    purchases = [("7", " Ann "), (None, None), ("3", "Bob"), ("7", "Ann II"), ("x", "bad code"), ("5", None)]
    agreed = [("3", "Bob Ltd"), ("9", "Cia"), (None, "no code"), ("9", "Cia II"), ("8", "Dom")]
    first = land(spark, tmp_path / "a", purchase_lines=("cod_fornecedor fornecedor", purchases), contract_lines=("cod_fornecedor fornecedor", agreed))
    want = [(1, 7, " Ann "), (2, None, None), (3, 3, "Bob"), (4, 5, None), (5, 9, "Cia"), (6, 8, "Dom")]
    out = str(tmp_path / "marts")
    assert rows(supply.supplier_dimension(spark, first)) == rows(supply.supplier_dimension(spark, first, out)) == want
    assert rows(supply.supplier_dimension(spark, first, out)) == want  # the same extracts again
    later = land(
        spark, tmp_path / "b",
        purchase_lines=("cod_fornecedor fornecedor", [("11", "New"), ("8", "Dom renamed"), (None, "x")]),
        contract_lines=("cod_fornecedor fornecedor", [("10", "Newer"), ("7", "y")]),
    )
    assert rows(supply.supplier_dimension(spark, later, out)) == want + [(7, 11, "New"), (8, 10, "Newer")]


def test_every_purchase_row_has_its_parties(spark, tmp_path):
    bought = [("2", "7", "ann", "Z"), ("1", None, "Ann", None), ("2", None, None, "Z"), ("2", "9", "ann ", ""), ("2", "7", "ann", "Z")]
    folder = land(
        spark, tmp_path,
        purchase_lines=("cod_obra cod_fornecedor comprador solicitante obra fornecedor", [(*r, "site", "name") for r in bought]),
        stock_lines=("codigo_obra obra", [("5", "other")]),
        contract_lines=("cod_fornecedor fornecedor", [("1", "c")]),
    )
    assert rows(supply.purchase_party_ids(spark, folder)) == [
        ("f.csv", 1, 1, 1, 1, 1), ("f.csv", 2, 2, 2, 2, 2), ("f.csv", 3, 1, 2, 3, 1), ("f.csv", 4, 1, 3, 4, 3), ("f.csv", 5, 1, 1, 1, 1),
    ]


def test_missing_contract_numbers(spark, tmp_path):
    texts = ["3-0012", " 3-12 ", "3-15", "3-14", "a-b-1", "a-b-4", "a-7", "3-x", "99", "3-", "3-1234567890123456789", "z-5", "z-400000", "z-250000"]
    folder = land(spark, tmp_path, contract_lines=("contrato", [(t,) for t in texts]))
    assert rows(contracts.contract_number_gaps(spark, folder)) == [("3", 13, 13, 1), ("a-b", 2, 3, 2), ("z", 250_001, 399_999, 149_999), ("z", 6, 249_999, 249_994)]


ITEM = "cod_insumo detalhe cod_grupo_de_insumo cod_obra nn_do_pedido data_autorizacao_da_solicitacao data_do_pedido previsao_de_entrega data_entrega_na_obra valor_da_nota data_da_nota_fiscal saldo"
BOUGHT = [
    ("1", None, "02.005", "10", "P1", "01/01/2025", "06/01/2025 10:00", "10/01/2025", "12/01/2025", "R$ 1.000,00", "1/2/2025", "2,0"),
    ("1", "0", "09.999", "20", "P2", "01/01/2025", "07/01/2025", "10/01/2025", "09/01/2025", "500,00", "1/2/2024", "3"),
    ("1", "0", "09.999", "20", "P2", "01/01/2025", "07/01/2025", "10/01/2025", "09/01/2025", "500,00", "1/2/2024", "3"),  # repeat
    ("1", "A", "2", "30", " ", "01/01/2025", "02/01/2025", None, None, None, None, "7"),
    ("2", None, None, "10", "P3", "01/01/2025", "02/02/2025", "junk", "01/02/2025", "500,00", "3/2/2025", None),
    ("1", "A", "02.005", "99", "P4", None, "02/01/2025", None, None, "1,00", "00/00/0000", "5"),
]
GROUPS = [("02.005", None, "Pub", "Sul", "5"), ("2.5", "Other", "x", "y", "99"), (None, "h", "h", "h", "1"), ("2", " Ana ", "Bia", "", "abc")]
SITES = [("10", "Matriz", "Pública"), ("10", "Filial Sul", None), ("20", " filial sul ", "Pública"), (None, "Filial Sul", None)]


def shop(spark, folder):
    return land(
        spark, folder,
        purchase_lines=(ITEM, BOUGHT),
        material_groups=("cod_grupo_de_insumo analista_obras_privadas analista_obras_publicas analista_filial_sul lead_time", GROUPS),
        site_classes=("cod_obra filial tipo_obra", SITES),
        stock_lines=(
            "source_file row_no codigo_obra codigo_do_insumo quantidade_insumo quantidade_reservada estoque_minimo",
            [("estoque_20250101_a", 1, "10", "9", "0", "0", "100"), ("estoque_20250102_a", 1, "10", "1", "4,5", "1,5", "6"), ("estoque_20250102_b", 1, "10", "1", "1", None, "3,25"),
             ("estoque_20250102_a", 2, "20", "1", "1", "0", "1"), ("estoque_20250102_a", 3, None, None, "1", "0", "99"), ("estoque_20250102_a", 4, "30", "1", None, "n/d", "4")],
        ),
    )


def test_lead_times(spark, tmp_path):
    assert rows(purchasing.purchase_sla(spark, shop(spark, tmp_path))) == [
        ("f.csv", 1, 5, 2, 5, True),
        ("f.csv", 2, 6, -1, 5, False),
        ("f.csv", 3, 6, -1, 5, False),
        ("f.csv", 4, 1, None, None, None),
        ("f.csv", 5, 32, None, None, None),
        ("f.csv", 6, None, None, None, None),
    ]


def test_scorecard_per_analyst(spark, tmp_path):
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    out = f"{tmp_path}/out"
    found = rows(purchasing.purchasing_scorecard_mart(spark, shop(spark, tmp_path / "in"), out))
    assert found == rows(spark.read.parquet(f"{out}/fato_desempenho_compras")) == sorted(
        [
            ("Pub", january, 1, 1, 1, 1, D("1000.00")),
            ("Sul", january, 1, 1, 0, 0, D("500.00")),
            ("Ana", january, 2, 0, 0, 0, D("1.00")),
            (None, february, 1, 0, 0, 0, D("500.00")),
        ],
        key=str,
    )


def test_spend_curve_ends_at_the_whole(spark, tmp_path):
    found = rows(purchasing.material_spend_curve(spark, shop(spark, tmp_path)))
    assert found == [(2024, 1, 1, D("500.00"), 100.0, 100.0), (2025, 1, 1, D("1000.00"), 1000 / 1500 * 100, 1000 / 1500 * 100), (2025, 2, 2, D("500.00"), 500 / 1500 * 100, 100.0)]


def test_reorder_list_counts_open_orders(spark, tmp_path):
    found = rows(purchasing.stock_replenishment(spark, shop(spark, tmp_path)))
    assert found == [(10, 1, D("4.0000"), D("2.0000"), D("9.2500"), D("3.2500")), (30, 1, D("0.0000"), D("0.0000"), D("4.0000"), D("4.0000"))]
