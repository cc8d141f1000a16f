"""Whole report jobs from hand-written grids: bills, advances, loans, receipts and their statements.

Each flattening job runs with files in one piece and cut into chunks of two rows.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from canteiro.operators import grids
from canteiro.plans import advances, bills, materials, receivables
from tests.tables import land


def row(**at):
    """Cells by position: ``row(c0="Empresa", c3="1 - A")``."""
    places = {int(k[1:]): v for k, v in at.items()}
    return [places.get(i) for i in range(max(places) + 1)]


def grid(spark, folder, files, **others):
    """Landed report grids, one list of cells per row; None stands for a blank row."""
    rows = [(f, i, cells or [""]) for f, lines in files.items() for i, cells in enumerate(lines)]
    return land(spark, folder, report_lines=("source_file row_no cells", rows), **others)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture(params=[None, 2], ids=["whole", "chunks"])
def chunks(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(grids, "CHUNK_ROWS", request.param)


def bill(item, number):
    return row(c0=str(item), c5=number, c22="1,00")


BILLS = {
    "titulos_1_2024_a": [
        row(c0="Empresa", c3="1 - ALFA"), bill(1, "100"), row(c0="Centro de custo", c3="10 - Torre NORTE"), bill(2, "101"), None, bill(3, "102"),
        row(c0="Centro de custo", c3="20 - Casa SUL"), bill(4, "101"), bill(5, None), row(c0="Total", c5="999"), row(c0="Empresa", c3="2 - BETA"), bill(6, "103"),
        row(c0="Centro de custo", c3=None), bill(7, "104"),
    ],
    "titulos_9_2024_b": [bill(1, "105"), row(c0="Empresa", c3="9 - Z"), row(c0="Centro de custo", c3="10 - Torre NORTE"), bill(2, "102")],
}


def test_bills_take_company_and_site_from_above(spark, tmp_path, chunks):
    folder = grid(spark, tmp_path, BILLS)
    assert found(bills.bills_mart(spark, folder)) == [
        (100, 1, None, 0, False), (101, 1, 10, 2, True), (102, 1, 10, 1, False), (103, 2, 20, 1, False), (104, 2, None, 0, False), (105, None, None, 0, False),
    ]
    assert found(bills.bill_site_bridge(spark, folder)) == sorted(
        [(100, None, 1, None), (101, 10, 1, "Torre NORTE"), (101, 20, 1, "Casa SUL"), (102, 10, 1, "Torre NORTE"), (103, 20, 2, "Casa SUL"), (104, None, 2, None), (105, None, None, None)],
        key=str,
    )
    assert (101, 10, "MISTO", 2) in found(bills.collapse_bill_sites(spark, folder))


def test_advances_forget_the_document_with_the_creditor(spark, tmp_path, chunks):
    move = lambda day, amount: row(c0=day, c2="1/2/2025", c5="Baixa", c6=amount, c7="0,00")
    folder = grid(spark, tmp_path, {"adiantamentos_a": [
        move("01/01/2025", "1,00"), row(c0="Empresa", c3="1 - ALFA"), row(c0="Credor", c3="7 - Ann"), row(c0="Documento vinculado", c3="CTS 5"), move("02/01/2025", "1.234,50"),
        None, move("99/99/2025", "5,00"), row(c0="Empresa", c3="2 - BETA"), move("03/01/2025", "2,00"), row(c0="Credor", c3="8 - Bob"), move("04/01/2025", None),
    ]})
    due, order = dt.date(2025, 2, 1), "Pedido de Compra"
    day = lambda n: dt.date(2025, 1, n)
    assert found(advances.advances_mart(spark, folder)) == sorted(
        [
            ("adiantamentos_a", 0, None, None, None, None, order, day(1), due, "Baixa", D("1.00"), D("0.00")),
            ("adiantamentos_a", 4, 1, 7, "Ann", "CTS 5", "Contrato", day(2), due, "Baixa", D("1234.50"), D("0.00")),
            ("adiantamentos_a", 8, 2, 7, "Ann", "CTS 5", "Contrato", day(3), due, "Baixa", D("2.00"), D("0.00")),
            ("adiantamentos_a", 10, 2, 8, "Bob", None, order, day(4), due, "Baixa", None, D("0.00")),
        ],
        key=str,
    )


def test_material_lines_begin_below_the_header(spark, tmp_path, chunks):
    folder = grid(spark, tmp_path, {"2024_curva_abc_a": [row(c0="x", c1="1 - no"), None, row(c0="tabela", c1="Insumo"), row(c0="1", c1="12 - Cimento / 50 kg"), None, row(c0="2", c1="7 - Areia")]})
    lines = materials.abc_lines(spark.read.parquet(f"{folder}/report_lines.parquet")).collect()
    assert sorted((r.row_no, r.cod_insumo, r.descricao_do_insumo, r.detalhe) for r in lines) == [(3, 12, "Cimento", "50 kg"), (5, 7, "Areia", "0")]


def receipt(day, customer, number, instalment, **amounts):
    return row(c0=day, c1=customer, c7=number, c8=instalment, **amounts)


CENTRES = (
    "cod_centro_custo ativo tipo_coluna com_centro historico_completo pct_repasse cod_empresa",
    [(1, "S", "Juros embutidos", "N", "N", "0.10", "5"), (2, "S", "Padrão", "S", "N", "0.25", "5"), (3, "N", "Padrão", "N", "N", "0.5", "5"), (4, "S", "Padrão", "N", "N", "0.3", "5")],
)


def receipts(spark, folder):
    embedded = lambda day, who, net: receipt(day, who, "70", "1", c15="1.000,00", c16="5.5", c23=net)
    standard = lambda day, who, paid: receipt(day, who, "80", "2", c14=paid, c19="9,99")
    head = [None] * 9
    return grid(spark, folder, {
        "recebidas_1_202505_a": [*head, embedded("02/05/2025", " bia ", "100,05 P"), embedded("01/05/2025", "Bia", "200.05"), embedded("01/05/2025", "Bia", "0,10"),
                                 row(c0="Total geral", c23="1"), row(c0="10/06/2025 - 10:00:00"), embedded("03/04/2025", "Ana", "")],
        "recebidas_2_202505_a": [*head, standard("01/05/2025", "row of the centre", "1"), standard("05/05/2025", "Caio", "10,02")],
        "recebidas_3_202505_a": [*head, standard("01/05/2025", "inactive", "1")],
        "a_receber_1_x": [None, row(c0="15/05/2025 - 10:00:00")],
    }, centre_rules=CENTRES)


def test_receipts_are_numbered_per_centre(spark, tmp_path):
    numbered = receivables.receipts_mart(spark, receipts(spark, tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.cliente, r.row_no, r.liquido) for r in numbered] == [(1, "ANA", 14, D("0.00")), (2, "BIA", 10, D("200.05")), (3, "BIA", 11, D("0.10")), (4, "BIA", 9, D("100.05"))]
    assert (numbered[0].amortizacao, numbered[0].juros, numbered[0].titulo, numbered[0].parcela) == (D("1000.00"), D("5.50"), 70, 1)


def test_statements_add_up(spark, tmp_path):
    folder, share = receipts(spark, tmp_path), [D("0.10000000"), D("0.25000000"), D("0.30000000")]
    # Bia's days: 200.15 gives 20.02 (half to even would be 20.015 -> 20.02), 100.05 gives 10.00.
    lines = [(1, "ANA", 70, D("0.00"), D("0.00"), share[0]), (1, "BIA", 70, D("300.20"), D("30.02"), share[0]), (2, "CAIO", 80, D("9.99"), D("2.50"), share[1])]
    assert found(receivables.customer_statement(spark, folder)) == lines
    totals = found(receivables.statement_subtotals(spark, folder))
    assert [t[1:] for t in totals if t[0] == "linha"] == lines
    assert ("centro", 1, None, None, D("300.20"), D("30.02"), share[0]) in totals and ("cliente", 2, "CAIO", None, D("9.99"), D("2.50"), share[1]) in totals
    assert len(totals) == 3 + 3 + 2
    closed = found(receivables.centre_close_summary(spark, folder))
    assert closed == [(1, D("300.20"), share[0], D("30.02")), (2, D("9.99"), share[1], D("2.50")), (4, D("0.00"), share[2], D("0.00"))]
    pivot = receivables.monthly_pivot(receivables.partner_share_daily(spark, folder), ["2025-04", "2025-05"]).where("cliente = 'BIA'").first()
    assert (pivot.abr_25_bruto, pivot.mai_25_bruto, pivot.mai_25_liquido) == (D("0.00"), D("300.20"), D("30.02"))


def test_last_month_with_both_reports(spark, tmp_path):
    assert found(receivables.last_complete_period(spark, receipts(spark, tmp_path))) == [(1, "202505")]
