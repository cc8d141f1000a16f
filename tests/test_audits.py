"""Audits of landed reports, scopes, user kinds and bank details, each from a few hand-written rows."""

import datetime as dt
from decimal import Decimal as D

from canteiro.plans import  payables, receivables, supply
from tests.tables import land

GRID = "source_file row_no cells"


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def receipt(day, paid):
    cells = [None] * 20
    cells[0], cells[1], cells[7], cells[8], cells[14], cells[19] = day, "Ana", "70", "1", paid, paid
    return cells


def test_footers_of_receipt_reports_go(spark, tmp_path):
    first = ["too early", "01/01/2025", None, " ", "Total geral", "total", "Dt. baixa", "10/06/2025 - 10:00:00", "10/06/2025"]
    rows = [("recebidas_1_202505_a", 8 + i, [c, "x"]) for i, c in enumerate(first)] + [("a_receber_1_a", 9, ["01/01/2025"])]
    folder = land(spark, tmp_path, report_lines=(GRID, rows))
    assert [r[1] for r in found(receivables.strip_report_footers(spark, folder))] == [13, 16, 9]


def test_statements_of_the_closed_month_and_of_full_histories(spark, tmp_path):
    days = ["30/04/2025", "01/05/2025", "31/05/2025", "01/06/2025", "no day"]
    rows = [(f"recebidas_{centre}_202505_a", 9 + i, receipt(day, f"{10 * centre + i},50")) for centre in (1, 2, 3) for i, day in enumerate(days)]
    rules = [(1, "Padrão", "S", "N", "S", "0.1"), (2, "Padrão", "S", "N", "N", "0.1"), (3, "Padrão", "N", "N", "S", "0.1")]
    columns = "cod_centro_custo tipo_coluna ativo com_centro historico_completo pct_repasse"
    folder, out = land(spark, tmp_path / "in", report_lines=(GRID, rows), centre_rules=(columns, rules)), f"{tmp_path}/out"
    want = [(1, 2025, 4, 1, D("10.50")), (1, 2025, 5, 2, D("24.00")), (2, 2025, 5, 2, D("44.00"))]
    assert found(receivables.export_statements_by_period(spark, folder, dt.date(2025, 6, 16), out)) == want
    written = spark.read.parquet(out)
    assert found(written.groupBy("cod_centro_custo", "ano", "mes").count()) == [w[:4] for w in want]
    # A month later, the centre without a full history gets June; its May stays as written.
    receivables.export_statements_by_period(spark, folder, dt.date(2025, 7, 1), out)
    assert found(spark.read.parquet(out).where("cod_centro_custo = 2").select("mes", "liquido")) == [(5, D("21.50")), (5, D("22.50")), (6, D("23.50"))]


def test_ledger_keeps_companies_and_due_dates(spark, tmp_path):
    rows = [("1", "01/03/2025"), ("1", "31/03/2025"), ("1", "01/04/2025"), ("2", "15/03/2025"), ("3", "15/03/2025"), (None, "15/03/2025"), ("1", None), ("1", "31/02/2025")]
    folder = land(spark, tmp_path, payable_lines=("cod_empresa data_vencimento", rows))
    ledger = payables.scope_ledger(spark, folder, [1, 3], dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    assert found(ledger) == [("f.csv", 1), ("f.csv", 2), ("f.csv", 5)]


def test_bank_details_from_labelled_text(spark, tmp_path):
    # Made-up accounts and keys.
    rows = [
        ("Banco: 001 - Um / Agência: 12-3 / N° conta: __ / Tipo conta: Corrente / CNPJ/CPF: 11.222/0001-33 / Favorecido: Ana __ Silva", "Tipo de chave: E-mail / Chave pix: ana@example.org"),
        ("Banco: __ / Agência: 9 / Favorecido: Bia", "Tipo de chave: __"),
        ("Agência:  7 ", None), (None, ""),
    ]
    folder = land(spark, tmp_path, payable_lines=("informacoes_bancarias_do_credor pix_do_credor", rows))
    assert [r[2:] for r in found(payables.extract_payment_details(spark, folder))] == [
        ("001 - Um", "12-3", "", "Corrente", "11.222/0001-33", "Ana __ Silva", "E-mail", "ana@example.org"),
        ("",) * 6 + ("", None),
        (None, "7", None, None, None, None, None, None),
        (None,) * 8,
    ]


def test_stock_takes_the_first_material_of_its_code(spark, tmp_path):
    bought = [("5", "b", "Cement", "kg"), ("5", None, "Cement", "kg"), ("6", "a", "Sand", "m3"), ("5", "b", "Late", "kg")]
    stock = [("1", "6"), ("1", "5"), ("1", "7"), (None, "5"), ("1", None)]
    folder = land(spark, tmp_path, purchase_lines=("cod_insumo detalhe descricao_do_insumo unidade", bought), stock_lines=("codigo_obra codigo_do_insumo", stock))
    assert found(supply.enrich_stock_with_materials(spark, folder)) == [("f.csv", 1, 6, 3), ("f.csv", 2, 5, 1), ("f.csv", 3, 7, None)]
