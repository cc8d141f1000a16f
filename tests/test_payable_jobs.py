"""Job costing, payables history, offsets, forecast and access review from hand-written rows."""

import datetime as dt
from decimal import Decimal as D

from canteiro.plans import  job_costing, payable_history, payables
from canteiro.sources.sinks import publish, published
from tests.tables import land

PAYABLES = (
    "source_file row_no grupo titulo parcela cod_empresa documento cod_credor status_da_parcela data_vencimento data_do_pagamento saldo_em_aberto valor_da_baixa "
    "data_emissao data_de_cadastro dias_de_atraso tipo_de_baixa parcela_autorizada"
)


def due(file, number, group, bill, document="NF", creditor="7", status="A_VENCER", day="10/07/2025", open_="100,00", paid=None, company="1"):
    return (f"parcelas_{file}_1", number, group, bill, "1/1", company, document, creditor, status, day, None, open_, paid, None, None, None, None, None)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def cells(**at):
    places = {int(k[1:]): v for k, v in at.items()}
    return [places.get(i) for i in range(max(places) + 1)]


def test_cost_accounts_by_site_and_document(spark, tmp_path):
    bills = [cells(c0="Centro de custo", c3="10 - A"), cells(c0="1", c5="100"), cells(c0="Centro de custo", c3="20 - B"), cells(c0="1", c5="200")]
    rows = [
        due("20250616", 1, "1/1", "100", " fl ", paid="5,00"), due("20250616", 2, "1/2", "100", "TRCT"), due("20250616", 3, "1/3", "100", None, open_=None),
        due("20250616", 4, "2/1", "200", "FL"), due("20250616", 5, "3/1", "999", day="junk"), due("20250616", 6, "1/4", "100", day="01/08/2025"), due("20250616", 7, "1/5", "100", "PCT"),
    ]
    accounts = [("10", None, "general"), (" 10", "FL", "invoices"), ("10", "fl", "late"), (None, "FL", "no site"), ("20", None, None), ("20", None, "late")]
    folder = land(
        spark, tmp_path / "in", payable_lines=(PAYABLES, rows), cost_accounts=("cod_obra tipo_documento conta", accounts),
        report_lines=("source_file row_no cells", [("titulos_1_2025_a", i, c) for i, c in enumerate(bills)]),
    )
    july, out = dt.date(2025, 7, 1), f"{tmp_path}/out"
    want = sorted(
        [
            ("10_FL", july, "invoices", 1, D("5.00"), D("100.00")), ("10_TRCT", july, None, 1, D("0.00"), D("100.00")), ("10", july, "general", 1, D("0.00"), D("0.00")),
            ("10", dt.date(2025, 8, 1), "general", 1, D("0.00"), D("100.00")), ("20", july, None, 1, D("0.00"), D("100.00")), (None, None, None, 1, D("0.00"), D("100.00")),
        ],
        key=str,
    )
    assert found(job_costing.cost_account_ledger(spark, folder, out)) == want
    assert found(spark.read.parquet(f"{out}/chaves_sem_conta").select("chave_cc")) == [("10_TRCT",), ("20",), (None,)]
    assert {r.chave_conta_cc for r in job_costing.cost_account_keys(spark, folder).collect()} == {w[0] for w in want}


def test_payables_fact_reads_only_its_columns_and_keeps_the_first_repeat(spark, tmp_path):
    rows = [
        due("b", 1, "G", "12", open_="9,00"), due("a", 2, "G", "12", open_="2,00"), due("a", 1, "G", "12", open_="1,00"), due("a", 1, "G", "12", open_="1,00"),
        due("a", 3, "G", "012", open_="4,00", status=" vencida"), due("a", 4, "G", "12", document="PCT"), due("a", 5, "G", "12", creditor=None, open_=None),
        due("a", 6, "G", "12", creditor=None, open_="8,00"), due("a", 7, None, "x", document=None, creditor="07", day="junk"),
    ]
    others = " valor_liquido credor cnpj_cpf nn_documento origem forma_de_pagamento"
    folder = land(spark, tmp_path, payable_lines=(PAYABLES + others, [(*r, "R$ 1.000,50", "A", "1", "9", "o", "f") for r in rows]))
    fact = payables.payables_mart(spark, folder)
    assert fact.columns == payables.PAYABLES_FACT_COLUMNS
    picked = fact.select("grupo", "documento", "titulo", "cod_credor", "id_credor", "data_vencimento", "valor_liquido", "saldo_em_aberto", "flag_vencida", "saldo_fornecedor")
    day, net = dt.date(2025, 7, 10), D("1000.50")
    assert found(picked) == sorted(
        [
            ("G", "NF", 12, 7, 2, day, net, D("1.00"), False, D("105.00")), ("G", "NF", 12, 7, 2, day, net, D("4.00"), True, D("105.00")),
            ("G", "NF", 12, None, 1, day, net, None, False, D("0.00")), (None, None, None, 7, 2, None, net, D("100.00"), False, D("105.00")),
        ],
        key=str,
    )
    scans = fact._jdf.queryExecution().sparkPlan().collectLeaves()
    read = " ".join(scans.apply(i).output().mkString(" ") for i in range(scans.size()))
    assert "valor_liquido" in read and "nn_documento" not in read and "forma_de_pagamento" not in read


def test_history_opens_a_row_per_change(spark, tmp_path):
    days = {
        "x": [due("x", 1, "a", "1", status="OLD")],
        "20250101": [due("20250101", 1, "a", "1"), due("20250101", 2, "a", "1", status="repeat"), due("20250101", 3, "b", "2", creditor=None, day=None)],
        "20250102": [due("20250102", 1, "a", "1", status=" a_vencer "), due("20250102", 2, "b", "2", creditor=None, day=None)],
        "20250103": [due("20250103", 1, "a", "1", status="PAGA", open_="0,00")],
        "20250104": [due("20250104", 1, "a", "1"), due("20250104", 2, "c", "3")],
    }
    day = lambda n: dt.date(2025, 1, n)
    want = sorted(
        [
            ("a", None, day(1), False, "OLD"), ("a", day(1), day(3), False, "A_VENCER"), ("a", day(3), day(4), False, "PAGA"), ("a", day(4), None, True, "A_VENCER"),
            ("b", day(1), None, True, "A_VENCER"), ("c", day(4), None, True, "A_VENCER"),
        ],
        key=str,
    )
    columns = ["grupo", "valido_de", "valido_ate", "atual", "status_da_parcela"]
    every = land(spark, tmp_path / "all", payable_lines=(PAYABLES, sum(days.values(), [])))
    assert found(payable_history.payable_history_mart(spark, every).select(columns)) == want
    out = str(tmp_path / "out")
    for name, rows in days.items():
        folder = land(spark, tmp_path / name, payable_lines=(PAYABLES, rows))
        stored = payable_history.payable_history_mart(spark, folder, out)
    assert found(stored.select(columns)) == want
    for again in ("20250102", "20250104", "all"):  # days that the history covers change nothing
        assert found(payable_history.payable_history_mart(spark, f"{tmp_path}/{again}", out).select(columns)) == want


def test_offsets_and_forecast(spark, tmp_path):
    rows = [
        due("20250616", 1, "a", "1"), due("20250616", 2, "b", "2", "ADTO", open_="900,00"), due("20250616", 3, "c", "3", status="cancelada", open_="900,00"),
        due("20250616", 4, "d", "4", "PCT", open_="900,00"), due("20250616", 5, "e", "5", creditor="8", day="01/01/2025", open_="40,00"), due("20250616", 6, "f", "6", day=None),
        due("20250615", 7, "a", "1", open_="500,00"),
    ]
    move = lambda kind, amount: cells(c0="01/01/2025", c5=kind, c6=amount)
    advances = [cells(c0="Empresa", c3="1 - A"), cells(c0="Credor", c3="7 - Ann"), move("Adiantamento", "350,00"), move(" BAIXA ", "100,00"), move("Estorno", "20,00"), move("Outro", "5,00"), move("Baixa", None),
                cells(c0="Credor", c3="8 - Bob"), move("Baixa", "1,00")]
    item = lambda day, amount: cells(c0=day, c1="ann", c7="1", c16=amount, c24="1,00")
    blank = [[""]] * 9
    grids = {"adiantamentos_a": advances, "a_receber_1_a": [*blank, item("05/06/2025", "10,05"), item("05/05/2025", "1,00"), item("05/08/2025", "100,00"), item("", "7,00")],
             "a_receber_2_a": [*blank, item("05/08/2025", "3,00")], "a_receber_99_a": [*blank, item("05/08/2025", "3,00")]}
    folder = land(
        spark, tmp_path / "in", payable_lines=(PAYABLES, rows), report_lines=("source_file row_no cells", [(f, i, c) for f, lines in grids.items() for i, c in enumerate(lines)]),
        centre_rules=("cod_centro_custo cod_empresa ativo pct_repasse", [(1, "1", "S", "0.1"), (2, "2", "N", "0.5")]),
    )
    # The bill without a due date counts as open here, but not in the forecast.
    assert found(payable_history.advance_offsets(spark, folder)) == [(1, 7, D("230.00"), D("200.00"), D("200.00"))]
    june, july, august = (dt.date(2025, m, 1) for m in (6, 7, 8))
    assert found(payable_history.cash_forecast_mart(spark, folder, out_dir=f"{tmp_path}/out")) == [
        (1, june, D("11.05"), D("1.10"), D("40.00"), D("-30.05")),
        (1, july, D("0.00"), D("0.00"), D("1000.00"), D("-1030.05")),
        (1, august, D("100.00"), D("10.00"), D("0.00"), D("-940.05")),
        (2, august, D("3.00"), D("0.00"), D("0.00"), D("3.00")),
    ]
    assert found(spark.read.parquet(f"{tmp_path}/out/arquivos_sem_centro")) == [("a_receber_99_a",)]


def test_a_failed_run_leaves_published_tables(spark, tmp_path):
    out = str(tmp_path)
    assert published(spark, out, "a") is None
    publish({"a": spark.range(3), "b": spark.range(4)}, out)
    publish({"a": published(spark, out, "a").where("id > 0"), "b": published(spark, out, "b")}, out)  # built from itself
    try:
        publish({"a": spark.range(9), "b": spark.sql("select raise_error('disk full') as id")}, out)
        raise AssertionError("the run should fail")
    except Exception as error:
        assert "disk full" in str(error)
    assert (published(spark, out, "a").count(), published(spark, out, "b").count()) == (2, 4)
