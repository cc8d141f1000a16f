"""Contracted sales, contract tracking, customer registry and service requests."""

import datetime as dt
from decimal import Decimal

from canteiro.plans.customers import development_centres, flag_new_customers_from, registration_worklist
from canteiro.plans.receivables import contract_tracking_from, portfolio_with_sales_from

D = Decimal


def test_portfolio_with_sales_is_a_full_outer_join_on_bill(spark):
    port = spark.createDataFrame(
        [("ANA", 1, D("10.00"), D("5.00"), D("15.00"), D("20.00")), (None, 2, D("0"), D("1.00"), D("1.00"), D("1.00")), ("CAIO", 4, D("0"), D("2"), D("2"), D("2"))],
        "cliente string, titulo long, inadimplente decimal(18,2), a_vencer decimal(18,2), carteira_total decimal(18,2), total decimal(18,2)",
    )
    sales = spark.createDataFrame(
        [(1, D("100.00"), "outra"), (2, D("50.00"), " beto "), (3, D("70.00"), "dora"), (3, D("75.00"), "dora"), (None, D("1"), "x")],
        "titulo long, vgv_vendido decimal(18,2), cliente string",
    )
    got = {(r.titulo, r.cliente, r.carteira_total, r.vgv_vendido) for r in portfolio_with_sales_from(port, sales).collect()}
    assert got == {
        (1, "ANA", D("15.00"), D("100.00")),
        (2, "BETO", D("1.00"), D("50.00")),
        (3, "DORA", None, D("75.00")),
        (4, "CAIO", D("2.00"), None),
    }


def test_contract_tracking_matches_brute_force(spark):
    daily = spark.createDataFrame(
        [
            (501, dt.date(2025, 5, 2), "ANA", 1, D("100.01"), D("0.35")),
            (501, dt.date(2025, 5, 9), "ANA", 1, D("50.02"), D("0.35")),
            (501, dt.date(2025, 5, 9), "BIA", 2, D("10.00"), D("0.35")),
            (502, dt.date(2025, 5, 9), "ANA", 1, D("7.77"), D("0.10")),
        ],
        "cod_centro_custo long, dt_baixa date, cliente string, titulo long, liquido decimal(18,2), pct_repasse decimal(12,8)",
    )
    port_sales = spark.createDataFrame(
        [(1, "ANA", D("1"), D("2"), D("3.00"), D("1000.00")), (1, "ZED", D("9"), D("9"), D("18.00"), D("1000.00")), (2, "BIA", D("0"), D("0"), D("0"), None)],
        "titulo long, cliente string, inadimplente decimal(18,2), a_vencer decimal(18,2), carteira_total decimal(18,2), vgv_vendido decimal(18,2)",
    )
    got = {(r.cod_centro_custo, r.titulo): r for r in contract_tracking_from(daily, port_sales).collect()}
    assert set(got) == {(501, 1), (502, 1)}

    def r2(x):
        return (x * 100).quantize(D("1"), rounding="ROUND_HALF_EVEN") / 100

    for (cc, bill), received, pct in (((501, 1), D("150.03"), D("0.35")), ((502, 1), D("7.77"), D("0.10"))):
        row = got[(cc, bill)]
        share = r2(received * pct)
        assert row.valor_liquido_total == received
        assert row.valor_liquido_repasse == share
        assert row.contrato_total == received + D("3.00")
        assert row.check == received + D("3.00") - D("1000.00")
        assert row.total_por_cliente == r2(D("1000.00") * pct)
        assert row.valor_a_repassar == r2(D("1000.00") * pct) - share


def test_development_match_equals_substring_brute_force(spark):
    centres = [(1, "SPE QUIÇÃOLHABO DA SILVA"), (2, "spe bolha"), (3, "SPE LONGNAME THAT DIFFERS")]
    devs = ["EMPREENDIMENTO SPE QUIÇÃOLHABO D", "Res. spe bolha norte", "SPE LONGNAME THAT", "OUTRO", "spe bolha"]
    c = spark.createDataFrame(centres, "cod_centro_custo long, centro_custo string")
    reg = spark.createDataFrame([(d,) for d in devs], "empreendimento string")
    got = {(r.empreendimento, r.cod_centro_custo) for r in development_centres(reg, c).collect()}
    brute = {(d.upper(), k) for d in devs for k, name in centres if name.upper()[:15] in d.upper()}
    assert got == brute


def test_flag_new_customers_in_closed_month_and_development(spark):
    centres = spark.createDataFrame([(501, "SPE ALFA"), (502, "SPE BETA")], "cod_centro_custo long, centro_custo string")
    registry = spark.createDataFrame(
        [
            ("EMPREENDIMENTO SPE ALFA", "ana ", dt.date(2025, 5, 20)),
            ("EMPREENDIMENTO SPE ALFA", "BIA", dt.date(2025, 4, 30)),
            ("EMPREENDIMENTO SPE BETA", "CAIO", dt.date(2025, 5, 1)),
            ("EMPREENDIMENTO SPE ALFA", "DORA", None),
        ],
        "empreendimento string, nome_mutuario string, dt_cri date",
    )
    receipts = spark.createDataFrame(
        [(501, "ANA (123)"), (501, "BIA"), (501, "CAIO"), (502, "CAIO"), (501, "DORA"), (501, None)],
        "cod_centro_custo long, cliente string",
    )
    got = sorted((r.cod_centro_custo, r.cliente or "", r.novo_cliente) for r in flag_new_customers_from(receipts, registry, centres, dt.date(2025, 6, 16)).collect())
    assert got == sorted([(501, "ANA (123)", "S"), (501, "BIA", "N"), (501, "CAIO", "N"), (502, "CAIO", "S"), (501, "DORA", "N"), (501, "", "N")])


def test_registration_worklist(spark):
    borrowers = spark.createDataFrame(
        [("ANA", "6171535400", dt.date(2025, 1, 1)), ("BIA", "12345678000195.0", dt.date(2025, 1, 2)), ("CAIO", "111", None), ("DORA", "22222222222", dt.date(2025, 2, 1))],
        "nome_mutuario string, cpf_cnpj string, dt_cri date",
    )
    progress = spark.createDataFrame([("06171535400", " Concluido "), ("22222222222", "erro")], "cpf_cnpj string, situacao string")
    spouses = spark.createDataFrame(
        [("22222222222", "EVA", "333.333.333-33"), ("22222222222", "EVA B", "33333333333"), ("x", "ANA AGAIN", "6171535400"), ("x", "FIA", "44444444444")],
        "cpf_cnpj_titular string, nome_conjuge string, cpf_conjuge string",
    )
    progress = progress.unionByName(spark.createDataFrame([("44444444444", "concluido")], "cpf_cnpj string, situacao string"))
    got = sorted((r.tipo, r.nome, r.cpf_cnpj, r.situacao) for r in registration_worklist(borrowers, progress, spouses).collect())
    assert got == [
        ("conjuge", "EVA", "33333333333", None),
        ("titular", "BIA", "12345678000195", None),
        ("titular", "DORA", "22222222222", "erro"),
    ]


def test_new_customers_close_with_whole_history(spark):
    from canteiro.plans.receivables import mark_new_customers, month_close_from, statement

    daily = spark.createDataFrame(
        [
            (501, dt.date(2025, 3, 2), "ANA (12)", 1, D("10.00"), D("3.00"), D("0.30")),
            (501, dt.date(2025, 5, 2), "ANA (12)", 1, D("20.00"), D("6.00"), D("0.30")),
            (501, dt.date(2025, 3, 2), "BIA", 2, D("5.00"), D("1.50"), D("0.30")),
            (501, dt.date(2025, 5, 9), "BIA", 2, D("7.00"), D("2.10"), D("0.30")),
        ],
        "cod_centro_custo long, dt_baixa date, cliente string, titulo long, liquido decimal(18,2), repasse decimal(18,2), pct_repasse decimal(12,8)",
    )
    fresh = spark.createDataFrame([(501, "ANA")], "cod_centro_custo long, cliente string")
    flagged = mark_new_customers(daily, fresh)
    close = {(r.cliente, r.novo_cliente): (r.liquido, r.repasse) for r in month_close_from(flagged, dt.date(2025, 6, 16)).collect()}
    assert close == {("ANA (12)", "S"): (D("30.00"), D("9.00")), ("BIA", "N"): (D("7.00"), D("2.10"))}
    plain = {r.cliente: r.liquido for r in month_close_from(daily, dt.date(2025, 6, 16)).collect()}
    assert plain == {"ANA (12)": D("20.00"), "BIA": D("7.00")}
    assert {(r.cliente, r.novo_cliente) for r in statement(flagged).collect()} == {("ANA (12)", "S"), ("BIA", "N")}
