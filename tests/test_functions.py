"""Column expressions on hand-written edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from canteiro.functions.dates import br_date, next_monday_if_weekend
from canteiro.functions.numbers import br_decimal, mixed_decimal, percent_rate
from canteiro.functions.text import code_of, name_of, trailing_id, truthy
from canteiro.plans.supply import group_code


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_br_decimal(spark):
    got = one_col(spark, ["R$ 1.234,56", "R$ 1.234,56", "1.5", "abc", "", None, "-12,30", "n/d"], br_decimal)
    assert got == [Decimal("1234.56"), Decimal("1234.56"), Decimal("15.00"), None, None, None, Decimal("-12.30"), None]


def test_mixed_decimal(spark):
    got = one_col(spark, ["1.234,56 P", "1234.56", "", None, "x"], mixed_decimal)
    assert got == [Decimal("1234.56"), Decimal("1234.56"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]


def test_percent_rate(spark):
    assert one_col(spark, ["1,1000 %", "0,0000 %"], percent_rate) == [0.011, 0.0]


def test_br_date(spark):
    got = one_col(spark, ["16/06/2025", "1/2/2024 10:11:12", "00/00/0000", "-", None, " 05/01/2025"], br_date)
    assert got == [dt.date(2025, 6, 16), dt.date(2024, 2, 1), None, None, None, dt.date(2025, 1, 5)]


def test_weekend_roll(spark):
    days = [dt.date(2025, 1, 4), dt.date(2025, 1, 5), dt.date(2025, 1, 6), None]
    got = one_col(spark, days, next_monday_if_weekend, "date")
    assert got == [dt.date(2025, 1, 6)] * 3 + [None]


def test_code_name_split(spark):
    assert one_col(spark, ["7 - ACME - SUL", "ACME"], code_of) == [7, None]
    assert one_col(spark, ["7 - ACME - SUL", "ACME"], name_of) == ["ACME - SUL", "ACME"]


def test_group_code(spark):
    assert one_col(spark, ["02.020", "02.029", "8", "x", "12.001", None], group_code) == [2020, 2029, 8000, None, 12001, None]


def test_trailing_id_and_truthy(spark):
    assert one_col(spark, ["Alterar pedido (1056)", "Todas as ações", None], trailing_id) == [1056, None, None]
    assert one_col(spark, ["Sim", " sim ", "x", "X", "1", "true", "Não", "", None, "0"], truthy) == [
        True, True, True, True, True, True, False, False, False, False,
    ]


def test_weekend_and_entry_flags(spark):
    from canteiro.plans.payables import with_flags

    d = dt.date
    rows = [
        (1, "VENCIDA", d(2025, 6, 14), None, d(2025, 6, 1), 7, "12"),
        (2, "PAGA", d(2025, 6, 15), d(2025, 6, 13), d(2025, 6, 1), None, None),
        (3, "PAGA", d(2025, 6, 16), d(2025, 6, 16), d(2025, 6, 1), 9, "3"),
        (4, None, None, None, None, None, None),
        (5, "A_VENCER", d(2025, 6, 30), d(2025, 6, 1), d(2025, 6, 5), 4, ""),
        (6, "VENCIDA", d(2025, 6, 7), None, d(2025, 6, 1), 4, "8"),
    ]
    df = spark.createDataFrame(
        rows,
        "n int, status_da_parcela string, data_vencimento date, data_do_pagamento date, data_de_cadastro date, cod_credor long, cod_obra string",
    ).withColumns({"tipo_de_baixa": F.lit(None).cast("string"), "parcela_autorizada": F.lit(None).cast("string"), "dias_de_atraso": F.lit(None).cast("long")})
    cols = ["flag_venc_fds_paga_hoje", "flag_operacao_hoje", "flag_lancamento_retroativo", "flag_sem_obra"]
    got = {r.n: tuple(r[c] for c in cols) for r in with_flags(df, d(2025, 6, 16)).collect()}
    assert got == {
        1: (True, True, False, False),
        2: (False, False, False, True),
        3: (False, True, False, False),
        4: (False, False, False, True),
        5: (False, False, True, False),
        6: (False, False, False, False),
    }


def test_to_long_takes_only_whole_numbers(spark):
    from canteiro.functions.numbers import to_long

    df = spark.createDataFrame([(" 7 ",), ("-3",), ("12.5",), ("12.0",), ("x",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(to_long("v")).collect()] == [7, -3, None, None, None, None, None]
