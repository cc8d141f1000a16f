"""Rows and columns that are easy to lose: wide files, undated items, old months, ties."""

import datetime as dt
from decimal import Decimal

import pytest

from canteiro.plans import customers, materials, receivables
from canteiro.sources.csv_reports import scan_csv_reports


def test_csv_keeps_every_column_of_a_wide_file(spark, tmp_path):
    names = [f"c{i:03d}" for i in range(300)]
    (tmp_path / "wide.csv").write_text(";".join(names) + "\n" + ";".join(map(str, range(300))) + "\n")
    row = scan_csv_reports(spark, str(tmp_path)).first().asDict()
    assert [row[n] for n in names] == [str(i) for i in range(300)]


def test_csv_header_may_hold_a_line_break(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('a;"b\nc";d;e\n1;2;3;4\n')
    row = scan_csv_reports(spark, str(tmp_path)).first().asDict()
    assert {k: v for k, v in row.items() if k not in ("source_file", "row_no")} == {"a": "1", "b\nc": "2", "d": "3", "e": "4"}


def test_undated_open_items_count_in_the_total(spark):
    def cells(due, customer, balance):
        out = [""] * 25
        out[0], out[1], out[7], out[16], out[24] = due, customer, "9", balance, balance
        return out

    rows = [("a_receber_1_x.xlsx", "s", 9, cells("", "ANA", "10,00")), ("a_receber_1_x.xlsx", "s", 10, cells("01/01/2020", "ANA", "5,00"))]
    grid = spark.createDataFrame(rows, "source_file string, sheet string, row_no long, cells array<string>")
    row = receivables.portfolio(receivables.open_items(grid), dt.date(2025, 6, 16)).first()
    assert (row.inadimplente, row.a_vencer, row.total) == (Decimal("5.00"), Decimal("0.00"), Decimal("15.00"))


def test_tracking_covers_first_to_last_receipt(spark):
    days = spark.createDataFrame([(dt.date(2023, 11, 5),), (dt.date(2025, 1, 9),)], "dt_baixa date")
    months = receivables.months_with_receipts(days)
    assert (months[0], months[-1], len(months)) == ("2023-11", "2025-01", 15)
    assert receivables.months_with_receipts(days.limit(0)) == []


def test_daily_share_is_rounded_once(spark):
    row = (1, dt.date(2025, 1, 1), "ANA", 9, Decimal("0.04"), Decimal("0.04"), Decimal("0.12500001"))
    rows = spark.createDataFrame(
        [row], "cod_centro_custo long, dt_baixa date, cliente string, titulo long, liquido decimal(18,2), base decimal(18,2), pct_repasse decimal(12,8)"
    )
    assert receivables.daily_share(rows).first().repasse == Decimal("0.01")


def test_finished_borrowers_stay_finished(spark):
    borrowers = spark.createDataFrame([("ANA", "1", dt.date(2025, 1, 1)), ("EVA", "2", dt.date(2025, 1, 1))], "nome_mutuario string, cpf_cnpj string, dt_cri date")
    progress = spark.createDataFrame([("1", "erro"), ("1", "concluido"), ("2", "erro")], "cpf_cnpj string, situacao string")
    spouses = spark.createDataFrame([], "cpf_cnpj_titular string, nome_conjuge string, cpf_conjuge string")
    assert [r.nome for r in customers.registration_worklist(borrowers, progress, spouses).collect()] == ["EVA"]


def test_variant_parts(spark):
    rows = spark.createDataFrame([("AZUL / 10 MM / ACME",), ("12 / AZUL",), ("AZUL",), ("ACME /",)], "v string")
    got = [tuple(r) for r in rows.select(materials.strip_brand("v"), materials.strip_numeric_prefix("v")).collect()]
    assert [g[0].count("ACME") for g in got] == [0, 0, 0, 1]
    assert [g[1].startswith("12") for g in got] == [False] * 4
