"""Readers and sinks on files the tests write into fresh temporary folders."""

import datetime as dt
import os

import pytest

from canteiro.sources.csv_reports import scan_csv_reports
from canteiro.sources.html_pages import html_user_roster
from canteiro.sources.sinks import export_br_csv, replace_day, write_day_partition
from canteiro.sources.workbooks import land_report_workbooks, write_grid_workbook


def test_csv_scan_aligns_by_header_and_fails_without_files(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "p1.csv").write_text("﻿cod;nome;valor\n1;ACME;1.234,56\n2; B ;\n", encoding="utf-8")
    (tmp_path / "a" / "p2.csv").write_text("valor;cod;extra\n9,99;3;x\n", encoding="utf-8")
    df = scan_csv_reports(spark, str(tmp_path / "a"))
    rows = {(r.source_file, r.row_no): (r.cod, r.nome, r.valor, r.extra) for r in df.collect()}
    assert rows == {
        ("p1.csv", 1): ("1", "ACME", "1.234,56", None),
        ("p1.csv", 2): ("2", " B ", None, None),
        ("p2.csv", 1): ("3", None, "9,99", "x"),
    }
    (tmp_path / "empty").mkdir()
    with pytest.raises(Exception):
        scan_csv_reports(spark, str(tmp_path / "empty"))


def test_workbook_landing(spark, tmp_path):
    rows = [(0, ["Empresa", "", None, "1 - ACME & CIA"]), (2, ["01/02/2025", "<x>", "3.281,90"])]
    (tmp_path / "adiantamentos_1.xlsx").write_bytes(write_grid_workbook(rows, "Relatório"))
    got = sorted((r.source_file, r.sheet, r.row_no, list(r.cells)) for r in land_report_workbooks(spark, str(tmp_path)).collect())
    assert got == [
        ("adiantamentos_1.xlsx", "Relatório", 0, ["Empresa", "", None, "1 - ACME & CIA"]),
        ("adiantamentos_1.xlsx", "Relatório", 2, ["01/02/2025", "<x>", "3.281,90"]),
    ]


def test_html_roster(spark):
    # Made-up roster page for the test; names, codes and mails are invented.
    def cells(code, admin, last):
        return (
        '<td></td><td><input type="hidden" value="%s"/></td><td>%s</td><td> Ana  Lima </td><td>a@x.example</td>'
        '<td><input type="checkbox" %s/></td><td>Local</td><td><span tipo="DATE">01/02/2024</span></td>'
        '<td><span tipo="DATE">&nbsp;</span></td><td><span tipo="DATE">%s</span></td><td>edit</td>'
    ) % (code, code, "checked" if admin else "", last)
    page = (
        '<table><tr linha="true">' + cells("u1", True, "16/06/2025 10:00") + "</tr>"
        '<tr linha="false">' + cells("u9", False, "") + "</tr>"
        '<tr linha="true"><td>short</td></tr>'
        '<tr linha="true">' + cells("u2", False, "") + "</tr></table>"
    )
    df = spark.createDataFrame([("p1", page)], "page_id string, html string")
    got = [(r.codigo, r.nome, r.administrador, r.data_desativacao, r.data_ultimo_acesso) for r in html_user_roster(df).orderBy("posicao").collect()]
    assert got == [("u1", "Ana  Lima", True, None, "16/06/2025 10:00"), ("u2", "Ana  Lima", False, None, None)]


def test_day_partition_replace_is_idempotent_and_empty_batch_clears(spark, tmp_path):
    day1, day2 = dt.date(2025, 6, 13), dt.date(2025, 6, 16)
    hist = spark.createDataFrame([(day1, 1), (day2, 2)], "data_carga date, v int")
    batch = spark.createDataFrame([(7,)], "v int")
    once = replace_day(hist, batch, day2)
    twice = replace_day(once, batch, day2)
    assert sorted(once.collect()) == sorted(twice.collect()) == [(day1, 1), (day2, 7)]
    empty = replace_day(hist, batch.limit(0), day2)
    assert empty.collect() == [(day1, 1)]
    table = str(tmp_path / "fato")
    write_day_partition(replace_day(None, batch, day2), table, day2)
    write_day_partition(replace_day(None, batch.limit(0), day2), table, day2)
    assert spark.read.parquet(table).count() == 0


def test_br_csv_export(spark, tmp_path):
    df = spark.createDataFrame([(1, 1234.5)], "k int, v double").selectExpr("k", "cast(v as decimal(18,2)) v")
    out = str(tmp_path / "csv")
    export_br_csv(df, out)
    lines = []
    for f in sorted(os.listdir(out)):
        if f.endswith(".csv"):
            content = open(os.path.join(out, f), encoding="utf-8").read().splitlines()
            assert content[0] == "k;v"
            lines += content[1:]
    assert lines == ["1;1234,50"]


def test_csv_scan_reads_quoted_multiline_cells_and_ignores_unnamed_extras(spark, tmp_path):
    d = tmp_path / "pages"
    d.mkdir()
    (d / "p1.csv").write_text('﻿a;b\n1;"linha um\nlinha; dois"\n2;x;extra;mais\n', encoding="utf-8")
    (d / "p2.csv").write_text("c;b;a\n;y;3\n", encoding="utf-8")
    (d / "p3.csv").write_text("", encoding="utf-8")
    df = scan_csv_reports(spark, str(d))
    assert df.columns == ["source_file", "row_no", "a", "b", "c"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("p1.csv", 1, "1", "linha um\nlinha; dois", None),
        ("p1.csv", 2, "2", "x", None),
        ("p2.csv", 1, "3", "y", None),
    ]


def test_csv_rows_are_not_shuffled(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a;b\n1;2\n")
    (tmp_path / "two.csv").write_text("b;a\n4;3\n")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for tables too large to be sent to all tasks
    try:
        df = scan_csv_reports(spark, str(tmp_path))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.a, r.b) for r in df.collect()) == [("1", "2"), ("3", "4")]
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
