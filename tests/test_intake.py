"""Saved pages and spreadsheets, whole and broken ones, from hand-written content."""

import base64
import datetime as dt
import io
import zipfile

from canteiro.plans import intake
from canteiro.sources.html_pages import marked_rows
from canteiro.sources.workbooks import NS, shows_day, write_grid_workbook
from tests.tables import land

PAGE = """<table><tr><th>Nota</th></tr>
<!-- <tr ng-repeat="nota in notas"><td>comment</td></tr> -->
<TR class="a>b" NG-Repeat='nota in notas'><td><b>62</b>1027</td><td>
   A &amp; B&nbsp;</td><td/><TD title="x > y"><!-- no --><span>&nbsp;1 &lt; 2 </span> ok<br>end</TD></TR>
<tr ng-repeat="total in totais"><td>9</td></tr>
<tr ng-repeat="nota in notas"><td>in<table><tr><td> ner </td></tr></table>side</td><td>2</td>
</tr><tr><td>after</td></tr></table>"""


def test_cells_follow_the_tags():
    assert marked_rows(PAGE, "ng-repeat", "nota") == [["621027", "A & B", "", "1 < 2okend"], ["innerside", "2"]]
    assert marked_rows(None, "ng-repeat", "nota") == marked_rows("<tr ng-repeat='Nota'><td>1</td></tr>", "ng-repeat", "nota") == []


def test_invoices_of_saved_pages(spark, tmp_path):
    cells = [f"c{i}" for i in range(14)]
    page = "<table>" + "".join(f'<tr ng-repeat="nota in notas"><td>{"</td><td>".join(cells[:n])}</td></tr>' for n in (14, 8)) + "</table>"
    land(spark, tmp_path / "in", portal_pages=("source_file row_no cnpj_empresa html", [("a", 1, "1/2", page), ("b", 1, "1/2", page), ("c", 1, "3", None), ("d", 1, "3", "<p>none</p>")]))
    want = [(f, n, "1/2", "c0", "c1", "c5", "c7", *(x if n == 1 else "" for x in ("c8", "c9", "c11", "c12", "c13"))) for f in "ab" for n in (1, 2)]
    assert sorted(map(tuple, intake.portal_page_invoices(spark, f"{tmp_path}/in").collect())) == want
    assert sorted(map(tuple, intake.portal_page_invoices(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect())) == want
    assert sorted(r.source_file for r in spark.read.parquet(f"{tmp_path}/out/paginas_sem_nota").collect()) == ["c", "d"]


def workbook(sheets, styles="", listed=None, book=""):
    """A workbook with these sheets' rows as XML. ``listed`` names the sheets, also ones without a part."""
    names = listed or [f"S{i}" for i in range(1, len(sheets) + 1)]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        places = "".join(f'<sheet name="{n}" r:id="r{i}"/>' for i, n in enumerate(names, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}">{book}<sheets>{places}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(names) + 1))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{NS["rel"]}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{NS["m"]}">{styles}</styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS["m"]}"><si><t>shared</t></si><si><t></t></si></sst>')
        for i, rows in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{NS["m"]}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


STYLES = """<numFmts><numFmt numFmtId="170" formatCode="[$-416]dd/mm/yyyy;@"/><numFmt numFmtId="171" formatCode="0&quot; dias&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/><xf numFmtId="17"/></cellXfs>"""
DATED = """<row r="2"><c r="A2" s="1"><v>45824</v></c><c r="C2" t="s"><v>0</v></c><c r="D2" t="s"><v>1</v></c><c r="E2" s="3"><v>45824</v></c></row>
<row r="3"><c r="A3" s="2"><v>45825.5</v></c><c r="B3" s="4"><v>45824</v></c><c r="C3" s="1"/><c r="D3" s="1" t="s"><v>0</v></c></row>"""


def test_workbooks_with_dates_and_broken_ones(spark, tmp_path):
    good = workbook([DATED, "", '<row><c><v>7</v></c><c t="b"><v>1</v></c></row>'], STYLES)
    files = {
        "good": good,
        "cut": good[: len(good) // 2],
        "empty": b"",
        "page": b"<html>error</html>",
        "lacks": workbook([DATED], STYLES, listed=["S1", "S2"]),
        "old": workbook(['<row r="1"><c r="A1" s="1"><v>0</v></c></row>'], STYLES, book='<workbookPr date1904="1"/>'),
        "early": workbook(['<row r="1"><c r="A1" s="1"><v>1</v></c><c r="B1" s="1"><v>1e99</v></c></row>'], STYLES),
    }
    texts = [(n, 1, base64.encodebytes(c).decode()) for n, c in files.items()] + [("junk", 1, "%%%"), ("none", 1, None)]
    land(spark, tmp_path / "in", workbook_files=("source_file row_no conteudo", texts))
    found = sorted(map(tuple, intake.workbook_intake_audit(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()))
    day = dt.date(2025, 6, 16)
    broken = [(n, 0, None, False, None, None, None, None) for n in ("cut", "empty", "junk", "lacks", "none", "page")]
    assert found == sorted(
        [
            *broken,
            ("good", 1, "S1", True, 6, 2, day, dt.date(2025, 6, 17)),
            ("good", 2, "S2", True, 0, 0, None, None),
            ("good", 3, "S3", True, 2, 0, None, None),
            ("old", 1, "S1", True, 1, 1, dt.date(1904, 1, 1), dt.date(1904, 1, 1)),
            ("early", 1, "S1", True, 2, 1, dt.date(1900, 1, 1), dt.date(1900, 1, 1)),
        ]
    )
    grid = spark.read.parquet(f"{tmp_path}/out/report_lines").where("source_file = 'good'").orderBy("row_no").collect()
    assert [(r.sheet, r.row_no, r.cells) for r in grid] == [
        ("S1", 1, ["16/06/2025", None, "shared", "", "45824"]),
        ("S1", 2, ["17/06/2025 12:00:00", "45824", None, "shared"]),
        ("S3", 3, ["7", "1"]),
    ]
    assert sorted(r.source_file for r in spark.read.parquet(f"{tmp_path}/out/arquivos_invalidos").collect()) == [b[0] for b in broken]


def test_formats_that_show_a_day():
    assert [shows_day(c) for c in ("d-mmm", "[$-416]D\\/m", "mmm-yy", '0" dias"', "[Red]0.00", "\\d0", "h:mm")] == [True, True, False, False, False, False, False]
    assert write_grid_workbook([(0, ["a"])])[:2] == b"PK"
