"""Ingesting raw workbook files: date systems, damaged files, stored number noise and one quarantine."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape
from demandlab.plans.ingesting import ingest_workbook_files
from demandlab.sources.workbooks import decode_sheet, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["DATE", "ITEM DESCRIPTION", "PACKING", "CASE", "PCS", "AMOUNT", "DEPARTMENT"]


def workbook(rows: list[list], date1904: bool = False) -> bytes:
    """A minimal workbook: numbers as number cells (dates with a date style), raw XML cells as given, other texts inline."""

    def cell(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str) and value.startswith("<c"):
            return value
        if isinstance(value, dt.date):
            start = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
            return f'<c s="1"><v>{(value - start).days}</v></c>'
        if isinstance(value, (int, float)):
            return f"<c><v>{value!r}</v></c>"
        return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    sheet = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr date1904="{int(date1904)}"/><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_phonetic_hints_and_iso_dates():
    hinted = '<c t="inlineStr"><is><r><t>SO</t></r><r><t>AP</t></r><rPh sb="0" eb="1"><t>hint</t></rPh></is></c>'
    rows, date1904 = decode_sheet(workbook([[hinted, '<c t="d" s="1"><v>2021-03-05T00:00:00</v></c>']]))
    assert rows == [["SOAP", "2021-03-05 00:00:00"]] and not date1904


def test_workbooks_are_read_from_a_folder(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook([["x", 1]]))
    (tmp_path / "b.xlsx").write_bytes(b"broken")
    rows = {r["file"].rsplit("/", 1)[1]: r for r in read_workbooks(spark, str(tmp_path)).collect()}
    assert rows["a.xlsx"]["cells"] == ["x", "1"] and rows["b.xlsx"]["problem"]


def test_uploaded_files_give_lines_of_their_own_years(spark, sf01, scratch):
    rows = ingest_workbook_files(spark, sf01, scratch)
    years = rows.selectExpr("min(sale_date) AS a", "max(sale_date) AS b", "count(*) AS n", "count(DISTINCT workbook_id, row_idx) AS k").first()
    assert years.a >= dt.date(2018, 10, 1) and years.b <= dt.date(2024, 3, 31) and years.n == years.k > 1000
    assert spark.read.parquet(f"{scratch}/quarantine").where("row_idx IS NULL").count() > 0
