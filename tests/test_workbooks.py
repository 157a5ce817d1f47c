"""Workbook reading on a small workbook built by the test."""

import datetime as dt
import io
import zipfile

from comptoir.sources.workbooks import scan_workbooks, workbook_columns

CT = """<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>"""
WB = """<?xml version="1.0"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<bookViews><workbookView activeTab="1"/></bookViews>
<sheets><sheet name="Notes" sheetId="1" r:id="rId1"/><sheet name="Remises" sheetId="2" r:id="rId2"/></sheets></workbook>"""
RELS = """<?xml version="1.0"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>"""
SST = """<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Client</t></si><si><r><t>Remise</t></r><r><t> (%)</t></r></si><si><t>Acme SARL</t></si></sst>"""
SHEET1 = """<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>"""
# Row 1 is a title, row 2 the header (with a blank third header), then data,
# an empty row and a broken formula, all made up for the test.
SHEET2 = """<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>Grille</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="D2" t="inlineStr"><is><t>Note</t></is></c></row>
<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>12.5</v></c><c r="C3"><v>3</v></c></row>
<row r="4"></row>
<row r="5"><c r="A5" t="inlineStr"><is><t>Old SA</t></is></c><c r="B5"><f>Grille2026!B99</f><v>0</v></c><c r="D5" t="inlineStr"><is><t></t></is></c></row>
</sheetData></worksheet>"""


def _workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("xl/workbook.xml", WB)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SST)
        z.writestr("xl/worksheets/sheet1.xml", SHEET1)
        z.writestr("xl/worksheets/sheet2.xml", SHEET2)
    return buf.getvalue()


def test_named_sheet_header_row_and_formulas(spark):
    files = spark.createDataFrame(
        [("in/remises_v4.xlsx", dt.datetime(2026, 4, 2), bytearray(_workbook()))],
        "path string, recu_le timestamp, contenu binary",
    )
    rows = scan_workbooks(files, "Remises", header_row=2)
    got = workbook_columns(rows, ["Client", "Remise (%)", "col2", "Note"]).orderBy("Client").collect()
    assert [tuple(r)[:4] for r in got] == [("Acme SARL", "12.5", "3", None), ("Old SA", "=Grille2026!B99", None, "")]
    assert got[0]._source_file == "remises_v4.xlsx"
    active = scan_workbooks(files, None, header_row=1).collect()
    # The active sheet is Remises: the title row is the header, then rows 2, 3
    # and 5 (row 4 is empty).
    assert sorted(r.ligne for r in active) == [2, 3, 5]


def test_landed_discount_workbooks(spark, data_dir):
    from comptoir.plans.sales import discount_workbooks

    base = f"{data_dir}/sf0.01"
    rows = discount_workbooks(spark, base).collect()
    files = spark.read.parquet(f"{base}/classeurs_remises.parquet").count()
    assert len({r["_source_file"] for r in rows}) == files
    assert 8 * files <= len(rows) <= 60 * files
    assert any((r[1] or "").startswith("=") for r in rows)
