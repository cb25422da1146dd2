"""Workbook decoding on a small hand-written .xlsx (made up for the test)."""

import io
import zipfile

from rostermill.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def book(sheet_xml: str, date1904: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
                   f'<sheet name="A" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="/xl/worksheets/s.xml"/>'
                   '</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>ФИО</t></si>'
                   '<si><r><t>Иван</t></r><r><t>ов</t></r></si></sst>')
        z.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_decode_sparse_rows_numbers_dates():
    xml = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t> x </t></is></c></row>'
           '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="C3"><v>12.0</v></c><c r="D3"><v>1.5</v></c>'
           '<c r="E3" s="1"><v>46082</v></c><c r="F3" t="b"><v>1</v></c></row>')
    got = list(workbooks.decode_workbook(book(xml)))
    assert got == [(0, 0, ["ФИО", None, " x "]), (0, 1, []),
                   (0, 2, [None, "Иванов", "12", "1.5", "01.03.2026", "True"])]


def test_1904_dates():
    xml = '<row r="1"><c r="A1" s="1"><v>0</v></c></row>'
    assert list(workbooks.decode_workbook(book(xml, date1904=True))) == [(0, 0, ["01.01.1904"])]


def test_unreadable_file_is_an_error_row(spark):
    files = spark.createDataFrame([("ok", book('<row r="1"><c r="A1"><v>7</v></c></row>')),
                                   ("bad", b"not a zip")], "file_id string, content binary")
    rows = {r.file_id: r for r in workbooks.read_sheet_rows(files).collect()}
    assert rows["ok"].cells == ["7"] and rows["ok"].error is None
    assert (rows["bad"].sheet_idx, rows["bad"].row_idx, rows["bad"].cells) == (-1, -1, [])
    assert rows["bad"].error


def test_folder_scan_reads_top_level_workbooks_only(spark, tmp_path):
    from rostermill.sinks.workbooks import render_book
    (tmp_path / "sub").mkdir()
    (tmp_path / "list.xlsx").write_bytes(render_book(["ФИО"], [["Иванов"]]))
    (tmp_path / "sub" / "deep.xlsx").write_bytes(render_book(["ФИО"], [["Петров"]]))
    (tmp_path / "note.txt").write_bytes(b"not a workbook")
    files = workbooks.read_workbook_folder(spark, str(tmp_path))
    assert [r.filename for r in files.collect()] == ["list.xlsx"]
    rows = workbooks.read_sheet_rows(files).orderBy("row_idx").collect()
    assert [r.cells for r in rows] == [["ФИО"], ["Иванов"]]
