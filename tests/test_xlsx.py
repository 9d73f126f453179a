"""The XLSX scan on small workbooks built in the test."""

from __future__ import annotations

import os
import tempfile
import zipfile

from gagetrail.sources import xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build(path, sheets, active=0, date1904=False, strings=()):
    """A minimal workbook; ``sheets`` maps a sheet name to its sheetData XML."""
    with zipfile.ZipFile(path, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<bookViews><workbookView activeTab="{active}"/>'
                   "</bookViews><sheets>"
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>'
                             for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs></styleSheet>')
        for i, xml in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{xml}</sheetData></worksheet>')


def test_decode_cells_kinds_and_gaps():
    root = tempfile.mkdtemp(prefix="xlsx-")
    path = os.path.join(root, "a.xlsx")
    build(path, {
        "Instructions": '<row r="1"><c r="A1" t="inlineStr"><is><t>read me</t></is></c></row>',
        "MAIN_INPUT": (
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
            '<row r="3"><c r="A3"><v>0.0001</v></c><c r="B3" s="1"><v>46085</v></c>'
            '<c r="C3" t="str"><f>A3*2</f><v>cached</v></c><c r="D3" s="2"><v>95901</v></c></row>'
        ),
    }, strings=["serial_number", "notes"])
    with open(path, "rb") as f:
        name, missing, rows = xlsx.decode_workbook(f.read(), "MAIN_INPUT", False)
    assert (name, missing) == ("MAIN_INPUT", False)
    assert rows == [
        (["serial_number", None, "notes", None], ["text", None, "text", None]),
        ([None, None, None, None], [None, None, None, None]),
        (["0.0001", "2026-03-04 00:00:00", "cached", "95901"], ["number", "datetime", "text", "number"]),
    ]


def test_missing_sheet_and_active_fallback():
    root = tempfile.mkdtemp(prefix="xlsx-")
    path = os.path.join(root, "b.xlsx")
    build(path, {"Sheet1": '<row r="1"><c r="A1" s="1"><v>0</v></c></row>', "Other": ""},
          active=0, date1904=True)
    content = open(path, "rb").read()
    assert xlsx.decode_workbook(content, "MAIN_INPUT", False) == (None, True, [])
    name, missing, rows = xlsx.decode_workbook(content, "MAIN_INPUT", True)
    assert (name, missing, rows) == ("Sheet1", True, [(["1904-01-01 00:00:00"], ["datetime"])])


def test_scan_many_workbooks_in_parallel(spark):
    root = tempfile.mkdtemp(prefix="xlsx-")
    for i in range(5):
        os.makedirs(os.path.join(root, f"folder{i}"))
        build(os.path.join(root, f"folder{i}", "calibration_template_v2.xlsx"),
              {"MAIN_INPUT": f'<row r="1"><c r="A1" t="inlineStr"><is><t>h</t></is></c></row>'
                             f'<row r="2"><c r="A2"><v>{i}</v></c></row>'})
    build(os.path.join(root, "no_main.xlsx"), {"Sheet1": ""})
    for name in ("~$calibration_template_v2.xlsx", "damaged.xlsx"):  # made-up content that is no workbook
        with open(os.path.join(root, name), "wb") as f:
            f.write(b"not a workbook")
    scanned = xlsx.scan_workbooks(spark, root)
    problems = xlsx.unreadable_files(scanned).collect()
    assert [os.path.basename(r["_file"]) for r in problems] == ["damaged.xlsx"] and "BadZipFile" in problems[0]["_problem"]
    rows = xlsx.sheet_rows(scanned)
    assert rows.count() == 10
    assert sorted(r["cells"][0] for r in rows.filter("_row = 2").collect()) == ["0", "1", "2", "3", "4"]
    missing = [r["_file"] for r in xlsx.missing_sheets(scanned).collect()]
    assert len(missing) == 1 and missing[0].endswith("no_main.xlsx")


def test_small_workbooks_are_handed_over_together():
    import pandas as pd

    from gagetrail.sources import xlsx

    # Made-up damaged files: neither is a workbook.
    files = pd.DataFrame({"path": ["a.xlsx", "b.xlsx"], "content": [b"", b"text"]})
    frames = list(xlsx._decoder("MAIN_INPUT", False)(iter([files])))
    assert [list(f["_file"]) for f in frames] == [["a.xlsx", "b.xlsx"]]
