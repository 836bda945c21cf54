"""Helpers for building small XLSX files in tests."""

import zipfile
from xml.sax.saxutils import escape

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
SHEET_TEMPLATE = f"<worksheet {MAIN_XMLNS}><sheetData>{{}}</sheetData></worksheet>"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_row_xml(*values):
    cells = (
        f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>' for value in values
    )
    return f"<row>{''.join(cells)}</row>"


def write_workbook(path, rows, settings="", **parts):
    """Write an XLSX file with the XML ``rows`` in its first sheet, which is deliberately not ``sheet1.xml``."""
    files = {
        "workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{settings}<sheets>'
        '<sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "worksheets/sheet1.xml": SHEET_TEMPLATE.format(make_row_xml("note")),
        "worksheets/sheet2.xml": SHEET_TEMPLATE.format("".join(rows)),
        **{
            f"{name}.xml": f"<part {MAIN_XMLNS}>{content}</part>"
            for name, content in parts.items()
        },
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, content in files.items():
            archive.writestr(f"xl/{name}", content)
