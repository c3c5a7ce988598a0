"""A minimal .xlsx writer for tests: shared strings, numbers, booleans and
dates (serial numbers under a date style)."""

from __future__ import annotations

import datetime as dt
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def col_letters(col: int) -> str:
    out, n = "", col + 1
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def date_serial(d: dt.date, date1904: bool = False) -> int:
    return (d - (dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30))).days


def write_xlsx(path: str, sheets: dict[str, list[tuple]], date1904: bool = False, inline_text: bool = False) -> None:
    """``sheets`` maps a sheet name to cells (row, col, kind, text, number, date)."""
    strings: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = []
    for cells in sheets.values():
        rows: dict[int, list[str]] = {}
        for row, col, kind, text, number, date in sorted(cells, key=lambda c: (c[0], c[1])):
            ref = f"{col_letters(col)}{row + 1}"
            if kind == "text" and inline_text:
                xml = f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'
            elif kind == "text":
                if text not in index:
                    index[text] = len(strings)
                    strings.append(text)
                xml = f'<c r="{ref}" t="s"><v>{index[text]}</v></c>'
            elif kind == "bool":
                xml = f'<c r="{ref}" t="b"><v>{int(number)}</v></c>'
            elif kind == "date":
                xml = f'<c r="{ref}" s="1"><v>{date_serial(date, date1904)}</v></c>'
            else:
                xml = f'<c r="{ref}"><v>{repr(float(number))}</v></c>'
            rows.setdefault(row, []).append(xml)
        body = "".join(f'<row r="{r + 1}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        sheet_xml.append(f'<worksheet xmlns="{NS}"><sheetData>{body}</sheetData></worksheet>')
    names = list(sheets)
    workbook = (
        f'<workbook xmlns="{NS}" xmlns:r="{REL}"><workbookPr{" date1904=\"1\"" if date1904 else ""}/><sheets>'
        + "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        + "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                  for i in range(len(names)))
        + "</Relationships>"
    )
    styles = (
        f'<styleSheet xmlns="{NS}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
        '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    shared = f'<sst xmlns="{NS}">' + "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in strings) + "</sst>"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", shared)
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
