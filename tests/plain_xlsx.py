"""A plain decoder for tests: one workbook at a time, whole parts at once."""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
DATES = {14, 15, 16, 17, 22}
RID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _text(item) -> str:
    return "".join(t.text or "" for t in [*item.findall("m:t", NS), *item.findall("m:r/m:t", NS)])


def plain_cells(file: str, content: bytes, date_codes=("dd/mm/yyyy",)) -> list[tuple]:
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return []
    root = ET.fromstring(book.read("xl/workbook.xml"))
    properties = root.find("m:workbookPr", NS)
    epoch = dt.date(1904, 1, 1) if properties is not None and properties.get("date1904") == "1" else dt.date(1899, 12, 30)
    shared = [_text(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml"))] if "xl/sharedStrings.xml" in book.namelist() else []
    styles = ET.fromstring(book.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")) for f in styles.findall("m:numFmts/m:numFmt", NS) if f.get("formatCode") in date_codes}
    dated = [int(x.get("numFmtId")) in DATES | own for x in styles.findall("m:cellXfs/m:xf", NS)]
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    cells = []
    for sheet in root.findall("m:sheets/m:sheet", NS):
        for c in ET.fromstring(book.read("xl/" + targets[sheet.get(RID)])).iter("{%s}c" % NS["m"]):
            letters, row = re.fullmatch(r"([A-Z]+)(\d+)", c.get("r")).groups()
            col = 0
            for x in letters:
                col = col * 26 + ord(x) - 64
            place, kind, value = (file, sheet.get("name"), int(row) - 1, col - 1), c.get("t", "n"), c.findtext("m:v", None, NS)
            text = _text(c.find("m:is", NS)) if kind == "inlineStr" else shared[int(value)] if kind == "s" else value if kind in ("str", "e") else None
            if text:
                cells.append((*place, "text", text, None, None))
            elif kind == "b":
                cells.append((*place, "bool", None, float(value), None))
            elif kind == "n" and value is not None and dated[int(c.get("s", "0"))]:
                cells.append((*place, "date", None, None, epoch + dt.timedelta(days=int(float(value)))))
            elif kind == "n" and value is not None:
                cells.append((*place, "number", None, float(value), None))
    return cells
