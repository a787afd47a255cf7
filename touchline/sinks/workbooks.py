"""Rows as a spreadsheet workbook.

Text cells alternate between shared strings and inline strings; integers
are numeric cells; None leaves the cell out.  A second sheet holds a note,
which readers of the first sheet ignore.

Rows are written as they come, so a workbook may be longer than memory is
large: only a bounded number of texts is shared, the others stand inline.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable
from typing import BinaryIO
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

SHARED_TEXTS = 20_000


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _t(text: str) -> str:
    return f'<t xml:space="preserve">{escape(text)}</t>'


def _row_xml(number: int, row: Iterable[object], index: dict[str, int], n_text: int) -> tuple[str, int]:
    """One row's cells; new texts to share are added to ``index``."""
    cells = []
    for c_i, v in enumerate(row):
        if v is None:
            continue
        ref = f"{_col(c_i)}{number}"
        if isinstance(v, bool):
            cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
        elif isinstance(v, (int, float)):
            cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        else:
            text = str(v)
            n_text += 1
            if n_text % 2 and (text in index or len(index) < SHARED_TEXTS):
                cells.append(f'<c r="{ref}" t="s"><v>{index.setdefault(text, len(index))}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is>{_t(text)}</is></c>')
    return f'<row r="{number}">{"".join(cells)}</row>', n_text


def write_workbook(out: BinaryIO, header: list[str], rows: Iterable[Iterable[object]]) -> int:
    """Write the workbook to ``out`` while reading ``rows``; returns their number."""
    index: dict[str, int] = {}
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            xml, n_text = _row_xml(1, header, index, 0)
            sheet.write(xml.encode())
            number = 1
            for number, row in enumerate(rows, start=2):
                xml, n_text = _row_xml(number, row, index, n_text)
                sheet.write(xml.encode())
            sheet.write(b"</sheetData></worksheet>")
        for name, body in _other_parts(index).items():
            z.writestr(name, body)
    return number - 1


def workbook_bytes(header: list[str], rows: Iterable[Iterable[object]]) -> bytes:
    buf = io.BytesIO()
    write_workbook(buf, header, rows)
    return buf.getvalue()


def _other_parts(shared: Iterable[str]) -> dict[str, str]:
    """Every file of the workbook but its first sheet."""
    sheet2 = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData>'
              f'<row r="1"><c r="A1" t="inlineStr"><is>{_t("notes")}</is></c></row></sheetData></worksheet>')
    sst = "".join(f"<si>{_t(s)}</si>" for s in shared)
    return {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '<Override PartName="/xl/worksheets/sheet2.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '<Override PartName="/xl/sharedStrings.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'),
        "xl/workbook.xml": (
            f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
            '<sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/>'
            '</sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{_REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{_REL}/worksheet" Target="worksheets/sheet2.xml"/>'
            f'<Relationship Id="rId3" Type="{_REL}/sharedStrings" Target="sharedStrings.xml"/>'
            '</Relationships>'),
        "xl/worksheets/sheet2.xml": sheet2,
        "xl/sharedStrings.xml": f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{_MAIN}">{sst}</sst>',
    }
