"""Builders for synthetic ``.xlsx`` files, and an independent reader for the sample workbooks."""

from __future__ import annotations

import html
import io
import re
from collections.abc import Sequence
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile, is_zipfile

_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Cell styles 1 and 2 are date formats. Style 3 is currency, but its literals contain date letters.
_STYLES = f"""<styleSheet {_MAIN}><numFmts>
<numFmt numFmtId="164" formatCode="dd\\-mm\\-yyyy"/>
<numFmt numFmtId="165" formatCode="0.00 &quot;USD&quot;;[Red]\\-0.00"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_sheet_xml(rows: Sequence[Sequence[str | None]], first: int = 1) -> str:
    """Build sheet XML with every value as an inline string. ``None`` cells are omitted."""
    row_elements = []
    for row_number, row in enumerate(rows, first):
        cells = (
            f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in zip(ascii_uppercase, row)
            if text is not None
        )
        row_elements.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return "".join(row_elements)


def workbook(rows_xml: str, shared_strings: str = "", from_1904: bool = False) -> bytes:
    """Build a workbook whose first tab holds ``rows_xml`` but is stored after a draft sheet."""

    def build_relationships(**targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{_LINK}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    def build_worksheet(content: str) -> str:
        return f"<worksheet {_MAIN}><sheetData>{content}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": build_relationships(main=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN} xmlns:r="{_LINK}"><workbookPr date1904="{from_1904:d}"/><sheets>'
            '<sheet sheetId="2" r:id="data"/><sheet sheetId="1" r:id="draft"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            draft=("worksheet", "worksheets/sheet1.xml"),
            looks=("styles", "styles.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_worksheet(
            build_sheet_xml([["draft"], ["ignore me"]])
        ),
        "xl/worksheets/sheet2.xml": build_worksheet(rows_xml),
        "xl/styles.xml": _STYLES,
        "xl/sharedStrings.xml": f"<sst {_MAIN}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_sample_workbook(content: bytes) -> tuple[dict, dict]:
    """Return a sample workbook's header and its rows by number, with cells keyed by column letter.

    Assumes the layout of the sample files: styles 1 and 2 are dates, and the first worksheet
    relationship points to the first tab.
    """
    if not is_zipfile(io.BytesIO(content)):
        return {}, {}
    with ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.split("/")[-1]: archive.read(name).decode()
            for name in archive.namelist()
        }

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<f>.*?</f>|<.*?>", "", xml))

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL
    )
    from_1904 = 'date1904="1"' in parts["workbook.xml"]
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    sheet_xml = parts[re.search(r"sheet\d\.xml", parts["workbook.xml.rels"])[0]]
    rows: dict[int, dict] = {}
    cells = re.findall(r'<c r="(\D+)(\d+)"([^/>]*)>(.*?)</c>', sheet_xml, re.DOTALL)
    for column, row_number, attributes, body in cells:
        value = extract_text(body)
        if 't="s"' in attributes:
            value = extract_text(shared_strings[int(value)])
        elif re.search('s="[12]"', attributes):
            value = epoch + timedelta(seconds=round(float(value) * 86_400))
        elif "t=" not in attributes and float(value).is_integer():
            value = f"{float(value):.0f}"
        if 't="e"' not in attributes:
            rows.setdefault(int(row_number), {})[column] = value
    return rows.pop(1), rows
